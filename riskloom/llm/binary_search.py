"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index. Searching all m segments
up to radius r finds every code within m(r + 1) - 1 bits, since a farther one
alone can differ in more than r bits in every segment. So the radius grows by
one a round, and a query leaves as soon as that distance covers its k-th
neighbour. Nothing is approximate, and near neighbours cost few probes.

Segments have about as many bits as it takes to number the codes, so a probe
meets few codes by chance. Queries without any near code cost the most: their
probes grow until they reach every code.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import log2
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed, slices

WORD = 64
#: A segment: its 64-bit word, lowest bit and width.
Segment = tuple[int, int, int]


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): bit i tells whether value i of the embedding is positive, in as many 64-bit words as the longest one needs.

    Null embeddings and missing values give 0.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    words = max(1, -(-longest // WORD))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bits = np.zeros((len(sizes), words * WORD), bool)
            bits[row, place] = lists.flatten().to_numpy(zero_copy_only=False) > 0
            codes = np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
            code = pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, words, np.int32), codes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), code], names=["vec_id", "code"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(encode, "vec_id long, code array<long>")


def segments(words: int, codes: int) -> list[Segment]:
    """Cut every word into equal parts of about log2(``codes``) bits, and of 8 to 22, so that a task can list all their neighbours."""
    parts = round(WORD / min(22, max(8, log2(max(2, codes)))))
    edges = [WORD * p // parts for p in range(parts + 1)]
    return [(word, low, high - low) for word in range(words) for low, high in zip(edges, edges[1:])]


def _value(code: str, segment: Segment) -> Column:
    word, low, width = segment
    return F.shiftrightunsigned(F.get(code, F.lit(word)), low).bitwiseAND(F.lit((1 << width) - 1))


def _probes(codes: DataFrame, cut: list[Segment], radius: int) -> DataFrame:
    """(query, segment, value) for all segment values at exactly ``radius`` bits from the code's own."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = {width: np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], np.int64) for _, _, width in cut}
        most = max(map(len, masks.values()))
        for batch in slices(batches, None, max(1, (1 << 18) // max(1, most))):
            query = batch.column("query")
            own = query.flatten().to_numpy().reshape(batch.num_rows, -1).view(np.uint64)
            for number, (word, low, width) in enumerate(cut):
                value = (own[:, word] >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
                near = (value[:, None] ^ masks[width]).ravel()
                repeated = query.take(pa.array(np.repeat(np.arange(batch.num_rows), len(masks[width]))))
                yield pa.RecordBatch.from_arrays([repeated, pa.array(np.full(len(near), number, np.int32)), pa.array(near)], ["query", "segment", "value"])

    # Probes are many more than queries: spread the queries over all tasks first.
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return codes.repartition(tasks, "query").mapInArrow(emit, "query array<long>, segment int, value long")


def _apart(segment: Segment) -> Column:
    """Bits of a segment in which query and code differ."""
    return F.bit_count(_value("query", segment).bitwiseXOR(_value("code", segment)))


def _first_meeting(cut: list[Segment], radius: int) -> Column:
    """Whether no smaller radius, and no earlier segment at this one, brings query and code together.

    So each pair is met once, and repeats need no shuffle to be removed.
    """
    return reduce(and_, [_apart(s) >= F.when(F.col("segment") > n, radius + 1).otherwise(radius) for n, s in enumerate(cut)])


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(vec_id, neighbour_id, distance, rank) of the ``k`` codes nearest to each query, without itself.

    ``codes`` and ``queries`` have vec_id and code, an array of 64-bit words of one length. Equal distances are ranked by id. Fewer
    than k others give fewer rows; rows without an id or code are ignored; of repeated ids one row counts; empty tables give no rows.
    """
    codes = checkpointed(codes.select("vec_id", "code").dropna().dropDuplicates(["vec_id"]))
    queries = checkpointed(queries.select("vec_id", "code").dropna().dropDuplicates(["vec_id"]))
    # Of equal codes only the first k + 1 ids can be among anyone's nearest.
    by_id = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    members = checkpointed(codes.withColumn("n", by_id).where(F.col("n") <= k + 1).drop("n"))
    distinct = members.groupBy("code").agg(F.min("vec_id").alias("first"), F.count("*").alias("ids"))
    size = distinct.agg(F.count("*").alias("codes"), F.max(F.size("code")).alias("words")).first()
    cut = segments(size.words or 1, size.codes)
    places = [F.struct(F.lit(n).alias("segment"), _value("code", s).alias("value")) for n, s in enumerate(cut)]
    index = checkpointed(distinct.select("*", F.explode(F.array(*places)).alias("at")).select("code", "first", "ids", "at.*"))

    searching = checkpointed(queries.select(F.col("code").alias("query")).distinct())
    ranked = Window.partitionBy("query").orderBy("distance", "first")
    found, done = None, []
    for radius in range(max(width for _, _, width in cut) + 1):
        # Probes look small once they are compressed; the hint keeps them from being broadcast, and from being sorted.
        met = _probes(searching, cut, radius).join(index.hint("shuffle_hash"), ["segment", "value"]).where(_first_meeting(cut, radius)).select(
            "query", "code", "first", "ids", reduce(add, map(_apart, cut)).alias("distance")
        )
        best = met if found is None else met.union(found.join(searching, "query", "left_semi"))
        # k + 1 codes hold at least as many ids.
        found = checkpointed(best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k + 1).drop("rank"))
        covered = len(cut) * (radius + 1) - 1
        complete = found.where(F.col("distance") <= covered).groupBy("query").agg(F.sum("ids").alias("ids")).where(F.col("ids") > k).select("query")
        done.append(found.join(complete, "query", "left_semi"))
        searching = checkpointed(searching.join(complete, "query", "left_anti"))
        if searching.isEmpty():
            break
    else:
        done.append(found.join(searching, "query", "left_semi"))  # fewer than k others exist
    results = checkpointed(reduce(DataFrame.union, done))
    pairs = (
        queries.join(results.select(F.col("query").alias("code"), F.col("code").alias("near"), "distance"), "code")
        .join(members.select(F.col("code").alias("near"), F.col("vec_id").alias("neighbour_id")), "near")
        .where("neighbour_id <> vec_id")
    )
    order = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbour_id"))
    return pairs.select("vec_id", "neighbour_id", "distance", order.alias("rank")).where(F.col("rank") <= k)
