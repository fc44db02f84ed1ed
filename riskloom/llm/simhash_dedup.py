"""SimHash near-duplicates by meeting in the middle.

Two 64-bit fingerprints that differ in at most three bits have a common
neighbour: one lies within one bit of it, the other within two. So every
fingerprint emits the values around it, equal values are grouped, and a group
links its members to one of those within one bit, which proves each link and
writes no pairs within a group. A full ball of two bits has 2,081 values, hence two steps:

1. Leave out one 16-bit block at a time. For one of the four blocks, at most
   two differing bits remain, and the two sides meet when each flips one of
   the other 48 bits: 49 values a block. Most fingerprints meet nobody.
2. Where at least two do meet, flip bits of the left-out block as well, up to
   two in all, and group by the full 64-bit value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed, slices
from riskloom.llm.graph import components

SEED = 42
BLOCK_BITS = 16
#: Largest distance that the two steps cover.
MOST_BITS = 3


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([simhash(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(score, "doc_id long, print long")


def _outside(block: int) -> list[int]:
    """Masks that change nothing or one bit outside the 16-bit ``block``."""
    return [0, *(1 << b for b in range(64) if b // BLOCK_BITS != block)]


def _within(block: int, most: int) -> list[int]:
    """Masks that change up to ``most`` bits of ``block``."""
    bits = [1 << b for b in range(BLOCK_BITS * block, BLOCK_BITS * (block + 1))]
    return [sum(some) for n in range(most + 1) for some in combinations(bits, n)]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v - (1 << 64) if v >> 63 else v).cast("long") for v in values])


def _full_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For fingerprints that meet at mask ``n`` of 4 x 49: all values within two bits that they can share there."""
    for batch in slices(batches, None, 1 << 14):
        prints = batch.column("print").to_numpy().view(np.uint64)
        block, mask = np.divmod(batch.column("n").to_numpy(), 49)
        for b in range(4):
            for moved in (False, True):
                rows = np.flatnonzero((block == b) & ((mask > 0) == moved))
                middle = prints[rows] ^ np.array(_outside(b), np.uint64)[mask[rows]]
                values = middle[:, None] ^ np.array(_within(b, 1 if moved else 2), np.uint64)
                of = np.repeat(prints[rows], values.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (of, values.ravel())], ["print", "value"])


def _left_out(value: Column, block: int) -> Column:
    """The 49 values around ``value`` without regard to ``block``, which holds its own number instead."""
    hidden = F.shiftleft(F.lit(0xFFFF).cast("long"), BLOCK_BITS * block)
    rest = value.bitwiseOR(hidden).bitwiseXOR(F.shiftleft(F.lit(block + 1).cast("long"), BLOCK_BITS * block))
    return F.transform(_longs(_outside(block)), lambda mask: rest.bitwiseXOR(mask))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within three bits of each other."""
    emitted = [_left_out(F.col("print"), block) for block in range(4)]
    # Each row becomes 196, so rows are spread before, over more tasks than their own size asks for.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values = prints.select("print", F.posexplode(F.concat(*emitted)).alias("n", "value"))
    # A value is met by 49 * 2^16 different fingerprints at most, about 100 MB.
    group = Window.partitionBy("value")
    met = values.withColumns({"low": F.min("print").over(group), "high": F.max("print").over(group)}).where("low < high")

    full = met.select("print", "n").mapInArrow(_full_values, "print long, value long")
    # At most 2,081 different fingerprints lie within two bits of a value.
    near = F.when(F.bit_count(F.col("print").bitwiseXOR(F.col("value"))) <= 1, F.col("print"))
    links = full.select(F.col("print").alias("a"), F.min(near).over(Window.partitionBy("value")).alias("b"))
    return links.where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` (3) bits; component_id is the smallest doc_id that links
    reach. Texts without words, null or empty, have fingerprint zero and are
    linked like any others; repeated rows stay repeated; an empty table gives no rows.
    """
    if max_bits != MOST_BITS:
        raise ValueError(f"the emitted values are made for a distance of {MOST_BITS} bits")
    marked = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    classes = components(linked_fingerprints(distinct)).withColumnRenamed("node", "print")
    grouped = distinct.join(classes, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near-duplicates: the smallest doc_id of each group stays, with all columns."""
    gone = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
