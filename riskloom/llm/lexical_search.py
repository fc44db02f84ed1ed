"""Rank all documents for a set of queries by the words they share.

A rare word counts more than a common one, a repeated one less each time, and
long documents need more repeats. All figures are whole numbers, so that
results don't depend on the order of additions.

Each task holds its documents as an index by length: documents whose length
gives the same normaliser form a stratum, in which a word's worth depends on
its count alone and is computed once for each count. The highest count of each
word bounds what any document of the stratum can reach. Strata are visited
from the highest bound down, and a query skips those that can't reach its best
``k`` so far.

Rules: words are runs of ASCII letters and digits and of all characters beyond
ASCII; only A-Z are lower-cased. Null and empty texts have no words, are not
counted and are never found. Query rows with the same id form one query; one
without words finds nothing. Documents with equal scores rank by id. A document row that
occurs twice counts twice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import BestRows, checkpointed, slices

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Word counts that a task holds at once.
_POSTINGS = 1 << 22
#: Pairs of a document and a query that a task scores at once.
_CELLS = 1 << 22


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length and counts of the vocabulary's words (by number) of every document that has words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = words(text)
                if found:
                    known = Counter(filter(vocabulary.__contains__, found))
                    rows.append((doc_id, len(found), [vocabulary[w] for w in known], list(known.values())))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "length", "terms", "counts"])

    schema = "doc_id long, length long, terms array<int>, counts array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, schema)


class _Queries:
    """Which queries hold each word, and the word's weight."""

    def __init__(self, terms: list[list[int]], weights: np.ndarray):
        pairs = np.array([(t, q) for q, found in enumerate(terms) for t in found], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.size, self.weights, self.query = len(terms), weights, pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))

    def scores(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int) -> np.ndarray:
        """Score of every query in every row, from the impacts of the row's words (``row`` ascends)."""
        result = np.zeros((rows, self.size), np.int64)
        step = max(1, _CELLS // max(1, len(self.query)))
        for start in range(0, rows, step):
            part = slice(*np.searchsorted(row, [start, start + step]))
            sizes = self.first[term[part] + 1] - self.first[term[part]]
            each = np.repeat(np.arange(len(sizes)), sizes)
            at = self.first[term[part]][each] + np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            worth = self.weights[term[part]] * impact[part]  # sums stay below 2**53
            end = min(rows, start + step)
            sums = np.bincount((row[part] - start)[each] * self.size + self.query[at], worth[each], (end - start) * self.size)
            result[start:end] = sums.reshape(end - start, self.size)
        return result


def _visit(batch: pa.Table, queries: _Queries, best: BestRows) -> None:
    """Score the documents of one part of the index, stratum by stratum."""
    if not queries.size:
        return
    lists = [batch[c].combine_chunks() for c in ("terms", "counts")]
    term, count = (a.flatten().to_numpy() for a in lists)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(lists[0].offsets.to_numpy()))
    doc_id, norm = batch["doc_id"].to_numpy(), batch["norm"].to_numpy()
    norms, stratum = np.unique(norm, return_inverse=True)
    kinds, kind = np.unique(np.stack([norm[doc], count]), axis=1, return_inverse=True)
    impact = (1_000_000_000 * kinds[1] // (1000 * kinds[1] + 20 * kinds[0]))[kind.ravel()]
    order = np.lexsort((doc, stratum[doc]))
    doc, term, impact = doc[order], term[order], impact[order]

    place = stratum[doc] * len(queries.weights) + term
    highest, first = np.unique(place, return_inverse=True)
    most = np.zeros(len(highest), np.int64)
    np.maximum.at(most, first, impact)
    bounds = queries.scores(highest // len(queries.weights), highest % len(queries.weights), most, len(norms))
    edges = np.searchsorted(stratum[doc], np.arange(len(norms) + 1))
    for s in np.argsort(-bounds.max(1), kind="stable"):
        open_queries = bounds[s] >= best.floor
        if not open_queries.any():
            continue
        members = np.unique(doc[edges[s] : edges[s + 1]])
        for chunk in np.array_split(members, 1 + len(members) * queries.size // _CELLS):
            start, end = edges[s] + np.searchsorted(doc[edges[s] : edges[s + 1]], [chunk[0], chunk[-1] + 1])
            scores = queries.scores(np.searchsorted(chunk, doc[start:end]), term[start:end], impact[start:end], len(chunk))
            found = np.nonzero((scores >= best.floor) & open_queries)
            best.add(found[1], scores[found], doc_id[chunk[found[0]]])


def _rank(docs: DataFrame, items: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    """The best ``k`` documents for each of the items, from one index of all documents."""
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*(found for _, found in items))))}
    index = checkpointed(postings(docs, vocabulary))
    total = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    weights = np.full(len(vocabulary), math.log(2 * total.docs + 2))
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, n in held.collect():  # words of these items
        weights[term] = math.log((2 * total.docs + 2) / (2 * n + 1))
    queries = _Queries([[vocabulary[w] for w in found] for _, found in items], np.floor(1000 * weights).astype(np.int64))
    ids = np.array([item for item, _ in items], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = BestRows(np.ones(len(ids)), k), [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > _POSTINGS:
                _visit(pa.Table.from_batches(held), queries, best)
                held, size = [], 0
        if held:
            _visit(pa.Table.from_batches(held), queries, best)
        query, score, doc = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(doc), pa.array(score)], names=["item_id", "doc_id", "score"])

    norm = F.expr(f"50 + (50 * length * {total.docs}L) DIV {max(1, total.length)}L")
    found = index.select("doc_id", "terms", "counts", norm.alias("norm")).mapInArrow(search, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, at_once: int = 1_000) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (item_id, text), with their rank and score.

    ``at_once`` queries share one pass over the documents; only their words are sent to the tasks.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    passes = max(1, math.ceil(asked.count() / at_once))
    results = []
    for number in range(passes):
        items: dict[int, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            items.setdefault(item, set()).update(words(text))
        found = _rank(docs, sorted(items.items()), k)
        results.append(checkpointed(found) if passes > 1 else found)
    return reduce(DataFrame.union, results)
