"""Find benchmark items that leaked into documents.

Each item is fingerprinted by SimHash over its word pairs, and so is every
window of its size that slides over a document. (Single words would not do: a few frequent ones would decide most bits.)
Sizes are rounded down by an eighth at most, so that items share windows. Four 16-bit blocks index the
item fingerprints together with all block values within two bits, so every
window within eleven bits of an item is found (a twelfth bit would be needed
to spoil all four blocks). For these, the window of the item's own length is
compared with the item by the weighted Jaccard similarity of their five-word
shingles, where a shingle weighs more the fewer items of the whole benchmark have it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed, shingle_hashes, slices, word_hashes

SHINGLE = 5
PAIR = 2
BLOCK_BITS = 2
MOST_BITS = 4 * (BLOCK_BITS + 1) - 1
#: Items that one pass holds in memory; more are searched in several passes.
ITEMS_A_PASS = 20_000

_BALL = np.array([v for v in range(1 << 16) if v.bit_count() <= BLOCK_BITS], np.uint16)


def _window_size(pairs: int) -> int:
    """The largest of 1, 2, 3, ... 14, 16, 18, 20, 22, 25, ... (each up to a seventh more) that is no more than ``pairs``."""
    size = 1
    while size + max(1, size // 7) <= pairs:
        size += max(1, size // 7)
    return size


def window_fingerprints(pairs: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """SimHash of every run of word pairs, for each size that fits."""
    bits = np.unpackbits(pairs.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = np.zeros((len(bits) + 1, 64), np.min_scalar_type(max(sizes)))
    np.cumsum(bits, axis=0, dtype=ones.dtype, out=ones[1:])  # wraps around, which differences undo
    for size in sizes:
        if size <= len(pairs):
            yield size, np.packbits((ones[size:] - ones[:-size] > size // 2).ravel(), bitorder="little").view("<u8")


class ItemIndex:
    """Benchmark items by window size and 16-bit block.

    ``having`` tells how many of all ``total`` items have a shingle; one that isn't there is counted as had by one.
    """

    def __init__(self, items: list[tuple[int, str | None]], having: dict[int, int], total: int):
        hashes, first, _ = word_hashes([text for _, text in items])
        self.items = [(i, hashes[a:b]) for (i, _), a, b in zip(items, first, first[1:]) if b - a >= PAIR]
        self.shingles = [Counter(shingle_hashes(words, SHINGLE).tolist()) for _, words in self.items]
        self.having, self.total = having, total
        sizes = np.array([_window_size(len(words) - PAIR + 1) for _, words in self.items], np.int64)
        self.sizes = {}
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            prints = np.array([next(window_fingerprints(shingle_hashes(self.items[i][1], PAIR)[:size], [size]))[1][0] for i in own], np.uint64)
            blocks = []
            for b in range(4):
                near = (prints.view("<u2").reshape(-1, 4)[:, b, None] ^ _BALL).ravel()
                order = np.argsort(near, kind="stable")
                starts = np.searchsorted(near[order], np.arange((1 << 16) + 1))
                blocks.append((np.diff(starts) > 0, starts, np.repeat(np.arange(len(own)), len(_BALL))[order]))
            self.sizes[size] = own, prints, blocks

    def similarity(self, item: int, words: np.ndarray) -> float:
        ours, theirs = self.shingles[item], Counter(shingle_hashes(words, SHINGLE).tolist())
        weight = {h: log(1 + self.total / self.having.get(h, 1)) for h in ours}
        both = sum(w * min(ours[h], theirs[h]) for h, w in weight.items())
        # What only the window has weighs like a shingle of one item, whatever other items have.
        rest = log(1 + self.total) * sum(n for h, n in theirs.items() if h not in ours)
        return both / (rest + sum(w * max(ours[h], theirs[h]) for h, w in weight.items()))

    def near_windows(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, position) of all windows within ``MOST_BITS`` of an item."""
        if len(words) < PAIR or not self.sizes:
            return
        for size, windows in window_fingerprints(shingle_hashes(words, PAIR), list(self.sizes)):
            own, prints, blocks = self.sizes[size]
            parts = windows.view("<u2").reshape(-1, 4)
            for b, (known, starts, items) in enumerate(blocks):
                hits = np.flatnonzero(known[parts[:, b]])
                values = parts[hits, b].astype(np.int64)
                begin, n = starts[values], starts[values + 1] - starts[values]
                at = np.repeat(hits, n)
                item = items[np.arange(len(at)) + np.repeat(begin - np.cumsum(n) + n, n)]
                close = np.bitwise_count(windows[at] ^ prints[item]) <= MOST_BITS
                yield from zip(own[item[close]].tolist(), at[close].tolist())


def _shingle_counts(items: DataFrame) -> DataFrame:
    """(shingle, n): in how many items each shingle occurs. Shingle null counts the items."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first, _ = word_hashes(batch.column("text").to_pylist())
            own = [np.unique(shingle_hashes(hashes[a:b], SHINGLE)).view(np.int64) for a, b in zip(first, first[1:]) if b - a >= PAIR]
            columns = [pa.array(np.concatenate(own)) if own else pa.array([], pa.int64()), pa.nulls(len(own), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(columns)], names=["shingle"])

    return items.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))


def leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, items_a_pass: int = ITEMS_A_PASS) -> DataFrame:
    """One row for each document and benchmark item in it: doc_id, item_id, word (position), similarity.

    Words are compared in lower case without punctuation. Where an item occurs
    several times in a document, the most similar place counts, then the first. Items and texts
    of less than two words match nothing; repeated documents or items each give their own rows; an
    empty table gives no rows. The benchmark is a query set: it is searched in passes of about
    ``items_a_pass`` items, one after the other, while documents are never shuffled. Results don't depend on the passes.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    counts = checkpointed(_shingle_counts(items))
    total = counts.where("shingle IS NULL").first()
    passes = max(1, -(-(total.n if total else 0) // items_a_pass))
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = counts.where("n > 1 AND shingle IS NOT NULL")
        if passes > 1:
            shared = shared.join(_shingle_counts(part), "shingle", "left_semi")
        having = {r.shingle % (1 << 64): r.n for r in shared.collect()}
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], having, total.n if total else 0))
        rows = _search(narrow, index, min_similarity)
        if passes > 1:  # stored, so that one pass is over and its items are gone before the next begins
            rows = checkpointed(rows)
            index.destroy()
        found.append(rows)
    return reduce(DataFrame.union, found)


def _search(docs: DataFrame, index: Broadcast, min_similarity: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in slices(batches, most=1 << 18):  # so that the bits of all windows fit into the processor's cache
            hashes, first, _ = word_hashes(batch.column("text").to_pylist())
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for item, at in set(items.near_windows(hashes)):
                doc = int(np.searchsorted(first, at, side="right")) - 1
                end = min(at + len(items.items[item][1]), int(first[doc + 1]))
                similarity = items.similarity(item, hashes[at:end])
                if similarity >= min_similarity:
                    best[doc, item] = max(best.get((doc, item), (0.0, 0)), (similarity, int(first[doc]) - at))
            rows = [(batch.column("doc_id")[d].as_py(), items.items[i][0], -at, s) for (d, i), (s, at) in sorted(best.items())]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("word", pa.int64()), ("similarity", pa.float64())])
    return docs.mapInArrow(search, "doc_id long, item_id long, word long, similarity double")


def remove_leaking(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, in the same columns."""
    found = leaks(docs, benchmark, min_similarity).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
