"""Identify languages by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to three bytes long, with the
bytes that followed them in its training texts. The probability of a next byte
comes from the longest known context; if the byte never followed it, the
escape probability (one count for each different byte seen) leads to the next shorter context,
whose bytes already tried are excluded. So every context has a true
distribution, and a text's exact code length is a sum of logarithms. The statistics are frozen
after training, which turns them into one table of costs by context and byte.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slices

#: Byte classes: 0 for all ASCII but letters, 1-26 for a-z, then each byte from 128.
SYMBOLS = 27 + 128
_CLASS = bytes(b - 101 if b > 127 else b - 96 if 97 <= b <= 122 else 0 for b in range(256))
ORDER = 3
#: A context is kept if it was seen so often; it bounds the tree by the size of the training sample.
LEAST_SEEN = 30


@dataclass
class ContextTree:
    """``node`` maps each three-byte context to its longest known suffix; ``costs`` are nats by node, byte and language."""

    languages: list[str]
    node: np.ndarray
    costs: np.ndarray


def _symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all texts, each after three spaces, and where the texts begin."""
    parts = [(t or "").lower().encode("utf-8", "replace").translate(_CLASS) for t in texts]
    starts = np.cumsum([ORDER, *(len(p) + ORDER for p in parts)])
    return np.frombuffer(bytes(ORDER) + bytes(ORDER).join([*parts, b""]), np.uint8).astype(np.int32), starts


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """The three bytes before each position from the fourth on, as one number."""
    return (symbols[:-3] * SYMBOLS + symbols[1:-2]) * SYMBOLS + symbols[2:-1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        languages = np.array(batch.column("lang").to_pylist())
        texts = batch.column("text").to_pylist()
        for language in np.unique(languages).tolist():
            symbols, _ = _symbols([texts[i] for i in np.flatnonzero(languages == language)])
            runs, n = np.unique(_contexts(symbols) * SYMBOLS + symbols[ORDER:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(runs)), pa.array(runs.astype(np.int64)), pa.array(n)], ["lang", "run", "n"])


def train(docs: DataFrame, max_documents: int = 5_000, max_languages: int = 200) -> ContextTree:
    """Fit on about ``max_documents`` documents of each language, drawn by a hash of doc_id, so that rare ones keep all theirs.

    The ``max_languages`` most frequent ones are learned, which bounds the table of costs that every task holds.
    """
    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    known = known.where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(max_languages)
    drawn = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1e6 * max_documents / F.col("n"))
    drawn = drawn.select(known.columns)
    counts = drawn.mapInArrow(_count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique().tolist())
    return _frozen(languages, [counts[counts["lang"] == x][["run", "n"]].to_numpy(np.int64).T for x in languages])


def _frozen(languages: list[str], counts: list[np.ndarray]) -> ContextTree:
    runs = np.concatenate([c[0] for c in counts]) if counts else np.array([], np.int64)
    seen = np.concatenate([c[1] for c in counts]) if counts else runs
    node, nodes, suffix = np.zeros(1, np.int32), 1, np.zeros(1, np.int64)
    levels = [(np.array([0]), node)]
    for order in range(1, ORDER + 1):
        contexts = np.bincount(runs // SYMBOLS % SYMBOLS**order, seen, SYMBOLS**order)
        kept = np.flatnonzero(contexts >= LEAST_SEEN)
        node = np.tile(node, SYMBOLS)  # dropping the oldest byte gives the shorter context
        suffix = node[kept]
        node[kept] = np.arange(nodes, nodes + len(kept))
        nodes += len(kept)
        levels.append((kept, suffix))
    costs = np.zeros((nodes, SYMBOLS, len(languages)), np.float32)
    for i, (run, n) in enumerate(counts):
        chances = np.full((nodes, SYMBOLS), 1 / SYMBOLS)
        first = 0
        for order, (kept, suffix) in enumerate(levels):
            context, place = run // SYMBOLS % SYMBOLS**order, np.full(SYMBOLS**order, -1)
            place[kept] = np.arange(len(kept))
            own = place[context] >= 0
            table = np.bincount(place[context[own]] * SYMBOLS + run[own] % SYMBOLS, n[own], len(kept) * SYMBOLS).reshape(-1, SYMBOLS)
            shorter = chances[suffix] if order else chances[:1]
            chances[first : first + len(kept)] = _with_escape(table, shorter)
            first += len(kept)
        costs[:, :, i] = -np.log(chances)
    return ContextTree(languages, node, costs.reshape(nodes * SYMBOLS, len(languages)))


def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of the next byte in each context (a row), given those in the next shorter one."""
    seen = counts > 0
    different, total = seen.sum(1, keepdims=True), counts.sum(1, keepdims=True)
    left = np.where(seen, 0, shorter)
    escape = np.where(different < SYMBOLS, different, 0)
    new = left / np.maximum(left.sum(1, keepdims=True), 1e-300)
    return np.where(total > 0, np.where(seen, counts, escape * new) / np.maximum(total + escape, 1), shorter)


def code_lengths(texts: list[str | None], tree: ContextTree) -> np.ndarray:
    """Nats that each language's tree needs for each text."""
    symbols, starts = _symbols(texts)
    costs = tree.costs[tree.node[_contexts(symbols)].astype(np.int64) * SYMBOLS + symbols[ORDER:]]
    sums = np.zeros((len(costs) + 1, len(tree.languages)))
    np.cumsum(costs, axis=0, dtype=np.float64, out=sums[1:])
    return sums[starts[1:] - 2 * ORDER] - sums[starts[:-1] - ORDER]


def identify(docs: DataFrame, tree: ContextTree) -> DataFrame:
    """doc_id, lang_pred and score (the language's share of the probability, 0 to 1) of every document.

    A null text, one without any letter, or a tree without languages gives
    ``und`` with score 0. Of equal code lengths the first language by name wins. Repeated rows
    stay repeated; an empty table gives no rows; no columns but doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            named = [bool(languages) and any(map(str.isalpha, t or "")) for t in texts]
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if any(named):
                lengths = code_lengths(texts, shared.value)
                best = lengths.argmin(1)
                score = 1 / np.exp(lengths.min(1, keepdims=True) - lengths).sum(1)
            found = [languages[b] if ok else "und" for b, ok in zip(best, named)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(np.where(named, score, 0.0))], ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(predict, "doc_id long, lang_pred string, score double")
