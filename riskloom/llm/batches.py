"""Helpers for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.models import checkpoint_root

#: Bytes that separate words: every ASCII character that is no letter or digit.
_TO_SPACE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the shared checkpoint folder."""
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/riskloom/rdd-checkpoints")
    return df.checkpoint(eager=True)


def slices(batches: Iterator[pa.RecordBatch], column: str | None = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most`` bytes a slice, or into ``most`` rows (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        if column:
            sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        else:
            sizes = np.ones(batch.num_rows, np.int64)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit words over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: list[str | None], prefix: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words of many texts at once.

    Words are runs of letters and digits of the lower-cased text (all
    characters beyond ASCII count as letters). Returns the hashes in reading
    order, the index of each text's first word (one entry more than texts),
    and, where ``prefix`` is set, the hashes of each word's first ``prefix`` bytes.
    """
    parts = [(t or "").lower().encode("utf-8", "replace").translate(_TO_SPACE) for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data.astype(np.uint64) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    stems = hashes
    if prefix:
        stems = mix((sums[np.minimum(ends, starts + prefix)] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, begins), stems


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        total = total * _BASE + words[i : i + n]
    return mix(total)


class BestRows:
    """The ``k`` rows with the highest scores for each query so far; equal scores rank by id.

    ``rows`` holds query, score and id; ``floor`` is the least score that still enters for each query.
    """

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor.astype(np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        if not len(query):
            return
        rows = np.concatenate([self.rows, [query, score, row_id]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.floor) + 1))
        self.rows = rows[:, np.arange(rows.shape[1]) - first[rows[0]] < self.k]
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.floor[full] = rows[1, first[full] + self.k - 1]
