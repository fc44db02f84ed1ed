"""Hard negatives for contrastive training: rows of another class that score close below an anchor's positives.

Scores are exact inner products of whole-number vectors. Most of them need not
be computed: every row stores its angles to a few reference directions. Two
vectors that lie s and t away from the same direction are between |s - t| and
s + t apart, which bounds the cosine of their angle and, times their lengths,
their score. The bounds of a block of rows tell which anchors' windows it can
touch at all; only these anchors are scored against it.

Rules: rows with a null label, a null vector, or a null or non-finite component
take no part. Shorter vectors are filled up with zeros. Of rows that share an
id the smallest (label, vector) counts. Equal scores rank by id. A vector whose
components exceed about 100,000 raises an error, since its scores may not be exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import BestRows, checkpointed

#: Rows and anchors that are scored against each other at once.
_ROWS, _ANCHORS = 2048, 256
#: Angles are stored in single precision; bounds give way by more than its error.
_SLACK = 1e-5
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector): components times ``scale``, rounded down."""
    usable = rows.where("label IS NOT NULL AND vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    one = spread.repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def reference_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors far from each other: each is the vector farthest from those before it."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
    return np.arccos(np.clip(vectors @ directions.T / lengths[:, None], -1, 1))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add every vector's angles to the reference directions; vectors all get the directions' width."""
    width = directions.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _angles(_matrix(batch.column("vector"), width).astype(float), directions).astype(np.float32)
            angles = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(directions), np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, angles], names=[*batch.schema.names, "angles"])

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    return vectors.withColumn("vector", filled).mapInArrow(measure, "vec_id long, label long, vector array<long>, angles array<float>")


@dataclass
class _Windows:
    """Score windows to fill: each belongs to an anchor and takes the best ``k`` rows inside it."""

    anchor_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # of each window, ascending
    positive: np.ndarray  # id and score of each window's positive
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


def _bounds(anchors: tuple[np.ndarray, np.ndarray], angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a block."""
    theirs, anchor_lengths = anchors
    low, high = angles.min(0) - _SLACK, angles.max(0) + _SLACK
    nearest = np.maximum(low - theirs, theirs - high).max(1).clip(0, np.pi)
    farthest = np.minimum(theirs + high, 2 * np.pi - theirs - low).min(1).clip(0, np.pi)
    ends = np.array([lengths.min(), lengths.max()])
    least = (np.cos(farthest)[:, None] * ends).min(1) * anchor_lengths
    most = (np.cos(nearest)[:, None] * ends).max(1) * anchor_lengths
    slack = 1 + 1e-9 * anchor_lengths * ends[1]
    return least - slack, most + slack


def _fill(index: DataFrame, windows: _Windows, directions: np.ndarray) -> DataFrame:
    """Rows of the index that belong into the windows: the best of each task."""
    width = directions.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(windows.low, windows.k)
        vectors = windows.vectors.astype(float)
        anchors = _angles(vectors, directions), np.linalg.norm(vectors, axis=1)
        first = np.searchsorted(windows.anchor, np.arange(len(vectors) + 1))
        with_window = np.flatnonzero(np.diff(first))
        top = np.maximum.reduceat(windows.high, first[with_window]) if len(with_window) else np.zeros(0, np.int64)
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            rows, angles = _matrix(batch.column("vector"), width).astype(float), _matrix(batch.column("angles"), len(directions))
            lengths = np.linalg.norm(rows, axis=1)
            near = np.argsort(angles.argmin(1), kind="stable")  # neighbours share a block, so that its bounds are narrow
            for start in range(0, len(ids), _ROWS):
                block = near[start : start + _ROWS]
                block = block[np.argsort(ids[block])]
                least, most = _bounds(anchors, angles[block], lengths[block])
                floor = np.minimum.reduceat(best.floor, first[with_window]) if len(with_window) else top
                touched = with_window[(most[with_window] >= floor) & (least[with_window] <= top)]
                for group in np.array_split(touched, 1 + len(touched) // _ANCHORS):
                    _score_block(windows, best, first, group, vectors, ids[block], labels[block], rows[block])
        window, score, found = best.rows
        columns = [windows.anchor_ids[windows.anchor[window]], *windows.positive[:, window], found, score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return index.mapInArrow(scan, _FOUND)


def _score_block(windows: _Windows, best: BestRows, first: np.ndarray, group: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 labels: np.ndarray, rows: np.ndarray) -> None:
    """Score a group of anchors against a block of rows (by ascending id) and keep what enters their windows."""
    if not len(group):
        return
    scores = (vectors[group] @ rows.T).astype(np.int64)  # exact: whole numbers below 2**53
    usable = (windows.labels[group, None] == labels) == windows.same_label
    usable &= windows.anchor_ids[group, None] != ids
    sizes = first[group + 1] - first[group]
    mine = np.repeat(np.arange(len(group)), sizes)
    window = np.concatenate([np.arange(first[g], first[g + 1]) for g in group])
    enters = usable[mine] & (scores[mine] >= best.floor[window, None]) & (scores[mine] <= windows.high[window, None])
    some = np.flatnonzero(enters.any(1))
    # Equal scores rank by id, so each row of a block has a rank of its own.
    rank = np.where(enters[some], scores[mine[some]] * _ROWS + (_ROWS - 1 - np.arange(len(ids))), np.iinfo(np.int64).min)
    k = min(windows.k, len(ids))
    leading = np.argpartition(rank, -k, axis=1)[:, -k:]
    at, place = np.nonzero(np.take_along_axis(enters[some], leading, 1))
    row = leading[at, place]
    best.add(window[some[at]], scores[mine[some[at]], row], ids[row])


def _leading(found: DataFrame, k: int, *by: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256,
         directions: int = 16, sample: int = 2_000, at_once: int = 10_000) -> DataFrame:
    """The best ``negatives`` rows of other classes for each anchor and each of its best ``positives``.

    ``rows`` have vec_id, label and embedding; ``anchors`` has the vec_id of those to search for. A negative scores between
    ``share`` percent of the positive. Reference directions are chosen among ``sample`` rows; all rows are searched.
    ``at_once`` anchors share a pass over them. Returns anchor_id, positive_id, rank, negative_id and both scores.
    """
    vectors = checkpointed(whole_vectors(rows, scale))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(squares).alias("square")).first()
    if (size.square or 0) >= 2**50:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    width = max(1, size.width or 0)
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    seen = np.array([r.vector + [0] * (width - len(r.vector)) for r in some], float).reshape(-1, width)
    references = reference_directions(seen, directions)
    index = checkpointed(with_angles(vectors, references))
    asked = index.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi").select("vec_id", "label", "vector")
    passes = max(1, math.ceil(asked.count() / at_once))
    results = []
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).orderBy("vec_id").collect()
        ids, labels = (np.array([r[c] for r in part], np.int64) for c in ("vec_id", "label"))
        mine_of = dict(zip(ids.tolist(), range(len(ids))))
        shared = ids, labels, np.array([r.vector for r in part], np.int64).reshape(-1, width)
        everything = np.full(len(ids), 2**60)
        found = _fill(index, _Windows(*shared, np.arange(len(ids)), np.zeros((2, len(ids)), np.int64), -everything, everything, True, positives), references)
        pairs = _leading(found, positives, "anchor_id").select("anchor_id", "vec_id", "score").collect()  # a few for each anchor of the pass
        chosen = np.array(sorted((mine_of[a], p, s) for a, p, s in pairs), np.int64).reshape(-1, 3).T
        low, high = -(-share[0] * chosen[2] // 100), share[1] * chosen[2] // 100
        fitting = _fill(index, _Windows(*shared, chosen[0], chosen[1:], low, high, False, negatives), references)
        best = _leading(fitting, negatives, "anchor_id", "positive_id").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        results.append(checkpointed(best) if passes > 1 else best)
    return reduce(DataFrame.union, results)
