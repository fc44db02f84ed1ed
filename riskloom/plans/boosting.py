"""Gradient-boosted decision trees, fitted by one Spark task at a time.

Hundreds of trees grow one after the other, each from a few sums over its rows.
A Spark job, or a barrier, for each of these steps would take longer than the
steps themselves. So a task holds training rows as small integers (the quantile
range of each value) and walks through many rounds. ``max_rows`` bounds what it
holds: more rows are dealt to several parts, and each part grows its share of
the trees on top of those of the parts before it. Scoring runs in all tasks.

Which rows a tree sees depends on their keys and the seed alone, not on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Value ranges of each feature, at most.
RANGES = 64
TREES = "tree int, feature array<int>, threshold array<double>, value array<double>, gain array<double>"


@dataclass
class TreeParams:
    """Boosting parameters (defaults are the production settings)."""

    num_trees: int = 300
    max_depth: int = 6
    step_size: float = 0.08
    row_share: float = 0.8
    feature_share: float = 0.8
    #: Curvature that a leaf's rows add up to at least; each row adds 1 at most, and less where its class is clear.
    min_leaf_weight: float = 5.0
    leaf_penalty: float = 10.0
    seed: int = 42
    test_fraction: float = 0.2
    #: Rows that one task holds; larger training sets are dealt to parts that grow the trees in turn.
    max_rows: int = 500_000


@dataclass
class Trees:
    """Fitted trees: each is complete, its nodes stored level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, stored: DataFrame) -> Trees:
        rows = stored.orderBy("tree").collect()  # one row a tree
        return cls(*(np.array([r[c] for r in rows]) for c in ("feature", "threshold", "value", "gain")))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Sum of all trees for each row of features; NaN counts as 0."""
        flat, first = np.nan_to_num(rows).ravel(), np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.intp)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (flat[first + feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    def importances(self, features: int) -> np.ndarray:
        """Share of each feature in the gain of all splits; equal shares where nothing was split."""
        gain = np.bincount(self.feature.ravel(), self.gain.ravel(), features)
        return gain / gain.sum() if gain.sum() else np.full(features, 1 / features)


def range_limits(data: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper limits of the value ranges of each feature: its distinct quantiles."""
    shares = [i / RANGES for i in range(1, RANGES)]
    row = data.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in features]).first()
    return [np.unique(np.array(row[c] or [], float)) for c in features]


def _best_splits(sums: np.ndarray, params: TreeParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature (as position), range and gain of the best split of each node.

    ``sums`` holds gradients and curvatures by node, feature and range.
    A node without a split that gains anything sends all its rows left.
    """
    left = sums.cumsum(-1)
    whole = left[..., -1:]
    right = whole - left
    score = lambda s: s[0] ** 2 / (s[1] + params.leaf_penalty)
    gain = score(left) + score(right) - score(whole)
    gain[(left[1] < params.min_leaf_weight) | (right[1] < params.min_leaf_weight)] = 0
    gain = gain.reshape(len(gain), -1)
    best = gain.argmax(1)
    most = gain.max(1)
    feature, cut = np.divmod(best, RANGES)
    return feature, np.where(most > 1e-9, cut, RANGES), np.maximum(most, 0)


def _range_sums(ranges: np.ndarray, node: np.ndarray, nodes: int, weights: list[np.ndarray], block: int = 1 << 14) -> np.ndarray:
    """Sums of each weight by node, feature and range; some rows at a time, so that they stay in the processor's cache."""
    sums = np.zeros((len(weights), len(ranges), nodes * RANGES))
    for start in range(0, len(node), block):
        rows = slice(start, start + block)
        first = node[rows] * RANGES
        for i, feature in enumerate(ranges):
            cells = first + feature[rows]
            for total, weight in zip(sums, weights):
                total[i] += np.bincount(cells, weight[rows], nodes * RANGES)
    return sums.reshape(len(weights), len(ranges), nodes, RANGES).swapaxes(1, 2)


def _grow(
    ranges: np.ndarray, keys: np.ndarray, target: np.ndarray, binary: bool, limits: list[np.ndarray], params: TreeParams,
    numbers: range, margin: np.ndarray | None,
) -> Iterator[tuple]:
    """Trees for the log-odds of a 0/1 target (``binary``), else for its mean. ``ranges`` holds features by rows.

    ``margin`` is what earlier trees predict; without any, the first tree starts from the target's mean.
    """
    start = 0.0
    if margin is None:
        start = target.mean()
        if binary:
            start = np.clip(start, 1e-6, 1 - 1e-6)
            start = np.log(start / (1 - start))
        margin = np.full(len(target), start)
    at = np.arange(len(target))
    for tree in numbers:
        draw = np.random.default_rng([params.seed, tree])
        factor = np.uint64(draw.integers(1 << 62) * 2 + 1)
        drawn = ((keys * factor) >> np.uint64(40)) < params.row_share * (1 << 24)
        chosen = np.sort(draw.permutation(len(ranges))[: max(1, round(params.feature_share * len(ranges)))])
        expected = 1 / (1 + np.exp(-margin)) if binary else margin
        curve = expected * (1 - expected) if binary else np.ones(len(target))
        weights = [(target - expected) * drawn, curve * drawn]
        node = np.zeros(len(target), np.int64)
        seen = ranges[chosen]
        splits = []
        for depth in range(params.max_depth):
            place, cut, gain = _best_splits(_range_sums(seen, node, 1 << depth, weights), params)
            feature = chosen[place]
            splits += [(f, limits[f][c] if c < len(limits[f]) else np.inf, g) for f, c, g in zip(feature, cut, gain)]
            node = 2 * node + (ranges[feature[node], at] > cut[node])
        slope, weight = (np.bincount(node, w, 1 << params.max_depth) for w in weights)
        value = params.step_size * slope / (weight + params.leaf_penalty)
        margin += value[node]
        feature, threshold, gain = zip(*splits)
        yield tree, feature, threshold, value + (start if tree == numbers[0] else 0), gain


def fit_trees(
    data: DataFrame, features: list[str], target: str, binary: bool, limits: list[np.ndarray], params: TreeParams,
    numbers: range | None = None, earlier: Trees | None = None,
) -> DataFrame:
    """One row a tree. ``data`` lies in one partition and has a ``key`` that is a hash of each row's id.

    Grows the trees of these ``numbers`` on top of ``earlier`` ones; without both, all trees.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        rows = pa.Table.from_batches(batches)
        ranges = np.array([np.searchsorted(cuts, np.nan_to_num(rows[c].to_numpy())) for c, cuts in zip(features, limits)], np.uint8)
        margin = earlier and np.concatenate([earlier.predict(np.column_stack([b[c].to_numpy(zero_copy_only=False) for c in features])) for b in batches])
        grown = _grow(
            ranges, rows["key"].to_numpy().view(np.uint64), rows[target].to_numpy().astype(float), binary, limits, params,
            numbers or range(params.num_trees), margin,
        )
        trees = list(zip(*grown))
        types = [pa.int32(), pa.list_(pa.int32()), *[pa.list_(pa.float64())] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(trees, types)], names=["tree", "feature", "threshold", "value", "gain"])

    return data.select("key", target, *[F.col(c).cast("double") for c in features]).mapInArrow(fit, TREES)


def predictions(trees: list[Trees], features: list[Column]) -> Column:
    """Array of the sums of several sets of trees for the features of a row."""

    @F.pandas_udf("array<double>")
    def predict(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack([c.to_numpy(float) for c in columns])
        return pd.Series(list(np.column_stack([t.predict(rows) for t in trees])))

    return predict(*features)
