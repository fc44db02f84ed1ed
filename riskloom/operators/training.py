"""Training-data operators: thresholds, labels, deterministic split and sample.

Randomness is replaced by a hash of (order_id, seed), so membership depends
only on the order and the seed, never on row order or partitioning. Exact
shares are reached without a global sort: counts per hash range tell the range
that holds the cut, and only its rows are ranked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 100_000


def order_hash(seed: int = 42, key: str = "order_id") -> Column:
    return F.xxhash64(F.concat(F.col(key), F.lit(":"), F.lit(str(seed))))


def mtti_thresholds(training: DataFrame) -> DataFrame:
    """Exact p50/p75/p90 (linear interpolation) and the number of rows.

    Durations are first reduced to a value histogram with a distributed
    aggregate; the exact percentile then runs over the distinct durations
    with their counts as frequencies, so no task holds the raw rows.
    """
    hist = training.groupBy("mtti").agg(F.count(F.lit(1)).alias("n"))
    agg = hist.agg(
        F.sum("n").alias("training_rows"),
        F.percentile(F.col("mtti"), [0.5, 0.75, 0.9], F.col("n")).alias("p"),
    )
    return agg.select(
        F.coalesce(F.col("training_rows"), F.lit(0)).cast("bigint").alias("training_rows"),
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p75"),
        F.col("p")[2].cast("double").alias("p90"),
    )


def mtti_thresholds_approx(training: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch) for unbounded data."""
    agg = training.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.percentile_approx(F.col("mtti"), [0.5, 0.75, 0.9], accuracy).alias("p"),
    )
    return agg.select(
        F.col("training_rows").cast("bigint").alias("training_rows"),
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p75"),
        F.col("p")[2].cast("double").alias("p90"),
    )


def training_labels(training: DataFrame, thresholds: DataFrame) -> DataFrame:
    """is_high_risk = mtti > p75 and the log target, per training row."""
    p75 = F.broadcast(thresholds.select("p75"))
    return training.crossJoin(p75).select(
        "order_id",
        "mtti",
        F.when(F.col("mtti") > F.col("p75"), 1).otherwise(0).cast("int").alias("is_high_risk"),
        F.log1p("mtti").alias("log_mtti"),
    )


def training_summary(labels: DataFrame) -> DataFrame:
    agg = labels.agg(F.count(F.lit(1)).alias("training_rows"), F.sum("is_high_risk").alias("high_risk_rows"))
    return agg.select(
        F.col("training_rows").cast("bigint").alias("training_rows"),
        F.coalesce(F.col("high_risk_rows"), F.lit(0)).cast("bigint").alias("high_risk_rows"),
        F.try_divide(F.col("high_risk_rows").cast("double"), F.col("training_rows").cast("double")).alias(
            "prevalence"
        ),
    )


def hash_cut(hashed: DataFrame, wanted: Callable[[Column], Column], by: str) -> DataFrame:
    """(``by``, _cut): the ``_h`` up to which exactly ``wanted(rows)`` of each group's rows lie."""
    ranged = hashed.select(by, "_h", F.shiftright("_h", 48).alias("_range"))
    counts = ranged.groupBy(by, "_range").agg(F.count(F.lit(1)).alias("n"))  # at most 65,536 ranges a group
    group = Window.partitionBy(by)
    upto = counts.select(
        by, "_range", "n", F.sum("n").over(group.orderBy("_range")).alias("upto"), wanted(F.sum("n").over(group)).alias("k")
    )
    last = upto.where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("n") < F.col("k"))).select(
        by, "_range", (F.col("k") - F.col("upto") + F.col("n")).alias("rank")
    )
    ranked = ranged.join(F.broadcast(last), [by, "_range"]).withColumn("_rank", F.row_number().over(group.orderBy("_h")))
    return ranked.where(F.col("_rank") == F.col("rank")).select(by, F.col("_h").alias("_cut"))


def split_cuts(labeled: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "is_high_risk") -> DataFrame:
    """(label, _cut): the largest hash of each label's test part, which is its rows with the smallest hashes."""
    return hash_cut(labeled.withColumn("_h", order_hash(seed)), lambda rows: F.ceil(rows * F.lit(test_fraction)), label)


def with_split_flag(labeled: DataFrame, cuts: DataFrame, seed: int = 42, label: str = "is_high_risk") -> DataFrame:
    """Add ``in_test`` by the cuts of a split (one row per label value).

    Rows that came after the split fall into either part; none of its own rows changes sides.
    """
    hashed = labeled.withColumn("_h", order_hash(seed))
    joined = hashed.join(F.broadcast(cuts), label, "left")
    return joined.withColumn("in_test", F.coalesce(F.col("_h") <= F.col("_cut"), F.lit(False))).drop("_h", "_cut")


def stratified_split(labels: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     label: str = "is_high_risk") -> DataFrame:
    """Deterministic train/test split of the labelled rows, stratified by label."""
    flagged = with_split_flag(labels, split_cuts(labels, test_fraction, seed, label), seed, label)
    return flagged.select("order_id", F.col(label).cast("int").alias(label), "in_test")


def training_sample(training: DataFrame, rate: float = 0.15, cap: int = 80_000, seed: int = 42) -> DataFrame:
    """Repeatable ``rate`` sample of the training rows, at most ``cap`` rows: those with the smallest hashes."""
    hashed = training.withColumn("_h", order_hash(seed)).withColumn("_all", F.lit(0))
    cut = hash_cut(hashed, lambda rows: F.least(F.ceil(rows * F.lit(rate)), F.lit(cap)), "_all")
    return hashed.join(F.broadcast(cut), "_all").where(F.col("_h") <= F.col("_cut")).drop("_h", "_cut", "_all")
