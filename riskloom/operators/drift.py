"""Drift of the model features between the training rows and the open backlog.

Both sets are counted per feature and distinct value first; deciles, shares
and the stability index then come from these counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.features import CATEGORICAL, FEATURES, NUMERIC

LEAST_SHARE = 0.0001


def _values(rows: DataFrame, training: int) -> DataFrame:
    """Feature, value (as text or number) and in which set it is, for every row and feature."""
    cells = [
        F.struct(
            F.lit(f).alias("feature"),
            (F.lit(None) if f in NUMERIC else F.col(f)).cast("string").alias("text"),
            (F.col(f) if f in NUMERIC else F.lit(None)).cast("double").alias("number"),
        )
        for f in FEATURES
    ]
    return rows.select(F.explode(F.array(*cells)).alias("cell"), F.lit(training).alias("t"), F.lit(1 - training).alias("b")).select("cell.*", "t", "b")


def feature_drift(training: DataFrame, backlog: DataFrame) -> DataFrame:
    """Population stability index per feature, and backlog rows with a text value that training never saw.

    Numbers are binned by the deciles of the training rows; other features have a bin per value.
    """
    counts = _values(training, 1).union(_values(backlog, 0)).groupBy("feature", "text", "number").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
    feature = Window.partitionBy("feature")
    smaller = F.coalesce(F.sum("t").over(feature.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The k-th decile cut is below a value if at least k tenths of the training rows are.
    decile = F.least(F.lit(9), F.floor(F.try_divide(10 * smaller, F.sum("t").over(feature))))
    binned = counts.withColumn("bin", F.when(F.col("number").isNull(), F.col("text")).otherwise(decile.cast("string")))
    bins = binned.groupBy("feature", "bin").agg(
        F.sum("t").alias("t"), F.sum("b").alias("b"), F.sum(F.when(F.col("t") == 0, F.col("b")).otherwise(0)).alias("unseen")
    )
    share = {c: F.greatest(F.try_divide(F.col(c), F.sum(c).over(feature)), F.lit(LEAST_SHARE)) for c in ("t", "b")}
    shares = bins.select("*", share["t"].alias("t_share"), share["b"].alias("b_share"))
    index = F.sum((F.col("b_share") - F.col("t_share")) * F.log(F.col("b_share") / F.col("t_share")))
    found = shares.groupBy("feature").agg(F.sum("t").alias("t"), F.sum("b").alias("b"), index.alias("psi"), F.sum("unseen").alias("unseen"))
    names = training.sparkSession.createDataFrame([(f, f in CATEGORICAL) for f in FEATURES], "feature string, is_text boolean")
    rows = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("t", "b", "unseen")}
    return names.join(found, "feature", "left").select(
        "feature", rows["t"].alias("training_rows"), rows["b"].alias("backlog_rows"),
        F.when((F.col("t") > 0) & (F.col("b") > 0), F.col("psi")).alias("psi"), F.when(F.col("is_text"), rows["unseen"]).alias("unseen"),
    )
