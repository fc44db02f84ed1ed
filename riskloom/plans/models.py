"""Duration-risk models: train, save as a version, load, score.

Two gradient-boosted tree models are fitted on the training rows with the
16 features (categoricals as label-encoder indices, plain ordinals): a
classifier of ``mtti > p75`` and a regressor of ``ln(1 + mtti)``. A model
version is a folder holding both models, the encoder table and a one-row
metadata table (thresholds, AUC, row count). Versions are published by
appending a pointer row to ``<store>/current`` only after everything of the
version is written, so readers switch to a new version atomically and a stop
half-way leaves the previous version in use.

The store lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions import lookups, tiers
from riskloom.operators import features as feat
from riskloom.operators import training as tr
from riskloom.plans.boosting import TreeParams, Trees, fit_trees, predictions, range_limits
from riskloom.sources.files import file_system, lease

MODEL_INPUTS = [f"{c}_enc" for c in feat.CATEGORICAL] + [c for c in feat.FEATURES if c not in feat.CATEGORICAL]


@dataclass
class ModelBundle:
    classifier: Trees
    regressor: Trees
    encoder: DataFrame
    encoder_rows: int
    training_rows: int
    p50: float
    p75: float
    p90: float
    auc: float | None
    version: str
    path: str


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; riskloom needs a shared folder for its tables")
    return root.rstrip("/")


def default_store(spark: SparkSession, data_dir: str) -> str:
    """Model store for one input folder, under the shared checkpoint folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/riskloom/risk_models/{key}"


def _read_current(spark: SparkSession, store: str):
    try:
        ptr = spark.read.parquet(f"{store}/current")
    except AnalysisException:
        return None
    row = ptr.orderBy(F.col("version").desc()).select("version", "path").first()
    return row


def load_current(spark: SparkSession, store: str) -> ModelBundle | None:
    row = _read_current(spark, store)
    if row is None:
        return None
    return load_version(spark, row["path"], row["version"])


def load_version(spark: SparkSession, path: str, version: str) -> ModelBundle:
    meta = spark.read.parquet(f"{path}/meta").first()
    encoder = spark.read.parquet(f"{path}/encoder")
    return ModelBundle(
        classifier=Trees.of(spark.read.parquet(f"{path}/classifier")),
        regressor=Trees.of(spark.read.parquet(f"{path}/regressor")),
        encoder=encoder,
        encoder_rows=int(meta["encoder_rows"]),
        training_rows=int(meta["training_rows"]),
        p50=meta["p50"],
        p75=meta["p75"],
        p90=meta["p90"],
        auc=meta["auc"],
        version=version,
        path=path,
    )


def labeled_training(training: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Training rows with label and log target."""
    return training.crossJoin(F.broadcast(thresholds.select("p75"))).withColumn(
        "is_high_risk", F.when(F.col("mtti") > F.col("p75"), 1).otherwise(0).cast("int")
    ).withColumn("log_mtti", F.log1p("mtti")).drop("p75")


def held_out_flag(labeled: DataFrame, version_path: str) -> DataFrame:
    """Add ``in_test`` by the split that a model version was trained with."""
    cuts = labeled.sparkSession.read.parquet(f"{version_path}/split")
    first = cuts.first()
    return tr.with_split_flag(labeled, cuts.drop("seed"), first["seed"] if first else 0)


def model_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every published version as recorded when it was trained, and which one scoring uses now."""
    published = spark.read.parquet(f"{store}/current")
    rows = published.collect()  # one a training run
    meta = spark.read.parquet(*[f"{r['path']}/meta" for r in rows])
    current = F.col("version") == max(r["version"] for r in rows)
    return published.select("version", "published_at").join(meta, "version").select(
        F.col("version").alias("model_version"), "published_at", current.alias("is_current"), "training_rows", "p75", "p90", "auc"
    )


def exact_auc(scored: DataFrame, label: str = "is_high_risk", prob: str = "p_high") -> float:
    """ROC area with ties counted one half (no binning of the curve)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(prob).cast("double").alias(prob), F.col(label).cast("double"))))


def fit_models(training: DataFrame, path: str, version: str, params: TreeParams, hold_out: bool = True) -> ModelBundle:
    """Train both models on ``training`` (training_set rows) and store everything that scoring needs below ``path``.

    With ``hold_out`` the test part of the split is left out of training and gives the AUC; else there is none.
    """
    spark = training.sparkSession
    base = training.checkpoint(eager=True)
    thresholds = tr.mtti_thresholds(base)
    t = thresholds.first()
    n, p50, p75, p90 = int(t["training_rows"]), t["p50"], t["p75"], t["p90"]
    if n == 0:
        raise ValueError("no training rows: cannot fit the duration-risk models")

    feat.encoder_table(base).write.parquet(f"{path}/encoder")
    encoder = spark.read.parquet(f"{path}/encoder")
    encoder_rows = encoder.count()

    labeled = labeled_training(base, thresholds)
    if hold_out:
        # Stored, so that later checks of this version never test it on rows it was trained on.
        tr.split_cuts(labeled, params.test_fraction, params.seed).withColumn("seed", F.lit(params.seed)).write.parquet(f"{path}/split")
        labeled = held_out_flag(labeled, path)
    else:
        labeled = labeled.withColumn("in_test", F.lit(False))
    encoded = feat.encode(labeled, encoder, encoder_rows).withColumn("key", tr.order_hash(params.seed))
    parts = min(-(-n // params.max_rows), params.num_trees)
    # Dealt by a hash of the key: the keys themselves tell the test part from the others.
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part")
    dealt = encoded.where(~F.col("in_test")).select("key", *MODEL_INPUTS, "is_high_risk", "log_mtti", part)
    dealt.repartitionById(parts, "part").write.partitionBy("part").parquet(f"{path}/rows")
    train = spark.read.parquet(f"{path}/rows")
    limits = range_limits(train, MODEL_INPUTS)

    def fit(name: str, target: str, binary: bool) -> Trees:
        trees = None
        for i in range(parts):
            rows = train.where(F.col("part") == i).coalesce(1)
            numbers = range(i * params.num_trees // parts, (i + 1) * params.num_trees // parts)
            fit_trees(rows, MODEL_INPUTS, target, binary, limits, params, numbers, trees).write.mode("append").parquet(f"{path}/{name}")
            trees = Trees.of(spark.read.parquet(f"{path}/{name}"))
        return trees

    with ThreadPoolExecutor(max_workers=2) as pool:
        regressor = pool.submit(fit, "regressor", "log_mtti", False)
        classifier = pool.submit(fit, "classifier", "is_high_risk", True).result()
        regressor.result()
    fs, folder = file_system(spark, f"{path}/rows")
    fs.delete(folder, True)  # written above, and only for the fit

    auc = None
    if hold_out:
        scored = encoded.where("in_test").select("is_high_risk", chance(predictions([classifier], _inputs())[0]).alias("p_high"))
        auc = exact_auc(scored.checkpoint(eager=True))
    spark.createDataFrame(
        [(version, n, p50, p75, p90, auc, encoder_rows, params.num_trees)],
        "version string, training_rows long, p50 double, p75 double, p90 double, auc double, "
        "encoder_rows long, num_trees int",
    ).coalesce(1).write.parquet(f"{path}/meta")
    return load_version(spark, path, version)


def fit_version(spark: SparkSession, training: DataFrame, store: str, params: TreeParams | None = None) -> ModelBundle:
    """Train both models and publish them as a new version."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{store}/versions/{version}"
    bundle = fit_models(training, path, version, params or TreeParams())
    # publish: readers pick the newest pointer row, so this append is the switch
    spark.createDataFrame([(version, path, dt.datetime.now(dt.timezone.utc))], "version string, path string, published_at timestamp").coalesce(1).write.mode(
        "append"
    ).parquet(f"{store}/current")
    return bundle


def load_or_fit(spark: SparkSession, training: DataFrame, store: str, params: TreeParams | None = None) -> tuple[ModelBundle, bool]:
    """The published models, and whether they were there already.

    Where there are none yet, one job trains and publishes them; others that start meanwhile wait for its version.
    """
    while True:
        bundle = load_current(spark, store)
        if bundle is not None:
            return bundle, True
        with lease(spark, store) as alone:
            if alone:
                bundle = load_current(spark, store)  # published between the two looks
                return (bundle, True) if bundle else (fit_version(spark, training, store, params), False)
        time.sleep(2)


def _inputs() -> list[Column]:
    return [F.col(c).cast("double") for c in MODEL_INPUTS]


def chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_columns(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``p_high`` (classifier probability) and ``log_pred`` (regressor output) to rows with the 16 feature columns."""
    encoded = feat.encode(df, bundle.encoder, bundle.encoder_rows)
    scored = encoded.withColumn("_sums", predictions([bundle.classifier, bundle.regressor], _inputs()))
    return scored.select(*df.columns, chance(F.col("_sums")[0]).alias("p_high"), F.col("_sums")[1].alias("log_pred"))


def risk_score(p: Column) -> Column:
    """100*p rounded half to even, clipped to 0..100."""
    return F.least(F.lit(100), F.greatest(F.lit(0), F.bround(p * 100, 0).cast("int"))).cast("int")


def predicted_days(log_pred: Column, cap: bool = True) -> Column:
    """exp(r) - 1 clipped to 1..999 and rounded half to even to whole days."""
    d = F.greatest(F.lit(1.0), F.expm1(log_pred))
    if cap:
        d = F.least(F.lit(999.0), d)
    return F.bround(d, 0).cast("int")


def feature_importances(bundle: ModelBundle) -> list[tuple[str, str, float]]:
    """(feature, readable label, importance) for the 16 features; sums to 1."""
    imp = bundle.classifier.importances(len(MODEL_INPUTS))
    names = [c.removesuffix("_enc") for c in MODEL_INPUTS]
    return [(n, lookups.FEATURE_LABELS[n], float(v)) for n, v in zip(names, imp)]


def tier_of_days(days: Column, bundle: ModelBundle) -> Column:
    return tiers.duration_tier(days, bundle.p75, bundle.p90)
