"""Structured Streaming rollups over appended order and feed files.

Exactly-once and restart: each query keeps its offsets and state under a
checkpoint folder; a restart with the same folder resumes from the saved
progress and never reprocesses a committed file. Re-delivered rows are
removed by streaming de-duplication on the record key (state kept per key in
the state store, partitioned across executors); there is no watermark on
that step, so late rows are never dropped. Aggregates run in update mode and
each micro-batch merges its changed groups into a Parquet result table,
rewriting only the affected month partitions (dynamic partition overwrite).
Replaying a batch writes the same values, so the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions import numeric, tiers
from riskloom.operators import cohorts
from riskloom.operators import feed as feed_ops
from riskloom.sources import schemas
from riskloom.sources.tables import live_orders


def _stream(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """Stream a folder of appended Parquet files.

    ``path`` may also be a single file; then its folder is watched with a
    file-name filter, so files appended under the same name pattern are picked up.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        folder, file_name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _merge_into(batch: DataFrame, table: str, keys: list[str], partition: str) -> None:
    """Upsert the batch's groups into ``table``, rewriting only touched partitions."""
    spark = batch.sparkSession
    try:
        current = spark.read.parquet(table)
    except AnalysisException:
        current = None
    if current is None:
        merged = batch
    else:
        touched = batch.select(partition).distinct()
        keep = current.join(F.broadcast(touched), partition, "left_semi")
        cond = [keep[k].eqNullSafe(batch[k]) for k in keys]
        keep = keep.join(batch, cond, "left_anti")
        # materialize before overwriting the folder the merge read from
        merged = keep.unionByName(batch).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(table)
    )


def _run(query_df: DataFrame, table: str, checkpoint: str, keys: list[str], partition: str, mode: str) -> None:
    def sink(batch: DataFrame, _epoch: int) -> None:
        # each pass over a batch runs its stateful steps again; the checkpoint makes it one pass
        batch = batch.checkpoint(eager=True)
        if batch.isEmpty():
            return
        _merge_into(batch, table, keys, partition)

    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def order_risk_monthly_stream(spark: SparkSession, orders_path: str, table: str, checkpoint: str,
                              p75: float = tiers.DEFAULT_P75, p90: float = tiers.DEFAULT_P90,
                              max_files: int | None = None) -> DataFrame:
    """Monthly risk counts kept current over appended order files; returns the table."""
    rows = _stream(spark, orders_path, "crm_orders", max_files)
    live = rows.where((F.col("is_deleted") == F.lit(False)) & F.col("created_date").isNotNull()).select(
        "order_id", *cohorts.COHORT_COLUMNS
    )
    once = live.dropDuplicates(["order_id"])
    agg = once.groupBy(F.trunc("created_date", "MM").alias("month_start")).agg(*cohorts.tier_aggs(p75, p90))
    _run(agg, table, checkpoint, ["month_start"], "month_start", "update")
    stored = spark.read.parquet(table)
    return stored.select(
        F.col("month_start").cast("date").alias("month_start"),
        F.col("total").cast("bigint").alias("total"),
        F.col("low").cast("bigint").alias("low"),
        F.col("medium").cast("bigint").alias("medium"),
        F.col("high").cast("bigint").alias("high"),
        numeric.avg_round_half_away(F.col("mtti_sum"), F.col("mtti_n"), 1).alias("avg_mtti"),
    ).orderBy("month_start")


def feed_cohort_stream(spark: SparkSession, feed_path: str, table: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """The all-time feed cohort kept current over appended feed files."""
    rows = _stream(spark, feed_path, "booking_feed", max_files)
    lines = rows.where(F.col("order_created").isNotNull()).dropDuplicates(["line_id"])
    agg = lines.groupBy(
        feed_ops.cohort_month(F.col("order_created")).alias("cohort_month"), *feed_ops.COHORT_KEYS[1:]
    ).agg(*feed_ops.cohort_measures())
    _run(agg, table, checkpoint, feed_ops.COHORT_KEYS, "cohort_month", "update")
    return feed_ops.finish_cohort(spark.read.parquet(table))


def reasons_stream_counts(spark: SparkSession, feed_path: str, table: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Reason counts per year and kind kept current over appended feed files."""
    rows = _stream(spark, feed_path, "booking_feed", max_files)
    lines = rows.where(F.col("order_created").isNotNull()).dropDuplicates(["line_id"])
    backlog = F.when((F.col("backlog_flag") == 1) & F.col("backlog_reason").isNotNull(),
                     F.struct(F.lit("backlog").alias("kind"), F.col("backlog_reason").alias("reason")))
    cancel = F.when((F.col("cancel_flag") == 1) & F.col("cancel_reason").isNotNull(),
                    F.struct(F.lit("cancel").alias("kind"), F.col("cancel_reason").alias("reason")))
    exploded = lines.select(
        F.year("order_created").alias("year"),
        F.explode(F.filter(F.array(backlog, cancel), lambda x: x.isNotNull())).alias("r"),
    ).select("year", "r.kind", "r.reason")
    agg = exploded.groupBy("year", "kind", "reason").agg(F.count(F.lit(1)).alias("count"))
    _run(agg, table, checkpoint, ["year", "kind", "reason"], "year", "update")
    stored = spark.read.parquet(table)
    return stored.select(
        F.col("year").cast("int").alias("year"), "kind", "reason", F.col("count").cast("bigint").alias("count")
    ).orderBy("year", "kind", F.col("count").desc(), "reason")


def client_backlog_stream(spark: SparkSession, history_path: str, orders: DataFrame, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Open backlog of every client, kept current over appended files of status changes.

    The stream keeps each booking's latest change, so that files may come in any order and repeat rows. Bookings
    are spread over 64 parts of the stored table, and their clients and values are looked up when it is read.
    """
    changes = _stream(spark, history_path, "order_status_history", max_files).where(F.col("order_id").isNotNull())
    part = F.pmod(F.xxhash64("order_id"), F.lit(64)).alias("part")
    latest = changes.groupBy(part, "order_id").agg(F.max(F.struct("changed_at", "change_id", "new_status")).alias("last"))
    _run(latest, table, checkpoint, ["order_id"], "part", "update")
    waiting = spark.read.parquet(table).where(F.col("last.new_status") == tiers.BACKLOG).select("order_id", "last.changed_at")
    charge = F.coalesce("year1_charge", F.lit(0)).cast("decimal(18,2)")
    return waiting.join(live_orders(orders, columns=["pmc_id", "year1_charge"]), "order_id").groupBy("pmc_id").agg(
        F.count("*").alias("open_orders"), F.sum(charge).cast("decimal(28,2)").alias("open_value"), F.min("changed_at").alias("oldest_open")
    )
