"""Clean, versioned tables: checked copies of the raw extracts that jobs can read instead.

A load checks the extract's columns and types before anything is written,
removes re-delivered rows and writes a new version of the table. Readers see it
once its row in ``<folder>/<table>/current`` is written, so they never meet a
missing or partial table, and a load that is stopped changes nothing for them.
That row also reports how many rows were read and written.

A folder of clean tables takes the place of a folder of extracts: every job
accepts it as its data folder. The key of a clean table is marked as unique,
which saves the jobs the removal of repeated rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources import schemas
from riskloom.sources.tables import published, table_path

#: Column that identifies a row of each table, and the one by whose month it is stored. Tables without a key have distinct rows.
LAYOUT = {
    "crm_orders": ("order_id", "created_date"),
    "crm_accounts": ("id", None),
    "booking_feed": ("line_id", "order_created"),
    "duration_benchmark": (None, None),
    "score_requests": ("request_id", None),
    "advisor_answers": ("answer_id", None),
    "order_status_history": ("change_id", "changed_at"),
    "served_scores": ("score_id", None),
}
#: Tables whose extract never repeats a row; a key that occurs twice is an error there.
_NEVER_REPEATED = ("crm_accounts",)
_MONTH = "stored_month"


class SchemaMismatch(ValueError):
    pass


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif got[f.name] != f.dataType:
            problems.append(f"column {f.name} is {got[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an extract and fail unless it carries the declared columns and types."""
    declared = schemas.TABLES[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def load(spark: SparkSession, data_dir: str, name: str, folder: str) -> DataFrame:
    """Publish a new version of one table from its extract and return it.

    Rows are spread by month before the write: a busy month gets as many tasks and files as its size asks for.
    """
    raw = read_checked(spark, table_path(data_dir, name), name)
    key, date = LAYOUT[name]
    if name in _NEVER_REPEATED:
        if not raw.groupBy(key).count().where("count > 1").isEmpty():
            raise SchemaMismatch(f"{name}: a value of {key} occurs more than once")
        clean = raw
    else:
        clean = raw.distinct()
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{folder}/{name}/versions/{version}"
    if date:
        clean.withColumn(_MONTH, F.date_format(date, "yyyy-MM")).hint("rebalance", F.col(_MONTH)).write.partitionBy(_MONTH).parquet(path)
    else:
        clean.write.parquet(path)
    written = spark.read.parquet(path).count()
    if key and name not in _NEVER_REPEATED and spark.read.parquet(path).select(key).distinct().count() != written:
        raise SchemaMismatch(f"{name}: rows with the same {key} differ")
    row = (version, path, raw.count(), written, key, dt.datetime.now(dt.timezone.utc))
    report = "version string, path string, rows_read long, rows_written long, unique_key string, published_at timestamp"
    spark.createDataFrame([row], report).coalesce(1).write.mode("append").parquet(f"{folder}/{name}/current")
    return published(spark, folder, name)


def load_all(spark: SparkSession, data_dir: str, folder: str, names: list[str] | None = None) -> DataFrame:
    """Publish new versions of the tables (all by default); returns the report of each load."""
    names = names or list(LAYOUT)
    for name in names:
        load(spark, data_dir, name, folder)
    return versions(spark, folder, names).where("is_current").drop("is_current")


def versions(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Every published version of the tables, with the rows that its load read and wrote."""
    rows = [spark.read.parquet(f"{folder}/{name}/current").withColumn("table", F.lit(name)) for name in names]
    every = rows[0]
    for more in rows[1:]:
        every = every.union(more)
    newest = every.groupBy("table").agg(F.max("version").alias("newest"))
    current = (F.col("version") == F.col("newest")).alias("is_current")
    return every.join(F.broadcast(newest), "table").select("table", "version", "rows_read", "rows_written", "published_at", current)
