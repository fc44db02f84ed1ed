"""Readers for the raw tables and the shared 'live rows' rules.

Raw extracts may carry exact repeated rows (re-deliveries). Rows that share a
key are identical copies, so a ``distinct`` over the key plus only the
columns a job needs is exact. It plans as a hash aggregate with no aggregate
functions (a partial aggregate removes copies map-side before the shuffle);
``dropDuplicates(key)`` would instead carry ``first()`` buffers for string
columns and fall back to a sort-based aggregate. Filters are applied *before*
the de-duplication, because Catalyst does not push a predicate on a non-key
column below that aggregate; since copies are equal the order of the two
steps does not change the result.

Clean tables (see ``snapshots``) have no repeated rows. Their key column is
marked as unique, and the de-duplication is left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import schemas
from riskloom.sources.files import exists

UNIQUE = "unique"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The newest version of a clean table, its key marked as unique."""
    newest = spark.read.parquet(f"{folder}/{name}/current").orderBy(F.desc("version")).select("path", "unique_key").first()
    rows = spark.read.schema(schemas.TABLES[name]).parquet(newest["path"]).select(*schemas.TABLES[name].names)
    return rows.withMetadata(newest["unique_key"], {UNIQUE: True}) if newest["unique_key"] else rows


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema: its clean version where the folder has one, else the extract."""
    folder = data_dir.rstrip("/")
    if exists(spark, f"{folder}/{name}/current"):
        return published(spark, folder, name)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def once(rows: DataFrame, key: str) -> DataFrame:
    """The rows without exact copies; nothing to do where ``key`` is known to be unique."""
    return rows if rows.schema[key].metadata.get(UNIQUE) else rows.distinct()


class Tables:
    """Lazy access to the tables of one folder, raw or clean."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        aliases = {
            "orders": "crm_orders",
            "accounts": "crm_accounts",
            "feed": "booking_feed",
            "benchmark": "duration_benchmark",
            "requests": "score_requests",
            "answers": "advisor_answers",
            "history": "order_status_history",
            "served": "served_scores",
        }
        if name not in aliases:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, aliases[name])


def _all(conds) -> Column | None:
    conds = [c for c in conds if c is not None]
    return reduce(lambda a, b: a & b, conds) if conds else None


def live_orders(orders: DataFrame, *conds: Column, columns: list[str] | None = None) -> DataFrame:
    """Orders with ``is_deleted = false`` (null excluded), each order once.

    ``conds`` are extra row predicates applied before de-duplication so that
    they reach the Parquet scan; ``columns`` projects before the shuffle.
    """
    cond = _all([F.col("is_deleted") == F.lit(False), *conds])
    df = orders.where(cond)
    if columns is not None:
        keep = ["order_id"] + [c for c in columns if c != "order_id"]
        df = df.select(*keep)
    return once(df, "order_id")


def clean_feed(feed: DataFrame, *conds: Column, columns: list[str] | None = None) -> DataFrame:
    """Feed lines with a booking instant, each line once."""
    cond = _all([F.col("order_created").isNotNull(), *conds])
    df = feed.where(cond)
    if columns is not None:
        keep = ["line_id"] + [c for c in columns if c != "line_id"]
        df = df.select(*keep)
    return once(df, "line_id")


def live_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("is_deleted") == F.lit(False))
