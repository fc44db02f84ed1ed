"""CSV exports of the cohort, the leakage forecast and scored requests.

Report files (cohort, finance) hold at most 13 lines, so their text lines are
built as columns and written by a single task; the scored-request export is
a distributed CSV write partitioned by submission date. Every cell is quoted
and inner quotes are doubled.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import numeric
from riskloom.operators import cohorts, finance


def quote(c: Column) -> Column:
    return F.concat(F.lit('"'), F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), '"', '""'), F.lit('"'))


def csv_line(cols: list[Column]) -> Column:
    return F.concat_ws(",", *[quote(c) for c in cols])


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def run_folder(folder: str) -> str:
    """A new folder for one export run, so a run never touches earlier files."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{folder.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_single_file(lines: DataFrame, folder: str, file_name: str) -> str:
    """Write ordered text lines (column ``line``, order ``_ord``) as one file.

    ``folder`` is a fresh run folder. The lines go to a staging folder made
    by this call, the single part file is renamed to ``folder/file_name`` and
    the staging folder (made in this call) is removed.
    """
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines.orderBy("_ord").select("line").coalesce(1).write.mode("errorifexists").text(staging)
    fs, staging_path, jvm = _jvm_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if not fs.rename(parts[0], target):
        raise IOError(f"could not publish {target}")
    fs.delete(staging_path, True)
    return str(target)


def _pct_text(count: Column, total: Column) -> Column:
    pct = numeric.round_ratio_half_away(count * 100, total, 1)
    return F.when(total == 0, F.lit("0%")).otherwise(F.format_string("%.1f%%", pct))


def cohort_export_rows(orders: DataFrame, year: int = 2025, p75: float = 21.0, p90: float = 55.0) -> DataFrame:
    cohort = cohorts.cohort_year(orders, year, p75, p90)
    totals = cohorts.cohort_totals(cohort)
    months = cohort.select(
        F.col("month").alias("_ord"), "label", "total", "low", "medium", "high",
        F.col("avg_mtti").cast("double").alias("avg_mtti"), "avg_score",
    )
    total_row = totals.select(
        F.lit(99).alias("_ord"), F.lit("TOTAL").alias("label"), "total", "low", "medium", "high",
        F.col("avg_mtti").cast("double").alias("avg_mtti"), "avg_score",
    )
    rows = months.unionByName(total_row)
    t = F.col("total")
    out = rows.select(
        "_ord", "label", "total",
        "low", _pct_text(F.col("low"), t).alias("low_pct"),
        "medium", _pct_text(F.col("medium"), t).alias("medium_pct"),
        "high", _pct_text(F.col("high"), t).alias("high_pct"),
        "avg_mtti", "avg_score",
    )
    return out.select(F.row_number().over(Window.orderBy("_ord")).cast("int").alias("position"), *out.columns[1:])


COHORT_HEADER = ["Month", "Total", "Low", "Low %", "Medium", "Medium %", "High", "High %", "Avg MTTI", "Avg Score"]


def cohort_csv_export(orders: DataFrame, out_dir: str, year: int = 2025, p75: float = 21.0,
                      p90: float = 55.0) -> tuple[DataFrame, str]:
    rows = cohort_export_rows(orders, year, p75, p90).checkpoint(eager=True)
    spark = rows.sparkSession
    head = spark.createDataFrame(
        [(-1, f"Risk cohort {year}"), (0, None)], "_ord int, title string"
    ).select(
        "_ord",
        F.when(F.col("_ord") == -1, quote(F.col("title"))).otherwise(
            F.lit(",".join('"' + h + '"' for h in COHORT_HEADER))
        ).alias("line"),
    )
    body = rows.select(
        F.col("position").alias("_ord"),
        csv_line([F.col(c) for c in ["label", "total", "low", "low_pct", "medium", "medium_pct", "high",
                                     "high_pct", "avg_mtti", "avg_score"]]).alias("line"),
    )
    path = write_single_file(head.unionByName(body), run_folder(out_dir), f"cohort_risk_{year}.csv")
    return rows, path


def period_name(year: int, quarter: str) -> str:
    return f"{quarter} {year}" if quarter in ("Q1", "Q2", "Q3", "Q4") else str(year)


def finance_export_rows(orders: DataFrame, year: int = 2025, quarter: str = "", p90: float = 55.0,
                        rate: float | None = None) -> DataFrame:
    monthly = finance.finance_monthly(orders, year, quarter, p90, rate)
    totals = finance.finance_totals(orders, year, quarter, p90, rate)
    month_rows = monthly.select(
        F.col("month").alias("_ord"), F.col("label"), F.col("total").alias("bookings"),
        numeric.exact("est_value").alias("est"), "high",
        F.when(F.col("total") == 0, F.lit("0.0%")).otherwise(
            F.format_string("%.1f%%", numeric.round_ratio_half_away(F.col("high") * 100, F.col("total"), 1))
        ).alias("high_pct"),
        numeric.exact("high_risk_value").alias("hv"), numeric.exact("leakage_risk").alias("lk"), "avg_mtti",
    )
    high_sum = monthly.agg(F.coalesce(F.sum("high"), F.lit(0)).alias("high"))
    est, hv = numeric.exact("est_value"), numeric.exact("high_value")
    total_row = totals.crossJoin(high_sum).select(
        F.lit(99).alias("_ord"), F.lit(f"TOTAL ({period_name(year, quarter)})").alias("label"), "bookings",
        est.alias("est"), "high",
        F.when(est > 0, F.format_string("%.1f%%", numeric.round_ratio_half_away(hv * 100, est, 1))).otherwise(
            F.lit("0.0%")
        ).alias("high_pct"),
        hv.alias("hv"), numeric.exact("leakage").alias("lk"), "avg_mtti",
    )
    rows = month_rows.unionByName(total_row)
    def money(c: str) -> Column:
        return F.col(c).cast("decimal(38,2)").cast("string")

    return rows.select(
        F.row_number().over(Window.orderBy("_ord")).cast("int").alias("position"),
        "label", F.col("bookings").cast("bigint").alias("bookings"), money("est").alias("est_value"),
        F.col("high").cast("bigint").alias("high"), "high_pct", money("hv").alias("high_value"),
        money("lk").alias("leakage"), F.col("avg_mtti").cast("double").alias("avg_mtti"),
    )


FINANCE_HEADER = ["Month", "Bookings", "Est. Total Value ($)", "High Risk Bookings", "High Risk %",
                  "High Risk Value ($)", "Projected Leakage ($)", "Avg MTTI (days)"]


def finance_csv_export(orders: DataFrame, out_dir: str, year: int = 2025, quarter: str = "", p90: float = 55.0,
                       rate: float | None = None) -> tuple[DataFrame, str]:
    rows = finance_export_rows(orders, year, quarter, p90, rate).checkpoint(eager=True)
    spark = rows.sparkSession
    period = period_name(year, quarter)
    head = spark.range(1).select(F.lit(0).alias("_ord"), F.lit(",".join('"' + h + '"' for h in FINANCE_HEADER)).alias("line"))
    body = rows.select(
        F.col("position").alias("_ord"),
        csv_line([F.col(c) for c in ["label", "bookings", "est_value", "high", "high_pct", "high_value", "leakage",
                                     "avg_mtti"]]).alias("line"),
    )
    folder = run_folder(f"{out_dir.rstrip('/')}/year={year}/period={period.replace(' ', '_')}")
    path = write_single_file(head.unionByName(body), folder, f"finance_forecast_{period.replace(' ', '_')}.csv")
    return rows, path


def write_scored_csv(rows: DataFrame, out_dir: str) -> None:
    """Distributed CSV write partitioned by submission date, all cells quoted."""
    (
        rows.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .partitionBy("submitted_date")
        .csv(out_dir)
    )


def numbered_within(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``position``, from 1 in each group, to rows that are sorted over all tasks.

    Tasks hold consecutive stretches of the order. Their sizes give each row's place among all rows, and a
    group's first place what to subtract, so no task has to hold a whole group.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(tasks, F.col(group), *order).sortWithinPartitions(group, *order).withColumn("_id", F.monotonically_increasing_id())
    placed = placed.checkpoint(eager=True).withColumn("_task", F.shiftright("_id", 33))
    sizes = placed.groupBy("_task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row a task
    at = placed.join(F.broadcast(sizes.select("_task", before.alias("_before"))), "_task").withColumn("_at", F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    firsts = at.groupBy(group).agg(F.min("_at").alias("_first"))
    return at.join(F.broadcast(firsts), group).withColumn("position", (F.col("_at") - F.col("_first") + 1).cast("int")).select(*rows.columns, "position")


def write_drilldown_csv(rows: DataFrame, out_dir: str) -> None:
    """CSV files apart for each month, each with a header line and all cells quoted."""
    by_month = rows.withColumn("in_month", F.col("month"))
    by_month.write.option("header", True).option("quoteAll", True).option("escape", '"').partitionBy("in_month").csv(out_dir)
