"""Storing reports: month-partitioned writes, idempotent reruns and restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.backlog import month_end_backlog
from ..operators.cases import build_cases, load_cases
from ..operators.stages import reject_reason, stage_transitions
from ..functions.columns import wall_clock
from ..operators.volume import monthly_volume
from ..runtime import fresh_dir
from ..sources.extracts import Extracts
from ..sources.store import read_monthly, write_monthly


def write_monthly_report(report: DataFrame, path: str) -> DataFrame:
    """Store ``report`` by month, replacing only its months, and read the folder back."""
    write_monthly(report, path)
    return read_monthly(report.sparkSession, path, columns=report.columns, schema=report.schema)


def restate_months(report: DataFrame, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Restate months ``start``..``end`` of a stored report with ``report``'s rows.

    Only the folders of these months are written. Months of the range take the
    new rows, and a stored month that now has none gets a file without rows.
    """
    spark = report.sparkSession
    in_range = F.col("month").between(F.lit(start), F.lit(end))
    new = report.where(in_range)
    write_monthly(new, path)
    stored = read_monthly(spark, path, columns=report.columns, schema=report.schema).where(in_range)
    empty = spark.createDataFrame([], T.StructType([f for f in report.schema.fields if f.name != "month"]))
    for row in stored.select("month").distinct().join(new.select("month").distinct(), "month", "left_anti").collect():
        empty.write.mode("overwrite").parquet(f"{path}/month={row['month']}")
    return read_monthly(spark, path, columns=report.columns, schema=report.schema)


def report_restatement(spark: SparkSession, tables_dir: str, path: str,
                       cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                       start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Store monthly volume as the extract stood at ``cutoff``, then restate ``start``..``end``."""
    x = Extracts(spark, tables_dir)
    early = x.applications.where(F.col("updated_at") < wall_clock(cutoff))
    write_monthly(monthly_volume(build_cases(early, x.review_tasks, x.applicants)), path)
    return restate_months(monthly_volume(load_cases(spark, tables_dir)), path, start, end)


def backlog_report(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Month-end backlog from the raw extracts, stored by month and read back."""
    return write_monthly_report(month_end_backlog(load_cases(spark, tables_dir)), path)


def stage_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Validate the stage log, set bad rows aside, store monthly transitions.

    Rejected rows keep all their columns plus ``reason`` and are stored under
    ``out/rejected``; the transitions go to ``out/stage_transitions`` by month.
    """
    raw = Extracts(spark, tables_dir).case_events.withColumn("reason", reject_reason())
    raw.where(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("reason").parquet(f"{out}/rejected")
    clean = raw.where(F.col("reason").isNull()).drop("reason")
    return write_monthly_report(stage_transitions(clean), f"{out}/stage_transitions")


def write_monthly_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly volume into a new month-partitioned folder and read it back."""
    return write_monthly_report(monthly_volume(load_cases(spark, tables_dir)), fresh_dir(spark, "monthly_volume"))


def backlog_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog_report(spark, tables_dir, fresh_dir(spark, "month_end_backlog"))


def stage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_report(spark, tables_dir, fresh_dir(spark, "stage_report"))


def report_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_restatement(spark, tables_dir, fresh_dir(spark, "restated_volume"))


# DuckDB statement of the restated table: first-run volume (header rows written
# before the cutoff) outside the restated range, current volume inside it.
def _volume_sql(applications: str) -> str:
    from ..operators.cases import cases_sql

    return f"""SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, count(*) AS n_cases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM ({cases_sql(applications)}) WHERE opened_on IS NOT NULL GROUP BY 1"""


REPORT_RESTATEMENT_SQL = f"""
SELECT * FROM ({_volume_sql("(SELECT * FROM applications WHERE updated_at < TIMESTAMP '2024-07-01 00:00:00') AS a")})
WHERE month NOT BETWEEN DATE '2024-01-01' AND DATE '2024-12-01'
UNION ALL
SELECT * FROM ({_volume_sql("applications")})
WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-12-01'
"""
