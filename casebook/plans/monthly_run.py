"""The whole monthly run, from raw extracts to stored reports and a manifest.

Steps, each idempotent so that a rerun or a restart after a stop part-way
leaves the same stored tables with no row twice:

1. read the raw extracts with their declared schemas;
2. store the header validation counts of the run;
3. build and store the cases table; every report starts from the stored table
   instead of rebuilding it from the extracts;
4. compute each report and store it partitioned by month, replacing only the
   months it produces;
5. store and return the manifest: rows stored per report and month, counted
   from the stored folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.backlog import month_end_backlog
from ..operators.cases import build_cases
from ..operators.stages import stage_transitions
from ..operators.turnaround import monthly_turnaround
from ..operators.validation import header_validation
from ..operators.volume import monthly_breakdown, monthly_status_mix, monthly_top_parties, monthly_volume
from ..runtime import fresh_dir
from ..sources.extracts import Extracts
from ..sources.store import nothing_stored, read_monthly, write_monthly

MANIFEST_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("n_rows", T.LongType()),
])

CASE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_volume": monthly_volume,
    "monthly_breakdown": monthly_breakdown,
    "monthly_status_mix": monthly_status_mix,
    "monthly_turnaround": monthly_turnaround,
    "month_end_backlog": month_end_backlog,
    "monthly_top_parties": monthly_top_parties,
}


def _step_done(spark: SparkSession, marks: str, step: str) -> bool:
    try:
        spark.read.parquet(f"{marks}/{step}")
        return True
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return False


def _mark_done(spark: SparkSession, marks: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").write.mode("overwrite").parquet(f"{marks}/{step}")


def monthly_report_run(spark: SparkSession, tables_dir: str, out: str, parallel_reports: int = 4,
                       run_id: str | None = None) -> DataFrame:
    """Run every monthly report from the extracts under ``tables_dir`` into ``out``.

    Each step records itself under ``out/_steps/<run_id>`` once its write has
    committed. To resume a run that stopped, give its ``run_id`` again: recorded
    steps are skipped and the rest is redone. Without one, a run has an id of its
    own and does every step, so new extracts replace the months they produce.
    Every write replaces what it covers, so nothing is ever doubled.
    """
    marks = f"{out}/_steps/{run_id or uuid.uuid4().hex}"
    x = Extracts(spark, tables_dir)
    steps: dict[str, Callable[[], None]] = {
        "header_validation": lambda: header_validation(
            x.applications, x.applicants, x.products, x.brokers
        ).write.mode("overwrite").parquet(f"{out}/header_validation"),
        "cases": lambda: build_cases(x.applications, x.review_tasks, x.applicants)
        .write.mode("overwrite").parquet(f"{out}/cases"),
    }
    for name, fn in CASE_REPORTS.items():
        steps[name] = (lambda n=name, f=fn: write_monthly(f(spark.read.parquet(f"{out}/cases")), f"{out}/{n}"))
    steps["stage_transitions"] = lambda: write_monthly(stage_transitions(x.case_events), f"{out}/stage_transitions")
    def run_step(step: str) -> None:
        if not _step_done(spark, marks, step):
            steps[step]()
            _mark_done(spark, marks, step)

    # Validation and the cases table come first; the reports only read the
    # stored cases (or the stage log), so they run as concurrent Spark jobs.
    run_step("header_validation")
    run_step("cases")
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        list(pool.map(run_step, [s for s in steps if s not in ("header_validation", "cases")]))
    reports = [*CASE_REPORTS, "stage_transitions"]
    manifest = [spark.createDataFrame([], MANIFEST_SCHEMA)]
    for name in reports:
        try:
            stored = read_monthly(spark, f"{out}/{name}")
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            continue  # a report without rows stores no month and has no manifest rows
        manifest.append(
            stored.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("report"), "month", "n_rows")
        )
    reduce(DataFrame.unionByName, manifest).write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest").select("report", F.col("month").cast("date"), "n_rows")


def monthly_report_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_report_run(spark, tables_dir, fresh_dir(spark, "monthly_run"))


def _manifest_sql() -> str:
    from ..operators.backlog import MONTH_END_BACKLOG_SQL
    from ..operators.stages import STAGE_TRANSITIONS_SQL
    from ..operators.turnaround import MONTHLY_TURNAROUND_SQL
    from ..operators.volume import (
        MONTHLY_BREAKDOWN_SQL, MONTHLY_STATUS_MIX_SQL, MONTHLY_TOP_PARTIES_SQL, MONTHLY_VOLUME_SQL,
    )

    parts = {
        "monthly_volume": MONTHLY_VOLUME_SQL, "monthly_breakdown": MONTHLY_BREAKDOWN_SQL,
        "monthly_status_mix": MONTHLY_STATUS_MIX_SQL, "monthly_turnaround": MONTHLY_TURNAROUND_SQL,
        "month_end_backlog": MONTH_END_BACKLOG_SQL, "monthly_top_parties": MONTHLY_TOP_PARTIES_SQL,
        "stage_transitions": STAGE_TRANSITIONS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, month, count(*) AS n_rows FROM ({sql}) GROUP BY month"
        for name, sql in parts.items()
    )


# DuckDB statement of the run's manifest: rows per report and month.
MONTHLY_REPORT_RUN_SQL = _manifest_sql()
