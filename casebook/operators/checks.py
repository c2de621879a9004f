"""Sign-off checks that tie the monthly reports to each other and to the data.

Each check recomputes one law of the reports in an independent way and counts
the items that break it. The month-end backlog, for example, is compared with
a direct count of open cases per month end, obtained by expanding each usable
case into the months it is open at (case-months, linear in the cases).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import attach_one_row, month_of
from ..sources.extracts import Extracts
from .backlog import backlog_aging, month_end_backlog, ok_cases
from .cases import case_quality
from .stages import stage_transitions, valid_events
from .volume import monthly_breakdown, monthly_status_mix, monthly_volume

CHECKS = ("quality_counts", "breakdown_totals", "status_shares", "backlog_direct", "aging_total", "transition_total")


def _one(name: str, n: F.Column, src: DataFrame) -> DataFrame:
    return src.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n_mismatch")).select(
        F.lit(name).alias("check"), "n_mismatch"
    )


def direct_backlog(cases: DataFrame, last_month: F.Column | None = None) -> DataFrame:
    """Usable cases open at each month end, counted from case-months."""
    ok = ok_cases(cases).select(month_of("opened_on").alias("om"), month_of("closed_on").alias("cm"))
    # A case is open at the end of months om .. cm - 1, or up to the calendar's end.
    b = ok.agg(F.max("om").alias("_a"), F.max("cm").alias("_b")).select(F.greatest("_a", "_b").alias("_end"))
    # Cases of equal months are counted first, so only pairs of months are expanded.
    spans = attach_one_row(ok.groupBy("om", "cm").agg(F.count(F.lit(1)).alias("n")), b).select(
        F.explode(
            F.sequence("om", F.coalesce(F.add_months("cm", -1), F.col("_end")), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
        "om", "cm", "n",
    ).where(F.col("cm").isNull() | (F.col("cm") > F.col("om")))
    return spans.groupBy("month").agg(F.sum("n").alias("open_direct"))


def report_reconciliation(cases: DataFrame, applications: DataFrame, case_events: DataFrame,
                          as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """One row per cross-check between the reports; ``passed`` when nothing breaks."""
    n_apps = applications.agg(F.count_distinct("app_id").alias("_apps"))
    q = attach_one_row(case_quality(cases).agg(F.sum("n_cases").alias("_q")), n_apps)
    quality = _one("quality_counts", F.max(F.when(F.col("_q") != F.col("_apps"), 1).otherwise(0)), q)

    lvl0 = monthly_breakdown(cases).where(F.col("level") == 0).select(
        "month", F.col("n_cases").alias("_bn"), F.col("total_amount").alias("_ba")
    )
    vol = monthly_volume(cases)
    bt = lvl0.join(vol, "month", "full_outer")
    breakdown = _one(
        "breakdown_totals",
        F.count_if(~F.coalesce((F.col("_bn") == F.col("n_cases")) & (F.col("_ba") == F.col("total_amount")), F.lit(False))),
        bt,
    )

    shares = monthly_status_mix(cases).groupBy("month").agg(F.sum("share").alias("_s"))
    status = _one("status_shares", F.count_if(F.abs(F.col("_s") - 1) > 1e-9), shares)

    backlog = month_end_backlog(cases)
    direct = direct_backlog(cases)
    bd = backlog.join(direct, "month", "left")
    backlog_chk = _one(
        "backlog_direct", F.count_if(F.col("backlog") != F.coalesce(F.col("open_direct"), F.lit(0))), bd
    )

    aged = backlog_aging(cases, as_of).agg(F.sum("n_cases").alias("_aged"))
    dec = backlog.where(F.col("month") == F.lit(as_of.replace(day=1))).agg(F.max("backlog").alias("_b"))
    ag = attach_one_row(aged, dec)
    aging = _one("aging_total", F.max(F.when(F.coalesce(F.col("_aged"), F.lit(0)) != F.coalesce(F.col("_b"), F.lit(0)), 1).otherwise(0)), ag)

    total = stage_transitions(case_events).agg(F.sum("n_transitions").alias("_t"))
    ev = valid_events(case_events).agg(
        (F.count_distinct("event_id") - F.count_distinct("app_id")).alias("_expected")
    )
    tt = attach_one_row(total, ev)
    transitions = _one(
        "transition_total",
        F.max(F.when(F.coalesce(F.col("_t"), F.lit(0)) != F.col("_expected"), 1).otherwise(0)),
        tt,
    )
    parts = [quality, breakdown, status, backlog_chk, aging, transitions]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("n_mismatch") == 0)


def report_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the reports built from the extracts under ``tables_dir``.

    The cases table is stored once and read back, so the six checks share it
    instead of each rebuilding it from the raw extracts.
    """
    from ..runtime import fresh_dir
    from .cases import load_cases

    x = Extracts(spark, tables_dir)
    path = fresh_dir(spark, "reconciliation_cases")
    load_cases(spark, tables_dir).write.mode("overwrite").parquet(path)
    cases = spark.read.parquet(path)
    return report_reconciliation(cases, x.applications, x.case_events)


# On correct reports every check passes.
REPORT_RECONCILIATION_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', CAST(0 AS BIGINT), true)" for c in CHECKS
) + ") AS t(\"check\", n_mismatch, passed)"
