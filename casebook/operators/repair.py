"""Closing dates for closed cases whose task dates are missing or back-dated.

The header extract and the stage log each tell on their own when a case was
decided. A case takes the header's date, or else the log's, provided that it
does not lie before the opening date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import CLOSED_STATUSES, FINAL_STAGES, norm_code
from ..sources.extracts import Extracts
from .cases import CASES_SQL, build_cases
from .stages import CLEAN_EVENTS_SQL, valid_events

REPAIRABLE = ("missing_close_date", "closed_before_opened")


def decided_in_headers(applications: DataFrame) -> DataFrame:
    """When each application was last decided: the first of the closed versions that no open one follows.

    A case that was reopened counts from its last decision. Applications that
    are open now are left out.
    """
    is_open = ~F.coalesce(norm_code("status").isin(*CLOSED_STATUSES), F.lit(False))
    # An application has few versions, so one task may go through them from the newest back.
    newer = Window.partitionBy("app_id").orderBy(F.desc("rev"))
    closed_since = applications.select("app_id", "rev", "updated_at", F.max(is_open).over(newer).alias("_open")).where("NOT _open")
    return closed_since.groupBy("app_id").agg(F.to_date(F.min_by("updated_at", "rev")).alias("header_date"))


def decided_in_log(case_events: DataFrame) -> DataFrame:
    """The date of each application's latest clean event in a final stage."""
    final = valid_events(case_events).where(F.col("stage").isin(*FINAL_STAGES))
    return final.groupBy("app_id").agg(F.to_date(F.max("ts")).alias("log_date"))


def closing_date_repair(cases: DataFrame, applications: DataFrame, case_events: DataFrame) -> DataFrame:
    """One row per case with a missing or impossible closing date, and the date and source that repair it."""
    broken = cases.where(F.col("quality").isin(*REPAIRABLE)).select(F.col("case_id").alias("app_id"), "quality", "opened_on", "closed_on")
    dated = broken.join(decided_in_headers(applications), "app_id", "left").join(decided_in_log(case_events), "app_id", "left")
    source = F.when(F.col("header_date") >= F.col("opened_on"), "applications").when(F.col("log_date") >= F.col("opened_on"), "case_events")
    return dated.withColumn("source", source).select(
        F.col("app_id").alias("case_id"), "quality", "opened_on", "closed_on", "header_date", "log_date",
        F.when(F.col("source") == "applications", F.col("header_date")).when(F.col("source") == "case_events", F.col("log_date")).alias("repaired_on"),
        "source",
    )


def with_repaired_dates(cases: DataFrame, repairs: DataFrame) -> DataFrame:
    """``cases`` with the repaired closing dates put in and their quality ok, so that reports count them."""
    found = repairs.where("repaired_on IS NOT NULL").select("case_id", "repaired_on")
    repaired = F.col("repaired_on").isNotNull()
    return cases.join(found, "case_id", "left").withColumns({
        "closed_on": F.coalesce("repaired_on", "closed_on"), "quality": F.when(repaired, "ok").otherwise(F.col("quality")),
    }).select(*cases.columns)


def closing_date_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extracts(spark, tables_dir)
    return closing_date_repair(build_cases(x.applications, x.review_tasks, x.applicants), x.applications, x.case_events)


# DuckDB statement that looks for a later open version of every version.
CLOSING_DATE_REPAIR_SQL = f"""
WITH cases AS ({CASES_SQL}),
ce AS ({CLEAN_EVENTS_SQL}),
v AS (SELECT DISTINCT app_id, rev, updated_at, upper(trim(status)) IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN') AS closed FROM applications),
h AS (SELECT app_id, CAST(arg_min(updated_at, rev) AS DATE) AS header_date FROM v
      WHERE closed AND NOT EXISTS (SELECT 1 FROM v w WHERE w.app_id = v.app_id AND w.rev > v.rev AND NOT w.closed) GROUP BY 1),
l AS (SELECT app_id, CAST(max(ts) AS DATE) AS log_date FROM ce WHERE stage IN ('ISSUED', 'DECLINED', 'WITHDRAWN') GROUP BY 1),
r AS (SELECT c.case_id, c.quality, c.opened_on, c.closed_on, h.header_date, l.log_date,
             CASE WHEN header_date >= opened_on THEN 'applications' WHEN log_date >= opened_on THEN 'case_events' END AS source
      FROM cases c LEFT JOIN h ON h.app_id = c.case_id LEFT JOIN l ON l.app_id = c.case_id
      WHERE quality IN ('missing_close_date', 'closed_before_opened'))
SELECT * EXCLUDE (source), CASE source WHEN 'applications' THEN header_date WHEN 'case_events' THEN log_date END AS repaired_on, source FROM r
"""
