"""Cases that different brokers submitted for the same risk at the same time.

Cases of one applicant and product are compared by time. The history is cut
into months; a case stands in every month that it was open in, and meets there
the cases opened in that month. Each overlap is found once, in the month in
which it began, and an applicant with very many cases spreads over the months
instead of filling one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_of
from .backlog import ok_cases
from .cases import CASES_SQL, load_cases

RISK = ("party_id", "product_code")


def rival_candidates(cases: DataFrame) -> DataFrame:
    """Usable cases of applicants and products that more than one broker submitted, with ``last_opened`` of these.

    Cases without an applicant or broker, and those closed on the day they
    opened, compete with none.
    """
    lasting = ok_cases(cases).where(
        F.col("party_id").isNotNull() & F.col("broker_id").isNotNull() & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("opened_on")))
    ).select("case_id", *RISK, "broker_id", "opened_on", "closed_on")
    contested = lasting.groupBy(*RISK).agg(
        F.min("broker_id").alias("_low"), F.max("broker_id").alias("_high"), F.max("opened_on").alias("last_opened")
    ).where("_low <> _high").drop("_low", "_high")
    return lasting.join(contested, [*RISK])


def competing_submissions(cases: DataFrame) -> DataFrame:
    """One row per pair of competing cases, the earlier opened (then the lower id) first, and the days they overlapped."""
    rivals = rival_candidates(cases)
    # Nothing opens after last_opened, so later months of a case can show no new overlap.
    until = F.least(F.coalesce("closed_on", "last_opened"), "last_opened")
    months = F.explode(F.sequence(month_of("opened_on"), month_of(F.greatest(until, "opened_on")), F.expr("INTERVAL 1 MONTH"))).alias("_month")
    first = rivals.select(
        *RISK, months, F.col("case_id").alias("first_case_id"), F.col("broker_id").alias("first_broker_id"),
        F.col("opened_on").alias("_from"), F.col("closed_on").alias("_until"),
    )
    second = rivals.select(
        *RISK, month_of("opened_on").alias("_month"), F.col("case_id").alias("second_case_id"),
        F.col("broker_id").alias("second_broker_id"), F.col("opened_on").alias("overlap_from"), "closed_on",
    )
    earlier = F.struct("_from", "first_case_id") < F.struct("overlap_from", "second_case_id")
    still_open = F.col("_until").isNull() | (F.col("_until") > F.col("overlap_from"))
    return first.join(second, [*RISK, "_month"]).where(earlier & still_open & (F.col("first_broker_id") != F.col("second_broker_id"))).select(
        "first_case_id", "second_case_id", *RISK, "first_broker_id", "second_broker_id", "overlap_from",
        F.least("_until", "closed_on").alias("overlap_until"),
    )


def competing_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competing_submissions(load_cases(spark, tables_dir))


# DuckDB statement that compares all pairs of an applicant and product.
COMPETING_SUBMISSIONS_SQL = f"""
WITH cases AS ({CASES_SQL}),
k AS (SELECT *, coalesce(closed_on, DATE '9999-01-01') AS until FROM cases
      WHERE quality = 'ok' AND party_id IS NOT NULL AND broker_id IS NOT NULL)
SELECT a.case_id AS first_case_id, b.case_id AS second_case_id, a.party_id, a.product_code,
       a.broker_id AS first_broker_id, b.broker_id AS second_broker_id, b.opened_on AS overlap_from,
       nullif(least(a.until, b.until), DATE '9999-01-01') AS overlap_until
FROM k a JOIN k b ON a.party_id = b.party_id AND a.product_code = b.product_code AND a.broker_id <> b.broker_id
  AND (a.opened_on, a.case_id) < (b.opened_on, b.case_id)
WHERE greatest(a.opened_on, b.opened_on) < least(a.until, b.until)
"""
