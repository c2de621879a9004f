"""The cases table: one row per application with its closing date and quality.

An application arrives as several header versions (``rev``) plus exact repeats.
Its current header is the version with the greatest rev; its closing date is
the latest completion among its review tasks, kept only when the current
status is a decision. Applicant attributes come from the party register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import CLOSED_STATUSES, left_join_on_nullable, norm_code
from ..sources.extracts import Extracts

CASE_COLUMNS = (
    "case_id", "party_id", "broker_id", "product_code", "channel", "opened_on",
    "closed_on", "status", "amount", "segment", "region_code", "quality",
)


HEADER_FIELDS = ("party_id", "broker_id", "product_code", "channel", "received_at", "status", "sum_insured")


def current_headers(applications: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each app_id's row with the greatest rev (one row per app_id).

    A single aggregation on app_id: each column takes its value from the newest
    version. Rows equal in (app_id, rev) are copies, so exact repeats and late
    older versions never matter. Columns that a report does not use are pruned
    from the scan; ``columns`` limits them to begin with.
    """
    keep = columns if columns is not None else applications.columns
    rest = [c for c in keep if c not in ("app_id", "rev")]
    return (
        applications.groupBy("app_id")
        .agg(F.max("rev").alias("rev"), *[F.max_by(c, "rev").alias(c) for c in rest])
    )


def last_completion(review_tasks: DataFrame) -> DataFrame:
    """Latest non-null completion time per app_id (map-side combined)."""
    return (
        review_tasks.where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(F.max("completed_at").alias("last_completed_at"))
    )


def party_attributes(applicants: DataFrame) -> DataFrame:
    """segment and region_code per party_id, one row per party."""
    return (
        applicants.where(F.col("party_id").isNotNull())
        .groupBy("party_id")
        .agg(F.min(F.struct("segment", "region_code")).alias("_p"))
        .select("party_id", "_p.segment", "_p.region_code")
    )


def quality_flag() -> F.Column:
    """First failing rule, else ok."""
    closed = F.col("status").isin(*CLOSED_STATUSES)
    return (
        F.when(F.col("opened_on").isNull(), "missing_open_date")
        .when(closed & F.col("closed_on").isNull(), "missing_close_date")
        .when(F.col("closed_on") < F.col("opened_on"), "closed_before_opened")
        .otherwise("ok")
    )


def cases_from_headers(headers: DataFrame, completions: DataFrame, parties: DataFrame) -> DataFrame:
    """Assemble cases from current headers, last completions and party attributes.

    Both inputs joined to the headers hold at most one row per key, so the left
    joins neither drop nor repeat a header.
    """
    status = norm_code("status")
    h = headers.select(
        F.col("app_id").alias("case_id"), "party_id", "broker_id", "product_code", "channel",
        F.to_date("received_at").alias("opened_on"),
        status.alias("status"),
        F.col("sum_insured").cast("decimal(18,2)").alias("amount"),
    )
    c = completions.select(F.col("app_id").alias("case_id"), "last_completed_at")
    joined = (
        left_join_on_nullable(h.join(c, "case_id", "left"), parties, "party_id")
        .withColumn(
            "closed_on",
            F.when(F.col("status").isin(*CLOSED_STATUSES), F.to_date("last_completed_at")),
        )
    )
    return joined.withColumn("quality", quality_flag()).select(*CASE_COLUMNS)


def build_cases(applications: DataFrame, review_tasks: DataFrame, applicants: DataFrame) -> DataFrame:
    """The cases table from the three raw extracts."""
    return cases_from_headers(
        current_headers(applications, HEADER_FIELDS), last_completion(review_tasks), party_attributes(applicants)
    )


def case_quality(cases: DataFrame) -> DataFrame:
    """How many cases carry each quality flag."""
    return cases.groupBy("quality").agg(F.count(F.lit(1)).alias("n_cases"))


def load_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build cases straight from the extracts under ``tables_dir``."""
    x = Extracts(spark, tables_dir)
    return build_cases(x.applications, x.review_tasks, x.applicants)


def build_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cases table, store it, and return the stored rows."""
    from ..runtime import fresh_dir

    path = fresh_dir(spark, "cases")
    load_cases(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def case_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_quality(load_cases(spark, tables_dir))


# DuckDB statement of the cases table over the raw extracts, used by the tests
# to check the Spark plan. Other report statements build on it as a CTE.
def cases_sql(applications: str = "applications") -> str:
    """The cases statement over ``applications`` (a table name or subquery)."""
    return CASES_SQL_TEMPLATE.replace("{applications}", applications)


CASES_SQL_TEMPLATE = """
WITH h AS (
  SELECT * FROM {applications}
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY rev DESC) = 1
), t AS (
  SELECT app_id, max(completed_at) AS last_done FROM review_tasks GROUP BY app_id
), c AS (
  SELECT h.app_id AS case_id, h.party_id, h.broker_id, h.product_code, h.channel,
         CAST(h.received_at AS DATE) AS opened_on,
         CASE WHEN upper(trim(h.status)) IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN')
              THEN CAST(t.last_done AS DATE) END AS closed_on,
         upper(trim(h.status)) AS status, h.sum_insured AS amount,
         a.segment, a.region_code
  FROM h LEFT JOIN t ON t.app_id = h.app_id
         LEFT JOIN applicants a ON a.party_id = h.party_id
)
SELECT *, CASE WHEN opened_on IS NULL THEN 'missing_open_date'
               WHEN status IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN') AND closed_on IS NULL
                 THEN 'missing_close_date'
               WHEN closed_on < opened_on THEN 'closed_before_opened'
               ELSE 'ok' END AS quality
FROM c
"""

CASES_SQL = cases_sql()

CASE_QUALITY_SQL = f"""
WITH cases AS ({CASES_SQL})
SELECT quality, count(*) AS n_cases FROM cases GROUP BY quality
"""
