"""Opening-month volume reports: counts, amounts, mixes and rankings.

All of them group cases by the first day of their opening month. Aggregations
combine map-side before the shuffle, and the per-month rankings filter on
``row_number`` so that Spark limits each group before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import CLOSED_STATUSES, money_sum, month_of, ratio
from ..sources.extracts import Extracts
from .cases import CASES_SQL, load_cases


def opened_cases(cases: DataFrame) -> DataFrame:
    """Cases with an opening date, with their opening ``month``."""
    return cases.where(F.col("opened_on").isNotNull()).withColumn("month", month_of("opened_on"))


def monthly_volume(cases: DataFrame) -> DataFrame:
    """Cases and total amount per opening month; empty months are absent."""
    return (
        opened_cases(cases)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_cases"), money_sum("amount").alias("total_amount"))
    )


def monthly_breakdown(cases: DataFrame, dims: tuple[str, ...] = ("region_code", "segment")) -> DataFrame:
    """Monthly volume with hierarchical subtotals over ``dims`` inside each month.

    ``level`` is the number of dimensions a row is grouped by (0 is the month
    total), so a subtotal is never confused with a null dimension value.
    """
    dims = tuple(dims)
    sets = [["month", *dims[:k]] for k in range(len(dims), -1, -1)]
    level = F.lit(len(dims))
    for d in dims:
        level = level - F.grouping(d)
    return (
        opened_cases(cases)
        .groupingSets(sets, "month", *dims)
        .agg(
            level.cast("int").alias("level"),
            F.count(F.lit(1)).alias("n_cases"),
            money_sum("amount").alias("total_amount"),
        )
        .select("month", "level", *dims, "n_cases", "total_amount")
    )


def monthly_status_mix(cases: DataFrame) -> DataFrame:
    """Count and share of each current status within an opening-month cohort."""
    counts = opened_cases(cases).groupBy("month", "status").agg(F.count(F.lit(1)).alias("n_cases"))
    per_month = Window.partitionBy("month")
    return counts.withColumn("share", ratio(F.col("n_cases"), F.sum("n_cases").over(per_month)))


def _top_n(df: DataFrame, group: str, n: int, order: list) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def monthly_top_parties(cases: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` parties with the largest total amount per opening month."""
    totals = (
        opened_cases(cases)
        .where(F.col("party_id").isNotNull())
        .groupBy("month", "party_id")
        .agg(money_sum("amount").alias("total_amount"))
    )
    top = _top_n(totals, "month", n, [F.col("total_amount").desc(), F.col("party_id").asc()])
    return top.select("month", F.col("rank").cast("int").alias("rank"), "party_id", "total_amount")


def monthly_top_brokers(cases: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` brokers with most cases per opening month."""
    counts = (
        opened_cases(cases)
        .where(F.col("broker_id").isNotNull())
        .groupBy("month", "broker_id")
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )
    top = _top_n(counts, "month", n, [F.col("n_cases").desc(), F.col("broker_id").asc()])
    return top.select("month", F.col("rank").cast("int").alias("rank"), "broker_id", "n_cases")


def broker_scorecard(cases: DataFrame, brokers: DataFrame) -> DataFrame:
    """Per broker and opening month: cases, decisions, acceptance rate, amount.

    Cases are aggregated to one row per (broker, month) before the broker
    register is joined, so a broker that brings a large share of the business
    never skews the join.
    """
    decided = F.col("status").isin(*CLOSED_STATUSES)
    agg = (
        opened_cases(cases)
        .where(F.col("broker_id").isNotNull())
        .groupBy("broker_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.count_if(decided).alias("n_decided"),
            F.count_if(F.col("status") == "ACCEPTED").alias("n_accepted"),
            money_sum("amount").alias("total_amount"),
        )
    )
    names = (
        brokers.where(F.col("broker_id").isNotNull())
        .groupBy("broker_id")
        .agg(F.min(F.struct("broker_name", "tier")).alias("_b"))
        .select("broker_id", "_b.broker_name", "_b.tier")
    )
    return agg.join(names, "broker_id", "left").select(
        "broker_id", "month", "broker_name", "tier",
        F.col("n_cases").cast("long"), F.col("n_decided").cast("long"),
        F.col("n_accepted").cast("long"),
        ratio(F.col("n_accepted"), F.col("n_decided")).alias("acceptance_rate"),
        "total_amount",
    )


def _party_months(cases: DataFrame) -> DataFrame:
    return opened_cases(cases).where(F.col("party_id").isNotNull()).select("month", "party_id")


def monthly_distinct_parties(cases: DataFrame) -> DataFrame:
    """Distinct parties opening cases per month, and how many are new that month."""
    pm = _party_months(cases).distinct()
    per_month = pm.groupBy("month").agg(F.count(F.lit(1)).alias("n_parties"))
    first = pm.groupBy("party_id").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new_parties"))
    return (
        per_month.join(new, "month", "left")
        .select("month", "n_parties", F.coalesce("n_new_parties", F.lit(0)).cast("long").alias("n_new_parties"))
    )


def approx_distinct_parties(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct parties per opening month.

    With a relative standard deviation of 1% the estimate stays well inside 5%
    of the exact count; the sketches merge map-side so no party list is shuffled.
    """
    return (
        _party_months(cases)
        .groupBy("month")
        .agg(F.approx_count_distinct("party_id", rsd).cast("double").alias("n_parties"))
    )


def product_mix_by_channel(cases: DataFrame, products: DataFrame) -> DataFrame:
    """Cases and amount per opening month, channel and line of business.

    Cases are aggregated per (month, channel, product) first; the product
    register is joined to those few rows and rolled up to lines of business.
    Products missing from the register fall under a null line of business.
    """
    per_product = (
        opened_cases(cases)
        .groupBy("month", "channel", "product_code")
        .agg(F.count(F.lit(1)).alias("n_cases"), money_sum("amount").alias("total_amount"))
    )
    lines = (
        products.where(F.col("product_code").isNotNull()).groupBy("product_code")
        .agg(F.min("line_of_business").alias("line_of_business"))
    )
    return (
        per_product.join(lines, "product_code", "left")
        .groupBy("month", "channel", "line_of_business")
        .agg(F.sum("n_cases").cast("long").alias("n_cases"), money_sum("total_amount").alias("total_amount"))
    )


def product_mix_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_mix_by_channel(load_cases(spark, tables_dir), Extracts(spark, tables_dir).products)


def monthly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_volume(load_cases(spark, tables_dir))


def monthly_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_breakdown(load_cases(spark, tables_dir))


def monthly_status_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_status_mix(load_cases(spark, tables_dir))


def monthly_top_parties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_top_parties(load_cases(spark, tables_dir))


def monthly_top_brokers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_top_brokers(load_cases(spark, tables_dir))


def broker_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker_scorecard(load_cases(spark, tables_dir), Extracts(spark, tables_dir).brokers)


def monthly_distinct_parties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_distinct_parties(load_cases(spark, tables_dir))


def approx_distinct_parties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_parties(load_cases(spark, tables_dir))


# DuckDB statements of the reports above, used by the tests.
MONTHLY_VOLUME_SQL = f"""
WITH cases AS ({CASES_SQL})
SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, count(*) AS n_cases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM cases WHERE opened_on IS NOT NULL GROUP BY 1
"""

MONTHLY_BREAKDOWN_SQL = f"""
WITH cases AS ({CASES_SQL}),
o AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, * FROM cases
      WHERE opened_on IS NOT NULL)
SELECT month, 2 AS level, region_code, segment, count(*) AS n_cases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount FROM o GROUP BY month, region_code, segment
UNION ALL
SELECT month, 1, region_code, NULL, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM o
GROUP BY month, region_code
UNION ALL
SELECT month, 0, NULL, NULL, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM o GROUP BY month
"""

MONTHLY_STATUS_MIX_SQL = f"""
WITH cases AS ({CASES_SQL}),
g AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, status, count(*) AS n_cases
      FROM cases WHERE opened_on IS NOT NULL GROUP BY 1, 2)
SELECT *, n_cases / sum(n_cases) OVER (PARTITION BY month) AS share FROM g
"""

MONTHLY_TOP_PARTIES_SQL = f"""
WITH cases AS ({CASES_SQL}),
g AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, party_id,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
      FROM cases WHERE opened_on IS NOT NULL AND party_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, party_id)
      AS rank FROM g)
SELECT month, rank, party_id, total_amount FROM r WHERE rank <= 3
"""

MONTHLY_TOP_BROKERS_SQL = f"""
WITH cases AS ({CASES_SQL}),
g AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, broker_id, count(*) AS n_cases
      FROM cases WHERE opened_on IS NOT NULL AND broker_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n_cases DESC, broker_id)
      AS rank FROM g)
SELECT month, rank, broker_id, n_cases FROM r WHERE rank <= 5
"""

BROKER_SCORECARD_SQL = f"""
WITH cases AS ({CASES_SQL}),
g AS (SELECT broker_id, CAST(date_trunc('month', opened_on) AS DATE) AS month,
             count(*) AS n_cases,
             count(*) FILTER (WHERE status IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN')) AS n_decided,
             count(*) FILTER (WHERE status = 'ACCEPTED') AS n_accepted,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
      FROM cases WHERE opened_on IS NOT NULL AND broker_id IS NOT NULL GROUP BY 1, 2)
SELECT g.broker_id, month, b.broker_name, b.tier, n_cases, n_decided, n_accepted,
       CASE WHEN n_decided > 0 THEN n_accepted / n_decided END AS acceptance_rate, total_amount
FROM g LEFT JOIN brokers b ON b.broker_id = g.broker_id
"""

MONTHLY_DISTINCT_PARTIES_SQL = f"""
WITH cases AS ({CASES_SQL}),
pm AS (SELECT DISTINCT CAST(date_trunc('month', opened_on) AS DATE) AS month, party_id
       FROM cases WHERE opened_on IS NOT NULL AND party_id IS NOT NULL),
f AS (SELECT party_id, min(month) AS first_month FROM pm GROUP BY 1)
SELECT pm.month, count(*) AS n_parties,
       count(*) FILTER (WHERE pm.month = f.first_month) AS n_new_parties
FROM pm JOIN f USING (party_id) GROUP BY 1
"""

PRODUCT_MIX_BY_CHANNEL_SQL = f"""
WITH cases AS ({CASES_SQL})
SELECT CAST(date_trunc('month', c.opened_on) AS DATE) AS month, c.channel, p.line_of_business,
       count(*) AS n_cases, CAST(coalesce(sum(c.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM cases c LEFT JOIN products p ON p.product_code = c.product_code
WHERE c.opened_on IS NOT NULL
GROUP BY 1, 2, 3
"""
