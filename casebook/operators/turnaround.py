"""Closing-month reports: turnaround times, decision mix and audit samples.

They use the usable (quality ``ok``) cases that have a closing date. Days to
close are calendar days; a same-day close takes 0 days. Exact quantiles use
Spark's ``percentile`` (linear interpolation between order statistics); the
approximate variants use ``percentile_approx`` whose sketch merges map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import TARGET_DAYS, month_of, ratio
from .cases import CASES_SQL, load_cases


def closed_ok_cases(cases: DataFrame) -> DataFrame:
    """Usable closed cases with ``month`` (closing month) and ``days`` to close."""
    return (
        cases.where((F.col("quality") == "ok") & F.col("closed_on").isNotNull())
        .withColumn("month", month_of("closed_on"))
        .withColumn("days", F.datediff("closed_on", "opened_on"))
    )


def _turnaround(cases: DataFrame, keys: list[str], target_days: int) -> DataFrame:
    d = F.col("days").cast("double")
    return closed_ok_cases(cases).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.avg(d).alias("mean_days"),
        F.percentile(d, 0.5).alias("median_days"),
        F.percentile(d, 0.9).alias("p90_days"),
        F.avg(F.when(F.col("days") <= target_days, 1.0).otherwise(0.0)).alias("share_on_target"),
    )


def monthly_turnaround(cases: DataFrame, target_days: int = TARGET_DAYS) -> DataFrame:
    """Closed count, mean, median and p90 days, and share within target, by closing month."""
    return _turnaround(cases, ["month"], target_days)


def turnaround_by_product(cases: DataFrame, target_days: int = TARGET_DAYS) -> DataFrame:
    """As :func:`monthly_turnaround`, by closing month and product."""
    return _turnaround(cases, ["month", "product_code"], target_days)


def approx_turnaround_quantiles(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and p90 days by closing month from a mergeable quantile sketch.

    The rank error of ``percentile_approx`` is at most n / accuracy, well within
    one percent of the month's cases; ``n_closed`` stays exact.
    """
    q = F.percentile_approx(F.col("days").cast("double"), [0.5, 0.9], accuracy)
    return (
        closed_ok_cases(cases)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_closed"), q.alias("_q"))
        .select("month", "n_closed", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"))
    )


def monthly_decision_mix(cases: DataFrame) -> DataFrame:
    """Accepted, declined and withdrawn counts and shares by closing month."""
    counts = closed_ok_cases(cases).groupBy("month", "status").agg(F.count(F.lit(1)).alias("n_cases"))
    return counts.withColumn("share", ratio(F.col("n_cases"), F.sum("n_cases").over(Window.partitionBy("month"))))


def turnaround_drivers(cases: DataFrame) -> DataFrame:
    """Each month's change in mean days to close, split by product into an effect of the mix and one of the speed.

    The mix effect of a product is the change of its share, weighed by how far it
    lies from the mean of all; the speed effect is the change of its own mean,
    weighed by its share. Over the products of a month both add up to the whole
    change. Months without a closed case in the month before have no rows.
    """
    closed = closed_ok_cases(cases).groupBy("month", "product_code").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("d"))
    # Every month's figures stand once for itself and once as the month before the next.
    sides = F.explode(F.array(
        F.struct(F.col("month"), F.lit(0).cast("long").alias("n0"), F.lit(0).cast("long").alias("d0"), F.col("n").alias("n1"), F.col("d").alias("d1")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("n").alias("n0"), F.col("d").alias("d0"), F.lit(0).cast("long").alias("n1"), F.lit(0).cast("long").alias("d1")),
    )).alias("s")
    figures = ["n0", "d0", "n1", "d1"]
    both = closed.select("product_code", sides).groupBy("s.month", "product_code").agg(*[F.sum(f"s.{c}").alias(c) for c in figures])
    month = Window.partitionBy("month")
    both = both.withColumns({f"all_{c}": F.sum(c).over(month) for c in figures}).where("all_n0 > 0 AND all_n1 > 0")
    s0, s1 = ratio(F.col("n0"), F.col("all_n0")), ratio(F.col("n1"), F.col("all_n1"))
    m0, m1 = ratio(F.col("d0"), F.col("n0")), ratio(F.col("d1"), F.col("n1"))
    m0, m1 = F.coalesce(m0, m1), F.coalesce(m1, m0)
    mean = (ratio(F.col("all_d0"), F.col("all_n0")) + ratio(F.col("all_d1"), F.col("all_n1"))) / 2
    return both.select(
        "month", "product_code", F.round((s1 - s0) * ((m0 + m1) / 2 - mean), 6).alias("mix_effect"), F.round((m1 - m0) * (s0 + s1) / 2, 6).alias("speed_effect")
    )


def turnaround_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnaround_drivers(load_cases(spark, tables_dir))


def audit_sample(cases: DataFrame, seed: int = 20250101, per_month: int = 20) -> DataFrame:
    """Up to ``per_month`` decided usable cases per closing month, drawn at random.

    Each case gets a pseudo-random key from a hash of the seed and its case_id;
    the smallest keys of a month are taken, so every case of the month is
    equally likely and the same seed and input give the same rows. Spark applies
    the per-month limit before the shuffle, so a large month never gathers
    all its cases in one task.
    """
    key = F.xxhash64(F.lit(seed), F.col("case_id"))
    w = Window.partitionBy("month").orderBy(key, F.col("case_id"))
    return (
        closed_ok_cases(cases)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_month)
        .select("month", "case_id", "product_code", "status", "opened_on", "closed_on")
    )


def turnaround_by_broker_tier(cases: DataFrame, brokers: DataFrame, target_days: int = TARGET_DAYS) -> DataFrame:
    """Turnaround of broker-brought cases by closing month and broker tier.

    Cases are first reduced to (month, broker, days) counts, which collapses a
    broker bringing a large share of the business to a few hundred rows per
    month; the broker register is joined to those rows, and the quantiles
    weight each distinct day value by its count. A broker missing from the
    register gets a null tier.
    """
    counts = (
        closed_ok_cases(cases).where(F.col("broker_id").isNotNull())
        .groupBy("month", "broker_id", "days").agg(F.count(F.lit(1)).alias("_n"))
    )
    tiers = (
        brokers.where(F.col("broker_id").isNotNull()).groupBy("broker_id")
        .agg(F.min("tier").alias("tier"))
    )
    d = F.col("days").cast("double")
    return (
        counts.join(tiers, "broker_id", "left")
        .groupBy("month", "tier")
        .agg(
            F.sum("_n").cast("long").alias("n_closed"),
            (F.sum(d * F.col("_n")) / F.sum("_n")).alias("mean_days"),
            F.percentile(d, F.lit(0.5), F.col("_n")).alias("median_days"),
            F.percentile(d, F.lit(0.9), F.col("_n")).alias("p90_days"),
            (F.sum(F.when(F.col("days") <= target_days, F.col("_n")).otherwise(0)) / F.sum("_n")).alias("share_on_target"),
        )
    )


def turnaround_by_broker_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..sources.extracts import Extracts

    return turnaround_by_broker_tier(load_cases(spark, tables_dir), Extracts(spark, tables_dir).brokers)


def monthly_turnaround_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_turnaround(load_cases(spark, tables_dir))


def turnaround_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnaround_by_product(load_cases(spark, tables_dir))


def approx_turnaround_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_turnaround_quantiles(load_cases(spark, tables_dir))


def monthly_decision_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_decision_mix(load_cases(spark, tables_dir))


def audit_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_sample(load_cases(spark, tables_dir))


# DuckDB statements of the exact reports, used by the tests.
_CLOSED_OK = f"""
WITH cases AS ({CASES_SQL}),
k AS (SELECT *, CAST(date_trunc('month', closed_on) AS DATE) AS month,
             date_diff('day', opened_on, closed_on) AS days
      FROM cases WHERE quality = 'ok' AND closed_on IS NOT NULL)
"""

MONTHLY_TURNAROUND_SQL = _CLOSED_OK + """
SELECT month, count(*) AS n_closed, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       avg(CASE WHEN days <= 30 THEN 1.0 ELSE 0.0 END) AS share_on_target
FROM k GROUP BY month
"""

TURNAROUND_BY_PRODUCT_SQL = _CLOSED_OK + """
SELECT month, product_code, count(*) AS n_closed, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       avg(CASE WHEN days <= 30 THEN 1.0 ELSE 0.0 END) AS share_on_target
FROM k GROUP BY month, product_code
"""

MONTHLY_DECISION_MIX_SQL = _CLOSED_OK + """,
g AS (SELECT month, status, count(*) AS n_cases FROM k GROUP BY 1, 2)
SELECT *, n_cases / sum(n_cases) OVER (PARTITION BY month) AS share FROM g
"""

TURNAROUND_BY_BROKER_TIER_SQL = _CLOSED_OK + """
SELECT k.month, b.tier, count(*) AS n_closed, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       avg(CASE WHEN days <= 30 THEN 1.0 ELSE 0.0 END) AS share_on_target
FROM k LEFT JOIN brokers b ON b.broker_id = k.broker_id
WHERE k.broker_id IS NOT NULL
GROUP BY k.month, b.tier
"""

TURNAROUND_DRIVERS_SQL = f"""
WITH cases AS ({CASES_SQL}),
k AS (SELECT CAST(date_trunc('month', closed_on) AS DATE) AS month, product_code, closed_on - opened_on AS days
      FROM cases WHERE quality = 'ok' AND closed_on IS NOT NULL),
t AS (SELECT month, count(*) AS n, avg(days) AS m FROM k GROUP BY 1),
p AS (SELECT k.month, product_code, count(*) / any_value(t.n) AS s, avg(days) AS m FROM k JOIN t USING (month) GROUP BY 1, 2),
w AS (SELECT a.month, a.m AS m1, b.m AS m0, b.month AS before FROM t a JOIN t b ON b.month = a.month - INTERVAL 1 MONTH),
x AS (SELECT w.month, c.product_code, (w.m0 + w.m1) / 2 AS mean, coalesce(b.s, 0) AS s0, coalesce(a.s, 0) AS s1,
             coalesce(b.m, a.m) AS m0, coalesce(a.m, b.m) AS m1
      FROM w, (SELECT DISTINCT product_code FROM k) c
      LEFT JOIN p a ON a.month = w.month AND a.product_code = c.product_code
      LEFT JOIN p b ON b.month = w.before AND b.product_code = c.product_code
      WHERE a.s IS NOT NULL OR b.s IS NOT NULL)
SELECT month, product_code, round((s1 - s0) * ((m0 + m1) / 2 - mean), 6) AS mix_effect, round((m1 - m0) * (s0 + s1) / 2, 6) AS speed_effect FROM x
"""
