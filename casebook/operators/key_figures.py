"""The front page of the monthly report: every key figure beside its earlier values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import dense_months
from ..runtime import fresh_dir
from ..sources.store import read_monthly, write_monthly
from .backlog import MONTH_END_BACKLOG_SQL, OPEN_AMOUNT_BY_PRODUCT_SQL, month_end_backlog, open_amount_by_product
from .cases import load_cases
from .turnaround import MONTHLY_DECISION_MIX_SQL, MONTHLY_TURNAROUND_SQL, monthly_decision_mix, monthly_turnaround
from .volume import MONTHLY_VOLUME_SQL, monthly_volume

#: The figures, and what a month without a row in their report gets.
COUNTED = ("cases_opened", "amount_opened", "cases_closed")  # 0
MEASURED = ("median_days", "share_on_target", "acceptance_rate")  # null
STANDING = ("open_cases", "open_amount")  # the previous month's value


def monthly_key_figures(cases: DataFrame) -> DataFrame:
    """Eight figures a month, each with its value one and twelve months earlier.

    The figures are those of the reports they come from; the calendar runs from
    the first to the last month in any of these. Pass a stored cases table, as
    five reports read it.
    """

    def long(report: DataFrame, **figures: str) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(name).alias("figure"), F.expr(value).cast("double").alias("value")) for name, value in figures.items()]))
        return report.select("month", each.alias("f")).select("month", "f.*")

    accepted = monthly_decision_mix(cases).groupBy("month").agg(F.sum(F.expr("if(status = 'ACCEPTED', share, 0)")).alias("accepted"))
    exposure = open_amount_by_product(cases).groupBy("month").agg(F.sum("open_amount").alias("open_amount"))
    found = reduce(DataFrame.unionByName, [
        long(monthly_volume(cases), cases_opened="n_cases", amount_opened="total_amount"),
        long(monthly_turnaround(cases), cases_closed="n_closed", median_days="median_days", share_on_target="share_on_target"),
        long(accepted, acceptance_rate="accepted"),
        long(month_end_backlog(cases), open_cases="backlog"),
        long(exposure, open_amount="open_amount"),
    ])
    names = F.explode(F.array(*map(F.lit, COUNTED + MEASURED + STANDING))).alias("figure")
    by_figure = Window.partitionBy("figure").orderBy("month")
    filled = F.when(F.col("figure").isin(*MEASURED), F.col("value")).when(
        F.col("figure").isin(*STANDING), F.coalesce(F.last("value", ignorenulls=True).over(by_figure), F.lit(0.0))
    ).otherwise(F.coalesce("value", F.lit(0.0)))
    return (
        dense_months(found).select("month", names).join(found, ["month", "figure"], "left").withColumn("value", filled)
        .select("month", "figure", "value", F.lag("value").over(by_figure).alias("previous_month"), F.lag("value", 12).over(by_figure).alias("last_year"))
    )


def monthly_key_figures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the key figures, store them by month and return the stored rows."""
    path = fresh_dir(spark, "key_figures")
    load_cases(spark, tables_dir).write.parquet(f"{path}/cases")
    write_monthly(monthly_key_figures(spark.read.parquet(f"{path}/cases")), f"{path}/figures")
    return read_monthly(spark, f"{path}/figures")


MONTHLY_KEY_FIGURES_SQL = f"""
WITH f AS (
  SELECT month, 'cases_opened' AS figure, n_cases::DOUBLE AS value FROM ({MONTHLY_VOLUME_SQL})
  UNION ALL SELECT month, 'amount_opened', total_amount FROM ({MONTHLY_VOLUME_SQL})
  UNION ALL SELECT month, 'cases_closed', n_closed FROM ({MONTHLY_TURNAROUND_SQL})
  UNION ALL SELECT month, 'median_days', median_days FROM ({MONTHLY_TURNAROUND_SQL})
  UNION ALL SELECT month, 'share_on_target', share_on_target FROM ({MONTHLY_TURNAROUND_SQL})
  UNION ALL SELECT month, 'acceptance_rate', coalesce(sum(share) FILTER (WHERE status = 'ACCEPTED'), 0) FROM ({MONTHLY_DECISION_MIX_SQL}) GROUP BY 1
  UNION ALL SELECT month, 'open_cases', backlog FROM ({MONTH_END_BACKLOG_SQL})
  UNION ALL SELECT month, 'open_amount', sum(open_amount) FROM ({OPEN_AMOUNT_BY_PRODUCT_SQL}) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM f), (SELECT max(month) FROM f), INTERVAL 1 MONTH)) AS DATE) AS month),
v AS (SELECT cal.month, n.figure, CASE
        WHEN n.figure IN ('median_days', 'share_on_target', 'acceptance_rate') THEN f.value
        WHEN n.figure IN ('open_cases', 'open_amount') THEN coalesce(
          (SELECT arg_max(g.value, g.month) FROM f g WHERE g.figure = n.figure AND g.month <= cal.month), 0)
        ELSE coalesce(f.value, 0) END AS value
      FROM cal CROSS JOIN (SELECT DISTINCT figure FROM f) n LEFT JOIN f ON f.month = cal.month AND f.figure = n.figure)
SELECT v.month, v.figure, v.value, p.value AS previous_month, y.value AS last_year
FROM v LEFT JOIN v p ON p.figure = v.figure AND p.month = v.month - INTERVAL 1 MONTH
       LEFT JOIN v y ON y.figure = v.figure AND y.month = v.month - INTERVAL 12 MONTH
"""
