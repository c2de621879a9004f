"""Period comparisons over a gap-free month calendar.

Monthly volume has one row per month with cases, so months without cases are
first filled from a calendar; only then do row-based windows (previous month,
same month a year earlier, year to date, three-month mean) mean calendar months.
The windows see one row per month and measure, so their size is bounded by the
length of the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import fill_calendar, trim_months
from ..functions.columns import ratio
from .cases import CASES_SQL, load_cases
from .volume import monthly_volume


def _change(value: F.Column, earlier: F.Column) -> F.Column:
    """value / earlier - 1, null when the earlier value is missing or 0."""
    return F.when(earlier != 0, ratio(value, earlier) - 1)


def period_comparison(monthly: DataFrame, measures: tuple[str, ...] = ("n_cases", "total_amount"),
                      start=None, end=None) -> DataFrame:
    """Long-form comparison: one row per measure and calendar month.

    ``start`` and ``end`` (first days of months) trim the result after every
    figure has been computed over the whole calendar.
    """
    full = fill_calendar(monthly, "month", {m: 0 for m in measures})
    stack = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    long = full.select("month", stack.alias("_m")).select("_m.measure", "month", "_m.value")
    w = Window.partitionBy("measure").orderBy("month")
    ytd = Window.partitionBy("measure", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return trim_months(long.select(
        "measure", "month", "value",
        _change(F.col("value"), F.lag("value", 1).over(w)).alias("mom_change"),
        _change(F.col("value"), F.lag("value", 12).over(w)).alias("yoy_change"),
        F.sum("value").over(ytd).alias("ytd"),
        F.avg("value").over(w.rowsBetween(-2, Window.currentRow)).alias("avg_3m"),
    ), start, end)


def volume_report(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """Wide monthly volume report with month-on-month, year-on-year and YTD figures.

    ``start`` and ``end`` trim the result after the figures are computed.
    """
    full = fill_calendar(monthly, "month", {"n_cases": 0, "total_amount": 0})
    full = full.withColumn("n_cases", F.col("n_cases").cast("long")).withColumn(
        "total_amount", F.col("total_amount").cast("decimal(28,2)")
    )
    w = Window.orderBy("month")
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return trim_months(full.select(
        "month", "n_cases", "total_amount",
        _change(F.col("n_cases"), F.lag("n_cases", 1).over(w)).alias("n_cases_mom"),
        _change(F.col("n_cases"), F.lag("n_cases", 12).over(w)).alias("n_cases_yoy"),
        F.sum("n_cases").over(ytd).cast("long").alias("n_cases_ytd"),
        _change(F.col("total_amount"), F.lag("total_amount", 1).over(w)).alias("amount_mom"),
        _change(F.col("total_amount"), F.lag("total_amount", 12).over(w)).alias("amount_yoy"),
        F.sum("total_amount").over(ytd).cast("decimal(28,2)").alias("amount_ytd"),
    ), start, end)


def period_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_comparison(monthly_volume(load_cases(spark, tables_dir)))


def volume_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume report from the raw extracts, stored partitioned by month."""
    from ..runtime import fresh_dir
    from ..sources.store import read_monthly, write_monthly

    path = fresh_dir(spark, "volume_report")
    write_monthly(volume_report(monthly_volume(load_cases(spark, tables_dir))), path)
    return read_monthly(spark, path)


# DuckDB statements of the comparisons, used by the tests.
_CALENDAR_VOLUME = f"""
WITH cases AS ({CASES_SQL}),
v AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, count(*) AS n_cases,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
      FROM cases WHERE opened_on IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE)
        AS month FROM v),
f AS (SELECT cal.month, coalesce(v.n_cases, 0) AS n_cases,
             coalesce(v.total_amount, 0) AS total_amount
      FROM cal LEFT JOIN v USING (month))
"""

PERIOD_COMPARISON_SQL = _CALENDAR_VOLUME + """,
l AS (SELECT 'n_cases' AS measure, month, CAST(n_cases AS DOUBLE) AS value FROM f
      UNION ALL SELECT 'total_amount', month, CAST(total_amount AS DOUBLE) FROM f),
w AS (SELECT *, lag(value, 1) OVER (PARTITION BY measure ORDER BY month) AS p1,
             lag(value, 12) OVER (PARTITION BY measure ORDER BY month) AS p12
      FROM l)
SELECT measure, month, value,
       CASE WHEN p1 <> 0 THEN value / p1 - 1 END AS mom_change,
       CASE WHEN p12 <> 0 THEN value / p12 - 1 END AS yoy_change,
       sum(value) OVER (PARTITION BY measure, year(month) ORDER BY month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
       avg(value) OVER (PARTITION BY measure ORDER BY month
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM w
"""

VOLUME_REPORT_SQL = _CALENDAR_VOLUME + """,
w AS (SELECT *, lag(n_cases, 1) OVER (ORDER BY month) AS c1,
             lag(n_cases, 12) OVER (ORDER BY month) AS c12,
             lag(total_amount, 1) OVER (ORDER BY month) AS a1,
             lag(total_amount, 12) OVER (ORDER BY month) AS a12
      FROM f)
SELECT month, n_cases, total_amount,
       CASE WHEN c1 <> 0 THEN n_cases / c1 - 1 END AS n_cases_mom,
       CASE WHEN c12 <> 0 THEN n_cases / c12 - 1 END AS n_cases_yoy,
       CAST(sum(n_cases) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS n_cases_ytd,
       CASE WHEN a1 <> 0 THEN CAST(total_amount AS DOUBLE) / CAST(a1 AS DOUBLE) - 1 END AS amount_mom,
       CASE WHEN a12 <> 0 THEN CAST(total_amount AS DOUBLE) / CAST(a12 AS DOUBLE) - 1 END AS amount_yoy,
       CAST(sum(total_amount) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(28, 2)) AS amount_ytd
FROM w
"""
