"""Backlog reports: flows, month-end backlog, ageing and cohort closure.

The month-end backlog is a running sum of monthly flows (+1 in the opening
month, -1 in the closing month) over a gap-free calendar, never a join of cases
to months, so its cost grows with the cases and not with cases x months. The
windows that run over the calendar see one row per month (and key), which
bounds them by the span of the data in months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import dense_months, trim_months
from ..functions.columns import is_open_at, month_of
from .cases import CASES_SQL, load_cases

AGE_BUCKETS = ((0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"))
OLDEST_BUCKET = "91+"


def ok_cases(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("quality") == "ok")


def _flows(cases: DataFrame, keys: list[str]) -> DataFrame:
    """Opened and closed counts per month (and keys) of usable cases.

    One pass: each case emits an opening event and, when closed, a closing
    event, so the cases are read once for both flows.
    """
    ok = ok_cases(cases)
    events = F.array(
        F.struct(month_of("opened_on").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(month_of("closed_on").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")),
    )
    return (
        ok.select(*keys, F.explode(events).alias("_e"))
        .where(F.col("_e.month").isNotNull())
        .groupBy(*keys, F.col("_e.month").alias("month"))
        .agg(F.sum("_e.o").cast("long").alias("n_opened"), F.sum("_e.c").cast("long").alias("n_closed"))
    )


def _backlog(cases: DataFrame, keys: list[str]) -> DataFrame:
    flows = _flows(cases, keys)
    cal = dense_months(flows, "month", keys)
    full = cal.join(flows, [*keys, "month"], "left").select(
        *keys, "month",
        F.coalesce("n_opened", F.lit(0)).cast("long").alias("n_opened"),
        F.coalesce("n_closed", F.lit(0)).cast("long").alias("n_closed"),
    )
    running = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("backlog", F.sum(F.col("n_opened") - F.col("n_closed")).over(running).cast("long"))


def open_amount_by_product(cases: DataFrame) -> DataFrame:
    """Sum insured of usable cases open at each month end, per product: the exposure of the pipeline.

    A running sum of amounts that open and close, over the same months and
    products as the backlog by product.
    """
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(28,2)")
    moves = F.array(
        F.struct(month_of("opened_on").alias("month"), amount.alias("a")),
        F.struct(month_of("closed_on").alias("month"), (-amount).cast("decimal(28,2)").alias("a")),
    )
    flows = (
        ok_cases(cases).select("product_code", F.explode(moves).alias("_m")).where(F.col("_m.month").isNotNull())
        .groupBy("product_code", F.col("_m.month").alias("month")).agg(F.sum("_m.a").alias("a"))
    )
    running = Window.partitionBy("product_code").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = dense_months(flows, "month", ["product_code"]).join(flows, ["product_code", "month"], "left")
    open_amount = F.sum(F.coalesce("a", F.lit(0))).over(running).cast("decimal(28,2)")
    return full.select("month", "product_code", open_amount.alias("open_amount"))


def open_amount_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_amount_by_product(load_cases(spark, tables_dir))


def month_end_backlog(cases: DataFrame, start=None, end=None) -> DataFrame:
    """Usable cases opened, closed and still open at each month's end.

    ``start`` and ``end`` trim the result; the backlog is still accumulated from
    the first month, so the opening balance of ``start`` is right.
    """
    return trim_months(_backlog(cases, []).select("month", "n_opened", "n_closed", "backlog"), start, end)


def backlog_by_product(cases: DataFrame, start=None, end=None) -> DataFrame:
    """Month-end backlog per product over the common calendar."""
    out = _backlog(cases, ["product_code"]).select("month", "product_code", "n_opened", "n_closed", "backlog")
    return trim_months(out, start, end)


def open_cases_at(cases: DataFrame, as_of: dt.date) -> DataFrame:
    """Usable cases open at ``as_of`` with their ``age_days``."""
    d = F.lit(as_of)
    return (
        ok_cases(cases)
        .where(is_open_at(d))
        .withColumn("age_days", F.datediff(d, F.col("opened_on")))
    )


def age_bucket(age: F.Column) -> F.Column:
    expr = None
    for lo, hi, name in AGE_BUCKETS:
        cond = age.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OLDEST_BUCKET)


def backlog_aging(cases: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open usable cases at ``as_of`` counted by age bucket."""
    return (
        open_cases_at(cases, as_of)
        .groupBy(age_bucket(F.col("age_days")).alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )


def overdue_cases(cases: DataFrame, as_of: dt.date = dt.date(2024, 12, 31), target_days: int = 30) -> DataFrame:
    """Work list of open usable cases older than the target at ``as_of``."""
    return (
        open_cases_at(cases, as_of)
        .where(F.col("age_days") > target_days)
        .select("case_id", "party_id", "product_code", "status", "opened_on", F.col("age_days").cast("int"))
    )


def cohort_closure(cases: DataFrame) -> DataFrame:
    """Share of each opening-month cohort closed by the end of each later month.

    Closures are counted per (cohort, months after opening) and accumulated
    with a running sum over a dense 0..K range per cohort, where K reaches the
    last month of the backlog calendar.
    """
    ok = ok_cases(cases).select(
        month_of("opened_on").alias("cohort"), month_of("closed_on").alias("closed_month")
    )
    sizes = ok.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_cohort"), F.max("closed_month").alias("_last_close")
    )
    every = Window.partitionBy()
    last = F.greatest(F.max("cohort").over(every), F.max("_last_close").over(every))
    span = sizes.withColumn("_k_max", F.months_between(last, F.col("cohort")).cast("int"))
    grid = span.select(
        "cohort", "n_cohort", F.explode(F.sequence(F.lit(0), F.col("_k_max"))).alias("months_after")
    )
    closes = (
        ok.where(F.col("closed_month").isNotNull())
        .groupBy("cohort", F.months_between("closed_month", "cohort").cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    running = Window.partitionBy("cohort").orderBy("months_after").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(closes, ["cohort", "months_after"], "left")
        .withColumn("n_closed", F.sum(F.coalesce("_n", F.lit(0))).over(running).cast("long"))
        .select(
            "cohort", F.col("months_after").cast("int"), F.col("n_cohort").cast("long"), "n_closed",
            (F.col("n_closed") / F.col("n_cohort")).alias("share_closed"),
        )
    )


def month_end_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_end_backlog(load_cases(spark, tables_dir))


def backlog_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog_by_product(load_cases(spark, tables_dir))


def backlog_aging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog_aging(load_cases(spark, tables_dir))


def overdue_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overdue_cases(load_cases(spark, tables_dir))


def cohort_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_closure(load_cases(spark, tables_dir))


# DuckDB statements of the backlog reports. They count open cases directly at
# each month end instead of summing flows, so they check the running sums.
_OK_CALENDAR = f"""
WITH cases AS ({CASES_SQL}),
ok AS (SELECT * FROM cases WHERE quality = 'ok'),
b AS (SELECT min(date_trunc('month', opened_on)) AS lo,
             greatest(max(date_trunc('month', opened_on)), max(date_trunc('month', closed_on))) AS hi
      FROM ok),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
"""

MONTH_END_BACKLOG_SQL = _OK_CALENDAR + """
SELECT cal.month,
  (SELECT count(*) FROM ok WHERE date_trunc('month', opened_on) = cal.month) AS n_opened,
  (SELECT count(*) FROM ok WHERE date_trunc('month', closed_on) = cal.month) AS n_closed,
  (SELECT count(*) FROM ok WHERE opened_on <= last_day(cal.month)
      AND (closed_on IS NULL OR closed_on > last_day(cal.month))) AS backlog
FROM cal
"""

BACKLOG_BY_PRODUCT_SQL = _OK_CALENDAR + """,
p AS (SELECT DISTINCT product_code FROM ok),
g AS (SELECT cal.month, p.product_code FROM cal, p)
SELECT g.month, g.product_code,
  count(*) FILTER (WHERE date_trunc('month', ok.opened_on) = g.month) AS n_opened,
  count(*) FILTER (WHERE date_trunc('month', ok.closed_on) = g.month) AS n_closed,
  count(*) FILTER (WHERE ok.opened_on <= last_day(g.month)
      AND (ok.closed_on IS NULL OR ok.closed_on > last_day(g.month))) AS backlog
FROM g LEFT JOIN ok ON ok.product_code = g.product_code
GROUP BY g.month, g.product_code
"""

BACKLOG_AGING_SQL = f"""
WITH cases AS ({CASES_SQL}),
o AS (SELECT date_diff('day', opened_on, DATE '2024-12-31') AS age FROM cases
      WHERE quality = 'ok' AND opened_on <= DATE '2024-12-31'
        AND (closed_on IS NULL OR closed_on > DATE '2024-12-31'))
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket, count(*) AS n_cases
FROM o GROUP BY 1
"""

OVERDUE_CASES_SQL = f"""
WITH cases AS ({CASES_SQL})
SELECT case_id, party_id, product_code, status, opened_on,
       CAST(date_diff('day', opened_on, DATE '2024-12-31') AS INTEGER) AS age_days
FROM cases
WHERE quality = 'ok' AND opened_on <= DATE '2024-12-31'
  AND (closed_on IS NULL OR closed_on > DATE '2024-12-31')
  AND date_diff('day', opened_on, DATE '2024-12-31') > 30
"""

COHORT_CLOSURE_SQL = _OK_CALENDAR + """,
c AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS cohort, count(*) AS n_cohort
      FROM ok GROUP BY 1),
g AS (SELECT c.cohort, c.n_cohort, CAST(m.month AS DATE) AS month_k FROM c JOIN cal m ON m.month >= c.cohort),
n AS (SELECT g.cohort,
             CAST(date_diff('month', g.cohort, g.month_k) AS INTEGER) AS months_after,
             g.n_cohort,
             (SELECT count(*) FROM ok WHERE date_trunc('month', ok.opened_on) = g.cohort
                AND ok.closed_on <= last_day(g.month_k)) AS n_closed
      FROM g)
SELECT *, n_closed / n_cohort AS share_closed FROM n
"""

# DuckDB statement: amounts of the open cases, looked up for each month end.
OPEN_AMOUNT_BY_PRODUCT_SQL = f"""
WITH c AS (SELECT * FROM ({CASES_SQL}) WHERE quality = 'ok'),
b AS (SELECT date_trunc('month', min(opened_on)) AS lo,
             date_trunc('month', greatest(max(opened_on), max(closed_on))) AS hi FROM c),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
p AS (SELECT DISTINCT product_code FROM c)
SELECT month, p.product_code,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(28, 2)) AS open_amount
FROM cal CROSS JOIN p LEFT JOIN c ON c.product_code = p.product_code AND c.opened_on <= last_day(month)
     AND (c.closed_on IS NULL OR c.closed_on > last_day(month))
GROUP BY 1, 2
"""
