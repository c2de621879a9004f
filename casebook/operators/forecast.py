"""Forecast of closures from how long earlier cases stayed open.

Cases are counted per product and number of days before anything else, so the
survival curve and the forecast work on as many rows as there are days in the
history, whatever the number of cases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .backlog import ok_cases
from .cases import CASES_SQL, load_cases


def survival(counts: DataFrame, group: str) -> DataFrame:
    """The share of cases still open after ``days``, estimated with the cases that are open now.

    ``counts`` has, per ``group`` and ``days``, the cases that closed after so
    many days (``n_closed``) and those that are that old and still open
    (``n_open``). Adds ``still_open``: the product, over all closing times up to
    ``days``, of the share that did not close among the cases that lasted so long.
    """
    up_to = Window.partitionBy(group).orderBy("days")
    lasted = F.sum(F.col("n_closed") + F.col("n_open")).over(Window.partitionBy(group).orderBy(F.desc("days")))
    stayed = 1 - F.col("n_closed") / F.col("_lasted")
    # A logarithm cannot carry a factor of 0; from there on nothing is left open.
    product = F.exp(F.sum(F.when(F.col("_stayed") > 0, F.ln("_stayed"))).over(up_to))
    return (
        counts.withColumn("_lasted", lasted).withColumn("_stayed", stayed)
        .withColumn("still_open", F.when(F.min("_stayed").over(up_to) <= 0, 0.0).otherwise(F.coalesce(product, F.lit(1.0))))
        .drop("_lasted", "_stayed")
    )


def closure_forecast(cases: DataFrame, as_of: dt.date = dt.date(2024, 12, 31), horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Open usable cases at ``as_of`` per product, and how many of them should close within each horizon.

    A case of a given age closes within h days with probability
    1 - S(age + h) / S(age), where S is the survival curve of its product.
    """
    day = F.lit(as_of)
    known = ok_cases(cases).where(F.col("opened_on") <= day)
    closed = F.coalesce(F.col("closed_on") <= day, F.lit(False))
    counts = known.groupBy("product_code", F.datediff(F.when(closed, F.col("closed_on")).otherwise(day), "opened_on").alias("days")).agg(
        F.count_if(closed).alias("n_closed"), F.count_if(~closed).alias("n_open")
    )
    curve = survival(counts, "product_code")
    # The curve is looked up at every age now and after each horizon: the latest step at or before that time.
    times = F.explode(F.array(*[F.lit(h) for h in (0, *horizons)])).alias("horizon_days")
    asked = curve.where("n_open > 0").select("product_code", F.col("days").alias("age"), "n_open", times).withColumn("days", F.col("age") + F.col("horizon_days"))
    both = curve.select("product_code", "days", "still_open").unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("product_code").orderBy("days").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_s", F.min("still_open").over(so_far)).where(F.col("age").isNotNull())
    now = F.max(F.when(F.col("horizon_days") == 0, F.col("_s"))).over(Window.partitionBy("product_code", "age"))
    closing = F.col("n_open") * (1 - F.col("_s") / F.col("_now"))
    return (
        found.withColumn("_now", now).where(F.col("horizon_days") > 0)
        .groupBy("product_code", "horizon_days")
        .agg(F.sum("n_open").alias("n_open"), F.round(F.sum(closing), 6).alias("expected_closed"))
    )


def closure_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closure_forecast(load_cases(spark, tables_dir))


# DuckDB statement of the forecast: the curve as a direct product over closing times.
CLOSURE_FORECAST_SQL = f"""
WITH cases AS ({CASES_SQL}),
k AS (SELECT product_code, coalesce(closed_on <= DATE '2024-12-31', false) AS closed,
             date_diff('day', opened_on, CASE WHEN closed_on <= DATE '2024-12-31' THEN closed_on ELSE DATE '2024-12-31' END) AS t
      FROM cases WHERE quality = 'ok' AND opened_on <= DATE '2024-12-31'),
steps AS (SELECT product_code, t, 1 - count(*) / (SELECT count(*) FROM k l WHERE l.product_code = k.product_code AND l.t >= k.t) AS stayed
          FROM k WHERE closed GROUP BY product_code, t),
o AS (SELECT product_code, t, count(*) AS n FROM k WHERE NOT closed GROUP BY 1, 2),
s AS (SELECT o.product_code, o.t, o.n, h.h,
             coalesce((SELECT product(stayed) FROM steps x WHERE x.product_code = o.product_code AND x.t <= o.t), 1) AS s0,
             coalesce((SELECT product(stayed) FROM steps x WHERE x.product_code = o.product_code AND x.t <= o.t + h.h), 1) AS s1
      FROM o, (VALUES (30), (60), (90)) h(h))
SELECT product_code, h AS horizon_days, sum(n)::BIGINT AS n_open, round(sum(n * (1 - s1 / s0)), 6) AS expected_closed
FROM s GROUP BY 1, 2
"""
