"""Underwriting workload reports over the review task extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import dense_months
from ..functions.columns import attach_one_row, month_of, wall_clock
from ..functions.sequence import SLICE, running_total, slice_of
from ..sources.extracts import Extracts


def task_throughput(review_tasks: DataFrame) -> DataFrame:
    """Tasks created, completed and open at month end, per month and task type.

    A task is open at the end of month m when it was created by then and not
    completed by then, i.e. for m from its creation month up to the month
    before its completion month. It therefore adds +1 in its creation month
    and -1 in the later of its creation and completion months, and the open
    count is a running sum over the calendar; a task completed no later than
    its creation month is never open at a month end.
    """
    t = review_tasks.select(
        "task_type", month_of("created_at").alias("cm"), month_of("completed_at").alias("dm")
    )
    # One pass: creation (+1 created, +1 open), completion (+1 completed) and
    # the month the task stops being open (-1 open), each as its own event.
    events = F.array(
        F.struct(F.col("cm").alias("month"), F.lit(1).alias("c"), F.lit(0).alias("d"), F.lit(1).alias("o")),
        F.struct(F.col("dm").alias("month"), F.lit(0).alias("c"), F.lit(1).alias("d"), F.lit(0).alias("o")),
        F.struct(
            F.when(F.col("dm").isNotNull(), F.greatest("cm", "dm")).alias("month"),
            F.lit(0).alias("c"), F.lit(0).alias("d"), F.lit(-1).alias("o"),
        ),
    )
    flows = (
        t.select("task_type", F.explode(events).alias("_e"))
        .where(F.col("_e.month").isNotNull())
        .groupBy("task_type", F.col("_e.month").alias("month"))
        .agg(F.sum("_e.c").alias("n_created"), F.sum("_e.d").alias("n_completed"), F.sum("_e.o").alias("delta"))
    )
    bounds = flows.withColumn("_created_month", F.when(F.col("n_created") > 0, F.col("month")))
    cal = dense_months(bounds, "month", ["task_type"], lo="_created_month")
    running = Window.partitionBy("task_type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cal.join(flows, ["task_type", "month"], "left")
        .select(
            "month", "task_type",
            F.coalesce("n_created", F.lit(0)).cast("long").alias("n_created"),
            F.coalesce("n_completed", F.lit(0)).cast("long").alias("n_completed"),
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("n_open_end"),
        )
    )


def assignee_month_end_open(review_tasks: DataFrame) -> DataFrame:
    """Open tasks per underwriter at each month end, over the task calendar.

    The same flows as :func:`task_throughput` (+1 in the creation month, -1 in
    the later of the creation and completion months), summed per assignee; a
    null assignee is its own group. Months before an assignee's first task are
    left out, so the result grows with assignees x active months.
    """
    t = review_tasks.select(
        "assignee", month_of("created_at").alias("cm"), month_of("completed_at").alias("dm")
    )
    events = F.array(
        F.struct(F.col("cm").alias("month"), F.lit(1).alias("o")),
        F.struct(F.when(F.col("dm").isNotNull(), F.greatest("cm", "dm")).alias("month"), F.lit(-1).alias("o")),
    )
    flows = (
        t.select("assignee", F.explode(events).alias("_e"))
        .where(F.col("_e.month").isNotNull())
        .groupBy("assignee", F.col("_e.month").alias("month"))
        .agg(F.sum("_e.o").alias("delta"))
    )
    first = flows.groupBy("assignee").agg(F.min("month").alias("_lo"))
    last_month = flows.agg(F.max("month").alias("_end"))
    spans = attach_one_row(first, last_month).select(
        "assignee", F.explode(F.sequence("_lo", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    f = flows.select(F.col("assignee").alias("_fa"), F.col("month").alias("_fm"), "delta")
    # A null assignee is a group of its own, so its rows join null-safely.
    on = [spans["assignee"].eqNullSafe(f["_fa"]), spans["month"] == f["_fm"]]
    running = Window.partitionBy("assignee").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.join(f, on, "left").select(
        "month", "assignee",
        F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("n_open_end"),
    )


def open_tasks_by_assignee(review_tasks: DataFrame, now: dt.datetime = dt.datetime(2025, 2, 1), over_days: int = 30) -> DataFrame:
    """Open tasks per assignee, the oldest one, and those open longer than ``over_days``."""
    limit = wall_clock(now - dt.timedelta(days=over_days))
    return (
        review_tasks.where(F.col("completed_at").isNull())
        .groupBy("assignee")
        .agg(
            F.count(F.lit(1)).alias("n_open"),
            F.min("created_at").alias("oldest_created_at"),
            F.count_if(F.col("created_at") < limit).cast("long").alias("n_over_30d"),
        )
    )


def peak_open_tasks(review_tasks: DataFrame) -> DataFrame:
    """The most tasks that each underwriter had open at once in each month, and the first moment they did.

    Every task opens at its creation and no longer counts at the moment of its
    completion. Changes of the same moment are added up first, then summed along
    time by day, so no task ever sorts a busy underwriter's whole history. A
    change of nothing at the start of each month carries the standing work over.
    """
    # A null assignee is an underwriter of its own; the prefix keeps it apart from empty text.
    t = review_tasks.withColumn("_who", F.coalesce(F.concat(F.lit("="), "assignee"), F.lit("")))
    lasts = t.where(F.col("completed_at").isNull() | (F.col("completed_at") > F.col("created_at")))
    turns = F.explode(F.array(F.struct(F.col("created_at").alias("at"), F.lit(1).alias("d")), F.struct(F.col("completed_at").alias("at"), F.lit(-1).alias("d")))).alias("_e")
    changes = lasts.select("_who", turns).select("_who", "_e.at", "_e.d").where(F.col("at").isNotNull())
    months = t.groupBy("_who").agg(
        F.min(month_of("created_at")).alias("_first"), F.max(F.greatest(month_of("created_at"), month_of("completed_at"))).alias("_last")
    )
    last = F.max("_last").over(Window.partitionBy())
    calendar = months.withColumn("_last", last).select("_who", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    starts = calendar.select("_who", F.col("month").cast("timestamp_ntz").alias("at"), F.lit(0).alias("d"))
    moments = changes.unionByName(starts).groupBy("_who", "at").agg(F.sum("d").alias("d")).withColumn(SLICE, slice_of("at"))
    level = running_total(moments, ["_who"], SLICE, ["at"], "d", "n")
    first_peak = F.min_by("at", F.struct(-F.col("n"), "at"))
    return (
        level.groupBy(month_of("at").alias("month"), "_who").agg(F.max("n").alias("peak_open"), first_peak.alias("peak_at"))
        .where("peak_open > 0")
        .select("month", F.expr("if(_who = '', NULL, substring(_who, 2))").alias("assignee"), "peak_open", "peak_at")
    )


def peak_open_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_open_tasks(Extracts(spark, tables_dir).review_tasks)


def task_throughput_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_throughput(Extracts(spark, tables_dir).review_tasks)


def assignee_month_end_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignee_month_end_open(Extracts(spark, tables_dir).review_tasks)


def open_tasks_by_assignee_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_tasks_by_assignee(Extracts(spark, tables_dir).review_tasks)


# DuckDB statements of the workload reports, used by the tests.
TASK_THROUGHPUT_SQL = """
WITH b AS (SELECT CAST(min(date_trunc('month', created_at)) AS DATE) AS lo,
                  CAST(greatest(max(date_trunc('month', created_at)),
                                max(date_trunc('month', completed_at))) AS DATE) AS hi
           FROM review_tasks),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
ty AS (SELECT DISTINCT task_type FROM review_tasks),
g AS (SELECT month, task_type, month + INTERVAL 1 MONTH AS nxt FROM cal, ty)
SELECT g.month, g.task_type,
  count(*) FILTER (WHERE date_trunc('month', t.created_at) = g.month) AS n_created,
  count(*) FILTER (WHERE date_trunc('month', t.completed_at) = g.month) AS n_completed,
  count(*) FILTER (WHERE t.created_at < g.nxt AND (t.completed_at IS NULL OR t.completed_at >= g.nxt))
    AS n_open_end
FROM g LEFT JOIN review_tasks t ON t.task_type = g.task_type
GROUP BY g.month, g.task_type
"""

OPEN_TASKS_BY_ASSIGNEE_SQL = """
SELECT assignee, count(*) AS n_open, min(created_at) AS oldest_created_at,
       count(*) FILTER (WHERE created_at < TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 30 DAY) AS n_over_30d
FROM review_tasks WHERE completed_at IS NULL GROUP BY assignee
"""

ASSIGNEE_MONTH_END_OPEN_SQL = """
WITH t AS (SELECT assignee, date_trunc('month', created_at) AS cm, date_trunc('month', completed_at) AS dm,
                  created_at, completed_at FROM review_tasks),
hi AS (SELECT greatest(max(cm), max(dm)) AS hi FROM t),
a AS (SELECT assignee, min(cm) AS lo FROM t GROUP BY assignee),
g AS (SELECT a.assignee, CAST(unnest(generate_series(a.lo, hi.hi, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM a, hi)
SELECT g.month, g.assignee,
       count(t.created_at) FILTER (WHERE t.created_at < g.month + INTERVAL 1 MONTH
           AND (t.completed_at IS NULL OR t.completed_at >= g.month + INTERVAL 1 MONTH)) AS n_open_end
FROM g LEFT JOIN t ON t.assignee IS NOT DISTINCT FROM g.assignee
GROUP BY g.month, g.assignee
"""


def assignee_turnaround(review_tasks: DataFrame) -> DataFrame:
    """Days from task creation to completion per underwriter and task type, by month of completion.

    Tasks completed before they were created are left out. Days have few distinct
    values, so the exact quantiles stay small.
    """
    days = F.date_diff(F.to_date("completed_at"), F.to_date("created_at"))
    done = review_tasks.where(F.col("completed_at").isNotNull()).withColumn("days", days).where("days >= 0")
    return done.groupBy(month_of("completed_at").alias("month"), "assignee", "task_type").agg(
        F.count(F.lit(1)).alias("n_completed"), F.avg("days").alias("mean_days"),
        F.percentile("days", 0.5).alias("median_days"), F.percentile("days", 0.9).alias("p90_days"),
    )


def assignee_turnaround_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignee_turnaround(Extracts(spark, tables_dir).review_tasks)


ASSIGNEE_TURNAROUND_SQL = """
SELECT CAST(date_trunc('month', completed_at) AS DATE) AS month, assignee, task_type, count(*) AS n_completed,
       avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days
FROM (SELECT *, date_diff('day', CAST(created_at AS DATE), CAST(completed_at AS DATE)) AS d
      FROM review_tasks WHERE completed_at IS NOT NULL)
WHERE d >= 0 GROUP BY 1, 2, 3
"""

# Counts the open tasks anew at every moment at which one was created or a month began.
PEAK_OPEN_TASKS_SQL = """
WITH b AS (SELECT date_trunc('month', min(created_at)) AS lo,
                  date_trunc('month', greatest(max(created_at), max(completed_at))) AS hi FROM review_tasks),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::TIMESTAMP AS moment FROM b),
w AS (SELECT DISTINCT assignee FROM review_tasks),
p AS (SELECT assignee, moment FROM w, m UNION SELECT assignee, created_at FROM review_tasks),
n AS (SELECT p.assignee, p.moment, count(*) AS n FROM p JOIN review_tasks t ON t.assignee IS NOT DISTINCT FROM p.assignee
        AND t.created_at <= p.moment AND (t.completed_at IS NULL OR t.completed_at > p.moment) GROUP BY 1, 2)
SELECT CAST(date_trunc('month', moment) AS DATE) AS month, assignee, max(n) AS peak_open, arg_min(moment, (-n, moment)) AS peak_at
FROM n GROUP BY 1, 2
"""
