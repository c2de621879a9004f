"""What the extract said at each month end: states of applications as then recorded.

An application's state at the end of a month is its newest version written by
then. It only changes in months in which a version was written, so each change
becomes a pair of flows (in at the new state, out of the old one), and running
sums over the calendar give every month end without repeating applications by
month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import dense_months
from ..functions.columns import CLOSED_STATUSES, month_of, norm_code
from ..sources.extracts import Extracts


def recorded_states(applications: DataFrame, **fields: Column) -> DataFrame:
    """Per application and month in which it was written: its ``state`` (a struct of ``fields``) at the month's end.

    Also returns the state ``before`` (null for a new application) and the
    ``next_month`` in which it was written again. Copies of a version count once.
    """
    version = F.struct("rev", *[c.alias(name) for name, c in fields.items()])
    newest = applications.groupBy("app_id", month_of("updated_at").alias("month")).agg(F.max(version).alias("state"))
    history = Window.partitionBy("app_id").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = newest.withColumn("state", F.max("state").over(so_far))
    return states.withColumns({"before": F.lag("state").over(history), "next_month": F.lead("month").over(history)})


def volume_development(applications: DataFrame) -> DataFrame:
    """Cases and sum insured of every opening month, as known at each later month end.

    Applications without an opening date are left out; the last ``known_at``
    shows the figures of the current extract.
    """
    states = recorded_states(applications, opened=month_of("received_at"), amount=F.coalesce("sum_insured", F.lit(0)).cast("decimal(28,2)"))
    moves = F.explode(F.array(
        F.struct(F.col("month").alias("known_at"), F.lit(1).alias("n"), F.col("state.amount").alias("amount")),
        F.struct(F.col("next_month").alias("known_at"), F.lit(-1).alias("n"), (-F.col("state.amount")).cast("decimal(28,2)").alias("amount")),
    )).alias("m")
    flows = (
        states.select(F.col("state.opened").alias("month"), moves).where("m.known_at IS NOT NULL")
        .groupBy("month", "m.known_at").agg(F.sum("m.n").alias("n"), F.sum("m.amount").alias("amount"))
    )
    running = Window.partitionBy("month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dense_months(flows, "known_at", ["month"]).join(flows, ["month", "known_at"], "left")
        .select(
            "month", "known_at", F.sum(F.coalesce("n", F.lit(0))).over(running).cast("long").alias("n_cases"),
            F.sum(F.coalesce("amount", F.lit(0))).over(running).cast("decimal(28,2)").alias("total_amount"),
        )
        .where("month IS NOT NULL AND n_cases > 0")
    )


def open_amount_bridge(applications: DataFrame) -> DataFrame:
    """How the open sum insured moved from each month's opening to its closing balance.

    opening + added + revised - accepted - declined - withdrawn = closing, and
    each closing balance is the next month's opening.
    """
    status = norm_code("status")
    states = recorded_states(
        applications, closed=F.coalesce(status.isin(*CLOSED_STATUSES), F.lit(False)), status=status,
        amount=F.coalesce("sum_insured", F.lit(0)).cast("decimal(28,2)"),
    )
    after, unknown = F.col("state.amount"), F.col("before").isNull()
    was_open, is_closed = ~unknown & ~F.col("before.closed"), F.col("state.closed")
    parts = {"added": F.when(unknown | (F.col("before.closed") & ~is_closed), after), "revised": F.when(was_open, after - F.col("before.amount"))}
    parts |= {s.lower(): F.when((unknown | was_open) & (F.col("state.status") == s), after) for s in CLOSED_STATUSES}
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)")
    moved = states.groupBy("month").agg(*[F.sum(c).alias(name) for name, c in parts.items()])
    full = dense_months(moved).join(moved, "month", "left").select("month", *[money(F.col(c)).alias(c) for c in parts])
    net = F.col("added") + F.col("revised") - F.col("accepted") - F.col("declined") - F.col("withdrawn")
    # One row per month, so one task may run over the calendar.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = full.withColumn("closing", money(F.sum(net).over(running)))
    return closing.select("month", money(F.col("closing") - net).alias("opening"), *parts, "closing")


def volume_development_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_development(Extracts(spark, tables_dir).applications)


def open_amount_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_amount_bridge(Extracts(spark, tables_dir).applications)


# DuckDB statements that look up every application at every month end.
_STATES_SQL = """
WITH b AS (SELECT min(date_trunc('month', updated_at)) AS lo, max(date_trunc('month', updated_at)) AS hi FROM applications),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS known_at FROM b),
s AS (SELECT cal.known_at, a.app_id, arg_max(struct_pack(r := a.received_at, a := a.sum_insured, s := upper(trim(a.status))), a.rev) AS v
      FROM cal JOIN applications a ON a.updated_at < cal.known_at + INTERVAL 1 MONTH GROUP BY 1, 2)
"""

VOLUME_DEVELOPMENT_SQL = _STATES_SQL + """
SELECT CAST(date_trunc('month', v.r) AS DATE) AS month, known_at, count(*) AS n_cases,
       CAST(coalesce(sum(v.a), 0) AS DECIMAL(28, 2)) AS total_amount
FROM s WHERE v.r IS NOT NULL GROUP BY 1, 2
"""

OPEN_AMOUNT_BRIDGE_SQL = _STATES_SQL + """
, x AS (SELECT s.known_at AS month, coalesce(s.v.a, 0) AS a1, s.v.s IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN') AS c1, s.v.s AS s1,
             p.app_id IS NOT NULL AS known, coalesce(p.v.a, 0) AS a0, coalesce(p.v.s IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN'), false) AS c0
      FROM s LEFT JOIN s p ON p.app_id = s.app_id AND p.known_at = s.known_at - INTERVAL 1 MONTH)
SELECT month, coalesce(sum(a0) FILTER (WHERE known AND NOT c0), 0) AS opening,
       coalesce(sum(a1) FILTER (WHERE NOT known OR (c0 AND NOT c1)), 0) AS added,
       coalesce(sum(a1 - a0) FILTER (WHERE known AND NOT c0), 0) AS revised,
       coalesce(sum(a1) FILTER (WHERE NOT c0 AND s1 = 'ACCEPTED'), 0) AS accepted,
       coalesce(sum(a1) FILTER (WHERE NOT c0 AND s1 = 'DECLINED'), 0) AS declined,
       coalesce(sum(a1) FILTER (WHERE NOT c0 AND s1 = 'WITHDRAWN'), 0) AS withdrawn,
       coalesce(sum(a1) FILTER (WHERE NOT c1), 0) AS closing
FROM x GROUP BY month
"""
