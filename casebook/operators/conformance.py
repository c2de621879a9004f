"""How far each application's path through the stages follows the prescribed process.

The steps taken in the prescribed order are the best selection of an
application's events whose steps strictly advance. A stretch of events is
summed up by the best selection between any two steps, and two stretches are
joined by taking the best place to change over. So every day is summed up on
its own, and an application with very many events is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import SLICE, slice_of
from ..sources.extracts import Extracts
from .stages import CLEAN_EVENTS_SQL, valid_events

#: The prescribed steps in order, with the stages that count as each.
STEPS = {"SUBMITTED": ("SUBMITTED",), "TRIAGE": ("TRIAGE",), "RISK_REVIEW": ("RISK_REVIEW",), "DECISION": ("DECISION",), "OUTCOME": ("ISSUED", "DECLINED")}
N = len(STEPS)


def _bit(step: int | Column) -> Column:
    """The bit of a step (from 1); earlier steps have higher bits."""
    return F.expr(f"shiftleft(1, {N} - {step})") if isinstance(step, int) else F.call_function("shiftleft", F.lit(1), N - step)


# The worth of a selection: first the number of its steps, then its bits. Worths add
# up, and among selections of equal length the one with the earlier step wins.
def _after(best: Column, step: Column) -> Column:
    """``best`` (from step i, up to step j: the worth of the best selection) with one more event."""
    worth = F.lit(1 << N) + _bit(step)
    row = lambda r, i: F.when(i < step, F.transform(r, lambda v, j: F.when(j >= step, F.greatest(v, r[step - 1] + worth)).otherwise(v))).otherwise(r)
    return F.transform(best, row)


def path_conformance(case_events: DataFrame, slice_unit: str = "day") -> DataFrame:
    """Steps that each application skipped or took out of order, and how often it repeated one.

    ``skipped`` lists steps that never occur although a later one does,
    ``misplaced`` those that occur but not in order, both joined with '>'.
    Applications without an event in a prescribed step are left out.
    """
    number = F.coalesce(*[F.when(F.col("stage").isin(*stages), F.lit(i)) for i, stages in enumerate(STEPS.values(), 1)])
    steps = valid_events(case_events).withColumn("step", number).where("step IS NOT NULL").withColumn(SLICE, slice_of("ts", slice_unit))
    # Copies of an event collapse in the set.
    taken = F.array_sort(F.collect_set(F.struct("ts", "event_id", "step")))
    nothing = F.array(*[F.array(*[F.lit(0)] * (N + 1))] * (N + 1))
    days = steps.groupBy("app_id", SLICE).agg(taken.alias("taken")).select(
        "app_id", SLICE, F.size("taken").alias("n"), F.aggregate("taken", F.lit(0), lambda a, x: a.bitwiseOR(_bit(x["step"]))).alias("seen"),
        F.aggregate("taken", nothing, lambda best, x: _after(best, x["step"])).alias("best"),
    )
    every = F.sequence(F.lit(0), F.lit(N))
    joined = lambda so_far, day: F.transform(every, lambda j: F.array_max(F.transform(F.sequence(F.lit(0), j), lambda k: so_far[k] + day["best"][k][j])))
    whole = F.aggregate(F.array_sort(F.collect_list(F.struct(SLICE, "best"))), F.array(*[F.lit(0)] * (N + 1)), joined)
    apps = days.groupBy("app_id").agg(F.sum("n").alias("n"), F.bit_or("seen").alias("seen"), F.element_at(whole, -1).alias("worth"))
    has = lambda bits, i: bits.bitwiseAND(_bit(i)) != 0
    seen, aligned = F.col("seen"), F.col("worth") % (1 << N)
    later = lambda i: seen.bitwiseAND(_bit(i) - 1) != 0
    listed = lambda test: F.concat_ws(">", *[F.when(test(i), F.lit(name)) for i, name in enumerate(STEPS, 1)])
    return apps.select(
        "app_id", listed(lambda i: ~has(seen, i) & later(i)).alias("skipped"), listed(lambda i: has(seen, i) & ~has(aligned, i)).alias("misplaced"),
        (F.col("n") - F.bit_count("seen")).alias("n_repeated"),
    )


def path_conformance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_conformance(Extracts(spark, tables_dir).case_events)


# DuckDB statement: step by step, the earliest event that completes each selection.
PATH_CONFORMANCE_SQL = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}),
e AS (SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY ts, event_id) AS pos,
             CASE stage WHEN 'SUBMITTED' THEN 1 WHEN 'TRIAGE' THEN 2 WHEN 'RISK_REVIEW' THEN 3 WHEN 'DECISION' THEN 4
                        WHEN 'ISSUED' THEN 5 WHEN 'DECLINED' THEN 5 END AS step FROM ce),
s0 AS (SELECT DISTINCT app_id, [0][:0] AS chosen, 0::BIGINT AS pos FROM e WHERE step IS NOT NULL),
""" + ",\n".join(
    f"""s{i} AS (SELECT * FROM s{i - 1} UNION ALL
       SELECT s.app_id, s.chosen || [{i}], min(e.pos) FROM s{i - 1} s JOIN e ON e.app_id = s.app_id AND e.step = {i} AND e.pos > s.pos GROUP BY 1, 2)"""
    for i in range(1, N + 1)
) + f""",
best AS (SELECT app_id, chosen FROM s{N} QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY len(chosen) DESC, chosen) = 1),
seen AS (SELECT app_id, list_sort(list(DISTINCT step)) AS steps, count(*) AS n FROM e WHERE step IS NOT NULL GROUP BY 1),
names AS (SELECT ['SUBMITTED', 'TRIAGE', 'RISK_REVIEW', 'DECISION', 'OUTCOME'] AS x)
SELECT app_id, array_to_string([x[i] for i in range(1, 6) if NOT list_contains(steps, i) AND i < steps[-1]], '>') AS skipped,
       array_to_string([x[i] for i in steps if NOT list_contains(chosen, i)], '>') AS misplaced, n - len(steps) AS n_repeated
FROM seen JOIN best USING (app_id), names
"""
