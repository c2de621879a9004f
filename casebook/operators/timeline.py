"""One chronological activity log per application, from header versions, tasks and stage events.

Activities are numbered by day first and moved up by the activities of earlier
days, so an application with a large share of all activities is never sorted in
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import norm_code
from ..functions.sequence import SLICE, numbered, slice_of
from ..runtime import fresh_dir
from ..sources.extracts import Extracts
from .stages import CLEAN_EVENTS_SQL, valid_events

#: Kinds of activity, in the order that they take at the same moment.
KINDS = ("version", "task_created", "stage", "task_completed")


def activities(applications: DataFrame, review_tasks: DataFrame, case_events: DataFrame) -> DataFrame:
    """Every activity of an application once: app_id, happened_at, kind, activity, source_id, actor.

    Repeated extract rows may still occur here. Rows without an application or
    time tell of no activity that could be placed.
    """

    def of(rows: DataFrame, kind: str, at: str, activity: str | Column, source: str, actor: str | Column) -> DataFrame:
        what = F.col(activity) if isinstance(activity, str) else activity
        who = F.col(actor) if isinstance(actor, str) else actor
        return rows.where(F.col(at).isNotNull() & F.col("app_id").isNotNull()).select(
            "app_id", F.col(at).alias("happened_at"), F.lit(kind).alias("kind"), what.alias("activity"),
            F.col(source).cast("long").alias("source_id"), who.alias("actor"),
        )

    return reduce(DataFrame.unionByName, [
        of(applications, "version", "updated_at", norm_code("status"), "rev", F.lit(None).cast("string")),
        of(review_tasks, "task_created", "created_at", "task_type", "task_id", "assignee"),
        of(valid_events(case_events), "stage", "ts", "stage", "event_id", "actor"),
        of(review_tasks, "task_completed", "completed_at", "task_type", "task_id", "assignee"),
    ])


def case_timeline(applications: DataFrame, review_tasks: DataFrame, case_events: DataFrame, slice_unit: str = "day") -> DataFrame:
    """The activities of each application in order, ``seq`` counting from 1 without gaps.

    At the same moment kinds stand in the order of KINDS, then by ``source_id``.
    """
    found = activities(applications, review_tasks, case_events).withColumn(SLICE, slice_of("happened_at", slice_unit))
    # Copies share application and day, so one shuffle serves dropping them and numbering.
    once = found.repartition("app_id", SLICE).distinct()
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return numbered(once, ["app_id"], SLICE, ["happened_at", place, "source_id"], "seq").select(
        "app_id", "seq", "happened_at", "kind", "activity", "source_id", "actor"
    )


def store_case_timeline(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Build the timeline of the extracts, store it at ``path`` and return the stored rows."""
    x = Extracts(spark, tables_dir)
    case_timeline(x.applications, x.review_tasks, x.case_events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def case_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_case_timeline(spark, tables_dir, fresh_dir(spark, "case_timeline"))


# DuckDB statement that orders whole applications at once.
CASE_TIMELINE_SQL = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}),
a AS (
  SELECT DISTINCT app_id, updated_at AS happened_at, 0 AS k, 'version' AS kind, upper(trim(status)) AS activity,
         rev::BIGINT AS source_id, NULL::VARCHAR AS actor FROM applications
  UNION ALL SELECT app_id, created_at, 1, 'task_created', task_type, task_id, assignee FROM review_tasks
  UNION ALL SELECT ce.app_id, ce.ts, 2, 'stage', ce.stage, ce.event_id, e.actor
            FROM ce JOIN (SELECT event_id, any_value(actor) AS actor FROM case_events GROUP BY 1) e USING (event_id)
  UNION ALL SELECT app_id, completed_at, 3, 'task_completed', task_type, task_id, assignee FROM review_tasks WHERE completed_at IS NOT NULL)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY happened_at, k, source_id) AS seq,
       happened_at, kind, activity, source_id, actor FROM a
"""
