"""Alerts for applications that have not moved for a while, from the stage log read as a stream.

A gap of more than ``days`` days cannot lie inside a span of ``days`` days, so the
first and the last event of each application in each such span tell all of its
gaps. Only these are kept. They are minima and maxima, so redelivered events,
late ones and the cut into batches leave the same result, and an application
holds a few rows however many events it has.

Time is the latest event seen, of any application: an alert is raised as soon as
that passes the limit, without waiting for the application itself. So a batch can
change the alerts of the applications in it, and of those whose limit passes with
it; only these are worked out again. Each batch writes only what it changes about
the alerts, which is also the list to notify people from; a batch that is repeated
after a stop replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import FINAL_STAGES
from ..operators.stages import CLEAN_EVENTS_SQL, valid_events
from .events import read_event_stream, run_batches
from .keyed import read_or_empty

EVENT = "struct<ts: timestamp_ntz, event_id: bigint, stage: string>"
SPAN_SCHEMA = f"app_id long, span int, first {EVENT}, last {EVENT}, batch long"
CHANGE_SCHEMA = "app_id long, stalled_since timestamp_ntz, stage string, resumed_at timestamp_ntz, change string, batch long"
#: Every so many batches one stores the spans of all earlier ones with its own, so that few folders are read.
MERGE_EVERY = 16


def _spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def event_spans(case_events: DataFrame, days: int) -> DataFrame:
    """The first and the last clean event of each application in each span of ``days`` days."""
    span = F.floor(F.unix_date(F.to_date("ts")) / days).cast("int")
    events = valid_events(case_events).select("app_id", span.alias("span"), F.struct("ts", "event_id", "stage").alias("event"))
    return events.groupBy("app_id", "span").agg(F.min("event").alias("first"), F.max("event").alias("last"))


def _later(ts: Column, days: int) -> Column:
    return ts + F.make_dt_interval(F.lit(days))


def latest_event(spans: DataFrame) -> Column:
    """The time of the latest event of all, as a literal; null without events."""
    latest = spans.agg(F.max("last.ts")).first()[0]
    return F.lit(str(latest) if latest else None).cast("timestamp_ntz")


def affected(kept: DataFrame, new: DataFrame, before: Column, now: Column, days: int) -> DataFrame:
    """The app_id of every application whose alerts may change, perhaps repeated.

    These are the applications of ``new``, and those of ``kept`` with an event that
    became older than ``days`` days as the latest event moved from ``before`` to ``now``.
    """
    limit = F.make_dt_interval(F.lit(days))
    due = kept.where((F.col("last.ts") >= before - limit) & (F.col("last.ts") < now - limit))
    return new.select("app_id").unionByName(due.select("app_id"))


def stalls(spans: DataFrame, now: Column, days: int) -> DataFrame:
    """(app_id, stalled_since, stage, resumed_at) of every gap of more than ``days`` days after an open stage.

    ``spans`` may hold several rows for a span. The gap after an application's
    last event counts up to ``now``.
    """
    resumed = F.lead("first.ts").over(Window.partitionBy("app_id").orderBy("span"))
    gaps = _spans(spans).select("app_id", F.col("last.ts").alias("stalled_since"), F.col("last.stage").alias("stage"), resumed.alias("resumed_at"))
    return gaps.where(~F.col("stage").isin(*FINAL_STAGES) & (F.coalesce("resumed_at", now) > _later(F.col("stalled_since"), days)))


def current_alerts(changes: DataFrame) -> DataFrame:
    """What the newest change of each alert says, without withdrawn alerts."""
    newest = changes.groupBy("app_id", "stalled_since").agg(F.max_by(F.struct("stage", "resumed_at", "change"), "batch").alias("a"))
    return newest.where("a.change <> 'withdrawn'").select("app_id", "stalled_since", "a.stage", "a.resumed_at")


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts ``raised``, ``corrected`` or ``withdrawn`` between two states."""
    old, new = F.struct("b.stage", "b.resumed_at"), F.struct("n.stage", "n.resumed_at")
    both = before.alias("b").join(now.alias("n"), ["app_id", "stalled_since"], "full")
    change = F.when(F.col("b.stage").isNull(), "raised").when(F.col("n.stage").isNull(), "withdrawn").when(old != new, "corrected")
    return both.select("app_id", "stalled_since", new["stage"].alias("stage"), new["resumed_at"].alias("resumed_at"), change.alias("change")).where(
        "change IS NOT NULL"
    )


def stalled_case_alerts(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_batch: int = 1, days: int = 30) -> DataFrame:
    """One alert for each time an application stood still for more than ``days`` days in an open stage.

    Keeps ``store/spans`` and ``store/changes`` current from the stage-log files
    landing in ``source`` and returns the alerts that stand: app_id, stage,
    stalled_since, alert_at, resumed_at (null while nothing has followed). A late
    event shortens, splits or ends the alerts it falls into.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = event_spans(batch, days)
        earlier = F.col("batch") < batch_id
        # The newest merged folder before this batch holds all that came before it.
        merged = max(0, (batch_id - 1) // MERGE_EVERY * MERGE_EVERY)
        kept = read_or_empty(spark, f"{store}/spans", SPAN_SCHEMA).where(earlier & (F.col("batch") >= merged)).drop("batch")
        own = _spans(kept.unionByName(new)) if batch_id % MERGE_EVERY == 0 else new
        own.write.mode("overwrite").parquet(f"{store}/spans/batch={batch_id}")
        own = spark.read.schema(new.schema).parquet(f"{store}/spans/batch={batch_id}")

        before = latest_event(kept)
        now = F.greatest(before, latest_event(own))
        apps = affected(kept, own, before, now, days)
        known = kept.unionByName(own).join(apps, "app_id", "left_semi")
        alerts = current_alerts(read_or_empty(spark, f"{store}/changes", CHANGE_SCHEMA).where(earlier).join(apps, "app_id", "left_semi"))
        alert_changes(alerts, stalls(known, now, days)).write.mode("overwrite").parquet(f"{store}/changes/batch={batch_id}")

    stream = read_event_stream(spark, source, max_files_per_batch).select("app_id", "ts", "event_id", "stage")
    run_batches(stream, checkpoint, handle, read_once=True)
    alerts = current_alerts(read_or_empty(spark, f"{store}/changes", CHANGE_SCHEMA))
    return alerts.select("app_id", "stage", "stalled_since", _later(F.col("stalled_since"), days).alias("alert_at"), "resumed_at")


STALLED_CASE_ALERTS_SQL = f"""
WITH e AS (
  SELECT app_id, stage, ts, lead(ts) OVER (PARTITION BY app_id ORDER BY ts, event_id) AS resumed_at, max(ts) OVER () AS latest
  FROM ({CLEAN_EVENTS_SQL})
)
SELECT app_id, stage, ts AS stalled_since, ts + INTERVAL 30 DAY AS alert_at, resumed_at
FROM e
WHERE stage NOT IN ('ISSUED', 'DECLINED', 'WITHDRAWN') AND coalesce(resumed_at, latest) > ts + INTERVAL 30 DAY
"""
