"""Consecutive events per key without gathering a whole key in one task.

One application of the stage log may hold a large share of all events. A window
partitioned by the application alone would sort all of its events in a single
task, so the ordering work is split by time slice instead (the event's day):

1. Within each (key, slice), a window ordered by (ts, event_id) pairs every
   event with its successor; repeated copies of an event sit next to each other
   there and are dropped in the same pass.
2. Each (key, slice) is reduced to its first and last event. A window over these
   rows, one per slice, links the last event of a slice to the first event of
   the key's next slice.

The second window is bounded by the number of slices a key spans, not by its
event count. Slices are days by default; ``slice_unit="hour"`` splits a key
finer when a single day of it is still too much for one task. Both steps use the same partitioning, so the pairing costs one
shuffle of the events plus one shuffle of the per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def slice_of(ts: str = "ts", unit: str = "day") -> F.Column:
    """The time slice of a timestamp: its date, or its start for a finer ``unit``."""
    if unit == "day":
        return F.to_date(F.col(ts))
    return F.date_trunc(unit, F.col(ts))


def ordered_unique(events: DataFrame, key: str = "app_id", ts: str = "ts", uid: str = "event_id",
                   slice_unit: str = "day") -> DataFrame:
    """Events with a ``_slice`` column, one row per ``uid``, sorted per (key, slice)."""
    w = Window.partitionBy(key, SLICE).orderBy(ts, uid)
    e = events.withColumn(SLICE, slice_of(ts, slice_unit))
    prev = F.lag(uid).over(w)
    return e.withColumn("_prev_uid", prev).where(
        F.col("_prev_uid").isNull() | (F.col("_prev_uid") != F.col(uid))
    ).drop("_prev_uid")


def consecutive_pairs(
    events: DataFrame,
    carry: Sequence[str],
    key: str = "app_id",
    ts: str = "ts",
    uid: str = "event_id",
    slice_unit: str = "day",
) -> DataFrame:
    """Every event followed by another of the same key, with that next event.

    Returns ``key, prev, next`` where ``prev`` and ``next`` are structs of
    ``ts, uid`` and the ``carry`` columns. Events repeated with the same ``uid``
    count once.
    """
    fields = [ts, uid, *carry]
    w = Window.partitionBy(key, SLICE).orderBy(ts, uid)
    ev = F.struct(*fields)
    e = ordered_unique(events, key, ts, uid, slice_unit).withColumn("next", F.lead(ev).over(w))
    within = e.where(F.col("next").isNotNull()).select(key, ev.alias("prev"), "next")
    # Both branches read the same sorted, partitioned events, so Spark reuses
    # the one shuffle; the slice summary needs no further exchange.
    ends = e.groupBy(key, SLICE).agg(F.min(ev).alias("_head"), F.max(ev).alias("_tail"))
    by_slice = Window.partitionBy(key).orderBy(SLICE)
    across = (
        ends.withColumn("next", F.lead("_head").over(by_slice))
        .where(F.col("next").isNotNull())
        .select(key, F.col("_tail").alias("prev"), "next")
    )
    return within.unionByName(across)


def running_total(rows: DataFrame, keys: Sequence[str], part: str, order: Sequence[str | F.Column], value: str | F.Column, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` up to each row of its key, without sorting a whole key in one task.

    ``part`` is a column that cuts a key into runs: every row of a run sorts
    before the rows of later runs (a time slice, a range partition). Sums run
    inside each run in the given ``order`` and are moved up by the key's earlier
    runs, which are added up over one row per run. Rows with a null in ``keys``
    or ``part`` are left out. ``rows`` is read twice, so pass a stored table where
    that is dear, unless both readings can share a shuffle.
    """
    runs = [*keys, part]
    rows = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in runs))
    so_far = Window.partitionBy(*runs).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*runs).agg(F.sum(value).alias("_sum")).select(*runs, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = rows.withColumn(name, F.sum(value).over(so_far))
    return inside.join(starts, runs).withColumn(name, F.col("_start") + F.col(name)).select(*rows.columns, name)


def numbered(rows: DataFrame, keys: Sequence[str], part: str, order: Sequence[str | F.Column], name: str) -> DataFrame:
    """``rows`` with ``name`` counting 1, 2, ... within ``keys``, under the terms of ``running_total``."""
    return running_total(rows, keys, part, order, F.lit(1), name)
