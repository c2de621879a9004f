"""Stage-log reports: transitions, dwell times, rework, paths and lead times.

Clean events are rows with an application, a timestamp and a known stage (after
trimming and upper-casing); copies of an event_id count once. An application's
events are ordered by (ts, event_id). Consecutive pairs come from the
skew-safe pairing in :mod:`casebook.functions.sequence`, and per-application
summaries are aggregations, which combine map-side, so the application that
holds a large share of the log never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import DECISION_STAGES, FINAL_STAGES, KNOWN_STAGES, attach_one_row, month_of, norm_code, wall_clock
from ..functions.quantiles import counted_values, quantile
from ..functions.sequence import SLICE, consecutive_pairs, slice_of
from ..sources.extracts import Extracts
from .cases import CASES_SQL

REJECT_REASONS = ("missing_app_id", "missing_ts", "unknown_stage")


def reject_reason() -> F.Column:
    """First failing rule of a stage-log row, null for a clean row."""
    return (
        F.when(F.col("app_id").isNull(), "missing_app_id")
        .when(F.col("ts").isNull(), "missing_ts")
        .when(~F.coalesce(norm_code("stage").isin(*KNOWN_STAGES), F.lit(False)), "unknown_stage")
    )


def is_clean() -> F.Column:
    """The clean-row test as plain predicates, so the null tests reach the Parquet scan."""
    return F.col("app_id").isNotNull() & F.col("ts").isNotNull() & norm_code("stage").isin(*KNOWN_STAGES)


def valid_events(case_events: DataFrame) -> DataFrame:
    """Clean rows with the stage normalised; copies of an event are still present."""
    return case_events.where(is_clean()).withColumn("stage", norm_code("stage"))


def clean_events(case_events: DataFrame) -> DataFrame:
    """Clean events, one row per event_id."""
    return valid_events(case_events).dropDuplicates(["event_id"])


def stage_pairs(case_events: DataFrame, slice_unit: str = "day") -> DataFrame:
    """One row per consecutive pair of clean events of an application.

    Columns: app_id, from_stage, from_ts, to_stage, to_ts, seconds.
    """
    p = consecutive_pairs(valid_events(case_events), carry=["stage"], slice_unit=slice_unit)
    return p.select(
        "app_id",
        F.col("prev.stage").alias("from_stage"), F.col("prev.ts").alias("from_ts"),
        F.col("next.stage").alias("to_stage"), F.col("next.ts").alias("to_ts"),
        F.timestamp_diff("SECOND", F.col("prev.ts"), F.col("next.ts")).alias("seconds"),
    )


def stage_transitions(case_events: DataFrame) -> DataFrame:
    """Monthly counts and mean seconds of moves between consecutive stages."""
    return (
        stage_pairs(case_events)
        .groupBy(month_of("to_ts").alias("month"), "from_stage", "to_stage")
        .agg(F.count(F.lit(1)).alias("n_transitions"), F.avg(F.col("seconds").cast("double")).alias("avg_seconds"))
    )


def stage_dwell(case_events: DataFrame) -> DataFrame:
    """Median, p90 and longest stay in a stage, by month of leaving it."""
    stays = stage_pairs(case_events).select(month_of("to_ts").alias("month"), F.col("from_stage").alias("stage"), "seconds")
    return (
        counted_values(stays, ["month", "stage"], "seconds")
        .groupBy("month", "stage")
        .agg(
            F.sum("n").alias("n"),
            quantile("seconds", 0.5).alias("median_seconds"),
            quantile("seconds", 0.9).alias("p90_seconds"),
            F.max("seconds").cast("double").alias("max_seconds"),
        )
    )


def approx_stage_dwell_quantiles(case_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Dwell median and p90 per month and stage from a mergeable quantile sketch."""
    q = F.percentile_approx(F.col("seconds").cast("double"), [0.5, 0.9], accuracy)
    return (
        stage_pairs(case_events)
        .groupBy(month_of("to_ts").alias("month"), F.col("from_stage").alias("stage"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("month", "stage", "n", F.col("_q")[0].alias("median_seconds"), F.col("_q")[1].alias("p90_seconds"))
    )


def rework_rate(case_events: DataFrame) -> DataFrame:
    """Share of applications entering some stage more than once, by month of first event."""
    per_stage = (
        clean_events(case_events)
        .groupBy("app_id", "stage")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"))
    )
    per_app = per_stage.groupBy("app_id").agg(
        (F.max("_n") > 1).alias("_rework"), F.min("_first").alias("_first")
    )
    return (
        per_app.groupBy(month_of("_first").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_cases"), F.count_if("_rework").alias("n_rework"))
        .select("month", "n_cases", F.col("n_rework").cast("long"),
                (F.col("n_rework") / F.col("n_cases")).alias("rework_share"))
    )


def path_variants(case_events: DataFrame, sep: str = ">") -> DataFrame:
    """Frequency of whole stage paths among applications whose last stage is final.

    Paths are assembled in two levels: each (application, day) joins its own
    events (copies of an event collapse in the set), then each application joins
    its days in order. Unfinished applications leave before any event is gathered.
    """
    ev = valid_events(case_events)
    last = ev.groupBy("app_id").agg(F.max_by("stage", F.struct("ts", "event_id")).alias("_last"))
    done = last.where(F.col("_last").isin(*FINAL_STAGES)).select("app_id")
    day_parts = (
        ev.join(done, "app_id", "left_semi").withColumn(SLICE, slice_of("ts"))
        .groupBy("app_id", SLICE)
        .agg(F.array_sort(F.collect_set(F.struct("ts", "event_id", "stage"))).alias("_e"))
        .select(
            "app_id", SLICE, F.size("_e").alias("_n"),
            F.array_join(F.transform("_e", lambda x: x["stage"]), sep).alias("_part"),
        )
    )
    paths = day_parts.groupBy("app_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(SLICE, "_part"))), lambda x: x["_part"]), sep).alias("path"),
        F.sum("_n").cast("int").alias("n_stages"),
    )
    counts = paths.groupBy("path", "n_stages").agg(F.count(F.lit(1)).alias("n_cases"))
    total = counts.agg(F.sum("n_cases").alias("_total"))
    return attach_one_row(counts, total).withColumn("share", F.col("n_cases") / F.col("_total")).drop("_total")


def decision_lead_time(case_events: DataFrame) -> DataFrame:
    """Hours from first submission to the first decision at or after it, by decision month.

    Per (application, day) the first submission, the first decision and the
    first decision not before that day's first submission are aggregated; a
    window over each application's days (bounded by its span in days) then
    picks the decision that follows the application's first submission.
    """
    is_sub = F.col("stage") == "SUBMITTED"
    is_dec = F.col("stage").isin(*DECISION_STAGES)
    ev = valid_events(case_events).where(is_sub | is_dec).withColumn(SLICE, slice_of("ts"))
    w_slice = Window.partitionBy("app_id", SLICE)
    ev = ev.withColumn("_sub_slice", F.min(F.when(is_sub, F.col("ts"))).over(w_slice))
    per_slice = ev.groupBy("app_id", SLICE).agg(
        F.min(F.when(is_sub, F.col("ts"))).alias("_sub"),
        F.min(F.when(is_dec, F.col("ts"))).alias("_dec"),
        F.min(F.when(is_dec & (F.col("ts") >= F.col("_sub_slice")), F.col("ts"))).alias("_dec_after"),
    )
    w_app = Window.partitionBy("app_id")
    per_slice = per_slice.withColumn("_start", F.min("_sub").over(w_app)).withColumn(
        "_start_slice", F.min(F.when(F.col("_sub").isNotNull(), F.col(SLICE))).over(w_app)
    )
    cand = (
        F.when(F.col(SLICE) == F.col("_start_slice"), F.col("_dec_after"))
        .when(F.col(SLICE) > F.col("_start_slice"), F.col("_dec"))
    )
    per_app = (
        per_slice.groupBy("app_id")
        .agg(F.min("_start").alias("start"), F.min(cand).alias("decision"))
        .where(F.col("start").isNotNull() & F.col("decision").isNotNull())
    )
    # Aggregated on whole seconds, so the sums are exact whatever the order of
    # the rows, and turned into hours afterwards.
    sec = F.timestamp_diff("SECOND", F.col("start"), F.col("decision"))
    times = per_app.select(month_of("decision").alias("month"), sec.alias("sec"))
    return counted_values(times, ["month"], "sec").groupBy("month").agg(
        F.sum("n").alias("n_cases"),
        (F.sum(F.col("sec") * F.col("n")) / F.sum("n") / 3600.0).alias("mean_hours"),
        (quantile("sec", 0.5) / 3600.0).alias("median_hours"),
        (quantile("sec", 0.9) / 3600.0).alias("p90_hours"),
    )


def stage_at(case_events: DataFrame, before: dt.datetime) -> DataFrame:
    """Each application's stage at an instant: its latest clean event before it."""
    return (
        valid_events(case_events)
        .where(F.col("ts") < wall_clock(before))
        .groupBy("app_id")
        .agg(F.max_by("stage", F.struct("ts", "event_id")).alias("stage"))
    )


def backlog_by_current_stage(cases: DataFrame, case_events: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open usable cases at ``as_of`` counted by the stage they stood in then."""
    from .backlog import open_cases_at

    cut = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    stages = stage_at(case_events, cut).withColumnRenamed("app_id", "case_id")
    return (
        open_cases_at(cases, as_of)
        .select("case_id")
        .join(stages, "case_id", "left")
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )


def event_lateness(case_events: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """How late clean stage events arrive, by month of arrival.

    delay = ingested_at - ts. n_late counts events that arrived more than
    ``late_after_hours`` after they happened; the quantiles show how late the
    feed runs. Each event_id counts once.
    """
    delays = clean_events(case_events).select(
        month_of("ingested_at").alias("month"), F.timestamp_diff("SECOND", F.col("ts"), F.col("ingested_at")).alias("delay")
    )
    late = F.col("delay") > late_after_hours * 3600
    return (
        counted_values(delays, ["month"], "delay")
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_events"),
            F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"),
            (quantile("delay", 0.5) / 3600.0).alias("median_delay_hours"),
            (quantile("delay", 0.9) / 3600.0).alias("p90_delay_hours"),
            (F.max("delay") / 3600.0).alias("max_delay_hours"),
        )
        .withColumn("share_late", F.col("n_late") / F.col("n_events"))
    )


def referral_outcomes(cases: DataFrame, case_events: DataFrame) -> DataFrame:
    """Decisions of usable closed cases by closing month, split by whether the
    stage log shows the case was ever referred.

    The referral flag is one aggregation per application over the clean log
    (map-side combined), joined to the cases one row per key.
    """
    from .turnaround import closed_ok_cases

    referred = (
        valid_events(case_events).groupBy("app_id")
        .agg(F.max(F.col("stage") == "REFERRED").alias("referred"))
        .withColumnRenamed("app_id", "case_id")
    )
    decided = closed_ok_cases(cases).select("case_id", "month", "status")
    return (
        decided.join(referred, "case_id", "left")
        .withColumn("referred", F.coalesce("referred", F.lit(False)))
        .groupBy("month", "referred")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.count_if(F.col("status") == "ACCEPTED").alias("n_accepted"),
        )
        .withColumn("acceptance_rate", F.col("n_accepted") / F.col("n_cases"))
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Extracts(spark, tables_dir).case_events


def stage_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_transitions(_events(spark, tables_dir))


def stage_dwell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_dwell(_events(spark, tables_dir))


def approx_stage_dwell_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_stage_dwell_quantiles(_events(spark, tables_dir))


def rework_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rework_rate(_events(spark, tables_dir))


def path_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_variants(_events(spark, tables_dir))


def decision_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision_lead_time(_events(spark, tables_dir))


def referral_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .cases import load_cases

    return referral_outcomes(load_cases(spark, tables_dir), _events(spark, tables_dir))


def event_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_lateness(_events(spark, tables_dir))


def backlog_by_current_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .cases import load_cases

    return backlog_by_current_stage(load_cases(spark, tables_dir), _events(spark, tables_dir))


# DuckDB statements of the stage reports, used by the tests. They order whole
# applications with plain windows, which checks the sliced pairing.
CLEAN_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, app_id, ts, upper(trim(stage)) AS stage
FROM case_events
WHERE app_id IS NOT NULL AND ts IS NOT NULL
  AND upper(trim(stage)) IN ('SUBMITTED', 'TRIAGE', 'RISK_REVIEW', 'REFERRED', 'INFO_REQUESTED',
                             'DECISION', 'ISSUED', 'DECLINED', 'WITHDRAWN')
"""

_PAIRS = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}),
p AS (SELECT app_id, stage AS from_stage, ts AS from_ts,
             lead(stage) OVER w AS to_stage, lead(ts) OVER w AS to_ts
      FROM ce WINDOW w AS (PARTITION BY app_id ORDER BY ts, event_id)),
q AS (SELECT *, CAST(date_trunc('month', to_ts) AS DATE) AS month,
             CAST(date_diff('second', from_ts, to_ts) AS DOUBLE) AS seconds
      FROM p WHERE to_ts IS NOT NULL)
"""

STAGE_TRANSITIONS_SQL = _PAIRS + """
SELECT month, from_stage, to_stage, count(*) AS n_transitions, avg(seconds) AS avg_seconds
FROM q GROUP BY 1, 2, 3
"""

STAGE_DWELL_SQL = _PAIRS + """
SELECT month, from_stage AS stage, count(*) AS n, quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds, max(seconds) AS max_seconds
FROM q GROUP BY 1, 2
"""

REWORK_RATE_SQL = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}),
a AS (SELECT app_id, min(ts) AS first_ts, count(*) > count(DISTINCT stage) AS rework
      FROM ce GROUP BY app_id)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, count(*) AS n_cases,
       count(*) FILTER (WHERE rework) AS n_rework,
       count(*) FILTER (WHERE rework) / count(*) AS rework_share
FROM a GROUP BY 1
"""

PATH_VARIANTS_SQL = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}),
a AS (SELECT app_id, string_agg(stage, '>' ORDER BY ts, event_id) AS path, count(*) AS n_stages,
             arg_max(stage, (ts, event_id)) AS last_stage
      FROM ce GROUP BY app_id),
d AS (SELECT * FROM a WHERE last_stage IN ('ISSUED', 'DECLINED', 'WITHDRAWN'))
SELECT path, CAST(n_stages AS INTEGER) AS n_stages, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY path, n_stages
"""

DECISION_LEAD_TIME_SQL = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT app_id, min(ts) AS start FROM ce WHERE stage = 'SUBMITTED' GROUP BY app_id),
d AS (SELECT s.app_id, s.start, min(ce.ts) AS decision FROM s JOIN ce ON ce.app_id = s.app_id
      WHERE ce.stage IN ('DECISION', 'DECLINED', 'WITHDRAWN') AND ce.ts >= s.start
      GROUP BY s.app_id, s.start),
h AS (SELECT CAST(date_trunc('month', decision) AS DATE) AS month,
             date_diff('second', start, decision) / 3600.0 AS hours FROM d)
SELECT month, count(*) AS n_cases, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY month
"""

BACKLOG_BY_CURRENT_STAGE_SQL = f"""
WITH cases AS ({CASES_SQL}),
ce AS ({CLEAN_EVENTS_SQL}),
st AS (SELECT app_id, arg_max(stage, (ts, event_id)) AS stage FROM ce
       WHERE ts < TIMESTAMP '2025-01-01 00:00:00' GROUP BY app_id),
o AS (SELECT case_id FROM cases WHERE quality = 'ok' AND opened_on <= DATE '2024-12-31'
        AND (closed_on IS NULL OR closed_on > DATE '2024-12-31'))
SELECT st.stage, count(*) AS n_cases FROM o LEFT JOIN st ON st.app_id = o.case_id GROUP BY 1
"""

EVENT_LATENESS_SQL = """
WITH ce AS (
  SELECT DISTINCT ON (event_id) event_id, ts, ingested_at FROM case_events
  WHERE app_id IS NOT NULL AND ts IS NOT NULL
    AND upper(trim(stage)) IN ('SUBMITTED', 'TRIAGE', 'RISK_REVIEW', 'REFERRED', 'INFO_REQUESTED',
                               'DECISION', 'ISSUED', 'DECLINED', 'WITHDRAWN')),
d AS (SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month,
             date_diff('second', ts, ingested_at) / 3600.0 AS delay FROM ce)
SELECT month, count(*) AS n_events, count(*) FILTER (WHERE delay > 24) AS n_late,
       quantile_cont(delay, 0.5) AS median_delay_hours, quantile_cont(delay, 0.9) AS p90_delay_hours,
       max(delay) AS max_delay_hours, count(*) FILTER (WHERE delay > 24) / count(*) AS share_late
FROM d GROUP BY month
"""

REFERRAL_OUTCOMES_SQL = f"""
WITH cases AS ({CASES_SQL}),
ce AS ({CLEAN_EVENTS_SQL}),
r AS (SELECT app_id, bool_or(stage = 'REFERRED') AS referred FROM ce GROUP BY app_id),
k AS (SELECT CAST(date_trunc('month', closed_on) AS DATE) AS month, status,
             coalesce(r.referred, false) AS referred
      FROM cases LEFT JOIN r ON r.app_id = cases.case_id
      WHERE quality = 'ok' AND closed_on IS NOT NULL)
SELECT month, referred, count(*) AS n_cases, count(*) FILTER (WHERE status = 'ACCEPTED') AS n_accepted,
       count(*) FILTER (WHERE status = 'ACCEPTED') / count(*) AS acceptance_rate
FROM k GROUP BY 1, 2
"""
