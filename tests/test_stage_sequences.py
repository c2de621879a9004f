"""The sliced pairing of consecutive events against a brute-force ordering."""

import datetime as dt
import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casebook.operators import stages

SCHEMA = "event_id long, app_id long, ts timestamp_ntz, stage string, actor string, source string, ingested_at timestamp_ntz, payload string"
STAGES = ["SUBMITTED", "TRIAGE", "RISK_REVIEW", "REFERRED", "DECISION", "ISSUED", "declined ", "MIGRATED", ""]


def made_up_events(n=400, seed=7):
    """Random stage-log rows: one busy application spanning many days, copies,
    equal timestamps, month boundaries, null keys and unknown stages."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 30, 22, 0, 0)
    rows = []
    for i in range(n):
        app = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)
        ts = base + dt.timedelta(seconds=rnd.choice([0, 60, 3600, 7200, 86400, 200000]) * rnd.randint(0, 12))
        rows.append((1000 + i, app, ts, rnd.choice(STAGES), None, "core", ts, None))
    rows += rows[:25]
    rows.append((5000, None, base, "TRIAGE", None, "core", base, None))
    rows.append((5001, 3, None, "TRIAGE", None, "core", base, None))
    return rows


def brute_pairs(rows):
    df = pd.DataFrame(rows, columns=["event_id", "app_id", "ts", "stage", "a", "s", "i", "p"])
    df["stage"] = df["stage"].str.strip().str.upper()
    df = df[df.app_id.notna() & df.ts.notna() & df.stage.isin(stages.KNOWN_STAGES)]
    df = df.drop_duplicates("event_id").sort_values(["app_id", "ts", "event_id"])
    out = []
    for _, g in df.groupby("app_id"):
        recs = g.to_dict("records")
        for a, b in zip(recs, recs[1:]):
            out.append((int(a["app_id"]), a["stage"], b["stage"], int((b["ts"] - a["ts"]).total_seconds()), b["ts"].strftime("%Y-%m")))
    return sorted(out)


def test_pairs_equal_brute_force(spark):
    rows = made_up_events()
    ev = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r["app_id"], r["from_stage"], r["to_stage"], r["seconds"], r["to_ts"].strftime("%Y-%m"))
        for r in stages.stage_pairs(ev).collect()
    )
    assert got == brute_pairs(rows)


def test_hour_slices_give_the_same_pairs(spark):
    rows = made_up_events(seed=5)
    ev = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r["app_id"], r["from_stage"], r["to_stage"], r["seconds"], r["to_ts"].strftime("%Y-%m"))
        for r in stages.stage_pairs(ev, slice_unit="hour").collect()
    )
    assert got == brute_pairs(rows)


def test_transition_total_law(spark):
    rows = made_up_events(seed=11)
    ev = spark.createDataFrame(rows, SCHEMA)
    total = sum(r["n_transitions"] for r in stages.stage_transitions(ev).collect())
    clean = stages.clean_events(ev)
    assert total == clean.count() - clean.select("app_id").distinct().count()


def test_equal_timestamps_give_zero_seconds(spark):
    t = dt.datetime(2024, 5, 31, 23, 59, 59)
    rows = [(2, 9, t, "TRIAGE", None, "core", t, None), (1, 9, t, "SUBMITTED", None, "core", t, None),
            (3, 9, t + dt.timedelta(seconds=1), "RISK_REVIEW", None, "core", t, None)]
    got = {(r["month"].month, r["from_stage"], r["to_stage"]): r["avg_seconds"]
           for r in stages.stage_transitions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(5, "SUBMITTED", "TRIAGE"): 0.0, (6, "TRIAGE", "RISK_REVIEW"): 1.0}


def test_decision_lead_time_uses_decision_after_first_submission(spark):
    d = dt.datetime
    rows = [
        (1, 1, d(2024, 1, 1, 10), "DECISION", None, "core", d(2024, 1, 1), None),
        (2, 1, d(2024, 1, 1, 12), "SUBMITTED", None, "core", d(2024, 1, 1), None),
        (3, 1, d(2024, 1, 1, 12), "DECLINED", None, "core", d(2024, 1, 1), None),
        (4, 2, d(2024, 1, 5, 8), "SUBMITTED", None, "core", d(2024, 1, 1), None),
        (5, 2, d(2024, 2, 3, 8), "WITHDRAWN", None, "core", d(2024, 1, 1), None),
        (6, 3, d(2024, 1, 5, 8), "SUBMITTED", None, "core", d(2024, 1, 1), None),
    ]
    got = {r["month"].month: (r["n_cases"], r["mean_hours"]) for r in stages.decision_lead_time(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 0.0), 2: (1, 29 * 24.0)}


def test_path_variants_keep_repeats(spark):
    d = dt.datetime(2024, 1, 1)
    seq = ["SUBMITTED", "TRIAGE", "RISK_REVIEW", "REFERRED", "RISK_REVIEW", "DECISION", "ISSUED"]
    rows = [(i, 1, d + dt.timedelta(days=i), s, None, "core", d, None) for i, s in enumerate(seq)]
    rows += [(100, 2, d, "SUBMITTED", None, "core", d, None)]
    got = stages.path_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["path"], r["n_stages"], r["n_cases"], r["share"]) for r in got] == [(">".join(seq), 7, 1, 1.0)]


_event = st.tuples(
    st.integers(1, 40),                      # event_id (repeats make copies)
    st.integers(1, 3),                       # app_id
    st.integers(0, 5 * 86400),               # seconds after the base instant
    st.sampled_from(["SUBMITTED", "TRIAGE", "DECISION", " issued", "MIGRATED"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_event, min_size=1, max_size=40))
def test_pairs_property(spark, events):
    base = dt.datetime(2024, 2, 28, 12, 0, 0)
    # A copy of an event_id must be a copy of the whole row, as in the stage log.
    first = {}
    for eid, app, sec, stage in events:
        first.setdefault(eid, (eid, app, base + dt.timedelta(seconds=sec), stage, None, "core", base, None))
    rows = [first[e[0]] for e in events]
    ev = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r["app_id"], r["from_stage"], r["to_stage"], r["seconds"], r["to_ts"].strftime("%Y-%m"))
        for r in stages.stage_pairs(ev).collect()
    )
    assert got == brute_pairs(rows)
