"""Forecast, competition, development, timeline and repair on hand-built rows."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casebook.functions.sequence import numbered
from casebook.operators import backlog, cases, competition, forecast, recorded, repair, timeline, volume
from casebook.sources.extracts import SCHEMAS, Extracts

from .test_case_fixture import COLS

D, T = dt.date, dt.datetime


def usable(spark, rows):
    """Cases from (case_id, party_id, broker_id, product_code, opened_on, closed_on)."""
    full = [(i, party, broker, product, "BROKER", opened, closed, "ACCEPTED" if closed else "IN_REVIEW", None, None, None) for i, party, broker, product, opened, closed in rows]
    return spark.createDataFrame(full, COLS).withColumn("quality", cases.quality_flag())


def headers(spark, rows):
    """Header versions from (app_id, rev, updated_at, received_at, status, sum_insured)."""
    full = [(i, rev, at, 1, None, "DIRECT", "P", received, status, amount, None) for i, rev, at, received, status, amount in rows]
    return spark.createDataFrame(full, SCHEMAS["applications"])


def test_forecast_equals_direct_product(spark):
    day = D(2024, 12, 31)
    ago = lambda n: day - dt.timedelta(days=n)
    # Product A: closed after 10 (twice), 40 and 70 days, open for 0, 20, 40 and 70 days. B: the oldest all closed.
    closed = [("A", 300, 10), ("A", 200, 10), ("A", 100, 40), ("A", 90, 70), ("B", 100, 50), ("B", 99, 50)]
    rows = [(p, ago(a), ago(a - t)) for p, a, t in closed] + [("A", ago(a), None) for a in (0, 20, 40, 70)] + [("B", ago(5), D(2025, 1, 3)), ("C", ago(1), ago(1)), ("A", D(2025, 1, 1), None)]
    got = {(r.product_code, r.horizon_days): (r.n_open, r.expected_closed) for r in forecast.closure_forecast(
        usable(spark, [(i, 1, None, p, o, c) for i, (p, o, c) in enumerate(rows)]), day).collect()}
    # Steps of A: 8 lasted 0 days, 7 lasted 10, of which 2 closed, and so on.
    steps = {10: 1 - 2 / 7, 40: 1 - 1 / 4, 70: 1 - 1 / 2}
    s = lambda t: math.prod(f for u, f in steps.items() if u <= t)
    for h in (30, 60, 90):
        assert got["A", h] == (4, pytest.approx(sum(1 - s(a + h) / s(a) for a in (0, 20, 40, 70)), abs=1e-6))
    assert [got["B", h] for h in (30, 60, 90)] == [(1, 0.0), (1, 1.0), (1, 1.0)]
    assert len(got) == 6


def test_competition_equals_all_pairs_for_a_common_applicant(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        opened = D(2024, 1, 1) + dt.timedelta(days=draw.randrange(400))
        closed = draw.choice([None, opened, opened + dt.timedelta(days=draw.randrange(1, 90))])
        rows.append((i, 7 if i < 350 else draw.choice([None, 8, 9]), draw.choice([None, 1, 2, 3]), draw.choice("PQ"), opened, closed))
    table = usable(spark, rows)
    want = set()
    for a in rows:
        for b in rows:
            same = a[1] is not None and a[1] == b[1] and a[3] == b[3] and None not in (a[2], b[2]) and a[2] != b[2]
            ends = [x[5] for x in (a, b) if x[5]]
            if same and (a[4], a[0]) < (b[4], b[0]) and b[4] < min(ends, default=D.max):
                want.add((a[0], b[0], a[1], a[3], a[2], b[2], b[4], min(ends, default=None)))
    found = competition.competing_submissions(table)
    assert want and sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_development_shows_revisions_when_they_became_known(spark):
    jan, feb = T(2024, 1, 5), T(2024, 2, 3)
    rows = [
        (1, 1, T(2024, 1, 31, 23, 59, 59), jan, "RECEIVED", Decimal("10.00")), (1, 2, T(2024, 3, 1), jan, "ACCEPTED", Decimal("15.00")),
        (2, 2, T(2024, 2, 2), jan, "RECEIVED", None), (2, 1, T(2024, 4, 2), jan, "RECEIVED", Decimal("99.00")),
        (3, 1, T(2024, 2, 9), feb, "DECLINED", Decimal("7.00")), (4, 1, T(2024, 5, 1), None, "RECEIVED", Decimal("1.00")),
    ]
    table = headers(spark, rows + rows[:2])
    got = {(r.month.month, r.known_at.month): (r.n_cases, float(r.total_amount)) for r in recorded.volume_development(table).collect()}
    assert got == {
        (1, 1): (1, 10), (1, 2): (2, 10), (1, 3): (2, 15), (1, 4): (2, 15), (1, 5): (2, 15),
        (2, 2): (1, 7), (2, 3): (1, 7), (2, 4): (1, 7), (2, 5): (1, 7),
    }
    bridge = [tuple(float(x) for x in r[1:]) for r in recorded.open_amount_bridge(table).orderBy("month").collect()]
    # opening, added, revised, accepted, declined, withdrawn, closing
    assert bridge == [(0, 10, 0, 0, 0, 0, 10), (10, 7, 0, 0, 7, 0, 10), (10, 0, 5, 15, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0), (0, 1, 0, 0, 0, 0, 1)]


def test_last_known_volume_equals_monthly_volume(spark, small_dir):
    x = Extracts(spark, small_dir)
    known = recorded.volume_development(x.applications)
    last = known.agg(F.max("known_at")).first()[0]
    rows = lambda df: sorted(tuple(r) for r in df.select("month", "n_cases", "total_amount").collect())
    assert rows(known.where(F.col("known_at") == last)) == rows(volume.monthly_volume(cases.load_cases(spark, small_dir)))


def test_timeline_places_same_moment_by_kind_and_counts_copies_once(spark):
    at = T(2024, 1, 1, 12)
    apps = headers(spark, [(1, 10, at, at, " received ", None)] * 2 + [(1, 9, at, at, "RECEIVED", None)])
    tasks = spark.createDataFrame([(5, 1, "PRICING", "rv-1", at, at, "DONE"), (6, 2, "PRICING", None, at, None, None)], SCHEMAS["review_tasks"])
    events = [(3, 1, at, "triage", "portal", "core", at, None)] * 2 + [(4, 1, at - dt.timedelta(days=9), "SUBMITTED", None, "core", at, None), (7, None, at, "TRIAGE", None, "core", at, None)]
    got = timeline.case_timeline(apps, tasks, spark.createDataFrame(events, SCHEMAS["case_events"])).orderBy("app_id", "seq").collect()
    assert [(r.app_id, r.seq, r.kind, r.activity, r.source_id, r.actor) for r in got] == [
        (1, 1, "stage", "SUBMITTED", 4, None), (1, 2, "version", "RECEIVED", 9, None), (1, 3, "version", "RECEIVED", 10, None),
        (1, 4, "task_created", "PRICING", 5, "rv-1"), (1, 5, "stage", "TRIAGE", 3, "portal"), (1, 6, "task_completed", "PRICING", 5, "rv-1"),
        (2, 1, "task_created", "PRICING", 6, None),
    ]


def test_numbers_run_on_across_slices(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), (F.col("id") / 100).cast("int").alias("part"), "id")
    got = numbered(rows, ["k"], "part", ["id"], "n").collect()
    assert all(r.n == r.id // 3 + 1 for r in got) and len(got) == 1000


def test_repair_takes_the_last_unbroken_run_of_decisions(spark):
    opened = T(2024, 1, 10)
    version = lambda app, rev, day, status: (app, rev, T(2024, 1, day), opened, status, None)
    apps = headers(spark, [
        # 1 was reopened after its first decision; 2 was decided before it was opened; 3 too, with nothing in the log.
        version(1, 1, 11, "ACCEPTED"), version(1, 2, 12, "IN_REVIEW"), version(1, 3, 13, " declined"), version(1, 4, 20, "WITHDRAWN"),
        version(2, 1, 5, "ACCEPTED"), version(3, 1, 5, "ACCEPTED"), version(4, 1, 11, "IN_REVIEW"),
    ] + [version(1, 3, 13, " declined")])
    tasks = spark.createDataFrame([(1, 2, "PRICING", None, opened, T(2024, 1, 2), "DONE")], SCHEMAS["review_tasks"])
    events = [(1, 2, T(2024, 1, 14), "issued ", None, "core", opened, None), (2, 2, T(2024, 1, 30), "TRIAGE", None, "core", opened, None)]
    built = cases.build_cases(apps, tasks, spark.createDataFrame([], SCHEMAS["applicants"]))
    repairs = repair.closing_date_repair(built, apps, spark.createDataFrame(events, SCHEMAS["case_events"]))
    got = {r.case_id: (r.quality, r.header_date, r.log_date, r.repaired_on, r.source) for r in repairs.collect()}
    assert got == {
        1: ("missing_close_date", D(2024, 1, 13), None, D(2024, 1, 13), "applications"),
        2: ("closed_before_opened", D(2024, 1, 5), D(2024, 1, 14), D(2024, 1, 14), "case_events"),
        3: ("missing_close_date", D(2024, 1, 5), None, None, None),
    }
    repaired = repair.with_repaired_dates(built, repairs)
    assert repaired.columns == built.columns
    assert [tuple(r) for r in backlog.month_end_backlog(repaired).select("n_opened", "n_closed", "backlog").collect()] == [(3, 2, 1)]
