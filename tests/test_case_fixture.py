"""Edge cases of the cases-based reports on a hand-written eight-case table."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casebook.operators import backlog, cases, periods, turnaround, volume

D = dt.date
COLS = "case_id long, party_id long, broker_id long, product_code string, channel string, opened_on date, closed_on date, status string, amount decimal(18,2), segment string, region_code string"

ROWS = [
    (1, 10, None, "P1", "DIRECT", D(2023, 12, 31), D(2024, 1, 1), "ACCEPTED", Decimal("100.00"), "A", "N"),
    (2, 10, None, "P1", "DIRECT", D(2024, 1, 1), D(2024, 1, 31), "ACCEPTED", Decimal("200.00"), "A", "N"),
    (3, 11, None, "P2", "DIRECT", D(2024, 1, 31), D(2024, 3, 2), "DECLINED", Decimal("200.00"), "B", "S"),
    (4, 12, None, "P2", "DIRECT", D(2024, 1, 15), None, "IN_REVIEW", None, None, "S"),
    (5, 11, None, "P1", "DIRECT", D(2024, 3, 10), D(2024, 3, 10), "ACCEPTED", Decimal("50.25"), "B", "S"),
    (6, 12, None, "P1", "DIRECT", D(2024, 3, 20), D(2024, 3, 1), "ACCEPTED", Decimal("75.00"), "A", "N"),
    (7, 13, None, "P1", "DIRECT", D(2024, 3, 31), None, "WITHDRAWN", Decimal("10.00"), "A", "N"),
    (8, 13, None, "P2", "DIRECT", None, None, "IN_REVIEW", Decimal("5.00"), "B", "S"),
]


@pytest.fixture()
def fixture_cases(spark):
    df = spark.createDataFrame(ROWS, COLS)
    return df.withColumn("quality", cases.quality_flag())


def by_month(df, *cols):
    return {r["month"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_quality_flags(fixture_cases):
    q = {r["case_id"]: r["quality"] for r in fixture_cases.collect()}
    assert [q[i] for i in range(1, 9)] == ["ok"] * 5 + ["closed_before_opened", "missing_close_date", "missing_open_date"]


def test_monthly_volume_skips_empty_months(fixture_cases):
    got = by_month(volume.monthly_volume(fixture_cases), "n_cases", "total_amount")
    assert got == {
        D(2023, 12, 1): (1, Decimal("100.00")),
        D(2024, 1, 1): (3, Decimal("400.00")),
        D(2024, 3, 1): (3, Decimal("135.25")),
    }


def test_period_comparison_fills_gaps(fixture_cases):
    pc = periods.period_comparison(volume.monthly_volume(fixture_cases)).where(F.col("measure") == "n_cases")
    got = by_month(pc, "value", "mom_change", "ytd")
    assert got == {
        D(2023, 12, 1): (1.0, None, 1.0),
        D(2024, 1, 1): (3.0, 2.0, 3.0),
        D(2024, 2, 1): (0.0, -1.0, 3.0),
        D(2024, 3, 1): (3.0, None, 6.0),
    }


def test_turnaround_quantiles(fixture_cases):
    got = by_month(turnaround.monthly_turnaround(fixture_cases), "n_closed", "median_days", "p90_days", "share_on_target")
    assert got[D(2024, 1, 1)][:1] == (2,)
    assert got[D(2024, 1, 1)][1:3] == pytest.approx((15.5, 27.1))
    assert got[D(2024, 1, 1)][3] == 1.0
    assert got[D(2024, 3, 1)][1:3] == pytest.approx((15.5, 27.9))
    assert got[D(2024, 3, 1)][3] == 0.5
    assert set(got) == {D(2024, 1, 1), D(2024, 3, 1)}


def test_month_end_backlog_flows(fixture_cases):
    got = by_month(backlog.month_end_backlog(fixture_cases), "n_opened", "n_closed", "backlog")
    assert got == {
        D(2023, 12, 1): (1, 0, 1),
        D(2024, 1, 1): (3, 2, 2),
        D(2024, 2, 1): (0, 0, 2),
        D(2024, 3, 1): (1, 2, 1),
    }


def test_backlog_aging_leap_day(fixture_cases):
    got = {r["age_bucket"]: r["n_cases"] for r in backlog.backlog_aging(fixture_cases, D(2024, 2, 29)).collect()}
    assert got == {"0-30": 1, "31-60": 1}


def test_breakdown_levels_tell_nulls_from_subtotals(fixture_cases):
    rows = volume.monthly_breakdown(fixture_cases).where(F.col("month") == D(2024, 1, 1)).collect()
    got = {(r["level"], r["region_code"], r["segment"]): r["n_cases"] for r in rows}
    assert got[(0, None, None)] == 3
    assert got[(1, "S", None)] == 2
    assert got[(2, "S", None)] == 1
    assert got[(2, "S", "B")] == 1


def test_top_parties_ties_go_to_lower_party(fixture_cases):
    rows = volume.monthly_top_parties(fixture_cases).where(F.col("month") == D(2024, 1, 1)).orderBy("rank").collect()
    assert [(r["rank"], r["party_id"]) for r in rows] == [(1, 10), (2, 11), (3, 12)]
    assert rows[2]["total_amount"] == Decimal("0.00")


def test_cohort_closure_never_falls(fixture_cases):
    rows = backlog.cohort_closure(fixture_cases).where(F.col("cohort") == D(2024, 1, 1)).orderBy("months_after").collect()
    assert [r["n_closed"] for r in rows] == [1, 1, 2]
    assert all(r["n_cohort"] == 3 for r in rows)


def test_build_cases_from_raw_rows(spark):
    ts = dt.datetime
    # Made-up extract rows: an exact repeat, an older version arriving late, a
    # lower-case status with a trailing space, an unknown party and no tasks.
    apps = spark.createDataFrame(
        [
            (1, 1, ts(2024, 1, 2), 10, None, "DIRECT", "P1", ts(2024, 1, 1, 23, 59), "RECEIVED", Decimal("5.00"), None),
            (1, 2, ts(2024, 2, 2), 10, None, "DIRECT", "P1", ts(2024, 1, 1, 23, 59), "accepted ", Decimal("7.00"), None),
            (1, 2, ts(2024, 2, 2), 10, None, "DIRECT", "P1", ts(2024, 1, 1, 23, 59), "accepted ", Decimal("7.00"), None),
            (2, 1, ts(2024, 3, 1), 99, 5, "BROKER", "P2", None, "DECLINED", None, "note"),
        ],
        "app_id long, rev int, updated_at timestamp_ntz, party_id long, broker_id long, channel string, product_code string, received_at timestamp_ntz, status string, sum_insured decimal(18,2), notes string",
    )
    tasks = spark.createDataFrame(
        [(100, 1, "DOC_CHECK", "rv-1", ts(2024, 1, 2), ts(2024, 1, 20), "DONE"),
         (101, 1, "SIGN_OFF", None, ts(2024, 1, 3), None, None)],
        "task_id long, app_id long, task_type string, assignee string, created_at timestamp_ntz, completed_at timestamp_ntz, outcome string",
    )
    parties = spark.createDataFrame(
        [(10, "PERSON", "A", "Retail", "T01", None, ts(2020, 1, 1))],
        "party_id long, party_type string, display_name string, segment string, region_code string, birth_date date, created_at timestamp_ntz",
    )
    got = {r["case_id"]: r for r in cases.build_cases(apps, tasks, parties).collect()}
    assert set(got) == {1, 2}
    assert got[1]["status"] == "ACCEPTED" and got[1]["amount"] == Decimal("7.00")
    assert got[1]["opened_on"] == D(2024, 1, 1) and got[1]["closed_on"] == D(2024, 1, 20)
    assert got[1]["segment"] == "Retail" and got[1]["quality"] == "ok"
    assert got[2]["segment"] is None and got[2]["quality"] == "missing_open_date"


def test_trimming_keeps_running_totals(fixture_cases):
    got = by_month(backlog.month_end_backlog(fixture_cases, start=D(2024, 2, 1)), "backlog")
    assert got == {D(2024, 2, 1): (2,), D(2024, 3, 1): (1,)}
    pc = periods.period_comparison(volume.monthly_volume(fixture_cases), start=D(2024, 2, 1), end=D(2024, 2, 1))
    assert {(r["measure"], r["ytd"]) for r in pc.collect()} == {("n_cases", 3.0), ("total_amount", 400.0)}


def test_audit_sample_draws_cases_evenly(spark):
    from functools import reduce

    from pyspark.sql import DataFrame

    rows = [(i, 1, None, "P1", "DIRECT", D(2024, 1, 1), D(2024, 2, 1 + i), "ACCEPTED", Decimal("1.00"), "A", "N")
            for i in range(10)]
    decided = spark.createDataFrame(rows, COLS).withColumn("quality", cases.quality_flag()).cache()
    draws = reduce(DataFrame.unionByName, [
        turnaround.audit_sample(decided, seed=s, per_month=2).select("case_id") for s in range(100)
    ])
    counts = {r["case_id"]: r["count"] for r in draws.groupBy("case_id").count().collect()}
    # 100 draws of 2 out of 10: each case is expected 20 times (sd 4).
    assert set(counts) == set(range(10))
    assert all(5 <= n <= 35 for n in counts.values()), counts
    assert sum(counts.values()) == 200
