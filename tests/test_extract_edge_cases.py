"""Edge cases of the extract-level reports on hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from casebook.operators import tasks, validation

T = dt.datetime
D = dt.date
APP = "app_id long, rev int, updated_at timestamp_ntz, party_id long, broker_id long, channel string, product_code string, received_at timestamp_ntz, status string, sum_insured decimal(18,2), notes string"
TASK = "task_id long, app_id long, task_type string, assignee string, created_at timestamp_ntz, completed_at timestamp_ntz, outcome string"


def _app(app_id, rev, updated, status, amount="1.00", party=1, broker=None, product="P1", received=T(2024, 1, 1)):
    return (app_id, rev, updated, party, broker, "DIRECT", product, received, status,
            None if amount is None else Decimal(amount), None)


def test_snapshot_takes_greatest_rev_written_before_month_end(spark):
    rows = [
        _app(1, 1, T(2024, 1, 5), "RECEIVED"),
        _app(1, 3, T(2024, 3, 2), "accepted "),
        _app(1, 2, T(2024, 3, 20), "IN_REVIEW"),  # an older version written later
        _app(1, 2, T(2024, 3, 20), "IN_REVIEW"),  # an exact repeat
        _app(2, 1, T(2024, 2, 10), "RECEIVED"),
    ]
    got = {(r["month"], r["status"]): r["n_cases"]
           for r in validation.monthly_status_snapshot(spark.createDataFrame(rows, APP)).collect()}
    assert got == {
        (D(2024, 1, 1), "RECEIVED"): 1,
        (D(2024, 2, 1), "RECEIVED"): 2,
        (D(2024, 3, 1), "ACCEPTED"): 1,
        (D(2024, 3, 1), "RECEIVED"): 1,
    }


def test_task_throughput_back_dated_completion_is_never_open(spark):
    rows = [
        (1, 9, "DOC_CHECK", "rv-1", T(2024, 3, 10), T(2024, 1, 5), "DONE"),   # completed before created
        (2, 9, "DOC_CHECK", "rv-1", T(2024, 1, 10), T(2024, 3, 1), "DONE"),
        (3, 9, "PRICING", None, T(2024, 2, 1), None, None),
    ]
    got = {(r["month"], r["task_type"]): (r["n_created"], r["n_completed"], r["n_open_end"])
           for r in tasks.task_throughput(spark.createDataFrame(rows, TASK)).collect()}
    assert got == {
        (D(2024, 1, 1), "DOC_CHECK"): (1, 1, 1),
        (D(2024, 2, 1), "DOC_CHECK"): (0, 0, 1),
        (D(2024, 3, 1), "DOC_CHECK"): (1, 1, 0),
        (D(2024, 1, 1), "PRICING"): (0, 0, 0),
        (D(2024, 2, 1), "PRICING"): (1, 0, 1),
        (D(2024, 3, 1), "PRICING"): (0, 0, 1),
    }


def test_header_validation_tells_copies_from_conflicts(spark):
    rows = [
        _app(1, 1, T(2024, 1, 1), "RECEIVED"),
        _app(1, 1, T(2024, 1, 1), "RECEIVED"),
        _app(1, 1, T(2024, 1, 1), "RECEIVED"),
        _app(2, 1, T(2024, 1, 1), "RECEIVED", amount="5.00"),
        _app(2, 1, T(2024, 1, 1), "RECEIVED", amount="6.00"),
        _app(3, 1, T(2024, 1, 1), "Bogus", amount=None, party=None, broker=77, product="PX", received=None),
        _app(4, 1, T(2024, 1, 1), "DECLINED", amount="0.00", party=99),
    ]
    apps = spark.createDataFrame(rows, APP)
    parties = spark.createDataFrame([(1, "PERSON", "A", "Retail", "T01", None, T(2020, 1, 1))],
                                    "party_id long, party_type string, display_name string, segment string, region_code string, birth_date date, created_at timestamp_ntz")
    products = spark.createDataFrame([("P1", "x", "y", D(2020, 1, 1))], "product_code string, product_name string, line_of_business string, launched_on date")
    brokers = spark.createDataFrame([(5, "b", "T01", "GOLD", D(2020, 1, 1), True)], "broker_id long, broker_name string, region_code string, tier string, onboarded_on date, active boolean")
    got = {r["rule"]: r["n_rows"] for r in validation.header_validation(apps, parties, products, brokers).collect()}
    assert got == {
        "duplicate_rows": 2, "conflicting_versions": 1, "missing_received": 1, "missing_party": 1,
        "unknown_party": 1, "unknown_product": 1, "unknown_broker": 1, "unknown_status": 1,
        "missing_amount": 1, "nonpositive_amount": 1,
    }


def test_versions_a_microsecond_apart_conflict(spark):
    app = spark.createDataFrame([(1, 1, None, 1, 1, "web", "P", None, "open", None, None)], APP)
    apps = app.withColumn("updated_at", F.expr("explode(array(timestamp_ntz'2024-01-01 00:00:00.000001', timestamp_ntz'2024-01-01 00:00:00.000002'))"))
    parties, products, brokers = (spark.createDataFrame([], f"{c} string") for c in ("party_id", "product_code", "broker_id"))
    got = {r["rule"]: r["n_rows"] for r in validation.header_validation(apps, parties, products, brokers).collect()}
    assert (got["duplicate_rows"], got["conflicting_versions"]) == (0, 1)


def test_reference_check_counts_nulls_and_orphans(spark):
    child = spark.createDataFrame([(1,), (1,), (None,), (7,)], "k long")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    r = validation.reference_check(child, "k", parent, "k", "child.k").collect()[0]
    assert (r["n_rows"], r["n_null"], r["n_orphan"]) == (4, 1, 1)


def test_instants_ignore_the_session_time_zone(spark):
    rows = [
        (1, 9, "DOC_CHECK", "rv-1", T(2025, 1, 1, 23, 30), None, None),   # 30 days 30 minutes before
        (2, 9, "DOC_CHECK", "rv-1", T(2025, 1, 2, 0, 30), None, None),    # 29 days 23.5 hours before
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = tasks.open_tasks_by_assignee(spark.createDataFrame(rows, TASK)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r["n_open"], r["n_over_30d"]) == (2, 1)
