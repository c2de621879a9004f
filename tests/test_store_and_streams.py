"""Stored reports, keyed merges and streaming jobs: reruns, replays and restarts."""

import datetime as dt
import os
import tempfile
from decimal import Decimal


from casebook.plans.reports import restate_months, write_monthly_report
from casebook.sources.store import read_monthly, write_monthly
from casebook.streaming.alerts import STALLED_CASE_ALERTS_SQL, stalled_case_alerts
from casebook.streaming.keyed import read_keyed
from casebook.streaming.events import event_ingest, streaming_stage_counts, streaming_stage_transitions
from casebook.streaming.upsert import application_upsert, upsert_headers
from casebook.operators import stages
from tests.compare import assert_same

D = dt.date
T = dt.datetime
VOL = "month date, n_cases long, total_amount decimal(28,2)"
EV = "event_id long, app_id long, ts timestamp_ntz, stage string, actor string, source string, ingested_at timestamp_ntz, payload string"
APP = "app_id long, rev int, updated_at timestamp_ntz, party_id long, broker_id long, channel string, product_code string, received_at timestamp_ntz, status string, sum_insured decimal(18,2), notes string"


def new_dir(name):
    return os.path.join(tempfile.mkdtemp(prefix="casebook-test-"), name)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_write_replaces_only_its_months(spark):
    path = new_dir("vol")
    first = spark.createDataFrame([(D(2024, 1, 1), 1, Decimal("1.00")), (D(2024, 2, 1), 2, Decimal("2.00"))], VOL)
    second = spark.createDataFrame([(D(2024, 2, 1), 5, Decimal("5.00")), (D(2024, 3, 1), 3, Decimal("3.00"))], VOL)
    write_monthly_report(first, path)
    write_monthly_report(second, path)
    again = write_monthly_report(second, path)
    assert rows(again) == [
        (D(2024, 1, 1), 1, Decimal("1.00")), (D(2024, 2, 1), 5, Decimal("5.00")), (D(2024, 3, 1), 3, Decimal("3.00")),
    ]


def test_restatement_drops_months_that_became_empty(spark):
    path = new_dir("vol")
    old = spark.createDataFrame(
        [(D(2023, 12, 1), 1, Decimal("1.00")), (D(2024, 1, 1), 2, Decimal("2.00")), (D(2024, 2, 1), 3, Decimal("3.00"))], VOL
    )
    write_monthly(old, path)
    new = spark.createDataFrame([(D(2023, 12, 1), 9, Decimal("9.00")), (D(2024, 1, 1), 4, Decimal("4.00"))], VOL)
    got = restate_months(new, path, D(2024, 1, 1), D(2024, 12, 1))
    assert rows(got) == [(D(2023, 12, 1), 1, Decimal("1.00")), (D(2024, 1, 1), 4, Decimal("4.00"))]
    assert rows(read_monthly(spark, path)) == rows(got)


def _app(app_id, rev, status, amount):
    return (app_id, rev, T(2024, 1, rev), 1, None, "DIRECT", "P1", T(2024, 1, 1), status, Decimal(amount), None)


def test_upsert_ignores_equal_and_older_revs(spark):
    path = new_dir("headers")
    upsert_headers(spark, path, spark.createDataFrame([_app(1, 2, "IN_REVIEW", "2.00"), _app(2, 1, "RECEIVED", "1.00")], APP))
    upsert_headers(spark, path, spark.createDataFrame([_app(1, 1, "RECEIVED", "1.00"), _app(2, 3, "ACCEPTED", "3.00")], APP))
    upsert_headers(spark, path, spark.createDataFrame([_app(2, 3, "ACCEPTED", "3.00")], APP))
    got = {r["app_id"]: (r["rev"], r["status"]) for r in read_keyed(spark, path, spark.createDataFrame([], APP).schema).collect()}
    assert got == {1: (2, "IN_REVIEW"), 2: (3, "ACCEPTED")}


def _land(spark, batches, schema):
    landing = new_dir("landing")
    for b in batches:
        spark.createDataFrame(b, schema).coalesce(1).write.mode("append").parquet(landing)
    return landing


def _ev(eid, app, ts, stage):
    return (eid, app, ts, stage, None, "core", ts, None)


# Made-up stage-log deliveries: the second batch redelivers event 1, brings a
# late event 4 that falls between events 1 and 3, and a bad row.
BATCHES = [
    [_ev(1, 7, T(2024, 1, 1), "SUBMITTED"), _ev(3, 7, T(2024, 3, 1), "DECISION")],
    [_ev(1, 7, T(2024, 1, 1), "SUBMITTED"), _ev(4, 7, T(2024, 2, 1), "triage "), _ev(9, None, T(2024, 2, 1), "TRIAGE")],
]


def test_event_ingest_dedupes_across_batches_and_restarts(spark):
    src = _land(spark, BATCHES, EV)
    out, ckpt = new_dir("out"), new_dir("ckpt")
    got = event_ingest(spark, src, out, ckpt)
    assert sorted((r["event_id"], r["stage"]) for r in got.collect()) == [(1, "SUBMITTED"), (3, "DECISION"), (4, "TRIAGE")]
    again = event_ingest(spark, src, out, ckpt)
    assert again.count() == 3
    q = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["event_id"], r["reason"]) for r in q] == [(9, "missing_app_id")]


def test_streaming_transitions_split_on_late_event(spark):
    src = _land(spark, BATCHES, EV)
    store, ckpt = new_dir("store"), new_dir("ckpt")
    got = streaming_stage_transitions(spark, src, store, ckpt)
    batch = stages.stage_transitions(spark.createDataFrame(BATCHES[0] + BATCHES[1], EV))
    assert rows(got) == rows(batch)
    assert sorted((r["from_stage"], r["to_stage"]) for r in got.collect()) == [("SUBMITTED", "TRIAGE"), ("TRIAGE", "DECISION")]
    assert rows(streaming_stage_transitions(spark, src, store, ckpt)) == rows(batch)


def test_streaming_counts_count_each_event_once(spark):
    src = _land(spark, BATCHES, EV)
    got = streaming_stage_counts(spark, src, new_dir("store"), new_dir("ckpt"))
    assert sorted((r["month"].month, r["stage"], r["n_events"], r["n_cases"]) for r in got.collect()) == [
        (1, "SUBMITTED", 1, 1), (2, "TRIAGE", 1, 1), (3, "DECISION", 1, 1),
    ]


def test_application_upsert_stream(spark):
    src = _land(spark, [[_app(1, 2, "IN_REVIEW", "2.00")], [_app(1, 1, "RECEIVED", "1.00"), _app(1, 2, "IN_REVIEW", "2.00")]], APP)
    got = application_upsert(spark, src, new_dir("h"), new_dir("ckpt")).collect()
    assert [(r["app_id"], r["rev"]) for r in got] == [(1, 2)]


def test_streams_resume_from_checkpoint_with_late_rows(spark):
    """A stop after the first delivery, then a restart once more files landed."""
    landing = new_dir("landing")
    store, ckpt = new_dir("store"), new_dir("ckpt")
    counts_store, counts_ckpt = new_dir("cstore"), new_dir("cckpt")
    spark.createDataFrame(BATCHES[0], EV).coalesce(1).write.mode("append").parquet(landing)
    first = streaming_stage_transitions(spark, landing, store, ckpt)
    assert sorted((r["from_stage"], r["to_stage"]) for r in first.collect()) == [("SUBMITTED", "DECISION")]
    streaming_stage_counts(spark, landing, counts_store, counts_ckpt)
    spark.createDataFrame(BATCHES[1], EV).coalesce(1).write.mode("append").parquet(landing)
    resumed = streaming_stage_transitions(spark, landing, store, ckpt)
    batch = stages.stage_transitions(spark.createDataFrame(BATCHES[0] + BATCHES[1], EV))
    assert rows(resumed) == rows(batch)
    counts = streaming_stage_counts(spark, landing, counts_store, counts_ckpt)
    assert sum(r["n_events"] for r in counts.collect()) == 3


def test_backlog_report_rerun_is_idempotent(spark, small_dir):
    from casebook.plans.reports import backlog_report

    path = new_dir("backlog")
    first = rows(backlog_report(spark, small_dir, path))
    assert rows(backlog_report(spark, small_dir, path)) == first


def test_monthly_run_rerun_gives_same_manifest(spark, small_dir):
    from casebook.plans.monthly_run import monthly_report_run

    out = new_dir("run")
    first = rows(monthly_report_run(spark, small_dir, out))
    again = rows(monthly_report_run(spark, small_dir, out))
    assert first == again
    vol = spark.read.parquet(f"{out}/monthly_volume")
    assert vol.count() == vol.select("month").distinct().count()


def test_monthly_run_restart_after_a_stop(spark, small_dir, monkeypatch):
    import pytest

    from casebook.plans import monthly_run

    full = rows(monthly_run.monthly_report_run(spark, small_dir, new_dir("run")))
    out = new_dir("run_cut")

    def stop(_cases):
        raise RuntimeError("stopped part-way")

    monkeypatch.setitem(monthly_run.CASE_REPORTS, "month_end_backlog", stop)
    with pytest.raises(RuntimeError):
        monthly_run.monthly_report_run(spark, small_dir, out, run_id="june")
    monkeypatch.undo()
    assert rows(monthly_run.monthly_report_run(spark, small_dir, out, run_id="june")) == full


def test_case_store_matches_full_build_whatever_the_batches(spark):
    from casebook.operators.cases import build_cases
    from casebook.streaming.upsert import CaseStore

    TASK = "task_id long, app_id long, task_type string, assignee string, created_at timestamp_ntz, completed_at timestamp_ntz, outcome string"
    PARTY = "party_id long, party_type string, display_name string, segment string, region_code string, birth_date date, created_at timestamp_ntz"
    apps = [_app(1, 1, "RECEIVED", "1.00"), _app(1, 2, "accepted", "2.00"), _app(2, 1, "DECLINED", "3.00"),
            _app(3, 1, "IN_REVIEW", "4.00")]
    tasks = [(10, 1, "DOC_CHECK", "rv-1", T(2024, 1, 2), T(2024, 1, 9), "DONE"),
             (11, 1, "SIGN_OFF", "rv-2", T(2024, 1, 3), T(2024, 1, 20), "DONE"),
             (12, 2, "DOC_CHECK", None, T(2024, 1, 2), None, None)]
    parties = spark.createDataFrame([(1, "PERSON", "A", "Retail", "T01", None, T(2020, 1, 1))], PARTY)
    full = build_cases(spark.createDataFrame(apps, APP), spark.createDataFrame(tasks, TASK), parties)
    store = CaseStore(spark, new_dir("cases"), parties, n_buckets=4)
    store.merge_tasks(spark.createDataFrame(tasks[1:2], TASK))
    store.merge_applications(spark.createDataFrame(apps[1:], APP))
    store.merge_applications(spark.createDataFrame(apps[:1], APP))
    store.merge_tasks(spark.createDataFrame([tasks[0], tasks[2]], TASK))
    store.merge_applications(spark.createDataFrame(apps[1:], APP))
    assert rows(store.cases()) == rows(full)


def test_streams_before_any_file_give_empty_results(spark):
    from casebook.streaming.upsert import cases_incremental

    empty = _land(spark, [], EV)
    spark.createDataFrame([], EV).write.mode("append").parquet(empty)
    assert event_ingest(spark, empty, new_dir("o"), new_dir("c")).count() == 0
    assert streaming_stage_counts(spark, empty, new_dir("s"), new_dir("c")).count() == 0
    assert streaming_stage_transitions(spark, empty, new_dir("s"), new_dir("c")).count() == 0
    apps = _land(spark, [], APP)
    spark.createDataFrame([], APP).write.mode("append").parquet(apps)
    tasks_dir = new_dir("tasks")
    spark.createDataFrame([], "task_id long, app_id long, task_type string, assignee string, created_at timestamp_ntz, completed_at timestamp_ntz, outcome string").write.parquet(tasks_dir)
    parties = spark.createDataFrame([], "party_id long, party_type string, display_name string, segment string, region_code string, birth_date date, created_at timestamp_ntz")
    got = cases_incremental(spark, apps, tasks_dir, parties, new_dir("cs"), new_dir("c"))
    assert got.count() == 0 and len(got.columns) == 12


def test_empty_report_reads_back_empty(spark):
    empty = spark.createDataFrame([], VOL)
    got = write_monthly_report(empty, new_dir("vol"))
    assert got.count() == 0 and got.columns == ["month", "n_cases", "total_amount"]


def test_monthly_run_takes_in_new_extracts(spark, small_dir, odd_dir):
    from casebook.plans.monthly_run import monthly_report_run
    from casebook.sources.store import read_monthly

    out = new_dir("run")
    monthly_report_run(spark, odd_dir, out)
    monthly_report_run(spark, small_dir, out)
    alone = new_dir("run")
    monthly_report_run(spark, small_dir, alone)
    for name in ("monthly_volume", "stage_transitions"):
        want = read_monthly(spark, f"{alone}/{name}")
        months = want.select("month").distinct()
        assert rows(read_monthly(spark, f"{out}/{name}").join(months, "month", "left_semi").select(want.columns)) == rows(want)


def test_restating_leaves_other_months_files_alone(spark):
    import datetime as dt
    import glob
    import os

    path, d = new_dir("vol"), lambda m: dt.date(2024, m, 1)
    write_monthly(spark.createDataFrame([(d(1), 1, None), (d(2), 2, None), (d(3), 3, None)], VOL), path)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/month=2024-01-01/*.parquet")}
    got = restate_months(spark.createDataFrame([(d(1), 9, None), (d(3), 7, None)], VOL), path, d(2), d(3))
    assert [(r.month, r.n_cases) for r in got.orderBy("month").collect()] == [(d(1), 1), (d(3), 7)]
    assert before and before == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/month=2024-01-01/*.parquet")}


def test_stopped_merge_loses_nothing(spark, monkeypatch):
    import pytest
    from pyspark.sql import DataFrameWriter

    from casebook.streaming import keyed

    path, schema = new_dir("keyed"), "k long, v long"
    newest = lambda old, new: old.unionByName(new).groupBy("k").agg({"v": "max"}).toDF("k", "v")
    merge = lambda data: keyed.merge_keyed(spark, path, spark.createDataFrame(data, schema), "k", newest, 3)
    merge([(k, 1) for k in range(20)])
    full = spark.createDataFrame([], schema).schema

    write = DataFrameWriter.parquet

    def stop(self, to, *args, **kwargs):
        if to.endswith("snapshots"):
            raise RuntimeError("stopped before the snapshot")
        write(self, to, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError):
        merge([(3, 5), (77, 5)])
    monkeypatch.undo()
    assert keyed.read_keyed(spark, path, full).count() == 20
    merge([(3, 5), (77, 5)])
    assert {r.k: r.v for r in keyed.read_keyed(spark, path, full).collect()} == {**dict.fromkeys(range(20), 1), 3: 5, 77: 5}


def test_exact_quantiles_of_even_odd_and_repeated_values(spark):
    import numpy as np

    from casebook.functions.quantiles import counted_values, quantile

    groups = {"even": [5, 1, 9, 2], "odd": [3, 8, 4], "ties": [2, 2, 2, 7, 7, 1], "one": [6]}
    df = spark.createDataFrame([(k, v) for k, own in groups.items() for v in own] + [("one", None)], "k string, v long")
    got = counted_values(df, ["k"], "v").groupBy("k").agg(quantile("v", 0.5).alias("a"), quantile("v", 0.9).alias("b")).collect()
    assert {r.k: (round(r.a, 9), round(r.b, 9)) for r in got} == {
        k: (round(float(np.quantile(v, 0.5)), 9), round(float(np.quantile(v, 0.9)), 9)) for k, v in groups.items()
    }


def test_codes_lose_any_white_space(spark):
    from casebook.functions.columns import norm_code

    assert spark.createDataFrame([("\t accepted\t\n",)], "s string").select(norm_code("s")).first()[0] == "ACCEPTED"


def test_a_late_event_splits_and_withdraws_alerts(spark):
    # Made-up stage log. Application 7 rests from January on while 8 moves; two late events then fill its gap.
    batches = [
        [_ev(1, 7, T(2024, 1, 1), "SUBMITTED"), _ev(2, 8, T(2024, 1, 31), "TRIAGE"), _ev(3, 9, T(2024, 1, 1), "ISSUED")],
        [_ev(4, 8, T(2024, 1, 31, 0, 0, 1), "DECISION"), _ev(1, 7, T(2024, 1, 1), "SUBMITTED")],
        [_ev(5, 7, T(2024, 4, 1), "DECISION")],
        [_ev(6, 7, T(2024, 1, 20), " triage"), _ev(7, None, T(2025, 1, 1), "TRIAGE")],
    ]
    landing, store, ckpt = new_dir("landing"), new_dir("store"), new_dir("ckpt")
    seen = []
    for b in batches:
        spark.createDataFrame(b, EV).coalesce(1).write.mode("append").parquet(landing)
        seen.append(rows(stalled_case_alerts(spark, landing, store, ckpt).select("app_id", "stage", "stalled_since", "resumed_at").fillna("")))
    submitted, decided = (7, "SUBMITTED", T(2024, 1, 1)), (8, "DECISION", T(2024, 1, 31, 0, 0, 1), None)
    # Exactly 30 days are no stall yet.
    assert seen == [[], [(*submitted, None)], [(*submitted, T(2024, 4, 1)), decided], [(7, "TRIAGE", T(2024, 1, 20), T(2024, 4, 1)), decided]]
    changes = spark.read.parquet(f"{store}/changes").where("app_id = 7").orderBy("batch", "stalled_since")
    assert [(r.batch, r.change) for r in changes.collect()] == [(1, "raised"), (2, "corrected"), (3, "withdrawn"), (3, "raised")]


def test_a_batch_works_out_only_alerts_that_it_may_change(spark, monkeypatch):
    import pytest
    from pyspark.sql import DataFrame

    from casebook.streaming import alerts

    landing, store, ckpt = new_dir("landing"), new_dir("store"), new_dir("ckpt")
    work_out, worked_out = alerts.stalls, []

    def seen(spans, *args):
        worked_out.append({r.app_id for r in spans.select("app_id").distinct().collect()})
        return work_out(spans, *args)

    monkeypatch.setattr(alerts, "stalls", seen)
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("a batch is read once and need not be kept"))
    # Made-up stage log. The second batch moves the latest event on, so that the limit of one more application passes.
    old, due, recent, moved = 1, 2, 3, 4
    batches = [
        [(10, old, T(2024, 1, 1)), (11, due, T(2024, 2, 10)), (12, recent, T(2024, 3, 1)), (13, moved, T(2024, 3, 2))],
        [(14, moved, T(2024, 3, 20))],
        [(15, moved, T(2024, 3, 19))],
    ]
    for b in batches:
        spark.createDataFrame([_ev(*event, "TRIAGE") for event in b], EV).coalesce(1).write.mode("append").parquet(landing)
        got = stalled_case_alerts(spark, landing, store, ckpt)
    assert worked_out == [{old, due, recent, moved}, {due, moved}, {moved}]
    assert rows(got.select("app_id", "stalled_since", "resumed_at")) == [(old, T(2024, 1, 1), None), (due, T(2024, 2, 10), None)]


def test_alerts_survive_a_stop_and_merged_batches(spark, odd_dir, odd_duck, monkeypatch):
    import pytest
    from pyspark.sql import DataFrameWriter

    from casebook.streaming import alerts

    monkeypatch.setattr(alerts, "MERGE_EVERY", 2)
    landing, store, ckpt = new_dir("landing"), new_dir("store"), new_dir("ckpt")
    events = spark.read.parquet(f"{odd_dir}/case_events.parquet")
    for part in events.randomSplit([1.0] * 5, seed=3):
        part.coalesce(1).write.mode("append").parquet(landing)
    write = DataFrameWriter.parquet

    def stop(self, to, *args, **kwargs):
        if to.endswith("changes/batch=3"):
            raise RuntimeError("stopped before the changes were written")
        write(self, to, *args, **kwargs)

    with monkeypatch.context() as cut:
        cut.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(Exception, match="stopped before"):
            stalled_case_alerts(spark, landing, store, ckpt)
    assert_same(stalled_case_alerts(spark, landing, store, ckpt), odd_duck.execute(STALLED_CASE_ALERTS_SQL).df())


def test_small_merge_writes_only_its_own_rows(spark, monkeypatch):
    import glob

    from casebook.streaming import keyed
    from casebook.streaming.keyed import merge_keyed

    monkeypatch.setattr(keyed, "FAN_IN", 3)
    path, schema = new_dir("keyed"), "k long, v long"
    full = spark.createDataFrame([], schema).schema
    highest = lambda old, new: old.unionByName(new).groupBy("k").agg({"v": "max"}).toDF("k", "v")
    merge = lambda data: merge_keyed(spark, path, spark.createDataFrame(data, schema), "k", highest, 4)
    folders = lambda: set(glob.glob(f"{path}/rows/*"))
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/*/*/*.parquet")}
    merge([(k, 0) for k in range(50)])
    before, known = files(), folders()
    merge([(7, 1), (None, 1)])
    assert before.items() <= files().items()
    assert [tuple(r) for r in spark.read.parquet(*(folders() - known)).select("k", "v").collect()] == [(7, 1)]
    # Later merges join small folders; the newest row of each key still counts, and older values change nothing.
    want = {**dict.fromkeys(range(50), 0), 7: 1}
    for i in range(2, 6):
        merge([(i % 5, i), (60 + i, i), (7, 0)])
        want |= {i % 5: i, 60 + i: i}
    assert {r.k: r.v for r in read_keyed(spark, path, full).collect()} == want
    last = spark.read.parquet(f"{path}/snapshots").orderBy("n", ascending=False).first()
    assert [p.level for p in last.parts] == [1, 1]
    keys = spark.createDataFrame([(7,), (61,), (62,), (62,)], "k long")
    assert rows(read_keyed(spark, path, full, keys)) == [(7, 1), (62, 2)]


def test_changes_of_late_events_add_up_to_the_batch_report(spark, odd_dir):
    from pyspark.sql import functions as F

    from casebook.streaming.events import day_moves, month_changes

    events = spark.read.parquet(f"{odd_dir}/case_events.parquet")
    clean = stages.clean_events(events).select("app_id", "ts", "event_id", "stage")
    state = F.struct("head", "tail", "moves")
    early = day_moves(clean.where("event_id % 3 <> 0")).select("app_id", "day", state.alias("early"))
    days = day_moves(clean).select("app_id", "day", state.alias("after")).join(early, ["app_id", "day"], "left")
    nothing = F.lit(None).cast(days.schema["after"].dataType)
    first = month_changes(days.select("app_id", "day", nothing.alias("before"), F.col("early").alias("after")))
    changes = first.unionByName(month_changes(days.withColumnRenamed("early", "before")))
    got = changes.groupBy("month", "from_stage", "to_stage").agg(
        F.sum("n").alias("n_transitions"), F.try_divide(F.sum("seconds"), F.sum("n")).alias("avg_seconds")
    )
    assert_same(got.where("n_transitions <> 0"), stages.stage_transitions(events).toPandas())


def test_transitions_survive_a_stop_between_two_writes(spark, monkeypatch):
    import pytest
    from pyspark.sql import DataFrameWriter

    landing, store, ckpt = _land(spark, BATCHES, EV), new_dir("store"), new_dir("ckpt")
    write = DataFrameWriter.parquet

    def stop(self, to, *args, **kwargs):
        if to.endswith("changes/_batch=1"):
            raise RuntimeError("stopped before the changes were written")
        write(self, to, *args, **kwargs)

    with monkeypatch.context() as cut:
        cut.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(Exception, match="stopped before"):
            streaming_stage_transitions(spark, landing, store, ckpt)
    batch = stages.stage_transitions(spark.createDataFrame(BATCHES[0] + BATCHES[1], EV))
    assert rows(streaming_stage_transitions(spark, landing, store, ckpt)) == rows(batch)


def _many_applications(n=400):
    """Made-up stage log: ``n`` applications that enter one stage on one day."""
    return [_ev(i, i, T(2024, 1, 5), "SUBMITTED") for i in range(n)]


def _files(folder):
    import glob

    return len(glob.glob(f"{folder}/*.parquet"))


def test_streamed_transitions_write_one_file_for_a_small_bucket(spark):
    store = new_dir("store")
    streaming_stage_transitions(spark, _land(spark, [_many_applications()], EV), store, new_dir("ckpt"), n_buckets=1)
    assert _files(f"{store}/days/_batch=0/_bucket=0") == 1
    assert _files(f"{store}/events/_batch=0/month=2024-01-01") == 1


def test_streamed_counts_write_one_file_for_a_small_month(spark):
    store = new_dir("store")
    got = streaming_stage_counts(spark, _land(spark, [_many_applications()], EV), store, new_dir("ckpt"))
    assert rows(got) == [(D(2024, 1, 1), "SUBMITTED", 400, 400)]
    assert _files(f"{store}/app_counts/_batch=0/month=2024-01-01") == 1


def test_ids_of_ingested_events_are_kept_on_disk(spark):
    import glob

    provider = "spark.sql.streaming.stateStore.providerClass"
    ckpt, before = new_dir("ckpt"), spark.conf.get(provider)
    event_ingest(spark, _land(spark, BATCHES, EV), new_dir("out"), ckpt)
    state = [f for f in glob.glob(f"{ckpt}/state/0/*/*") if not f.endswith(".crc")]
    assert any(f.endswith((".changelog", ".zip")) for f in state) and not any(f.endswith(".delta") for f in state)
    assert spark.conf.get(provider) == before


def test_reading_some_keys_compares_no_rows_of_others(spark):
    path, schema = new_dir("headers"), spark.createDataFrame([], APP).schema
    for rev in (1, 2):
        upsert_headers(spark, path, spark.createDataFrame([_app(i, rev, "RECEIVED", "1.00") for i in range(50)], APP))
    got = read_keyed(spark, path, schema, spark.createDataFrame([(7,), (7,), (99,), (None,)], "app_id long"))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")  # the join comes first: plans are printed from the top
    assert [(r.app_id, r.rev) for r in got.collect()] == [(7, 2)]
