"""Physical plans keep the properties the reports rely on at scale."""

import contextlib
import io

from casebook.operators import cases, stages, timeline, volume
from casebook.sources.extracts import Extracts


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_header_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(volume.monthly_volume(cases.load_cases(spark, small_dir)))
    schemas = [ln for ln in text.splitlines() if "ReadSchema" in ln and "rev:int" in ln]
    assert schemas and all("notes" not in ln and "updated_at" not in ln for ln in schemas)


def test_event_null_tests_reach_the_scan(spark, small_dir):
    text = plan_text(stages.stage_transitions(Extracts(spark, small_dir).case_events))
    assert "PushedFilters: [IsNotNull(app_id), IsNotNull(ts)]" in text


def test_rankings_limit_groups_before_the_shuffle(spark, small_dir):
    text = plan_text(volume.monthly_top_parties(cases.load_cases(spark, small_dir)))
    assert text.count("WindowGroupLimit") >= 2


def test_event_pairing_shuffles_the_log_once(spark, small_dir):
    df = stages.stage_transitions(Extracts(spark, small_dir).case_events)
    df.collect()
    text = plan_text(df, "simple").split("== Initial Plan ==")[0]
    assert "ReusedExchange" in text
    assert text.count("FileScan parquet") == 1


def test_timeline_orders_days_and_shuffles_activities_once(spark, small_dir):
    x = Extracts(spark, small_dir)
    df = timeline.case_timeline(x.applications, x.review_tasks, x.case_events)
    df.collect()
    text = plan_text(df, "simple").split("== Initial Plan ==")[0]
    assert "ReusedExchange" in text and text.count("FileScan parquet") == 4
    order = [ln for ln in text.splitlines() if "Window [sum(1)" in ln]
    assert order and all("_slice" in ln.split("], [")[1] for ln in order)
