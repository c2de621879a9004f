"""Laws between reports, approximate reports within their stated error, samples."""

import pandas as pd
from pyspark.sql import functions as F

from casebook.operators import backlog, cases, checks, stages, turnaround, volume
from casebook.sources.extracts import Extracts


def test_reconciliation_passes(spark, small_dir):
    got = {r["check"]: r["passed"] for r in checks.report_reconciliation_job(spark, small_dir).collect()}
    assert set(got) == set(checks.CHECKS) and all(got.values())


def _rank_ok(values, est, q):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == est]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_turnaround_within_rank_error(spark, small_dir):
    c = cases.load_cases(spark, small_dir)
    days = turnaround.closed_ok_cases(c).groupBy("month").agg(F.collect_list("days").alias("d"))
    exact = {r["month"]: r["d"] for r in days.collect()}
    for r in turnaround.approx_turnaround_quantiles(c).collect():
        assert r["n_closed"] == len(exact[r["month"]])
        assert _rank_ok(exact[r["month"]], r["median_days"], 0.5)
        assert _rank_ok(exact[r["month"]], r["p90_days"], 0.9)


def test_approx_dwell_within_rank_error(spark, small_dir):
    ev = Extracts(spark, small_dir).case_events
    pairs = stages.stage_pairs(ev).groupBy(F.trunc(F.to_date("to_ts"), "month").alias("month"), F.col("from_stage").alias("stage")).agg(F.collect_list("seconds").alias("s"))
    exact = {(r["month"], r["stage"]): r["s"] for r in pairs.collect()}
    for r in stages.approx_stage_dwell_quantiles(ev).collect():
        vals = exact[(r["month"], r["stage"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median_seconds"], 0.5) and _rank_ok(vals, r["p90_seconds"], 0.9)


def test_approx_distinct_parties_within_five_percent(spark, small_dir):
    c = cases.load_cases(spark, small_dir)
    exact = {r["month"]: r["n_parties"] for r in volume.monthly_distinct_parties(c).collect()}
    approx = {r["month"]: r["n_parties"] for r in volume.approx_distinct_parties(c).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_audit_sample_is_stable_and_bounded(spark, small_dir):
    c = cases.load_cases(spark, small_dir)
    a = turnaround.audit_sample(c, seed=3).toPandas()
    b = turnaround.audit_sample(c, seed=3).toPandas()
    assert sorted(a.case_id) == sorted(b.case_id)
    assert a.case_id.is_unique
    sizes = turnaround.closed_ok_cases(c).groupBy("month").count().toPandas().set_index("month")["count"]
    got = a.groupby("month").size()
    assert all(got[m] == min(20, sizes[m]) for m in sizes.index)
    small_a = turnaround.audit_sample(c, seed=3, per_month=2).toPandas()
    small_b = turnaround.audit_sample(c, seed=4, per_month=2).toPandas()
    assert sorted(small_a.case_id) != sorted(small_b.case_id)


def test_backlog_by_product_sums_to_backlog(spark, small_dir):
    c = cases.load_cases(spark, small_dir)
    per = backlog.backlog_by_product(c).groupBy("month").agg(F.sum("backlog").alias("b")).toPandas().set_index("month")["b"]
    tot = backlog.month_end_backlog(c).toPandas().set_index("month")["backlog"]
    pd.testing.assert_series_equal(per.sort_index(), tot.sort_index(), check_names=False, check_dtype=False)
