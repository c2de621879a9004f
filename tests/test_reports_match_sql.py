"""Every batch report agrees with its DuckDB statement on the smallest tables."""

import pytest

from casebook.operators import (
    backlog, cases, competition, conformance, forecast, key_figures, parties, periods, recorded, repair, stages, tasks, timeline,
    turnaround, validation, volume,
)
from casebook.plans import monthly_run, reports

from .compare import assert_same

CASES = [
    (cases.load_cases, cases.CASES_SQL),
    (cases.case_quality_job, cases.CASE_QUALITY_SQL),
    (volume.monthly_volume_job, volume.MONTHLY_VOLUME_SQL),
    (volume.monthly_breakdown_job, volume.MONTHLY_BREAKDOWN_SQL),
    (volume.monthly_status_mix_job, volume.MONTHLY_STATUS_MIX_SQL),
    (volume.monthly_top_parties_job, volume.MONTHLY_TOP_PARTIES_SQL),
    (volume.monthly_top_brokers_job, volume.MONTHLY_TOP_BROKERS_SQL),
    (volume.broker_scorecard_job, volume.BROKER_SCORECARD_SQL),
    (volume.monthly_distinct_parties_job, volume.MONTHLY_DISTINCT_PARTIES_SQL),
    (periods.period_comparison_job, periods.PERIOD_COMPARISON_SQL),
    (periods.volume_report_job, periods.VOLUME_REPORT_SQL),
    (turnaround.monthly_turnaround_job, turnaround.MONTHLY_TURNAROUND_SQL),
    (turnaround.turnaround_by_product_job, turnaround.TURNAROUND_BY_PRODUCT_SQL),
    (turnaround.monthly_decision_mix_job, turnaround.MONTHLY_DECISION_MIX_SQL),
    (backlog.month_end_backlog_job, backlog.MONTH_END_BACKLOG_SQL),
    (backlog.backlog_by_product_job, backlog.BACKLOG_BY_PRODUCT_SQL),
    (backlog.open_amount_by_product_job, backlog.OPEN_AMOUNT_BY_PRODUCT_SQL),
    (tasks.assignee_turnaround_job, tasks.ASSIGNEE_TURNAROUND_SQL),
    (backlog.backlog_aging_job, backlog.BACKLOG_AGING_SQL),
    (backlog.overdue_cases_job, backlog.OVERDUE_CASES_SQL),
    (backlog.cohort_closure_job, backlog.COHORT_CLOSURE_SQL),
    (stages.stage_transitions_job, stages.STAGE_TRANSITIONS_SQL),
    (stages.stage_dwell_job, stages.STAGE_DWELL_SQL),
    (stages.rework_rate_job, stages.REWORK_RATE_SQL),
    (stages.path_variants_job, stages.PATH_VARIANTS_SQL),
    (stages.decision_lead_time_job, stages.DECISION_LEAD_TIME_SQL),
    (stages.backlog_by_current_stage_job, stages.BACKLOG_BY_CURRENT_STAGE_SQL),
    (tasks.task_throughput_job, tasks.TASK_THROUGHPUT_SQL),
    (tasks.open_tasks_by_assignee_job, tasks.OPEN_TASKS_BY_ASSIGNEE_SQL),
    (tasks.assignee_month_end_open_job, tasks.ASSIGNEE_MONTH_END_OPEN_SQL),
    (turnaround.turnaround_by_broker_tier_job, turnaround.TURNAROUND_BY_BROKER_TIER_SQL),
    (stages.event_lateness_job, stages.EVENT_LATENESS_SQL),
    (stages.referral_outcomes_job, stages.REFERRAL_OUTCOMES_SQL),
    (volume.product_mix_by_channel_job, volume.PRODUCT_MIX_BY_CHANNEL_SQL),
    (validation.header_validation_job, validation.HEADER_VALIDATION_SQL),
    (validation.referential_check_job, validation.REFERENTIAL_CHECK_SQL),
    (validation.monthly_status_snapshot_job, validation.MONTHLY_STATUS_SNAPSHOT_SQL),
    (forecast.closure_forecast_job, forecast.CLOSURE_FORECAST_SQL),
    (competition.competing_submissions_job, competition.COMPETING_SUBMISSIONS_SQL),
    (recorded.volume_development_job, recorded.VOLUME_DEVELOPMENT_SQL),
    (recorded.open_amount_bridge_job, recorded.OPEN_AMOUNT_BRIDGE_SQL),
    (timeline.case_timeline_job, timeline.CASE_TIMELINE_SQL),
    (repair.closing_date_repair_job, repair.CLOSING_DATE_REPAIR_SQL),
    (parties.applicant_matches_job, parties.APPLICANT_MATCHES_SQL),
    (conformance.path_conformance_job, conformance.PATH_CONFORMANCE_SQL),
    (tasks.peak_open_tasks_job, tasks.PEAK_OPEN_TASKS_SQL),
    (turnaround.turnaround_drivers_job, turnaround.TURNAROUND_DRIVERS_SQL),
    (key_figures.monthly_key_figures_job, key_figures.MONTHLY_KEY_FIGURES_SQL),
    (reports.backlog_report_job, backlog.MONTH_END_BACKLOG_SQL),
    (reports.stage_report_job, stages.STAGE_TRANSITIONS_SQL),
    (reports.write_monthly_report_job, volume.MONTHLY_VOLUME_SQL),
    (reports.report_restatement_job, reports.REPORT_RESTATEMENT_SQL),
    (monthly_run.monthly_report_run_job, monthly_run.MONTHLY_REPORT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_sql(spark, small_dir, duck, job, sql):
    assert_same(job(spark, small_dir), duck.execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck.execute(sql).df())
