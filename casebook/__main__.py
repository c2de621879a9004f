"""Command line: run the monthly reporting jobs on a folder of extracts.

    python -m casebook run --tables /data/extracts --out /data/reports/2025-01
    python -m casebook report month_end_backlog --tables /data/extracts --out /data/backlog

``run`` performs the whole monthly run and prints its manifest. ``report``
computes one report and stores it as Parquet, partitioned by month when the
report has a month column.
"""

from __future__ import annotations

import argparse
import importlib

from .runtime import session

# Report name -> module holding its ``<name>_job(spark, tables_dir)``.
REPORT_MODULES = {
    "build_cases": "operators.cases", "case_quality": "operators.cases",
    "monthly_volume": "operators.volume", "monthly_breakdown": "operators.volume",
    "monthly_status_mix": "operators.volume", "monthly_top_parties": "operators.volume",
    "monthly_top_brokers": "operators.volume", "broker_scorecard": "operators.volume",
    "monthly_distinct_parties": "operators.volume", "approx_distinct_parties": "operators.volume",
    "period_comparison": "operators.periods", "volume_report": "operators.periods",
    "monthly_turnaround": "operators.turnaround", "turnaround_by_product": "operators.turnaround",
    "monthly_decision_mix": "operators.turnaround", "approx_turnaround_quantiles": "operators.turnaround",
    "audit_sample": "operators.turnaround",
    "month_end_backlog": "operators.backlog", "backlog_by_product": "operators.backlog",
    "backlog_aging": "operators.backlog", "overdue_cases": "operators.backlog",
    "cohort_closure": "operators.backlog", "open_amount_by_product": "operators.backlog",
    "stage_transitions": "operators.stages", "stage_dwell": "operators.stages",
    "approx_stage_dwell_quantiles": "operators.stages", "rework_rate": "operators.stages",
    "path_variants": "operators.stages", "decision_lead_time": "operators.stages",
    "backlog_by_current_stage": "operators.stages",
    "task_throughput": "operators.tasks", "open_tasks_by_assignee": "operators.tasks",
    "assignee_month_end_open": "operators.tasks", "assignee_turnaround": "operators.tasks",
    "turnaround_by_broker_tier": "operators.turnaround",
    "event_lateness": "operators.stages", "referral_outcomes": "operators.stages",
    "product_mix_by_channel": "operators.volume",
    "header_validation": "operators.validation", "referential_check": "operators.validation",
    "monthly_status_snapshot": "operators.validation",
    "report_reconciliation": "operators.checks",
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="casebook")
    sub = ap.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="the whole monthly run")
    rep = sub.add_parser("report", help="one report")
    rep.add_argument("name", choices=sorted(REPORT_MODULES))
    for p in (run, rep):
        p.add_argument("--tables", required=True, help="folder with <table>.parquet extracts")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--cores", type=int, help="run locally on so many cores, whatever master is configured")
    run.add_argument("--run-id", help="name of this run; give it again to resume after a stop")
    args = ap.parse_args(argv)
    spark = session(args.cores)
    if args.cmd == "run":
        from .plans.monthly_run import monthly_report_run

        monthly_report_run(spark, args.tables, args.out, run_id=args.run_id).orderBy("report", "month").show(1000, truncate=False)
        return
    mod = importlib.import_module(f".{REPORT_MODULES[args.name]}", __package__)
    df = getattr(mod, f"{args.name}_job")(spark, args.tables)
    if "month" in df.columns:
        from .sources.store import write_monthly

        write_monthly(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
