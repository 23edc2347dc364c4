"""Command line: refresh an environment, or write one report.

  python -m tripstack refresh --env dev --source /data/trips [--mode triggered|continuous|full]
  python -m tripstack report top_routes --source /data/trips --out /data/reports/top_routes
"""

from __future__ import annotations

import argparse
import logging

from tripstack.plans import graphs, jobs, landing, layer_jobs, models, refresh, reports, stream_jobs
from tripstack.plans.environment import ENVIRONMENTS, Environment
from tripstack.session import build_session

REPORT_MODULES = (jobs, reports, landing, layer_jobs, stream_jobs, graphs, models)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripstack")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="refresh all layer tables of one environment")
    r.add_argument("--env", choices=ENVIRONMENTS, default="dev")
    r.add_argument("--source", required=True, help="folder holding the source tables")
    r.add_argument("--mode", choices=("triggered", "continuous", "full"), default="triggered")
    r.add_argument("--interval", default="1 minute", help="trigger interval in continuous mode")
    r.add_argument("--run-seconds", type=float, default=None, help="stop continuous mode after this long (default: run until stopped)")
    r.add_argument("--table", default=None, help="catalog table to read trips from, instead of trip_records under --source")
    r.add_argument("--landing", default=None, help="CSV landing folder to read when the trip source is missing or unreadable")
    q = sub.add_parser("report", help="write one report as Parquet")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "refresh":
        env = Environment.create(spark, args.env)
        if args.mode == "triggered":
            counts = refresh.triggered_refresh(spark, env, args.source, args.landing, args.table)
        elif args.mode == "full":
            counts = refresh.full_refresh(spark, env, args.source, args.landing, args.table)
        else:
            # Without --run-seconds the job keeps running until it is stopped.
            run_for = args.run_seconds if args.run_seconds is not None else float("inf")
            counts = refresh.continuous_refresh(spark, env, args.source, args.interval, run_for, args.landing, args.table)
        counts.show(truncate=False)
    else:
        find_report(args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
