"""Command line: `python -m strata` (or `spark-submit strata/cli.py`).

    refresh --source DIR [--warehouse DIR] [--as-of YYYY-MM-DD] [--parallelism N]
        Load the CSV extracts in DIR through bronze and silver to the published gold
        views, and print the per-table run report.
    quality [--warehouse DIR] [--as-of YYYY-MM-DD]
        Run every data-quality check against the stored bronze, silver and gold
        layers and print one row per check.
    run JOB --bronze DIR [--output DIR] [--show N]
        Run one job over a folder of bronze parquet tables; write the result as
        parquet to --output, or print its first N rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from strata.jobs import checks, cleansing, layers, loads, reports

JOB_MODULES = (layers, cleansing, checks, reports, loads)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="extracts -> bronze -> silver -> gold")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat)
    refresh.add_argument("--parallelism", type=int, default=loads.LOAD_PARALLELISM)
    quality = sub.add_parser("quality", help="check the stored layers")
    quality.add_argument("--warehouse")
    quality.add_argument("--as-of", type=dt.date.fromisoformat)
    run = sub.add_parser("run", help="run one job over a bronze folder")
    run.add_argument("job")
    run.add_argument("--bronze", required=True)
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark=None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if spark is None:
        from strata.session import build_session
        spark = build_session()
    if args.command == "refresh":
        from strata.plans import loads as load_plans
        wh = loads.warehouse(spark, args.warehouse)
        results = load_plans.refresh(wh, args.source, args.as_of, parallelism=args.parallelism)
        load_plans.load_report(results, spark).show(truncate=False)
        return 0 if all(r.status == "ok" for r in results) else 1
    if args.command == "quality":
        from strata import schemas
        from strata.plans.quality import quality_report
        from strata.plans.star import stored_star
        wh = loads.warehouse(spark, args.warehouse)
        bronze = {t: wh.table("bronze", t) for t in schemas.TABLES}
        report = quality_report(bronze, stored_star(wh), args.as_of)
        report.show(50, truncate=False)
        return 0
    df = find_job(args.job)(spark, args.bronze)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
