"""Run one lake job from the command line.

    spark-submit lakeshift/__main__.py revenue_report_job s3a://lake/raw --show 20
    python -m lakeshift daily_region_revenue /data/lake --out /data/reports/daily_revenue
    python -m lakeshift --list

The job's result is shown (``--show``) or written as Parquet (``--out``, replacing what
is there). Jobs are the functions of ``lakeshift.plans`` and ``lakeshift.streaming.jobs``
that take (spark, root).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the package: public functions whose first parameters are (spark, root)."""
    from lakeshift.plans import estimates, governance, quality, reports, tables, transfer
    from lakeshift.streaming import jobs as streams

    found = {}
    for module in (reports, quality, estimates, governance, transfer, tables, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshift", description="Run one lake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="lake root holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; use --list")
    spark = SparkSession.builder.appName(f"lakeshift {args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        from lakeshift.sources.parquet import write_parquet

        write_parquet(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
