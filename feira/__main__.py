"""Command line: run one job over a feeds folder and show or save its result.

    python -m feira list
    python -m feira run warehouse_build /data/feeds
    python -m feira run state_logistics /data/feeds --show 50
    python -m feira run monthly_sales /data/feeds --out /data/reports/monthly_sales

The session comes from the environment (spark-submit, spark-defaults); its
``spark.checkpoint.dir`` holds the warehouse the jobs build and read.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feira.plans import jobs


def job_names() -> list[str]:
    """Public jobs of ``feira.plans.jobs``: functions of (spark, feeds folder) returning a DataFrame."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feira", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("feeds", help="folder holding <feed>.parquet for the nine raw feeds")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"feira {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.feeds)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
