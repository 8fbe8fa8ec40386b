"""Run one job over a tables folder and write its result as Parquet.

    python -m quoteflow report_summaries /data/landing /data/out/summaries
    python -m quoteflow outbox_merge /data/landing /data/out/sent --set outbox_dir=/data/outbox
    python -m quoteflow stream_tick_bars /data/landing /data/out/bars --set state_dir=/data/bars
    python -m quoteflow --list
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quoteflow.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job, or list the jobs."""
    parser = argparse.ArgumentParser(prog="quoteflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="output folder (replaced)")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a further text argument of the job, such as a folder it keeps"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("job, tables_dir and out_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not all("=" in x for x in args.set):
        parser.error("--set takes NAME=VALUE")
    options = dict(x.split("=", 1) for x in args.set)
    spark = SparkSession.builder.appName(f"quoteflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir, **options).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
