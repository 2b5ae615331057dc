"""Command line: run one job over a data folder and write its result.

    spark-submit --py-files ledgerlens.zip ledgerlens/__main__.py JOB DATA_FOLDER OUTPUT [--format parquet|csv|json]
    python -m ledgerlens --list

The session comes from spark-submit (or a local session when run directly);
stateful jobs keep their state under ``spark.checkpoint.dir``.
"""

import argparse
import inspect
import sys

from ledgerlens import queries
from ledgerlens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]}


def main(argv=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a credit-risk job over a data folder.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}{': ' + doc[0] if doc else ''}")
        return 0
    if not (args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    spark = build_session(f"ledgerlens-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    elif args.format == "json":
        writer.json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
