"""Run a job from the command line.

    python -m costgrid publish_reports /data/sources --output /warehouse/costgrid
    python -m costgrid line_report /data/sources --show 20
    python -m costgrid stream_job_cost_totals /data/cost_sources --every "1 minute"
    python -m costgrid list

The source folder holds one ``<table>.parquet`` per source table. Jobs that
write tables put them under ``--output`` (default: the session's
``spark.costgrid.output.dir`` or warehouse folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from costgrid import jobs
from costgrid.session import build_session


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="costgrid", description="Run a costgrid job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source", nargs="?", help="folder with one <table>.parquet per source table")
    parser.add_argument("--output", help="folder for written tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--every", help="keep a stream_* job running, one micro-batch per interval "
                                         "(e.g. '1 minute'); without it the job catches up and stops")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder; try 'list'")
    conf = {"spark.costgrid.output.dir": args.output} if args.output else {}
    spark = build_session(f"costgrid-{args.job}", master=args.master, conf=conf)
    if args.every and not args.job.startswith("stream_"):
        parser.error("--every applies to stream_* jobs only")
    extra = {"every": args.every} if args.every else {}
    result = registry[args.job](spark, args.source, **extra)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
