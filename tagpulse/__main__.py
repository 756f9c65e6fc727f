"""Command line: run one batch job over a folder of landed tables.

    python -m tagpulse status_trends /data/landed --out /data/reports/status_trends
    python -m tagpulse trend_report /data/landed --show 30

Without ``--out`` the first rows are shown; with it the result is written as
Parquet (overwriting).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from tagpulse.plans import envelope_jobs, event_jobs, feed_jobs, message_jobs, producer_jobs, status_jobs

MODULES = (status_jobs, feed_jobs, envelope_jobs, message_jobs, producer_jobs, event_jobs)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and len(params) == 2:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tagpulse", description="Run a trending-hashtag job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("folder", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if not args.folder:
        parser.error("folder is required")
    from pyspark.sql import SparkSession
    from tagpulse.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = jobs[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
