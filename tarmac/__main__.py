"""Run one job from the command line and write its result as Parquet.

    python -m tarmac <job> <data folder> <output folder>
    spark-submit --py-files tarmac.zip tarmac/__main__.py <job> <data folder> <output folder>

``<job>`` is a function name of :mod:`tarmac.plans.jobs`; ``python -m tarmac
--list`` prints them. The session comes from the submitting environment; jobs
that write keep their own files under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tarmac.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "feed_topic"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description="Run a flight-delay analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
