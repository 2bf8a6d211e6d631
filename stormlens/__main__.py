"""Run one stormlens job and write its result.

Usage:

    python -m stormlens JOB DATA_DIR OUTPUT [--format json|parquet|csv]
    python -m stormlens --list
    spark-submit --py-files stormlens.zip stormlens/__main__.py JOB DATA_DIR OUTPUT

``DATA_DIR`` holds the input tables (``damage_reports.parquet`` and so on);
``OUTPUT`` must be a new folder. The Spark session comes from the
submitting environment, so cluster settings apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stormlens import jobs
from stormlens.sinks import write_csv, write_records, write_table


def available_jobs() -> dict:
    """Public job functions of :mod:`stormlens.jobs`, by name."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stormlens", description="Run one stormlens job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=["json", "parquet", "csv"], default="json")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stormlens {args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    writer = {"json": write_records, "parquet": write_table, "csv": write_csv}[args.format]
    writer(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
