"""Run one job from the command line and store or show its result.

    python -m dosewise JOB DATA_DIR [--output PATH] [--format parquet|json|csv] [--show N]

JOB is the name of a ``(spark, data_dir)`` job in ``dosewise.plans`` or
``dosewise.jobs`` (for example ``daily_region_doses`` or
``run_all_report_jobs``); DATA_DIR holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = (
    "dosewise.jobs.cleaning",
    "dosewise.plans.reports",
    "dosewise.plans.profiles",
    "dosewise.plans.quality",
    "dosewise.plans.daily",
    "dosewise.plans.supply",
    "dosewise.plans.estimates",
    "dosewise.plans.models",
    "dosewise.plans.feeds",
    "dosewise.jobs.reports",
    "dosewise.jobs.storage",
    "dosewise.jobs.history",
    "dosewise.jobs.public_dataset",
    "dosewise.jobs.files_to_reports",
    "dosewise.plans.nowcast",
    "dosewise.plans.spellings",
)


def find_job(name: str):
    for module_name in MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dosewise", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"dosewise-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
