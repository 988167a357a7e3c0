"""Command line: run the daily chain, or any job, on a folder of source tables.

    spark-submit -m renewcast daily --source s3a://.../raw --archive s3a://.../archive \\
        --run-id scheduled__2022-01-01T15:00:00 --date 2022-01-01
    python -m renewcast job risk_report --source /data/raw --out /data/out/risk_report --date 2021-06-15
    python -m renewcast job training_set --source /data/raw --out /data/out/training --start-date 2021-01-01

Spark's web UI stays off unless ``--ui`` is given before the command.

Session settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from renewcast import jobs
from renewcast.plans.daily_run import daily_retention_run
from renewcast.sources.sinks import write_table
from renewcast.sources.tables import SourceTables
from renewcast.tuning import apply_defaults, folder_bytes

# What each date option sets: the first of these parameters that the job has.
DATE_OPTIONS = {"date": ("as_of", "run_date", "now"), "start_date": ("lo", "first"), "end_date": ("hi", "last")}


def date_arguments(job: Callable, given: dict[str, str | None]) -> dict[str, str]:
    """The job's arguments for the date options that were given; fails on an option that the job has no use for."""
    accepted = inspect.signature(job).parameters
    found = {}
    for option, value in given.items():
        if value is None:
            continue
        names = [name for name in DATE_OPTIONS[option] if name in accepted]
        if not names:
            raise ValueError(f"{job.__name__} takes no --{option.replace('_', '-')}")
        found[names[0]] = value
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="renewcast")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="land, train, score and archive one run")
    daily.add_argument("--source", required=True, help="folder of <table>.parquet source tables")
    daily.add_argument("--archive", required=True, help="shared folder for run outputs")
    daily.add_argument("--run-id", required=True)
    daily.add_argument("--date", required=True, help="run date, YYYY-MM-DD")
    daily.add_argument("--region", default="UAE")
    daily.add_argument("--lo", default="2021-01-01", help="first start date of the training cohort")
    daily.add_argument("--hi", default="2021-10-31", help="last start date of the training cohort")
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--source", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--date", help="scoring or run date, YYYY-MM-DD")
    one.add_argument("--start-date", help="first date of the job's period, YYYY-MM-DD")
    one.add_argument("--end-date", help="last date of the job's period, YYYY-MM-DD")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    if args.command == "job":
        job = getattr(jobs, args.name)
        dates = date_arguments(job, {option: getattr(args, option) for option in DATE_OPTIONS})

    logging.basicConfig(level=logging.INFO)
    builder = SparkSession.builder.appName(f"renewcast-{args.command}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    apply_defaults(spark, folder_bytes(spark, args.source))
    if args.command == "daily":
        report = daily_retention_run(
            spark, SourceTables.load(spark, args.source), args.archive, args.run_id, args.date, args.region,
            args.lo, args.hi,
        )
        logging.info("report rows: %d", report.count())
    else:
        write_table(job(spark, args.source, **dates), args.out)


if __name__ == "__main__":
    main()
