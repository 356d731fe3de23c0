"""Run one job over a table folder and write its result as Parquet.

    spark-submit --py-files bidlake.zip -m bidlake reports.location_report \\
        hdfs:///adlog/2026-11-08 hdfs:///reports/location/2026-11-08

or ``python -m bidlake MODULE.JOB TABLE_FOLDER OUTPUT [--mode overwrite]``.
``MODULE.JOB`` names a job of ``bidlake.plans`` (for example
``tags.all_tag_counts``) or of ``bidlake.streaming.jobs`` (``streaming.stream_location_funnel``).

Jobs that keep dated profiles take ``--day``, the profile store to update
(``--store``) and a folder for the stages of the run (``--run``), from which a
failed run goes on when started again:

    python -m bidlake audience.daily_audience_build TABLES OUTPUT --day 2026-11-09 --store STORE --run RUN

``python -m bidlake ingest RAW_TEXT OUTPUT_FOLDER`` ingests raw comma-separated
log files: the typed log and the rejected lines go to ``OUTPUT_FOLDER/lines``
(``part=log``, ``part=rejected``), the counts per region to
``OUTPUT_FOLDER/region_counts``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from bidlake.plans.ingest import ingest_lines
from bidlake.sources.text import read_log_lines


def resolve(name: str):
    module, _, job = name.rpartition(".")
    if not module or not job:
        raise SystemExit(f"expected MODULE.JOB, got {name!r}")
    package = "bidlake.streaming.jobs" if module == "streaming" else f"bidlake.plans.{module}"
    fn = getattr(importlib.import_module(package), job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job!r} in {package}")
    return fn


def job_options(job, args: argparse.Namespace) -> dict[str, object]:
    """The job's own parameters among the command's options; one that it does not take is an error."""
    takes = inspect.signature(job).parameters
    given = {"store_path": args.store, "run_path": args.run}
    if args.day and "days" not in takes:
        if len(args.day) > 1:
            raise SystemExit("this job takes one --day")
        given["day"] = args.day[0]
    elif args.day:
        given["days"] = args.day
    given = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(given.keys() - takes):
        raise SystemExit(f"this job does not take {', '.join(unknown)}")
    return given


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="MODULE.JOB, e.g. reports.location_report, or 'ingest'")
    parser.add_argument("tables", help="folder holding the input tables as <table>.parquet "
                                       "(for 'ingest': the raw log text files)")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--day", action="append", help="the day to run, YYYY-MM-DD; a backfill takes several")
    parser.add_argument("--store", help="the day-partitioned profile store to update")
    parser.add_argument("--run", help="a folder for the stages of this run, to go on after a failure")
    args = parser.parse_args(argv)
    if args.job == "ingest":
        spark = SparkSession.builder.appName("bidlake ingest").getOrCreate()
        ingest_lines(spark, read_log_lines(spark, args.tables), args.output)
        return
    job = resolve(args.job)
    options = job_options(job, args)
    spark = SparkSession.builder.appName(f"bidlake {args.job}").getOrCreate()
    job(spark, args.tables, **options).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
