"""Command line: run one job over a folder of input tables and write its result as Parquet.

    spark-submit --py-files panelflow.zip panelflow/__main__.py JOB DATA_DIR OUTPUT_DIR [--input-gb N]
    python -m panelflow daily_reports DATA_DIR OUTPUT_DIR --report-date 2026-06-15 --company VETALCO
    python -m panelflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from pyspark.sql import SparkSession

from panelflow import jobs
from panelflow.session import cluster_settings
from panelflow.sources.sinks import OUTPUT_DIR_SETTING, checkpoint_root


#: Options that some jobs take, with the type of their values.
OPTIONS = {"report_date": date.fromisoformat, "prior_date": date.fromisoformat, "company": str}


def available_jobs() -> dict:
    """Every public job of ``panelflow.jobs``: functions of (spark, data_dir) and options of ``OPTIONS``."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and set(list(inspect.signature(fn).parameters)[2:]) <= set(OPTIONS)
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--input-gb", type=float, default=None,
                        help="size of the input, to size shuffle partitions")
    parser.add_argument("--executors", type=int, default=1)
    parser.add_argument("--cores", type=int, default=8)
    for name, kind in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, default=None, help="for jobs that take it")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output_dir) or args.job not in table:
        parser.print_usage()
        return 2
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if unknown := set(options) - set(inspect.signature(table[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    builder = SparkSession.builder.appName(f"panelflow-{args.job}")
    if args.input_gb is not None:
        settings = cluster_settings(int(args.input_gb * 1024**3), args.executors, args.cores)
        for key, value in settings.items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not (spark.conf.get(OUTPUT_DIR_SETTING, None) or checkpoint_root(spark)):
        # Tables the job publishes or stages go next to the requested output.
        spark.conf.set(OUTPUT_DIR_SETTING, args.output_dir.rstrip("/") + "_work")
    result = table[args.job](spark, args.data_dir, **options)
    result.write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
