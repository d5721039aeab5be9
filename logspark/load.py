"""Load log files into a request store from the command line.

    python -m logspark.load STORE TABLES FILE [FILE ...] [--form archive|raw|legacy] [--keep-going]

STORE is the folder of the store (made by the first load), TABLES the folder with the
``host_names``, ``geo_ranges`` and ``site_rules`` tables. FILE is a log file or a folder of them,
plain or gzip. All files make up one load, which is recorded with its counts printed at the end.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logspark.plans.loading import LOG_FORMS, RequestStore, run_load
from logspark.session import tune
from logspark.sources.tables import Tables
from logspark.sources.textfiles import read_log_files


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logspark.load", description="Load log files into a request store.")
    parser.add_argument("store")
    parser.add_argument("tables")
    parser.add_argument("files", nargs="+")
    parser.add_argument("--form", choices=sorted(LOG_FORMS), default="archive")
    parser.add_argument("--keep-going", action="store_true", help="quarantine bad archive lines instead of failing")
    args = parser.parse_args(argv)
    spark = tune(SparkSession.builder.appName("logspark load").getOrCreate())
    t = Tables(spark, args.tables)
    lines = read_log_files(spark, args.files)
    strict = False if args.keep_going else None
    result = run_load(RequestStore(spark, args.store), lines, t.host_names, t.geo_ranges, t.profile(), args.form, strict=strict)
    print(f"load {result.load_id}: " + ", ".join(f"{name} {n}" for name, n in result.stats.items()))


if __name__ == "__main__":
    main()
