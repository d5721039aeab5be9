"""Run one named job from the command line.

    python -m logspark JOB FOLDER [--show N] [--out PATH] [--set NAME=VALUE ...]

FOLDER holds the tables (``request_log.parquet``, ``site_rules.parquet``, ...). Without
``--out`` the first N rows are shown; with it the result is written as Parquet to a new
location. ``--set`` overrides a job parameter, e.g. ``--set days=7 --set now=1714521600``.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from logspark.plans import queries
from logspark.session import tune


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv=None) -> None:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="python -m logspark", description="Run a named access-log job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    spark = tune(SparkSession.builder.appName(f"logspark {args.job}").getOrCreate())
    df = catalog[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
