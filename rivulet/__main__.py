"""Run one ready-made query from the command line and write its result as Parquet.

    python -m rivulet QUERY TABLE_FOLDER OUTPUT [--master local[8]]
    spark-submit --py-files rivulet.zip rivulet/__main__.py QUERY TABLE_FOLDER OUTPUT

``QUERY`` is the name of a function in ``rivulet.plans`` (``word_count``,
``order_window_totals``, ...); ``python -m rivulet --list`` prints them all.  A streaming
query given the same ``--run-dir`` again goes on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rivulet.plans import estimates, logs, orders, places, school, streams

PLAN_MODULES = (logs, orders, places, school, streams, estimates)


def plan_functions() -> dict[str, object]:
    """Public functions of the plan modules that take ``(spark, folder)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when not submitted (for example local[8])")
    parser.add_argument("--run-dir", default=None, help="folder in which a streaming query keeps its progress from run to run")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    plans = plan_functions()
    if args.list:
        for name, fn in sorted(plans.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.query and args.folder and args.output) or args.query not in plans:
        parser.error("give a known QUERY, TABLE_FOLDER and OUTPUT (see --list)")
    if args.run_dir and "run_dir" not in inspect.signature(plans[args.query]).parameters:
        parser.error(f"{args.query} is not a streaming query and takes no --run-dir")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"rivulet-{args.query}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    progress = {"run_dir": args.run_dir} if args.run_dir else {}
    plans[args.query](spark, args.folder, **progress).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
