"""Run one job from the command line and write its result as Parquet.

    python -m logfold --list
    python -m logfold word_count /data/tables /data/out/word_count
    python -m logfold account_balance_stream /data/tables /data/out/balances --master yarn

Spark settings come from ``--conf key=value`` (repeatable) or from
``spark-submit`` when run through it.
"""

from __future__ import annotations

import argparse
import inspect

from logfold.plans import audit, balances, choices, steps, text_export, upserts, words
from logfold.streaming import jobs as streams
from logfold.streaming import per_record

_MODULES = (words, choices, upserts, balances, text_export, audit, steps, streams, per_record)


def available_jobs() -> dict:
    """Every public function of the job modules that takes
    ``(spark, tables_dir)`` first."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="where the result is written as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name}: {doc}")
        return
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("job, tables_dir and out_dir are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"logfold-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    found[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
