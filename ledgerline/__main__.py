"""Run one job from the command line and write its result as Parquet.

    python -m ledgerline <job> <source-folder> <output-folder> [--as-of 2023-07-15]
    python -m ledgerline --list

The session comes from ``spark-submit`` (or a local one when run directly);
``--as-of`` is passed to jobs that take a clock.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline")
    parser.add_argument("job", nargs="?")
    parser.add_argument("sources", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not (args.sources and args.output):
        parser.error("give a job name (see --list), the source folder and an output folder")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = SparkSession.builder.getOrCreate()
    fn(spark, args.sources, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
