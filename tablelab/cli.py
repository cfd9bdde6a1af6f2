"""Command-line runner: list the jobs, or run one and write its result as Parquet.

    python -m tablelab.cli list
    python -m tablelab.cli run products_above_average /data/sales /out/products_above_average
    python -m tablelab.cli run housing_map_points /data/housing /out/map --param measure=med_inc

Parameters are passed as ``name=value`` and converted to the type of the job's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tablelab.plans import bills, flowers, housing, passengers, quotes, sales, streams, students

MODULES = [sales, streams, passengers, bills, flowers, housing, students, quotes]


def jobs() -> dict[str, Callable]:
    """Every public job: a function of (spark, data_dir, ...) returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _convert(fn: Callable, raw: list[str]) -> dict:
    signature = inspect.signature(fn)
    out = {}
    for item in raw:
        key, _, value = item.partition("=")
        if key not in signature.parameters:
            raise SystemExit(f"{fn.__name__} has no parameter {key!r}")
        default = signature.parameters[key].default
        if isinstance(default, bool):
            out[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(value)
        elif isinstance(default, float):
            out[key] = float(value)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablelab")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder with one <table>.parquet per table")
    run.add_argument("output", help="new folder for the result")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        raise SystemExit(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablelab-{args.job}").getOrCreate()
    fn = registry[args.job]
    fn(spark, args.data_dir, **_convert(fn, args.param)).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
