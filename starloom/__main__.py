"""Run one job from the command line.

    spark-submit --py-files starloom.zip -m starloom <job> <raw_dir> [--out <path>]
    python -m starloom <job> <raw_dir> [--out <path>]

``job`` is a function name of ``starloom.jobs`` taking ``(spark, raw_dir)``.
Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder at ``path``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

import starloom.jobs as jobs


def available() -> dict:
    """Job name -> function, for every public job of ``starloom.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    runnable = available()
    parser = argparse.ArgumentParser(prog="starloom", description="Run one starloom job over a folder of raw tables.")
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("raw_dir", help="folder holding <table>.parquet for each raw extract")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    result = runnable[args.job](spark, args.raw_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
