"""Run one job from the shell: ``python -m forgelake <job> <data_dir> [--out <folder>]``."""

from __future__ import annotations

import argparse
import inspect

from . import commands


def jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(commands, inspect.isfunction)
        if fn.__module__ == commands.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="forgelake", description="Run one forgelake job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:34} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"forgelake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
