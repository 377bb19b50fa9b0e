"""Run one job from the command line.

    python -m loyaltyspark <job> <landing_folder> [--output FOLDER] [--show N]

Without ``--output`` the result is shown. With it, jobs that write (cleaning
run, exports, report suite, key maintenance) write their outputs to a new
folder below FOLDER and show their summary; other jobs write their result as
Parquet to a new folder below FOLDER. ``python -m loyaltyspark --list`` names
the jobs. The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loyaltyspark import jobs
from loyaltyspark.sources.catalog import new_run_folder


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loyaltyspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing_folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.landing_folder:
        parser.error("give a job name (see --list) and a landing folder")
    spark = SparkSession.builder.appName(f"loyaltyspark-{args.job}").getOrCreate()
    job = registry[args.job]
    if args.output and "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.landing_folder, output_dir=args.output)
        result.show(args.show, truncate=False)
        return 0
    result = job(spark, args.landing_folder)
    if args.output:
        target = new_run_folder(spark, args.job, args.output)
        result.write.mode("errorifexists").parquet(target)
        print(target)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
