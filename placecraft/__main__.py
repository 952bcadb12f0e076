"""Run one job from the command line.

    python -m placecraft JOB BASE_DIR [--out PATH] [--show N]
    spark-submit --py-files placecraft.zip placecraft/__main__.py JOB BASE_DIR [--out PATH]

``BASE_DIR`` holds the input tables.  With ``--out`` the result is written as
a new version of the Parquet table at ``PATH``; otherwise the first rows are
printed.  The session comes from the cluster's configuration
(``spark.checkpoint.dir`` must name shared storage).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from placecraft.plans import jobs
from placecraft.sources.versioned import write_version

HELPERS = {"listings", "cleaned", "unnumbered", "ratings", "users", "checked", "valid", "fitted"}


def available_jobs() -> dict:
    return {
        name: f
        for name, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="placecraft", description="Run one placecraft job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as a new version of this Parquet table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"placecraft-{args.job}").getOrCreate()
    result = known[args.job](spark, args.base_dir)
    if args.out:
        print(write_version(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
