"""Run one job from the command line: python -m cratedig JOB BASE [--out PATH] [--show N].

BASE holds the input tables as <BASE>/<table>.parquet. With --out the result is
written there as Parquet (the folder must not exist); otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cratedig.plans import jobs


def job_names() -> list[str]:
    """Public job functions of cratedig.plans.jobs, each taking (spark, base)."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cratedig", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cratedig-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.base)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
