"""Run one job from the command line (or with ``spark-submit``).

    python -m attestlake <job> <landing_dir> [--output PATH] [--format parquet]
    python -m attestlake --list

The job's result is written to ``--output``, which must not exist yet, or,
without it, its first rows are printed. Settings such as
``spark.attestlake.programId`` come from the usual ``--conf`` options of
``spark-submit``; reports that depend on the clock use the current time
unless ``spark.attestlake.asOf`` is set.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import UTC, datetime

from attestlake.plans import jobs

_HELPERS = {"program_id", "as_of", "output_root", "pipeline", "slot_range"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="attestlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.landing_dir:
        parser.error(f"unknown job {args.job!r} or missing landing_dir; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"attestlake-{args.job}").getOrCreate()
    if spark.conf.get("spark.attestlake.asOf", None) is None:
        spark.conf.set("spark.attestlake.asOf", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S"))
    df = found[args.job](spark, args.landing_dir)
    if args.output:
        df.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
