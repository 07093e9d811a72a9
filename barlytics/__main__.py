"""Run one job from the command line and write its result.

    python -m barlytics <job> <data_dir> <out_path> [--format parquet|csv]
    spark-submit --py-files barlytics.zip barlytics/__main__.py <job> <data_dir> <out_path>
    python -m barlytics --list

The job reads its input tables from ``data_dir`` (Parquet files named after
the tables) and its result is written to ``out_path``.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from barlytics.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barlytics", description="Run a barlytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out_path", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out_path):
        parser.error("job, data_dir and out_path are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = (
        SparkSession.builder.appName(f"barlytics-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out_path)
    else:
        writer.parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
