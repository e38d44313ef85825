"""Command line: ``python -m tracewise TRACE_DIR OUT_DIR [--master URL]``.

Runs the headline analyses of a trace folder and writes each result as a
Parquet table under OUT_DIR, then prints the report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tracewise.config import apply_settings
from tracewise.run import trace_analysis_run
from tracewise.sources.paths import discard_all


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tracewise", description=__doc__)
    parser.add_argument("trace_dir", help="folder holding <table>.parquet for each trace table")
    parser.add_argument("out_dir", help="folder to write one Parquet table per analysis")
    parser.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    parser.add_argument("--strict-catalog", action="store_true", help="stop when a mandatory column has NULLs")
    parser.add_argument("--work-dir", default=None, help="shared folder for intermediate tables; by default the "
                        "session's spark.checkpoint.dir, or else a folder under OUT_DIR")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("tracewise")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.work_dir or not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(args.work_dir or f"{args.out_dir.rstrip('/')}/_work")
    apply_settings(spark, args.trace_dir, ["machine_events", "job_events", "task_events", "task_usage"])
    trace_analysis_run(spark, args.trace_dir, args.out_dir, strict_catalog=args.strict_catalog).show(truncate=False)
    discard_all(spark)


if __name__ == "__main__":
    main()
