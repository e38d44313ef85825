"""A full analysis run: the trace's headline analyses, each written as a table.

This is the batch entry point a scheduler calls: it checks the tables
against the catalogue, runs the ten headline analyses in turn, writes each
result as Parquet under an output folder and returns a report of what was
written.  Each analysis runs as its own Spark job; only the report (one row
per analysis) is built on the Spark driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tracewise import jobs
from tracewise.sources.paths import fresh_dir

# The headline analyses of a run, in the order they run.
HEADLINE: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "cpu_distribution": jobs.cpu_distribution,
    "maintenance_loss": jobs.maintenance_loss,
    "maintenance_rate_by_class": jobs.maintenance_rate_by_class,
    "scheduling_class_distribution": jobs.scheduling_class_distribution,
    "killed_or_evicted_share": jobs.killed_or_evicted_share,
    "eviction_by_class": jobs.eviction_by_class,
    "job_locality": jobs.job_locality,
    "overcommitment_frequency": jobs.overcommitment_frequency,
    "reschedule_patterns": jobs.reschedule_patterns,
    "task_outcomes": jobs.task_outcomes,
}

REPORT = StructType([
    StructField("analysis", StringType()), StructField("path", StringType()),
    StructField("rows", LongType()), StructField("seconds", DoubleType()),
])


def _derived() -> dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]:
    from tracewise.plans import rescheduling as R

    return {
        "top_rescheduled_tasks": ("reschedule_patterns", R.top_rescheduled_tasks),
        "user_reschedule_summary": ("reschedule_patterns", R.user_reschedule_summary),
        "pattern_distribution": ("reschedule_patterns", R.pattern_distribution),
        "pattern_totals": ("reschedule_patterns", R.pattern_totals),
        "reschedule_distribution": ("task_outcomes", R.reschedule_distribution),
        "first_attempt_success": ("task_outcomes", R.first_attempt_success),
        "reschedules_by_priority": ("task_outcomes", R.reschedules_by_priority),
        "schedule_stats_by_priority": ("task_outcomes", R.schedule_stats_by_priority),
    }


def trace_analysis_run(spark: SparkSession, trace_dir: str, out_dir: str | None = None,
                       *, strict_catalog: bool = False) -> DataFrame:
    """Run the headline analyses over a trace folder and write each result.

    ``out_dir`` defaults to a fresh folder under the session's shared
    checkpoint directory.  The catalogue check runs first; with
    ``strict_catalog`` a mandatory column holding NULLs stops the run.
    Summaries of the rescheduling tables are computed from the written
    tables, so those tables are scanned once each.
    """
    from tracewise.plans import quality

    out = out_dir or fresh_dir(spark, "trace-analysis")
    report = []

    def write(name: str, df: DataFrame) -> None:
        start = time.perf_counter()
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        report.append((name, path, rows, time.perf_counter() - start))

    catalog = jobs.validate_against_catalog(spark, trace_dir)
    write("catalog_check", catalog)
    if strict_catalog:
        quality.assert_mandatory_filled(spark.read.parquet(f"{out}/catalog_check"))
    for name, job in HEADLINE.items():
        write(name, job(spark, trace_dir))
    for name, (source, summarize) in _derived().items():
        write(name, summarize(spark.read.parquet(f"{out}/{source}")))
    return spark.createDataFrame(report, REPORT)
