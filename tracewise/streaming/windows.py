"""Five-minute window counts over the task event and usage streams.

Both results are mergeable (counts, sums, maxima and sets of tasks), so they
use the partial-aggregate pattern of :mod:`tracewise.streaming.partials`: a
late row of any lateness is counted in its own window, and replayed batches
are never double counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracewise import schema as S
from tracewise.functions.time import time_bucket
from tracewise.streaming.partials import read_partials, start_partials

EVICTION_PARTIAL = "machine_id long, window_start_us long, job_id long, task_index long, rows long"
USAGE_PARTIAL = "machine_id long, window_start_us long, rows long, cpu_used double, peak_memory double"


def read_stream(spark: SparkSession, source: str, schema: StructType, *, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` (or its subfolders) as an unbounded stream of rows.

    Subfolder names are not read as partition columns, so every row carries
    exactly the columns of ``schema``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def eviction_partial(batch: DataFrame, batch_id: int) -> DataFrame:
    """Evictions of one batch per (machine, 5-minute window, task)."""
    ev = batch.filter((F.col("event_type") == S.EVICT) & (F.col("time_us") > 0) & F.col("machine_id").isNotNull())
    return ev.groupBy(
        "machine_id", time_bucket("time_us").alias("window_start_us"), "job_id", "task_index"
    ).agg(F.count(F.lit(1)).alias("rows"))


def merge_evictions(parts: DataFrame) -> DataFrame:
    """Partial counts of several batches as one per (machine, window, task)."""
    return parts.groupBy("machine_id", "window_start_us", "job_id", "task_index").agg(F.sum("rows").alias("rows"))


def start_eviction_counts(spark: SparkSession, source: str, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start counting evictions per machine and 5-minute window from task event files."""
    stream = read_stream(spark, source, S.TASK_EVENTS, files_per_batch=trigger.pop("files_per_batch", None))
    return start_partials(stream, eviction_partial, merge_evictions, target, checkpoint, **trigger)


def eviction_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current eviction counts: rows and distinct evicted tasks per machine and window."""
    parts = read_partials(spark, target, EVICTION_PARTIAL)
    return parts.groupBy("machine_id", "window_start_us").agg(
        F.sum("rows").cast("bigint").alias("evictions"),
        F.count_distinct("job_id", "task_index").alias("evicted_tasks"),
    )


def usage_partial(batch: DataFrame, batch_id: int) -> DataFrame:
    """Measured use of one batch per (machine, 5-minute window)."""
    length = (F.col("end_us") - F.col("start_us")).cast("double")
    rows = batch.filter(F.col("end_us") > F.col("start_us"))
    return rows.groupBy("machine_id", time_bucket("start_us").alias("window_start_us")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("cpu_rate"), F.lit(0.0)) * length / F.lit(float(S.FIVE_MINUTES_US))).alias("cpu_used"),
        F.max("max_memory").alias("peak_memory"),
    )


def merge_usage(parts: DataFrame) -> DataFrame:
    """Partial use of several batches as one row per (machine, window)."""
    return parts.groupBy("machine_id", "window_start_us").agg(
        F.sum("rows").alias("rows"), F.sum("cpu_used").alias("cpu_used"), F.max("peak_memory").alias("peak_memory"))


def start_usage_windows(spark: SparkSession, source: str, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start aggregating measured CPU and memory per machine and 5-minute window."""
    stream = read_stream(spark, source, S.TASK_USAGE, files_per_batch=trigger.pop("files_per_batch", None))
    return start_partials(stream, usage_partial, merge_usage, target, checkpoint, **trigger)


def usage_windows(spark: SparkSession, target: str) -> DataFrame:
    """Current usage windows: rows, CPU used and peak memory per machine and window."""
    return merge_usage(read_partials(spark, target, USAGE_PARTIAL))
