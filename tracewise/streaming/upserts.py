"""State tables upserted from batches of events: current machine state and job status.

Each merge is associative and commutative: the state keeps, beside the
visible columns, the sort key of the event it came from, and a merge keeps
the newer one.  Batches can therefore be merged in any order, and an older
event never replaces a newer state.  Each merge is one aggregation over the
union of the state and the batch's per-key summary, so a key holding many
rows is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.ordering import job_order, machine_order, order_key
from tracewise.schema import ENDINGS, REMOVE, SUBMIT

MACHINE_STATE_COLUMNS = ("machine_id", "time_us", "event_type", "platform_id", "cpus", "memory", "present")
JOB_STATUS_COLUMNS = ("job_id", "last_time_us", "last_event_type", "submits", "first_submit_us", "user_name", "ended")


def _machine_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("machine_id").agg(
        F.max_by(F.struct("time_us", "event_type", "platform_id", "cpus", "memory"), order_key(machine_order())).alias("_row"),
        F.max(order_key(machine_order())).alias("_key"),
    )


def merge_machine_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The machine state table after merging a batch of machine events into ``state``."""
    summary = _machine_summary(batch)
    if state is not None:
        summary = summary.unionByName(state.select("machine_id", "_row", "_key"))
    merged = summary.groupBy("machine_id").agg(
        F.max_by("_row", "_key").alias("_row"), F.max("_key").alias("_key")
    )
    return merged.select(
        "machine_id", "_row", "_key",
        *[F.col(f"_row.{c}").alias(c) for c in ("time_us", "event_type", "platform_id", "cpus", "memory")],
        (F.col("_row.event_type") != REMOVE).alias("present"),
    )


def _job_summary(events: DataFrame) -> DataFrame:
    key = order_key(job_order())
    has_user = F.col("user_name").isNotNull()
    return events.groupBy("job_id").agg(
        F.max_by(F.struct("time_us", "event_type"), key).alias("_last"),
        F.max(key).alias("_last_key"),
        F.count_if(F.col("event_type") == SUBMIT).alias("submits"),
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("first_submit_us"),
        F.max_by(F.col("user_name"), F.when(has_user, key)).alias("user_name"),
        F.max(F.when(has_user, key)).alias("_user_key"),
    )


def merge_job_status(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The job status table after merging a batch of job events into ``state``."""
    parts = ["job_id", "_last", "_last_key", "submits", "first_submit_us", "user_name", "_user_key"]
    summary = _job_summary(batch)
    if state is not None:
        summary = summary.unionByName(state.select(*parts))
    merged = summary.groupBy("job_id").agg(
        F.max_by("_last", "_last_key").alias("_last"), F.max("_last_key").alias("_last_key"),
        F.sum("submits").cast("bigint").alias("submits"), F.min("first_submit_us").alias("first_submit_us"),
        F.max_by("user_name", "_user_key").alias("user_name"), F.max("_user_key").alias("_user_key"),
    )
    return merged.select(
        *parts,
        F.col("_last.time_us").alias("last_time_us"), F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.event_type").isin(*ENDINGS).alias("ended"),
    )


def upsert(
    spark: SparkSession,
    current: str | None,
    batch: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    target: str,
) -> DataFrame:
    """Merge ``batch`` into the state table stored at ``current`` and write it to ``target``.

    Each version goes to its own folder, so a failed merge leaves the last
    good version untouched and the lineage of every version is one merge.
    """
    state = spark.read.parquet(current) if current else None
    merge(state, batch).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def machine_state_view(state: DataFrame) -> DataFrame:
    """The visible columns of the machine state table."""
    return state.select(*MACHINE_STATE_COLUMNS)


def job_status_view(state: DataFrame) -> DataFrame:
    """The visible columns of the job status table."""
    return state.select(*JOB_STATUS_COLUMNS)
