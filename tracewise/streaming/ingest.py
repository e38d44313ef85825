"""Exactly-once ingestion of arriving task event files, without repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracewise import schema as S
from tracewise.config import keep_state_on_disk
from tracewise.streaming.windows import read_stream


def start_task_event_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, *,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct task event row to the Parquet table at ``target`` exactly once.

    New files in ``source`` are picked up as they arrive; the checkpoint
    records which files and batches are done, and the file sink's commit log
    makes a replayed batch invisible, so a stop at any point loses or repeats
    nothing.  Repeats are dropped across batches by Spark's streaming
    deduplication over all columns (NULL equal to NULL); its state lives in
    the checkpoint, so the RocksDB state store is used where available to keep
    it on disk rather than in memory.
    """
    keep_state_on_disk(spark)
    stream = read_stream(spark, source, S.TASK_EVENTS, files_per_batch=files_per_batch).dropDuplicates()
    writer = (
        stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table: committed files only, as listed by the sink's log."""
    return spark.read.schema(S.TASK_EVENTS).parquet(target)
