"""Session settings sized to the input, for batch runs over large traces."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024

# Spark's RocksDB state store: keeps streaming state on local disk, not in the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streaming queries use the RocksDB state store, unless the session names another."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, from the file system's listing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def session_settings(total_input_bytes: int, cores: int, *, partition_bytes: int = 128 * MB,
                     expansion: float = 3.0, max_partitions: int = 50_000) -> dict[str, str]:
    """SQL settings for a run reading ``total_input_bytes`` on ``cores`` task slots.

    Shuffle partitions are sized so one partition holds about
    ``partition_bytes`` of shuffled data (Parquet input expands roughly
    ``expansion`` times once decoded), and never fewer than two per core nor
    more than ``max_partitions``, which the Spark driver can still schedule;
    adaptive execution then coalesces small partitions and splits skewed
    ones at run time.
    """
    partitions = max(2 * cores, min(max_partitions, math.ceil(total_input_bytes * expansion / partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, trace_dir: str, tables: list[str]) -> dict[str, str]:
    """Size the session's SQL settings to the trace tables under ``trace_dir``; return them."""
    size = input_bytes(spark, [f"{trace_dir.rstrip('/')}/{t}.parquet" for t in tables])
    settings = session_settings(size, spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
