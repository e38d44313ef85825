"""Locations for intermediate tables written by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders made by this process and not yet removed; nothing else is ever deleted.
_made: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory: a folder every executor can reach.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    jobs write intermediate tables under it, never to machine-local paths.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(configured)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared directory for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``; none if it is not there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().toString() for f in files.listStatus(target) if f.isDirectory()] if files.exists(target) else []


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared directory and return it, read back.

    For an intermediate result that several later steps read: they scan the
    written table instead of each recomputing the work (and shuffles) that
    produced it, and its lineage ends there.  Runs a Spark job when called.
    The table stays until ``discard`` or ``discard_all`` removes it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    _made.add(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    _delete(spark, path)


def discard(df: DataFrame) -> None:
    """Remove the table behind a DataFrame that ``materialize`` returned, once nothing reads it."""
    for path in [p for p in _made if any(p in f for f in df.inputFiles()[:1])]:
        _delete(df.sparkSession, path)


def discard_all(spark: SparkSession) -> None:
    """Remove every table this process has materialized; call it when a run's results are written."""
    for path in list(_made):
        _delete(spark, path)
