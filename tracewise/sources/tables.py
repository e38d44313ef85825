"""Trace tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(trace_dir: str, name: str) -> str:
    return f"{trace_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, trace_dir: str, name: str) -> DataFrame:
    """One trace table from a folder of Parquet tables.

    Columns are selected lazily by the analyses, so Parquet column pruning and
    filter pushdown reach the scan.
    """
    return spark.read.parquet(table_path(trace_dir, name))


class Trace:
    """The tables of one trace folder, read on first use."""

    def __init__(self, spark: SparkSession, trace_dir: str):
        self.spark = spark
        self.trace_dir = trace_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.trace_dir, name)
        return self._cache[name]

    @property
    def machine_events(self) -> DataFrame:
        return self.table("machine_events")

    @property
    def machine_attributes(self) -> DataFrame:
        return self.table("machine_attributes")

    @property
    def job_events(self) -> DataFrame:
        return self.table("job_events")

    @property
    def task_events(self) -> DataFrame:
        return self.table("task_events")

    @property
    def task_usage(self) -> DataFrame:
        return self.table("task_usage")

    @property
    def schema_catalog(self) -> DataFrame:
        return self.table("schema_catalog")
