"""Readers of the trace's raw comma-separated files.

The four event and usage tables are headerless: columns are bound by position
to a fixed schema.  Empty fields are NULL; a field that does not parse as its
type becomes NULL and the row is kept; a short line gets NULL trailing fields
and extra fields are dropped.  Paths may be folders or globs, and ``.gz``
parts are decompressed by extension.  The attribute and catalogue files carry
a header line and are read with inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType

from tracewise import schema as S


def _raw_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_headerless(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    *,
    typed: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read headerless CSV bound by position to ``schema``.

    With ``typed=False`` every column is a string holding the field's exact
    text, for inspecting files before typing them.  ``mode='FAILFAST'``
    rejects malformed lines instead of keeping them with NULL fields.
    """
    return (
        spark.read.schema(schema if typed else _raw_schema(schema))
        .option("header", "false")
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_machine_events(spark: SparkSession, path, *, typed: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Raw machine_events files as a typed table of 6 columns."""
    return read_headerless(spark, path, S.MACHINE_EVENTS, typed=typed, mode=mode)


def read_job_events(spark: SparkSession, path, *, typed: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Raw job_events files as a typed table of 8 columns."""
    return read_headerless(spark, path, S.JOB_EVENTS, typed=typed, mode=mode)


def read_task_events(spark: SparkSession, path, *, typed: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Raw task_events files as a typed table of 13 columns."""
    return read_headerless(spark, path, S.TASK_EVENTS, typed=typed, mode=mode)


def read_task_usage(spark: SparkSession, path, *, typed: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Raw task_usage files as a typed table of 20 columns."""
    return read_headerless(spark, path, S.TASK_USAGE, typed=typed, mode=mode)


def read_trace_raw(spark: SparkSession, path) -> DataFrame:
    """Raw task_events files with named but uncast string columns."""
    return read_headerless(spark, path, S.TASK_EVENTS, typed=False)


def read_headed(spark: SparkSession, path, *, wide: tuple[str, ...] = (), text: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV with a header line, inferring column types from the data.

    Columns named in ``wide`` that infer as 32-bit integers are widened to
    64 bits, so identifiers and times keep one type whatever their range in a
    given file.  Those named in ``text`` are strings even where all values are
    numbers.  Inference reads the data once more before the real scan.
    """
    def read(**options) -> DataFrameReader:
        return spark.read.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", **options)

    def kind(field: StructField) -> DataType:
        if field.name in text:
            return StringType()
        return LongType() if field.name in wide and isinstance(field.dataType, IntegerType) else field.dataType

    found = read(inferSchema="true").csv(path).schema
    return read().schema(StructType([StructField(f.name, kind(f), True) for f in found.fields])).csv(path)


def read_machine_attributes(spark: SparkSession, path) -> DataFrame:
    """Headed machine attribute files with inferred types; times and ids are 64-bit."""
    return read_headed(spark, path, wide=("time_us", "machine_id"), text=("attribute_name", "attribute_value"))


def read_schema_catalog(spark: SparkSession, path) -> DataFrame:
    """The headed catalogue describing the raw files' columns, with inferred types."""
    return read_headed(spark, path)


READERS = {
    "machine_events": read_machine_events,
    "job_events": read_job_events,
    "task_events": read_task_events,
    "task_usage": read_task_usage,
}


def ingest_csv(
    spark: SparkSession, table: str, source, target: str, *, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read one table's raw headerless files and write them as a typed Parquet table.

    Returns the written table, read back from ``target``.
    """
    READERS[table](spark, source, mode=mode).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ingest_headed_csv(spark: SparkSession, table: str, source, target: str) -> DataFrame:
    """Read a headed attribute or catalogue file set and write it as Parquet."""
    reader = {"machine_attributes": read_machine_attributes, "schema_catalog": read_schema_catalog}[table]
    reader(spark, source).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
