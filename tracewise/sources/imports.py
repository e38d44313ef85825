"""Import of a trace's raw files into typed tables, which can be repeated safely.

A library folder holds one folder of typed rows per table, one of rejected
lines, and a log.  Each import reads only files that no earlier one has read,
writes their rows to a folder of its own and then adds one line to the log.
Only what the log lists belongs to the tables, so an import that broke off
leaves them as they were and can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tracewise.schema import TABLES
from tracewise.sources.paths import exists

TRACE_TABLES = ("machine_events", "machine_attributes", "job_events", "task_events", "task_usage")
HEADED = ("machine_attributes",)  # files that start with a line of column names
LOG = "table_name string, batch string, file string, bytes long, rows_read long, rows_rejected long"


def mandatory_columns(catalog: DataFrame) -> dict[str, set[int]]:
    """Per table the positions, from 1, of the columns that the catalogue marks as mandatory."""
    rows = catalog.filter(F.upper(F.trim("mandatory")) == "YES").select(
        F.substring_index("file_pattern", "/", 1), F.col("field_number").cast("int")).distinct().collect()
    found: dict[str, set[int]] = {}
    for table, position in rows:  # at most one row per column of the trace
        found.setdefault(table, set()).add(position)
    return found


def _problem(field: StructField, typed: Column, mandatory: bool) -> Column:
    """Why a field makes its line unusable, or NULL."""
    if not mandatory:
        return F.lit(None).cast("string")
    missing = F.when(F.col(field.name).isNull(), F.lit(f"{field.name} is missing"))
    return missing.when(typed.isNull(), F.lit(f"{field.name} is not of type {field.dataType.simpleString()}"))


def parsed_lines(spark: SparkSession, files: list[str], schema: StructType, mandatory: set[int], *, header: bool = False) -> DataFrame:
    """Each data line of comma-separated files as ``fields``, its text, ``row``, its typed values, and ``reason``.

    Fields bind by position: missing ones are NULL, further ones and empty
    lines are ignored.  A field that does not parse is NULL.  ``reason`` names
    the mandatory fields that are NULL for either cause, and is NULL on usable
    lines.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    lines = spark.read.schema(text).options(
        header=str(header).lower(), mode="PERMISSIVE", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(files)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    problems = [_problem(f, typed[f.name], i in mandatory) for i, f in enumerate(schema.fields, 1)]
    reason = F.concat_ws("; ", *problems)
    return lines.select(
        F.struct(*text.names).alias("fields"), F.struct(*[c.alias(n) for n, c in typed.items()]).alias("row"),
        F.when(reason != "", reason).alias("reason"))


def _log(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/log"
    return spark.read.schema(LOG).parquet(path) if exists(spark, path) else spark.createDataFrame([], LOG)


def _files(spark: SparkSession, folder: str) -> dict[str, int]:
    """The data files below a folder with their sizes; names starting with '_' or '.' are left out."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    return {r[0]: r[1] for r in listed.collect()}


def import_table(spark: SparkSession, table: str, folder: str, target: str, mandatory: set[int]) -> None:
    """Add the files of ``folder`` that are not imported yet to one table of the library folder ``target``.

    A file counts as the same while its path is; if its size has changed
    since it was imported, nothing is written and an error names it.
    """
    known = {r[0]: r[1] for r in _log(spark, target).filter((F.col("table_name") == table) & F.col("file").isNotNull())
             .select("file", "bytes").collect()}
    files = _files(spark, folder)
    changed = sorted(f for f in files if f in known and known[f] != files[f])
    if changed:
        raise ValueError(f"files of {table} have changed since they were imported: {', '.join(changed)}")
    new = sorted(set(files) - set(known))
    if not new:
        return
    batch, counts = uuid.uuid4().hex, Observation()
    lines = parsed_lines(spark, new, TABLES[table], mandatory, header=table in HEADED)
    counted = lines.observe(counts, F.count(F.lit(1)).alias("read"), F.count("reason").alias("rejected"))
    counted.filter("reason IS NULL").select("row.*").write.parquet(f"{target}/{table}/{batch}")
    read, rejected = counts.get["read"], counts.get["rejected"]
    if rejected:  # intact files are parsed once
        lines.filter("reason IS NOT NULL").select("reason", "fields.*").write.parquet(f"{target}/rejected/{table}/{batch}")
    # The counts stand on the first file's line; a single file of log rows appears whole or not at all.
    rows = [(table, batch, f, files[f], read if f == new[0] else 0, rejected if f == new[0] else 0) for f in new]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{target}/log")


def _batches(spark: SparkSession, target: str, table: str, rejected: bool) -> list[str]:
    log = _log(spark, target).filter(F.col("table_name") == table).groupBy("batch").agg(F.sum("rows_rejected").alias("n"))
    below = f"{target}/rejected/{table}" if rejected else f"{target}/{table}"
    return [f"{below}/{r.batch}" for r in log.collect() if r.n or not rejected]


def imported_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The typed rows of all finished imports of a table."""
    paths = _batches(spark, target, table, False)
    return spark.read.schema(TABLES[table]).parquet(*paths) if paths else spark.createDataFrame([], TABLES[table])


def rejected_lines(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The lines of a table that were set aside: why, and the text of their fields."""
    schema = StructType([StructField(n, StringType()) for n in ("reason", *TABLES[table].names)])
    paths = _batches(spark, target, table, True)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def import_trace(spark: SparkSession, folders: Mapping[str, str], catalog: DataFrame, target: str) -> DataFrame:
    """Import the raw files of a trace, and report what its tables now hold.

    ``folders`` maps table names to folders of comma-separated files, plain or
    gzip.  A line is rejected when a field that ``catalog`` marks as mandatory
    is missing or does not parse.  Repeated lines stay repeated.  The result
    has one row per trace table, also for one without files: ``table_name``,
    ``rows_read``, ``rows_rejected`` and ``rows_written``.
    """
    mandatory = mandatory_columns(catalog)
    for table, folder in folders.items():
        import_table(spark, table, folder, target, mandatory.get(table, set()))
    tables = spark.createDataFrame([(t,) for t in TRACE_TABLES], "table_name string")
    counts = _log(spark, target).groupBy("table_name").agg(F.sum("rows_read").alias("read"), F.sum("rows_rejected").alias("rejected"))
    read, rejected = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("read", "rejected"))
    return tables.join(counts, "table_name", "left").select(
        "table_name", read.alias("rows_read"), rejected.alias("rows_rejected"), (read - rejected).alias("rows_written"))
