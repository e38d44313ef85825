"""Data-quality checks of the trace: rule validation, repeats, usage periods, catalogue.

Validation tags each row with the names of the rules it breaks, in a fixed
order, so a row can be kept (no reason) or quarantined (one or more) in one
pass; the two outputs together are the input, row for row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.schema import ADD, FIVE_MINUTES_US, SCHEDULE, UPDATE


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds, in order; NULL conditions do not hold."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def _out_of(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)


def task_event_rules() -> list[tuple[str, Column]]:
    """The rules a task event must keep, in reporting order."""
    return [
        ("missing_key", F.col("time_us").isNull() | F.col("job_id").isNull()
         | F.col("task_index").isNull() | F.col("event_type").isNull()),
        ("bad_event_type", _out_of("event_type", 0, 8)),
        ("negative_time", F.col("time_us") < 0),
        ("schedule_without_machine", (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNull()),
        ("request_out_of_range", _out_of("cpu_request", 0.0, 1.0) | _out_of("memory_request", 0.0, 1.0)
         | _out_of("disk_request", 0.0, 1.0)),
        ("priority_out_of_range", _out_of("priority", 0, 11)),
        ("class_out_of_range", _out_of("scheduling_class", 0, 3)),
    ]


def machine_event_rules() -> list[tuple[str, Column]]:
    """The rules a machine event must keep, in reporting order."""
    def capacity_bad(c: str) -> Column:
        return F.col(c).isNotNull() & ((F.col(c) <= 0) | (F.col(c) > 1))

    return [
        ("missing_key", F.col("time_us").isNull() | F.col("machine_id").isNull() | F.col("event_type").isNull()),
        ("bad_event_type", F.col("event_type").isNotNull() & ~F.col("event_type").isin(0, 1, 2)),
        ("negative_time", F.col("time_us") < 0),
        ("capacity_out_of_range", capacity_bad("cpus") | capacity_bad("memory")),
        ("missing_capacity", F.col("event_type").isin(ADD, UPDATE) & (F.col("cpus").isNull() | F.col("memory").isNull())),
    ]


def tag_rule_breaks(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Every row with ``reasons``: the names of the rules it breaks (empty when valid)."""
    return df.withColumn("reasons", _reasons(rules))


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reasons) from one tagging pass."""
    tagged = tag_rule_breaks(df, rules)
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = tagged.filter(F.size("reasons") > 0)
    return valid, quarantine


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per broken rule (a row breaking two rules counts for both)."""
    return quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def validate_task_events(task_events: DataFrame) -> DataFrame:
    """Task events that break a trace rule, with the rules they break."""
    return split_valid(task_events, task_event_rules())[1]


def validate_machine_events(machine_events: DataFrame) -> DataFrame:
    """Machine events that break a trace rule, with the rules they break."""
    return split_valid(machine_events, machine_event_rules())[1]


def dedupe(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL, any differing column keeps both rows."""
    return df.distinct()


def usage_period_check(task_usage: DataFrame, task_events: DataFrame,
                       slot_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Usage rows whose period is malformed or whose task has no events, with the problems.

    The known-task test joins usage with the distinct task keys of the event
    log (one row per task), not with the log itself.
    """
    known = task_events.select("job_id", "task_index").distinct().withColumn("_known", F.lit(True))
    rows = task_usage.select("start_us", "end_us", "job_id", "task_index", "machine_id")
    joined = rows.join(known, ["job_id", "task_index"], "left")
    crosses = (F.col("end_us") > F.col("start_us")) & (
        F.floor(F.col("start_us") / slot_us) != F.floor((F.col("end_us") - 1) / slot_us)
    )
    problems = _reasons([
        ("end_before_start", F.col("end_us") < F.col("start_us")),
        ("crosses_boundary", crosses),
        ("unknown_task", F.col("_known").isNull()),
    ])
    return joined.select("start_us", "end_us", "job_id", "task_index", "machine_id", problems.alias("problems")).filter(
        F.size("problems") > 0
    )


def column_null_counts(name: str, table: DataFrame, fields: Sequence[int]) -> DataFrame:
    """One row per column named by its 1-based position: the position, the table's rows and the column's NULLs.

    A single aggregation pass that reads these columns only.
    """
    agg = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(table.columns[i - 1]).isNull()).alias(f"_n{i}") for i in fields],
    )
    return agg.select(
        F.lit(name).alias("_table"), "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("field_number"), F.col(f"_n{i}").alias("null_rows")) for i in fields
        ])).alias("_c"),
    ).select("_table", F.col("_c.field_number").alias("_field"), F.col("_rows").alias("rows"),
             F.col("_c.null_rows").alias("null_rows"))


def validate_against_catalog(catalog: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and NULL counts of every mandatory column named by the catalogue.

    The table of a catalogue row is its file pattern before the first slash;
    its column is that table's ``field_number``-th.  Rows naming a missing
    table or column get NULL counts.  The mandatory positions (a few dozen
    at most, one per column of the tables) are read first, so that only those
    columns are scanned.
    """
    mandatory = catalog.filter(F.upper(F.trim(F.col("mandatory"))) == "YES").select(
        "file_pattern", "field_number", "content",
        F.substring_index(F.col("file_pattern"), "/", 1).alias("_t"),
    )
    columns = [(name, i + 1) for name, df in tables.items() for i in range(len(df.columns))]
    known = F.concat_ws(" ", "_t", F.col("field_number").cast("string")).isin([f"{name} {i}" for name, i in columns])
    wanted = {(r[0], r[1]) for r in mandatory.filter(known).select("_t", F.col("field_number").cast("int")).distinct().collect()}
    counts = None
    for name, df in tables.items():
        fields = [i for t, i in columns if t == name and (t, i) in wanted]
        if fields:
            part = column_null_counts(name, df, fields)
            counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        nothing = F.lit(None).cast("bigint")
        return mandatory.select("file_pattern", "field_number", "content", nothing.alias("rows"), nothing.alias("null_rows"))
    joined = mandatory.join(
        F.broadcast(counts), (F.col("_t") == F.col("_table")) & (F.col("field_number") == F.col("_field")), "left"
    )
    return joined.select("file_pattern", "field_number", "content", "rows", "null_rows")


def assert_mandatory_filled(report: DataFrame) -> None:
    """Raise when any mandatory column in a catalogue report has NULLs.

    Collects only the offending report rows (at most one per catalogue row).
    """
    bad = report.filter(F.col("null_rows") > 0).select("file_pattern", "field_number", "content", "null_rows").collect()
    if bad:
        listed = ", ".join(f"{r.file_pattern}#{r.field_number} ({r.content}): {r.null_rows}" for r in bad)
        raise ValueError(f"mandatory columns with NULLs: {listed}")


# Reference SQL (DuckDB) stating what each check returns.

VALIDATE_TASK_EVENTS_SQL = """SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN time_us IS NULL OR job_id IS NULL OR task_index IS NULL OR event_type IS NULL THEN 'missing_key' END,
    CASE WHEN event_type NOT BETWEEN 0 AND 8 THEN 'bad_event_type' END,
    CASE WHEN time_us < 0 THEN 'negative_time' END,
    CASE WHEN event_type = 1 AND machine_id IS NULL THEN 'schedule_without_machine' END,
    CASE WHEN cpu_request NOT BETWEEN 0 AND 1 OR memory_request NOT BETWEEN 0 AND 1
              OR disk_request NOT BETWEEN 0 AND 1 THEN 'request_out_of_range' END,
    CASE WHEN priority NOT BETWEEN 0 AND 11 THEN 'priority_out_of_range' END,
    CASE WHEN scheduling_class NOT BETWEEN 0 AND 3 THEN 'class_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM task_events) WHERE len(reasons) > 0"""

VALIDATE_MACHINE_EVENTS_SQL = """SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN time_us IS NULL OR machine_id IS NULL OR event_type IS NULL THEN 'missing_key' END,
    CASE WHEN event_type NOT IN (0, 1, 2) THEN 'bad_event_type' END,
    CASE WHEN time_us < 0 THEN 'negative_time' END,
    CASE WHEN cpus <= 0 OR cpus > 1 OR memory <= 0 OR memory > 1 THEN 'capacity_out_of_range' END,
    CASE WHEN event_type IN (0, 2) AND (cpus IS NULL OR memory IS NULL) THEN 'missing_capacity' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM machine_events) WHERE len(reasons) > 0"""

DEDUPE_TASK_EVENTS_SQL = "SELECT DISTINCT * FROM task_events"

USAGE_PERIOD_CHECK_SQL = """SELECT * FROM (
  SELECT u.start_us, u.end_us, u.job_id, u.task_index, u.machine_id, list_filter([
    CASE WHEN u.end_us < u.start_us THEN 'end_before_start' END,
    CASE WHEN u.end_us > u.start_us AND floor(u.start_us / 300000000) <> floor((u.end_us - 1) / 300000000)
         THEN 'crosses_boundary' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM task_events t WHERE t.job_id = u.job_id AND t.task_index = u.task_index)
         THEN 'unknown_task' END], lambda x: x IS NOT NULL) AS problems
  FROM task_usage u) WHERE len(problems) > 0"""


def _null_counts_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS t, {i + 1} AS f, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows "
        f"FROM {table}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


def _catalog_sql() -> str:
    from tracewise.schema import TABLES

    counts = "\nUNION ALL\n".join(
        _null_counts_sql(name, [f.name for f in schema.fields])
        for name, schema in TABLES.items() if name != "schema_catalog"
    )
    return f"""WITH counts AS ({counts})
SELECT c.file_pattern, c.field_number, c.content, counts.rows, counts.null_rows
FROM schema_catalog c LEFT JOIN counts
  ON counts.t = split_part(c.file_pattern, '/', 1) AND counts.f = c.field_number
WHERE upper(trim(c.mandatory)) = 'YES'"""


VALIDATE_AGAINST_CATALOG_SQL = _catalog_sql()
