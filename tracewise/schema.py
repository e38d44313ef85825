"""Table schemas and event codes of a datacenter cluster trace.

Times are microsecond offsets from the start of the trace window (0 means
"before the window began"); capacities, requests and usage are normalised so
that the largest machine is 1.0.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S = LongType(), IntegerType(), DoubleType(), StringType()

MACHINE_EVENTS = _schema(
    ("time_us", L), ("machine_id", L), ("event_type", I),
    ("platform_id", S), ("cpus", D), ("memory", D),
)

JOB_EVENTS = _schema(
    ("time_us", L), ("missing_info", I), ("job_id", L), ("event_type", I),
    ("user_name", S), ("scheduling_class", I), ("job_name", S), ("logical_job_name", S),
)

TASK_EVENTS = _schema(
    ("time_us", L), ("missing_info", I), ("job_id", L), ("task_index", L),
    ("machine_id", L), ("event_type", I), ("user_name", S), ("scheduling_class", I),
    ("priority", I), ("cpu_request", D), ("memory_request", D), ("disk_request", D),
    ("different_machine", S),
)

TASK_USAGE = _schema(
    ("start_us", L), ("end_us", L), ("job_id", L), ("task_index", L), ("machine_id", L),
    ("cpu_rate", D), ("canonical_memory", D), ("assigned_memory", D),
    ("unmapped_page_cache", D), ("total_page_cache", D), ("max_memory", D),
    ("io_time", D), ("disk_usage", D), ("max_cpu_rate", D), ("max_io_time", D),
    ("cycles_per_instruction", D), ("memory_accesses_per_instruction", D),
    ("sample_portion", D), ("aggregation_type", S), ("sampled_cpu_usage", D),
)

MACHINE_ATTRIBUTES = _schema(
    ("time_us", L), ("machine_id", L), ("attribute_name", S),
    ("attribute_value", S), ("deleted", I),
)

SCHEMA_CATALOG = _schema(
    ("file_pattern", S), ("field_number", I), ("content", S), ("format", S), ("mandatory", S),
)

# The trace's tables by name, as stored in a trace folder.
TABLES = {
    "machine_events": MACHINE_EVENTS,
    "machine_attributes": MACHINE_ATTRIBUTES,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
    "schema_catalog": SCHEMA_CATALOG,
}

TASK_KEY = ("job_id", "task_index")

# Machine event codes.
ADD, REMOVE, UPDATE = 0, 1, 2

# Job and task event codes.
SUBMIT, SCHEDULE, EVICT, FAIL, FINISH, KILL, LOST, UPDATE_PENDING, UPDATE_RUNNING = range(9)

# Codes that end an attempt (a release of the task's resources).
ENDINGS = (EVICT, FAIL, FINISH, KILL, LOST)
# Endings that count as a task's final outcome in the rescheduling analyses.
OUTCOMES = (FAIL, FINISH, KILL)
OUTCOME_NAMES = {FAIL: "FAIL", FINISH: "FINISH", KILL: "KILL"}

# Length of one usage period and of the eviction buckets: 5 minutes.
FIVE_MINUTES_US = 300_000_000
MINUTE_US = 60_000_000
AFTER_TRACE_US = 2**63 - 1  # the time of events after the trace's end
HOUR_US = 3_600_000_000
SECOND_US = 1_000_000
