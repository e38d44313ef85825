"""Total orders over trace events.

Event logs carry many events at the same microsecond, so every analysis that
needs "the previous" or "the last" event sorts by time and then by a fixed
rank of the event code and by the remaining columns.  Exact repeated rows are
the only ties left, and those are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewise.schema import ADD, REMOVE, UPDATE


def task_event_rank(code: str | Column = "event_type") -> Column:
    """Rank of a job or task event code at equal times.

    Endings (codes 2-6, ascending) come first, so a release sorts before a
    claim; then SUBMIT (0), UPDATE_PENDING (7), SCHEDULE (1), UPDATE_RUNNING (8).
    Unknown codes sort last.
    """
    c = F.col(code) if isinstance(code, str) else code
    return (
        F.when(c.between(2, 6), c - 2)
        .when(c == 0, F.lit(5))
        .when(c == 7, F.lit(6))
        .when(c == 1, F.lit(7))
        .when(c == 8, F.lit(8))
        .otherwise(F.lit(9))
    )


def machine_event_rank(code: str | Column = "event_type") -> Column:
    """Rank of a machine event code at equal times: REMOVE, ADD, UPDATE."""
    c = F.col(code) if isinstance(code, str) else code
    return (
        F.when(c == REMOVE, F.lit(0))
        .when(c == ADD, F.lit(1))
        .when(c == UPDATE, F.lit(2))
        .otherwise(F.lit(3))
    )


# Columns of task_events that break ties after time and code rank.
TASK_TIE_COLUMNS = (
    "machine_id", "missing_info", "user_name", "scheduling_class", "priority",
    "cpu_request", "memory_request", "disk_request", "different_machine",
)

# Columns of job_events that break ties after time and code rank.
JOB_TIE_COLUMNS = ("missing_info", "user_name", "scheduling_class", "job_name", "logical_job_name")

# Columns of machine_events that break ties after time and code rank.
MACHINE_TIE_COLUMNS = ("platform_id", "cpus", "memory")


def task_order(*, with_key: bool = False) -> list[Column]:
    """Sort keys of task events within one task (ascending, NULLs first).

    With ``with_key`` the task key is inserted after the code rank, for
    orders over many tasks (for example all events of one machine).
    """
    keys = [F.col("time_us"), task_event_rank()]
    if with_key:
        keys += [F.col("job_id"), F.col("task_index")]
    return keys + [F.col(c) for c in TASK_TIE_COLUMNS]


def job_order() -> list[Column]:
    """Sort keys of job events within one job (ascending, NULLs first)."""
    return [F.col("time_us"), task_event_rank()] + [F.col(c) for c in JOB_TIE_COLUMNS]


def machine_order() -> list[Column]:
    """Sort keys of machine events within one machine (ascending, NULLs first)."""
    return [F.col("time_us"), machine_event_rank()] + [F.col(c) for c in MACHINE_TIE_COLUMNS]


def order_key(keys: list[Column]) -> Column:
    """The sort keys packed as one struct, for ``max_by`` / ``min_by``.

    Struct comparison is field by field with NULLs first, the same as the
    window order built from the same keys.
    """
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
