"""Named buckets used by the rescheduling analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Priority groups: priority value -> group label; anything else is 'unknown'.
PRIORITY_GROUPS = {
    0: "free_tier",
    1: "low_priority",
    2: "medium_priority",
    3: "medium_priority",
    4: "production_tier",
    5: "medium_priority",
    6: "high_priority",
    7: "high_priority",
    8: "high_priority",
    9: "high_priority",
    10: "high_priority",
    11: "high_priority",
}

# Reschedule categories by number of schedules: (lowest, highest, label).
SCHEDULE_CATEGORIES = (
    (1, 1, "first_attempt"),
    (2, 2, "1_reschedule"),
    (3, 5, "2-4_reschedules"),
    (6, 10, "5-10_reschedules"),
)
MANY_RESCHEDULES = "10+_reschedules"

# Job size bands by number of tasks: (lowest, highest, label); above the last is '1000+'.
JOB_SIZE_BANDS = ((1, 1, "1"), (2, 10, "2-10"), (11, 100, "11-100"), (101, 1000, "101-1000"))
LARGEST_JOB_BAND = "1000+"


def priority_group(priority: str | Column = "priority", groups: dict[int, str] | None = None) -> Column:
    """Priority group label; NULL and unlisted values are 'unknown'."""
    p = F.col(priority) if isinstance(priority, str) else priority
    expr = None
    for value, label in (groups or PRIORITY_GROUPS).items():
        expr = (F.when if expr is None else expr.when)(p == value, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def schedule_category(schedules: str | Column = "schedules") -> Column:
    """Reschedule category of a schedule count (1 is the first attempt)."""
    s = F.col(schedules) if isinstance(schedules, str) else schedules
    expr = None
    for lo, hi, label in SCHEDULE_CATEGORIES:
        expr = (F.when if expr is None else expr.when)(s.between(lo, hi), F.lit(label))
    return expr.when(s > SCHEDULE_CATEGORIES[-1][1], F.lit(MANY_RESCHEDULES))


def job_size_band(tasks: str | Column = "tasks") -> Column:
    """Size band label of a job's task count."""
    s = F.col(tasks) if isinstance(tasks, str) else tasks
    expr = None
    for lo, hi, label in JOB_SIZE_BANDS:
        expr = (F.when if expr is None else expr.when)(s.between(lo, hi), F.lit(label))
    return expr.when(s > JOB_SIZE_BANDS[-1][1], F.lit(LARGEST_JOB_BAND))
