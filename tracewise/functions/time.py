"""Integer time arithmetic on microsecond offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewise.schema import FIVE_MINUTES_US, HOUR_US, MINUTE_US, SECOND_US


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(time: str | Column, width_us: int = FIVE_MINUTES_US) -> Column:
    """Start of the fixed-width bucket holding ``time``: ``t - t % width``.

    A batch tumbling window on integer time; stays inside whole-stage codegen.
    """
    t = _col(time)
    return t - t % F.lit(width_us)


def hour_of(time: str | Column) -> Column:
    """Whole hours since the window start (floor)."""
    return F.floor(_col(time) / F.lit(HOUR_US)).cast("bigint")


def to_minutes(duration: str | Column) -> Column:
    """Microseconds to fractional minutes."""
    return _col(duration) / F.lit(MINUTE_US)


def to_seconds(duration: str | Column) -> Column:
    """Microseconds to fractional seconds."""
    return _col(duration) / F.lit(SECOND_US)
