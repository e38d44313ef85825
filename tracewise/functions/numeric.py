"""Shares, percentages and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for running sums of normalised resources: doubles converted to it
# add without rounding drift, so a sum compared with a capacity does not
# depend on the order of the terms.
EXACT = "decimal(38,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def percent_or_zero(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, or 0 when whole is not positive."""
    w = _col(whole)
    return F.when(w > 0, percent(part, w)).otherwise(F.lit(0.0))


def percent_rounded(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals, on the exact fraction.

    Integer arithmetic: round(10000 * p / w) = floor((20000 * p + w) / (2 * w)).
    Exact while 20000 * p stays below 2^53.  NULL when whole is not positive.
    """
    p = _col(part).cast("bigint")
    w = _col(whole).cast("bigint")
    num = p * F.lit(20000) + w
    den = w * F.lit(2)
    hundredths = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0))


def exact(c: str | Column) -> Column:
    """Cast a normalised resource value to the exact sum type (NULL when it has no exact value)."""
    return _col(c).try_cast(EXACT)
