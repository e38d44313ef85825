"""Per-key sequential operators split into time segments, so no key lands in one task.

A running sum or an as-of lookup over one machine's events is naturally a
window partitioned by the machine, which puts a busy machine's whole history
in a single task.  These operators partition by (key, segment) instead,
where the segment is a fixed slice of time: what a segment needs from the
segments before it (the running total so far, the capacity in force) is
computed on small per-segment tables and joined back on (key, segment), the
same partitioning the main window already has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.sources.paths import materialize

HOUR_US = 3_600_000_000


def _null_plus(a: Column, b: Column) -> Column:
    """a + b where a NULL side counts as absent (NULL only when both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def segment_of(time: str | Column, width_us: int = HOUR_US) -> Column:
    """The time segment (floor of time / width) holding ``time``."""
    t = F.col(time) if isinstance(time, str) else time
    return F.floor(t / F.lit(width_us)).cast("bigint")


def running_sum_in_segments(
    df: DataFrame,
    key: str,
    time: str,
    order: Sequence[Column],
    values: dict[str, Column],
    *,
    width_us: int = HOUR_US,
    rebase: bool = False,
    keep_segment: bool = False,
    checkpoint: bool = True,
) -> DataFrame:
    """Running sums of ``values`` per ``key`` in ``order`` (which must start with ``time``).

    NULL terms are skipped; a sum is NULL until its first non-NULL term.
    With ``rebase`` each sum is shifted by the key's minimum (over non-NULL
    sums), so the key's series has minimum 0.  With ``keep_segment`` the
    segment column ``_seg`` stays on the output, for later steps that can
    reuse the (key, segment) partitioning.

    One window pass partitioned by (key, segment) computes each row's running
    sum inside its segment, and per segment its total, its smallest running
    sum and whether it starts before its first term.  From one row per
    segment, a small window per key derives each segment's offset (the sum of
    all earlier segments) and the key's minimum; one join on (key, segment)
    brings them back.  The input is shuffled once, and a key with a large
    share of the rows is spread over its segments.

    The input feeds two passes (the per-segment table and the output), each
    with its own (key, segment) shuffle.  With ``checkpoint`` the input is
    written once as Parquet under the session's checkpoint directory (a
    shared folder on a cluster), so the work that produced it (scans, earlier
    shuffles) runs once and a lost executor does not send the job back to the
    scan.  That runs a Spark job when called; pass only the columns needed to
    keep the written rows narrow.
    """
    seg = df.withColumn("_seg", segment_of(time, width_us)).withColumns(
        {f"_v_{n}": expr for n, expr in values.items()}
    )
    if checkpoint:
        seg = materialize(seg, "segmented-input")
    inside = Window.partitionBy(key, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key, "_seg")
    local = seg.withColumns({f"_l_{n}": F.sum(f"_v_{n}").over(inside) for n in values}).withColumns(
        {
            **{f"_t_{n}": F.sum(f"_v_{n}").over(whole) for n in values},
            **{f"_lm_{n}": F.min(f"_l_{n}").over(whole) for n in values},
            **{f"_ln_{n}": F.max(F.col(f"_l_{n}").isNull().cast("int")).over(whole) for n in values},
        }
    )
    segs = local.groupBy(key, "_seg").agg(
        *[F.max(f"_{p}_{n}").alias(f"_{p}_{n}") for n in values for p in ("t", "lm", "ln")]
    )
    before = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    fix = segs.withColumns({f"_o_{n}": F.sum(f"_t_{n}").over(before) for n in values})
    if rebase:
        seg_min = {
            n: F.least(_null_plus(F.col(f"_o_{n}"), F.col(f"_lm_{n}")), F.when(F.col(f"_ln_{n}") == 1, F.col(f"_o_{n}")))
            for n in values
        }
        fix = fix.withColumns({f"_km_{n}": F.min(expr).over(Window.partitionBy(key)) for n, expr in seg_min.items()})
    fix = fix.select(key, "_seg", *[f"_o_{n}" for n in values], *([f"_km_{n}" for n in values] if rebase else []))
    out = local.join(fix, [key, "_seg"])
    result = {}
    for n in values:
        raw = _null_plus(F.col(f"_o_{n}"), F.col(f"_l_{n}"))
        result[n] = raw - F.col(f"_km_{n}") if rebase else raw
    helpers = [f"_{p}_{n}" for n in values for p in ("v", "l", "t", "lm", "ln", "o", "km")]
    out = out.withColumns(result).drop(*helpers)
    return out if keep_segment else out.drop("_seg")


def validity_periods(events: DataFrame, key: str, time: str, order: Sequence[Column], values: dict[str, str]) -> DataFrame:
    """Each event of a key as a period [from, to) up to the key's next event (NULL for the last).

    Equal times give zero-length periods, so at any instant exactly the last
    event at or before it (in ``order``) is in force.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return events.filter(F.col(key).isNotNull()).select(
        F.col(key).alias(key), F.col(time).alias("_from"), F.lead(time).over(w).alias("_to"),
        *[F.col(src).alias(dst) for dst, src in values.items()],
    ).filter(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))


def asof_by_periods(
    left: DataFrame,
    periods: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    *,
    width_us: int = HOUR_US,
    how: str = "inner",
) -> DataFrame:
    """Attach to each left row the values of the period of its key in force at its time.

    A left row's period starts in the row's own time segment or is the last
    one of the key's earlier segments.  So every period (from
    :func:`validity_periods`) joins the segment it starts in, and each (key,
    segment) the left side uses gets one more, carried in from before; the
    work grows with the rows, not with segments times periods.  A busy key is
    spread over its segments.  Every left row is kept
    (``how='left'``) or dropped when no period holds it (``how='inner'``).
    A ``_seg`` column already on ``left`` (from :func:`running_sum_in_segments`
    with the same width) is reused, and kept on the output.
    """
    had_seg = "_seg" in left.columns
    with_seg = left if had_seg else left.withColumn("_seg", segment_of(time, width_us))
    used = with_seg.filter(F.col(key).isNotNull()).select(key, "_seg").distinct()
    starting = periods.select(key, segment_of("_from", width_us).alias("_seg"), F.struct("_from", "_to", *values).alias("_p"))
    latest = starting.groupBy(key, "_seg").agg(F.max_by("_p", "_p._from").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = used.join(latest, [key, "_seg"], "full").select(
        key, "_seg", F.last("_last", ignorenulls=True).over(earlier).alias("_p")
    ).filter(F.col("_p").isNotNull())
    covering = starting.unionByName(carried).select(
        F.col(key).alias("_pk"), F.col("_seg").alias("_ps"), "_p._from", "_p._to",
        *[F.col(f"_p.{v}").alias(f"_p_{v}") for v in values])
    inside = (F.col("_from") <= F.col(time)) & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    joined = with_seg.join(covering, (F.col(key) == F.col("_pk")) & (F.col("_seg") == F.col("_ps")) & inside, how)
    return joined.select(*left.columns, *[F.col(f"_p_{v}").alias(v) for v in values])


def session_starts(
    instants: DataFrame,
    key: str,
    time: str,
    gap_us: int | Column,
    *,
    width_us: int = HOUR_US,
) -> DataFrame:
    """Sessions of each key's distinct times: a time more than ``gap_us`` after the previous one starts a new session.

    ``instants`` holds one row per (key, time).  Adds ``session_start``, the
    start of the session holding each row.  Instants are grouped by (key,
    time segment); the previous segment's last time and the last session
    start before a segment come from small per-segment tables, so one key
    with many instants spreads over its segments.
    """
    rows = instants.withColumn("_seg", segment_of(time, width_us))
    per_seg = rows.groupBy(key, "_seg").agg(F.max(time).alias("_last_t"))
    by_seg = Window.partitionBy(key).orderBy("_seg")
    before = per_seg.select(key, "_seg", F.lag("_last_t").over(by_seg).alias("_prev_seg_t"))
    inside = Window.partitionBy(key, "_seg").orderBy(time)
    flagged = rows.join(before, [key, "_seg"]).withColumn(
        "_prev_t", F.coalesce(F.lag(time).over(inside), F.col("_prev_seg_t"))
    ).withColumn("_start", F.col("_prev_t").isNull() | (F.col(time) - F.col("_prev_t") > F.lit(gap_us)))
    starts = flagged.withColumn(
        "_local", F.max(F.when(F.col("_start"), F.col(time))).over(
            inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    )
    seg_starts = starts.groupBy(key, "_seg").agg(F.max("_local").alias("_seg_start"))
    carried = seg_starts.select(
        key, "_seg", F.max("_seg_start").over(by_seg.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    return starts.join(carried, [key, "_seg"]).withColumn(
        "session_start", F.coalesce(F.col("_local"), F.col("_carried"))
    ).drop("_seg", "_prev_seg_t", "_prev_t", "_start", "_local", "_carried")
