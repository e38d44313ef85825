"""Generic operators over event logs: previous events, latest rows, running sums.

None of these is tied to the trace's schema: callers name the entity keys,
the sort keys and the columns to carry.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.ordering import order_key


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
    name: str = "prev",
    *,
    segment_time: str | None = None,
    segment_us: int | None = None,
) -> DataFrame:
    """Add ``name``: a struct of the ``carry`` columns of the entity's previous row.

    One window partitioned by the entity keys; NULL on the entity's first
    row.  With ``segment_time`` and ``segment_us`` (``order`` must start with
    that time column) the window is partitioned by (keys, time segment)
    instead, and the first row of each segment takes the last row of the
    entity's earlier segments from a small table of one row per (entity,
    segment), so an entity with a large share of the rows is spread over its
    segments.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    if segment_time is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.lag(payload).over(w))
    dtype = df.schema[segment_time].dataType.typeName()
    seg = df.withColumn("_pseg", F.floor(_time_micros(dtype, segment_time) / F.lit(segment_us)).cast("bigint"))
    inside = Window.partitionBy(*keys, "_pseg").orderBy(*order)
    lagged = seg.withColumn("_lag", F.lag(payload).over(inside))
    last = seg.groupBy(*keys, "_pseg").agg(F.max_by(payload, order_key(list(order))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_pseg").rowsBetween(Window.unboundedPreceding, -1)
    seeds = last.select(*keys, "_pseg", F.last("_last", ignorenulls=True).over(earlier).alias("_seed"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    seeds = seeds.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_pseg").alias("_s_seg"), "_seed")
    joined = lagged.join(seeds, cond & (F.col("_pseg") == F.col("_s_seg")), "left")
    return joined.withColumn(name, F.coalesce(F.col("_lag"), F.col("_seed"))).drop(
        "_pseg", "_lag", "_seed", "_s_seg", *[f"_s_{k}" for k in keys]
    )


def transitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    state: str,
    from_state: int | None = None,
    to_state: int | None = None,
    carry: Sequence[str] = (),
    time: str = "time_us",
    segment_us: int | None = None,
) -> DataFrame:
    """Adjacent pairs of one entity's rows, in ``order``.

    Each row with a predecessor is kept with a ``prev`` struct holding the
    predecessor's ``state``, ``time`` and ``carry`` columns.  With
    ``from_state``/``to_state`` only pairs between those two states are kept.
    Any row in between hides a pair.  ``segment_us`` splits each entity by
    segments of ``time`` (see :func:`with_previous`).
    """
    carried = [state, time, *[c for c in carry if c not in (state, time)]]
    out = with_previous(
        df, keys, order, carried, segment_time=time if segment_us else None, segment_us=segment_us
    ).filter(F.col("prev").isNotNull())
    if from_state is not None:
        out = out.filter(F.col(f"prev.{state}") == F.lit(from_state))
    if to_state is not None:
        out = out.filter(F.col(state) == F.lit(to_state))
    return out


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    *,
    earliest: bool = False,
) -> DataFrame:
    """The last (or first) row of each key in ``order``, as ``keys + columns``.

    Written as ``max_by(struct(columns), struct(order))``: an aggregation with
    a map-side partial step, so a key holding a large share of the rows is
    reduced inside each input partition before any shuffle.  Spark sorts for
    it, as the order is a struct.
    """
    pick = F.min_by if earliest else F.max_by
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(pick(payload, order_key(list(order))).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def running_balance(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    deltas: dict[str, Column],
    *,
    rebase: bool = False,
) -> DataFrame:
    """Cumulative sums of signed ``deltas`` per key in ``order``, NULL terms skipped.

    NULL until the first non-NULL term, like SQL's running ``sum``.  With
    ``rebase`` each key's series is shifted so its minimum is 0.  One window
    per key; :func:`tracewise.operators.segments.running_sum_in_segments` is
    the form that splits a large key over time segments.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumns({name: F.sum(expr).over(w) for name, expr in deltas.items()})
    if rebase:
        whole = Window.partitionBy(*keys)
        out = out.withColumns({name: F.col(name) - F.min(name).over(whole) for name in deltas})
    return out


def share_of_total(
    df: DataFrame,
    by: Sequence[str],
    within: Sequence[str] = (),
    *,
    count: str = "tasks",
    pct: str = "pct",
    rounded: bool = True,
) -> DataFrame:
    """Rows per group of ``by`` and their share of the whole, or of a parent group.

    The share window runs over the aggregated counts, never over raw rows.
    """
    from tracewise.functions.numeric import percent, percent_rounded

    counts = df.groupBy(*within, *by).agg(F.count(F.lit(1)).alias(count))
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(count).over(w)
    share = percent_rounded(F.col(count), total) if rounded else percent(F.col(count), total)
    return counts.withColumn(pct, share)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a ``TakeOrderedAndProject`` plan)."""
    return df.orderBy(*order).limit(k)


def entity_rate(
    df: DataFrame,
    entity: Sequence[str],
    condition: Column,
    by: Sequence[str] = (),
    *,
    total: str = "total",
    affected: str = "affected",
) -> DataFrame:
    """Distinct entities, and those with any row matching ``condition``.

    One pass: group by ``by + entity`` with ``bool_or``, then count.  NULL key
    parts are kept as values; filter them first to exclude them.
    """
    per_entity = df.groupBy(*by, *entity).agg(F.bool_or(F.coalesce(condition, F.lit(False))).alias("_hit"))
    return per_entity.groupBy(*by).agg(
        F.count(F.lit(1)).alias(total), F.count_if(F.col("_hit")).alias(affected)
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL for zero variance or under 2 rows."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    n = F.count(F.lit(1))
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def weighted_pearson(df: DataFrame, by: str, pairs: dict[str, tuple[str, str]], weight: str, rows: str) -> DataFrame:
    """Per group, its ``rows`` and the Pearson correlation of each pair of columns, where a row counts ``weight`` times.

    Sums are taken around the group's means.  A correlation is NULL for zero
    variance or under 2 rows.  There should be few groups: their means are
    joined to every row.
    """
    w, columns = F.col(weight), sorted({c for pair in pairs.values() for c in pair})
    means = df.groupBy(F.col(by).alias("_group")).agg(
        F.sum(w).alias(rows), *[(F.sum(F.col(c) * w) / F.sum(w)).alias(f"_mean{c}") for c in columns])
    off = lambda c: F.col(c) - F.col(f"_mean{c}")
    sums = df.join(means, F.col(by) == F.col("_group")).groupBy(by, rows).agg(*[
        F.sum(w * off(a) * off(b)).alias(f"_{name}{k}") for name, (x, y) in pairs.items() for k, a, b in (("xy", x, y), ("xx", x, x), ("yy", y, y))])
    return sums.select(by, rows, *[
        F.when((F.col(rows) >= 2) & (F.col(f"_{n}xx") > 0) & (F.col(f"_{n}yy") > 0),
               F.col(f"_{n}xy") / F.sqrt(F.col(f"_{n}xx") * F.col(f"_{n}yy"))).alias(n) for n in pairs])


def _time_micros(dtype: str, column: str) -> Column:
    """A time column as microseconds: integers as they are, timestamps since 1970 (no time zone applied)."""
    if dtype == "timestamp_ntz":
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{column}`)")
    if dtype == "timestamp":
        return F.unix_micros(F.col(column))
    return F.col(column).cast("bigint")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_order: Sequence[Column],
    values: dict[str, str],
    how: str = "inner",
    *,
    segment_us: int | None = None,
) -> DataFrame:
    """Backward, inclusive as-of join: each left row with the latest right row.

    For each left row, the right row of the same ``by`` key with the greatest
    ``right_time`` at or before ``left_time`` (ties broken by ``right_order``,
    the last wins) contributes ``values`` (output name -> right column).  With
    ``how='inner'`` left rows with no such right row are dropped; with
    ``how='left'`` they are kept with NULL values.  Repeated left rows are all
    kept; NULL keys and NULL times never match.

    Both sides are unioned and sorted by key and time, right rows first at
    equal times, and the right side is carried forward as one struct, so a
    NULL value on the matched right row stays NULL rather than reaching back
    to an older row.  With ``segment_us`` the sort is partitioned by (key,
    time segment) instead of by key: each segment starts from a seed row, the
    last right row of the key's earlier segments, found on a small table of
    one row per (key, segment).  A key with a large share of the rows is then
    spread over its segments.
    """
    payload = F.struct(*[F.col(src).alias(dst) for dst, src in values.items()])
    payload_type = right.select(payload.alias("p")).schema["p"].dataType
    left_type = left.select(F.struct(*left.columns).alias("p")).schema["p"].dataType
    order_fields = [F.struct(*right_order).alias("_ro")] if right_order else [F.lit(None).alias("_ro")]
    ro_type = right.select(*order_fields).schema["_ro"].dataType
    lhs = left.select(
        F.col(by).alias("_by"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(ro_type).alias("_ro"),
        F.struct(*left.columns).alias("_l"), F.lit(None).cast(payload_type).alias("_r"),
    )
    rhs = right.select(
        F.col(by).alias("_by"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        *order_fields,
        F.lit(None).cast(left_type).alias("_l"), payload.alias("_r"),
    ).filter(F.col("_by").isNotNull() & F.col("_t").isNotNull())
    keys = ["_by"]
    if segment_us is not None:
        ltype = left.schema[left_time].dataType.typeName()
        rtype = right.schema[right_time].dataType.typeName()
        lhs = lhs.withColumn("_seg", F.floor(_time_micros(ltype, "_t") / F.lit(segment_us)).cast("bigint"))
        rhs = rhs.withColumn("_seg", F.floor(_time_micros(rtype, "_t") / F.lit(segment_us)).cast("bigint"))
        last_in_seg = rhs.groupBy("_by", "_seg").agg(F.max_by("_r", F.struct("_t", "_ro")).alias("_last"))
        segs = lhs.filter(F.col("_by").isNotNull()).select("_by", "_seg").distinct().join(
            last_in_seg, ["_by", "_seg"], "full"
        )
        earlier = Window.partitionBy("_by").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
        seeds = segs.select(
            "_by", "_seg", F.last("_last", ignorenulls=True).over(earlier).alias("_r")
        ).filter(F.col("_r").isNotNull()).select(
            "_by", F.lit(None).cast(lhs.schema["_t"].dataType).alias("_t"), F.lit(-1).alias("_side"),
            F.lit(None).cast(ro_type).alias("_ro"), F.lit(None).cast(left_type).alias("_l"), "_r", "_seg",
        )
        rhs = rhs.unionByName(seeds)
        keys = ["_by", "_seg"]
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_t").asc_nulls_first(), "_side", "_ro")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = lhs.unionByName(rhs)
    carried = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
    matched = F.col("_side") == 1
    # A left row without a time or key matches nothing.
    carried = carried.withColumn("_m", F.when(F.col("_t").isNotNull() & F.col("_by").isNotNull(), F.col("_m")))
    if how == "inner":
        matched = matched & F.col("_m").isNotNull()
    return carried.filter(matched).select(
        *[F.col(f"_l.{c}").alias(c) for c in left.columns],
        *[F.col(f"_m.{c}").alias(c) for c in values],
    )


def join_busy_keys(rows: DataFrame, table: DataFrame, key: str, count: str, *, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and in ``count`` the rows of that key.

    Keys with more than one in ``share`` of all counted rows, at most
    ``share`` keys, are broadcast, so their rows are never gathered in one task.
    """
    busy = F.col(count) * share > table.agg(F.sum(count)).scalar()
    others = [c for c in table.columns if c != key]
    marked = rows.join(F.broadcast(table.filter(busy).select(key, F.struct(*others).alias("_busy"))), key, "left")
    rest = marked.filter(F.col("_busy").isNull()).drop("_busy").join(table.filter(~busy), key)
    return marked.filter(F.col("_busy").isNotNull()).select(
        *rows.columns, *[F.col(f"_busy.{c}").alias(c) for c in others]).unionByName(rest)


def _size_class(value: Column, digits: int) -> Column:
    """A number that never falls as ``value`` rises, equal for values alike in their first ``digits`` digits."""
    size = F.abs(value.cast("double"))
    power = F.floor(F.log10(size))
    leading = F.floor(size / F.pow(F.lit(10.0), power - (digits - 1)))
    return F.when(size == 0, F.lit(0.0)).otherwise(F.signum(value.cast("double")) * ((power + 400) * 10.0 ** (digits + 1) + leading))


def average_ranks(df: DataFrame, by: Sequence[str], value: str, rank: str, *, weight: str | None = None, digits: int = 3) -> DataFrame:
    """The rank of each distinct value of a group, from 1; equal values share the mean of their ranks.

    Returns ``by``, ``value`` and ``rank``.  As in :func:`exact_quantiles`,
    values are counted first, and only values alike in their first ``digits``
    digits are ordered together.  A row counts ``weight`` times if that column
    is given.  NULL groups and values give no row.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.sum(weight or F.lit(1)).alias("_c"))
    counts = counts.withColumn("_class", _size_class(F.col(value), digits))
    so_far = Window.partitionBy(*by).orderBy("_class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    classes = counts.groupBy(*by, "_class").agg(F.sum("_c").alias("_in")).select(
        *by, "_class", (F.sum("_in").over(so_far) - F.col("_in")).alias("_before"))
    inside = Window.partitionBy(*by, "_class").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.sum("_c").over(inside)
    return counts.join(classes, [*by, "_class"]).select(*by, value, (last - (F.col("_c") - 1) / 2).alias(rank))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    *,
    digits: int = 3,
    materialize_input: bool = True,
    observed: bool = False,
) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at position q * (n - 1).

    With ``observed`` a quantile is instead the smallest value that at least a
    share q of the values do not exceed, so it always occurs in the data.

    Rows are first counted per group and value, map-side where values repeat.
    Values alike in their first ``digits`` digits form a class; a running count
    over each group's classes (a few thousand at most) tells which class holds
    a wanted position, and only the counted values of those classes are
    ordered to find it.  No group is ever gathered whole, and all groups take
    the same way.  NULL values are ignored; groups with no value give no row.

    The counts are read twice; with ``materialize_input`` they are written
    once under the shared checkpoint directory, so whatever produced the
    values runs once.  That runs a Spark job when called.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_class", _size_class(F.col("_v"), digits))
    if materialize_input:
        from tracewise.sources.paths import materialize

        counts = materialize(counts, "value-counts")
    group = Window.partitionBy(*by)
    running = group.orderBy("_class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    classes = counts.groupBy(*by, "_class").agg(F.sum("_c").alias("_in")).select(
        *by, "_class", "_in", (F.sum("_in").over(running) - F.col("_in")).alias("_before"), F.sum("_in").over(group).alias("_n"))
    position = lambda q: F.lit(float(q)) * (F.col("_n") - 1)
    if observed:  # in decimals: 0.95 * 100 must not come out above 95
        position = lambda q: F.greatest(F.ceil(F.lit(Decimal(str(q))) * F.col("_n")) - 1, F.lit(0)).cast("double")
    wanted = F.array(*[F.struct(F.lit(name).alias("q"), position(q).alias("at")) for name, q in quantiles.items()])
    low, high = F.floor("_r.at"), F.ceil("_r.at")
    inside = lambda at, before, count: (at >= before) & (at < before + count)
    keyed = classes.withColumn("_r", F.explode(wanted)).filter(
        inside(low, F.col("_before"), F.col("_in")) | inside(high, F.col("_before"), F.col("_in"))
    ).select(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)], F.col("_class").alias("_of"), "_before", "_r")
    same = F.col("_class") == F.col("_of")
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"_k{i}"))
    order = Window.partitionBy(*by, "_class", "_r.q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.join(keyed, same).withColumn("_first", F.col("_before") + F.sum("_c").over(order) - F.col("_c"))
    found = placed.groupBy(*by, F.col("_r.q").alias("_q")).agg(
        F.max(F.when(inside(low, F.col("_first"), F.col("_c")), F.col("_v"))).alias("_a"),
        F.max(F.when(inside(high, F.col("_first"), F.col("_c")), F.col("_v"))).alias("_b"),
        F.max(F.col("_r.at") - low).alias("_f"),
    ).withColumn("_x", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_f"))
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("_q") == name, F.col("_x"))).alias(name) for name in quantiles])
