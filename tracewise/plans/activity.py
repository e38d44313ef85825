"""The generic event-log operators on a plain activity log, not tied to the trace.

An activity log has one row per user event: ``event_id``, ``ts`` (a
timestamp), ``user_id``, ``event_type`` (text), ``value`` and ``props``.  The
same operators that drive the trace analyses (transitions, latest row per
key, running balances, as-of joins, entity rates, correlation, shares, top-k
and time buckets) answer the usual questions about such a log.  Per user,
events are ordered by time, then event id, then the other columns (NULLs
first), so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tracewise.functions.numeric import EXACT, percent
from tracewise.operators.events import (
    asof_join,
    entity_rate,
    latest_per_key,
    pearson,
    share_of_total,
    top_k,
    transitions,
)
from tracewise.operators.segments import running_sum_in_segments

USER = ["user_id"]

# Columns of an activity log.
ACTIVITY_EVENTS = StructType([
    StructField("event_id", LongType()), StructField("ts", TimestampNTZType()), StructField("user_id", LongType()),
    StructField("event_type", StringType()), StructField("value", DoubleType()), StructField("props", StringType()),
])


def activity_order() -> list:
    """Sort keys of one user's events (ascending, NULLs first)."""
    return [F.col(c) for c in ("ts", "event_id", "event_type", "value", "props")]


def _micros_between(earlier: str, later: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})")


def event_transitions(events: DataFrame, *, segment_us: int = 3_600_000_000) -> DataFrame:
    """Every pair of consecutive events of one user, with the types and time between.

    The previous event is found per (user, hour), with the last event of the
    user's earlier hours carried in, so a very active user does not land in
    one task.
    """
    pairs = transitions(events, USER, activity_order(), "event_type", carry=["event_id"], time="ts",
                        segment_us=segment_us)
    return pairs.select(
        "user_id",
        F.col("prev.event_id").alias("from_event_id"), F.col("event_id").alias("to_event_id"),
        F.col("prev.event_type").alias("from_type"), F.col("event_type").alias("to_type"),
        _micros_between("prev.ts", "ts").alias("elapsed_us"),
    )


def latest_user_event(events: DataFrame) -> DataFrame:
    """Each user's latest event."""
    return latest_per_key(events, USER, activity_order(), ["event_id", "ts", "event_type", "value"])


def user_value_balance(events: DataFrame, *, segment_us: int = 3_600_000_000) -> DataFrame:
    """Each user's running total of ``value``, event by event, rebased to a minimum of 0.

    Summed as exact decimals, so the totals do not depend on the order in
    which partial sums are combined.  The sum runs per (user, hour) with the
    total so far carried in, so a very active user does not land in one task.
    Events without a user count as one user's; those without a time come first.
    """
    since_1970 = F.coalesce(_micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", "ts"), F.lit(-(2**62)))
    keyed = events.withColumns({"_user": F.coalesce(F.col("user_id").cast("string"), F.lit("")), "_time": since_1970})
    out = running_sum_in_segments(keyed, "_user", "_time", [F.col("_time"), *activity_order()],
                                  {"_b": F.col("value").cast(EXACT)}, width_us=segment_us, rebase=True)
    return out.select("user_id", "event_id", "ts", F.col("_b").cast("double").alias("balance"))


def purchase_last_view(events: DataFrame, *, segment_us: int = 3_600_000_000) -> DataFrame:
    """Each purchase beside the same user's latest view at or before it (purchases with none dropped).

    The as-of join runs per (user, hour), so a very active user does not
    land in one task.
    """
    purchases = events.filter(F.col("event_type") == "purchase").select("user_id", "event_id", "ts")
    views = events.filter(F.col("event_type") == "view")
    return asof_join(
        purchases, views, "user_id", "ts", "ts", [F.col("event_id"), F.col("value"), F.col("props")],
        {"view_event_id": "event_id", "view_ts": "ts"}, segment_us=segment_us,
    )


def users_with_errors(events: DataFrame) -> DataFrame:
    """Distinct users, and those with at least one 'error' event, as a share (one row)."""
    rates = entity_rate(events.filter(F.col("user_id").isNotNull()), USER, F.col("event_type") == "error",
                        total="users", affected="users_with_error")
    return rates.withColumn("pct", percent("users_with_error", "users"))


def value_purchase_correlation(events: DataFrame) -> DataFrame:
    """Pearson correlation of ``value`` with being a purchase, over events with both known (one row)."""
    known = events.filter(F.col("value").isNotNull() & F.col("event_type").isNotNull())
    flag = (F.col("event_type") == "purchase").cast("double")
    return known.agg(pearson(F.col("value"), flag).alias("value_purchase_corr"), F.count(F.lit(1)).alias("events"))


def event_type_share(events: DataFrame) -> DataFrame:
    """Events per type (NULL its own) and their share, rounded half up to 2 decimals."""
    return share_of_total(events, ["event_type"], count="events").select("event_type", "events", "pct")


def top_users_by_value(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest total ``value``; ties by user id, NULL first."""
    totals = events.groupBy("user_id").agg(
        F.sum(F.col("value").cast(EXACT)).cast("double").alias("total_value"), F.count(F.lit(1)).alias("events")
    )
    return top_k(totals, [F.col("total_value").desc_nulls_last(), F.col("user_id").asc_nulls_first()], k)


def events_per_5min(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Events per fixed 5-minute bucket of ``ts`` and event type (rows without a time dropped)."""
    return (
        events.filter(F.col("ts").isNotNull())
        .groupBy(F.window("ts", width).start.alias("bucket_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


# Reference SQL (DuckDB) stating what each query returns, over the activity log
# registered as the view ``events``.

ORDER_SQL = "ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST"
NUMBERED_SQL = f"n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {ORDER_SQL}) AS rn FROM events)"

EVENT_TRANSITIONS_SQL = f"""WITH {NUMBERED_SQL}
SELECT b.user_id, a.event_id AS from_event_id, b.event_id AS to_event_id, a.event_type AS from_type,
       b.event_type AS to_type, date_diff('microsecond', a.ts, b.ts) AS elapsed_us
FROM n a JOIN n b ON a.user_id IS NOT DISTINCT FROM b.user_id AND b.rn = a.rn + 1"""

LATEST_USER_EVENT_SQL = f"""WITH {NUMBERED_SQL}
SELECT user_id, event_id, ts, event_type, value FROM n x
WHERE rn = (SELECT max(rn) FROM n y WHERE y.user_id IS NOT DISTINCT FROM x.user_id)"""

USER_VALUE_BALANCE_SQL = f"""WITH b AS (
  SELECT user_id, event_id, ts,
         sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18))) OVER (PARTITION BY user_id ORDER BY {ORDER_SQL}
                                                                  ROWS UNBOUNDED PRECEDING) AS run
  FROM events)
SELECT user_id, event_id, ts, CAST(run - min(run) OVER (PARTITION BY user_id) AS DOUBLE) AS balance FROM b"""

PURCHASE_LAST_VIEW_SQL = """WITH p AS (SELECT user_id, event_id, ts, row_number() OVER () AS pid FROM events
           WHERE event_type = 'purchase'),
m AS (SELECT p.pid, p.user_id, p.event_id, p.ts, v.event_id AS view_event_id, v.ts AS view_ts,
             row_number() OVER (PARTITION BY p.pid ORDER BY v.ts DESC, v.event_id DESC NULLS LAST,
                                v.value DESC NULLS LAST, v.props DESC NULLS LAST) AS r
      FROM p JOIN events v ON v.event_type = 'view' AND v.user_id = p.user_id AND v.ts <= p.ts)
SELECT user_id, event_id, ts, view_event_id, view_ts FROM m WHERE r = 1"""

USERS_WITH_ERRORS_SQL = """SELECT count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'error') AS users_with_error,
       100.0 * count(DISTINCT user_id) FILTER (WHERE event_type = 'error') / nullif(count(DISTINCT user_id), 0) AS pct
FROM events WHERE user_id IS NOT NULL"""

VALUE_PURCHASE_CORRELATION_SQL = """SELECT
  CASE WHEN count(*) >= 2 AND var_pop(value) > 0 AND var_pop(CASE WHEN event_type = 'purchase' THEN 1.0 ELSE 0.0 END) > 0
       THEN corr(value, CASE WHEN event_type = 'purchase' THEN 1.0 ELSE 0.0 END) END AS value_purchase_corr,
  count(*) AS events
FROM events WHERE value IS NOT NULL AND event_type IS NOT NULL"""

EVENT_TYPE_SHARE_SQL = """SELECT event_type, count(*) AS events,
       ((count(*) * 20000 + (SELECT count(*) FROM events)) // (2 * (SELECT count(*) FROM events))) / 100.0 AS pct
FROM events GROUP BY event_type"""

TOP_USERS_BY_VALUE_SQL = """SELECT user_id, CAST(sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS total_value,
       count(*) AS events
FROM events GROUP BY user_id ORDER BY total_value DESC NULLS LAST, user_id NULLS FIRST LIMIT 10"""

EVENTS_PER_5MIN_SQL = """SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, event_type, count(*) AS events
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2"""
