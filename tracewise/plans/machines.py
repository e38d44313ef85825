"""Machine analyses: capacity, maintenance outages and fleet make-up.

Every function takes the ``machine_events`` table (and, where named, other
trace tables) and returns a lazy DataFrame.  Per machine, events are ordered
by time, then REMOVE, ADD, UPDATE, then platform, cpus and memory (NULLs
first); see :mod:`tracewise.functions.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.numeric import EXACT, percent, percent_or_zero
from tracewise.functions.ordering import machine_order, order_key
from tracewise.functions.time import hour_of
from tracewise.operators.events import latest_per_key, transitions, with_previous
from tracewise.operators.segments import session_starts
from tracewise.schema import ADD, AFTER_TRACE_US, HOUR_US, MINUTE_US, REMOVE, SCHEDULE

MACHINE_COLUMNS = ("time_us", "machine_id", "event_type", "platform_id", "cpus", "memory")


def cpu_distribution(machine_events: DataFrame, *, unit: str = "rows") -> DataFrame:
    """Machine event rows per CPU capacity value; NULL is a group of its own.

    Counts rows, not machines: a machine with several events counts each
    time.  ``unit='entities'`` counts distinct machines instead.
    """
    count = F.count_distinct("machine_id") if unit == "entities" else F.count(F.lit(1))
    return machine_events.groupBy("cpus").agg(count.alias("events"))


def maintenance_intervals(machine_events: DataFrame) -> DataFrame:
    """Every maintenance outage: an ADD whose previous event of the machine is a REMOVE.

    ``cpus`` is the REMOVE's capacity, or the ADD's when that is NULL; the lost
    CPU time is downtime times cpus.  An outage that never ends gives no row.
    """
    pairs = transitions(
        machine_events, ["machine_id"], machine_order(), "event_type",
        from_state=REMOVE, to_state=ADD, carry=["cpus"],
    )
    cpus = F.coalesce(F.col("prev.cpus"), F.col("cpus"))
    return pairs.select(
        "machine_id",
        F.col("prev.time_us").alias("down_us"),
        F.col("time_us").alias("up_us"),
        (F.col("time_us") - F.col("prev.time_us")).alias("downtime_us"),
        cpus.alias("cpus"),
        ((F.col("time_us") - F.col("prev.time_us")) * cpus).alias("cpu_loss"),
    )


def machine_downtime_by_platform(machine_events: DataFrame) -> DataFrame:
    """Maintenance outages per hardware platform: machines, outages, downtime and lost CPU time.

    Outages are those of :func:`maintenance_intervals`; each counts for the
    platform on its REMOVE event, or on its ADD when that is NULL (NULL is a
    platform of its own).  Shows which hardware generations need most
    maintenance.
    """
    pairs = transitions(
        machine_events, ["machine_id"], machine_order(), "event_type",
        from_state=REMOVE, to_state=ADD, carry=["cpus", "platform_id"],
    )
    down = F.col("time_us") - F.col("prev.time_us")
    loss = down * F.coalesce(F.col("prev.cpus"), F.col("cpus"))
    platform = F.coalesce(F.col("prev.platform_id"), F.col("platform_id"))
    return pairs.groupBy(platform.alias("platform_id")).agg(
        F.count_distinct("machine_id").alias("machines"),
        F.count(F.lit(1)).alias("outages"),
        F.sum(down).cast("bigint").alias("downtime_us"),
        F.avg(down).alias("mean_downtime_us"),
        F.coalesce(F.sum(loss), F.lit(0.0)).alias("lost_cpu_time"),
    )


def correlated_outages(machine_events: DataFrame, *, gap_us: int | None = None, width_us: int = HOUR_US) -> DataFrame:
    """Machine removals close in time grouped into fleet outage events.

    REMOVE events after the window start, across all machines, each within
    ``gap_us`` of the previous removal, form one outage event.  By default
    that is a minute, or a tenth of the mean time between removals if that is
    less, so unrelated removals in a large fleet stay apart.  Per event:
    start and end time, removals (rows), distinct machines and distinct
    platforms (NULL not counted).  Many machines leaving together point at a
    rack, power or network failure rather than routine maintenance.  The
    fleet-wide sessionization runs per hour segment with carried state, so it
    is not one task.
    """
    removes = machine_events.filter((F.col("event_type") == REMOVE) & (F.col("time_us") > 0)).withColumn(
        "_fleet", F.lit(0)
    )
    instants = removes.select("_fleet", "time_us").distinct()
    usual = (F.max("time_us") - F.min("time_us")) / F.nullif(F.count(F.lit(1)) - 1, F.lit(0)) / 10
    gap = F.lit(gap_us) if gap_us is not None else instants.agg(F.coalesce(F.least(usual, F.lit(MINUTE_US)), F.lit(MINUTE_US))).scalar()
    sessions = session_starts(instants, "_fleet", "time_us", gap, width_us=width_us)
    return removes.join(sessions, ["_fleet", "time_us"]).groupBy(F.col("session_start").alias("start_us")).agg(
        F.max("time_us").alias("end_us"),
        F.count(F.lit(1)).alias("removals"),
        F.count_distinct("machine_id").alias("machines"),
        F.count_distinct("platform_id").alias("platforms"),
    )


def machine_capacity_time(machine_events: DataFrame) -> DataFrame:
    """Each machine's theoretical CPU time: first capacity times the span to the table's end.

    The span runs from the machine's first event to the latest event of the
    whole table; downtime and resizing are ignored.  The table-wide maximum is
    a scalar subquery (one value computed by its own aggregation).
    """
    per_machine = machine_events.groupBy("machine_id").agg(
        F.min("time_us").alias("first_us"),
        F.min_by("cpus", order_key(machine_order())).alias("cpus"),
    )
    end = machine_events.agg(F.max("time_us")).scalar()
    available = end - F.col("first_us")
    return per_machine.select(
        "machine_id", "first_us", "cpus",
        available.alias("available_us"),
        (available * F.col("cpus")).alias("cpu_time"),
    )


def maintenance_loss(machine_events: DataFrame) -> DataFrame:
    """Percentage of the cluster's CPU time lost to maintenance outages (one row)."""
    lost = maintenance_intervals(machine_events).agg(
        F.coalesce(F.sum("cpu_loss"), F.lit(0.0)).alias("lost_cpu_time")
    )
    total = machine_capacity_time(machine_events).agg(F.coalesce(F.sum("cpu_time"), F.lit(0.0))).scalar()
    return lost.select("lost_cpu_time", total.alias("total_cpu_time")).select(
        "lost_cpu_time", "total_cpu_time",
        percent_or_zero("lost_cpu_time", "total_cpu_time").alias("lost_pct"),
    )


def maintenance_rate_by_class(machine_events: DataFrame) -> DataFrame:
    """Per CPU capacity value: REMOVEs right after an ADD, divided by distinct machines.

    A REMOVE after an UPDATE is not counted.  A machine whose capacity changes
    is in several groups, so the rate can exceed 1.
    """
    rows = with_previous(machine_events, ["machine_id"], machine_order(), ["event_type"])
    down = (F.col("event_type") == REMOVE) & (F.col("prev.event_type") == ADD)
    return (
        rows.groupBy("cpus")
        .agg(
            F.count_if(F.coalesce(down, F.lit(False))).alias("downs"),
            F.count_distinct("machine_id").alias("machines"),
        )
        .withColumn("rate", F.try_divide(F.col("downs").cast("double"), F.col("machines").cast("double")))
    )


def machine_transition_counts(machine_events: DataFrame) -> DataFrame:
    """Pairs of consecutive events of one machine, by (from_type, to_type).

    Counts the pairs, the distinct machines having each, and the mean time
    between the two events.
    """
    pairs = transitions(machine_events, ["machine_id"], machine_order(), "event_type")
    return pairs.groupBy(F.col("prev.event_type").alias("from_type"), F.col("event_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("machine_id").alias("machines"),
        F.avg(F.col("time_us") - F.col("prev.time_us")).alias("avg_gap_us"),
    )


def machine_capacity_history(machine_events: DataFrame) -> DataFrame:
    """Each machine's capacity as validity periods, one per distinct event.

    A period runs from its event to the machine's next event (NULL for the
    last); equal times give a zero-length period, so the periods tile time
    from the first event without gaps.
    """
    w = Window.partitionBy("machine_id").orderBy(*machine_order())
    return machine_events.distinct().select(
        "machine_id",
        F.col("time_us").alias("valid_from_us"),
        F.lead("time_us").over(w).alias("valid_to_us"),
        "event_type", "platform_id", "cpus", "memory",
        (F.col("event_type") != REMOVE).alias("up"),
    )


def machine_state(machine_events: DataFrame) -> DataFrame:
    """Each machine's latest event, exactly as on that row, and whether it is present."""
    return latest_per_key(
        machine_events, ["machine_id"], machine_order(),
        ["time_us", "event_type", "platform_id", "cpus", "memory"],
    ).withColumn("present", F.col("event_type") != REMOVE)


def trace_hours(machine_events: DataFrame) -> DataFrame:
    """Every ``hour`` from 0 to that of the last machine event within the trace."""
    last = machine_events.filter(F.col("time_us") < AFTER_TRACE_US).agg(hour_of(F.max("time_us")).alias("_last"))
    return last.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_last"))).alias("hour"))


def cluster_capacity_timeline(machine_events: DataFrame) -> DataFrame:
    """Per hour of the trace: machines up and the CPU and memory they offer.

    At instant ``hour * 1h`` a machine is up when its last event at or before
    that instant is not a REMOVE.  Each event's validity period adds its
    capacity at the first whole hour inside it and takes it away at the first
    hour after it; a running sum over the (few) hours then gives the totals.
    No machine is ever expanded into hours.  Events marked as after the
    trace's end do not lengthen the timeline.
    """
    w = Window.partitionBy("machine_id").orderBy(*machine_order())
    periods = machine_events.select(
        "time_us", "event_type", "cpus", "memory",
        F.lead("time_us").over(w).alias("to_us"),
    ).filter(F.col("event_type") != REMOVE)
    first_hour = F.ceil(F.col("time_us") / F.lit(HOUR_US)).cast("bigint")
    after_hour = F.ceil(F.col("to_us") / F.lit(HOUR_US)).cast("bigint")
    cpus = F.coalesce(F.col("cpus"), F.lit(0.0)).cast(EXACT)
    memory = F.coalesce(F.col("memory"), F.lit(0.0)).cast(EXACT)
    starts = periods.select(first_hour.alias("hour"), F.lit(1).alias("d_up"), cpus.alias("d_cpus"), memory.alias("d_memory"))
    ends = periods.filter(F.col("to_us").isNotNull()).select(
        after_hour.alias("hour"), F.lit(-1).alias("d_up"), (-cpus).alias("d_cpus"), (-memory).alias("d_memory")
    )
    deltas = (
        starts.unionByName(ends)
        .groupBy("hour")
        .agg(F.sum("d_up").alias("d_up"), F.sum("d_cpus").alias("d_cpus"), F.sum("d_memory").alias("d_memory"))
    )
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Deltas before hour 0 cannot occur (times are not negative); deltas past the
    # last hour fall outside the timeline and are dropped by the join.
    return (
        trace_hours(machine_events).join(deltas, "hour", "left")
        .select(
            "hour",
            F.coalesce(F.sum("d_up").over(running), F.lit(0)).cast("bigint").alias("machines_up"),
            F.coalesce(F.sum("d_cpus").over(running), F.lit(0)).cast("double").alias("cpus_up"),
            F.coalesce(F.sum("d_memory").over(running), F.lit(0)).cast("double").alias("memory_up"),
        )
    )


def machine_heterogeneity(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Machines per hardware configuration and the distinct tasks they ran.

    A machine's configuration is (platform_id, cpus, memory) of its last
    event.  ``avg_tasks`` is the mean over the configuration's machines of the
    distinct tasks with a SCHEDULE on the machine (0 for none).  Task events on
    machines without machine events are ignored.
    """
    config = latest_per_key(machine_events.filter("machine_id IS NOT NULL"), ["machine_id"], machine_order(), ["platform_id", "cpus", "memory"])
    tasks = (
        task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count_distinct("job_id", "task_index").alias("_tasks"))
    )
    per_config = (
        config.join(tasks, "machine_id", "left")
        .groupBy("platform_id", "cpus", "memory")
        .agg(
            F.count(F.lit(1)).alias("machines"),
            F.avg(F.coalesce(F.col("_tasks"), F.lit(0))).alias("avg_tasks"),
        )
    )
    everyone = Window.partitionBy()
    return per_config.select(
        "platform_id", "cpus", "memory", "machines",
        percent(F.col("machines"), F.sum("machines").over(everyone)).alias("machine_pct"),
        "avg_tasks",
    )


def fleet_summary(machine_events: DataFrame) -> DataFrame:
    """How heterogeneous the fleet is, in one row: machines, configurations, CPU and memory variants.

    Configurations are those of ``machine_heterogeneity``; capacities that a
    machine had only earlier do not count.
    """
    config = latest_per_key(machine_events.filter("machine_id IS NOT NULL"), ["machine_id"], machine_order(), ["platform_id", "cpus", "memory"])
    kinds = config.groupBy("platform_id", "cpus", "memory").agg(F.count(F.lit(1)).alias("_machines"))
    return kinds.agg(
        F.coalesce(F.sum("_machines"), F.lit(0)).alias("machines"), F.count(F.lit(1)).alias("configurations"),
        F.count_distinct("cpus").alias("cpu_variants"), F.count_distinct("memory").alias("memory_variants"),
    )


def machine_attribute_latest(machine_attributes: DataFrame) -> DataFrame:
    """Current value of every machine attribute still set at the end of the trace.

    Per (machine, attribute) the last row by time, then deleted, then value
    (NULLs first) is current; pairs whose current row is a deletion are gone.
    """
    order = [F.col("time_us"), F.col("deleted"), F.col("attribute_value")]
    return (
        latest_per_key(
            machine_attributes, ["machine_id", "attribute_name"], order,
            ["time_us", "deleted", "attribute_value"],
        )
        .filter(F.col("deleted") == 0)
        .select("machine_id", "attribute_name", "attribute_value", F.col("time_us").alias("set_us"))
    )


# Reference SQL (DuckDB) stating what each analysis returns, over the trace
# tables registered as views under their own names.  Written in a different
# form from the DataFrame plans (self-joins on row numbers instead of lag),
# so that a test comparing both checks the plan's rewrite.

MACHINE_ORDER_SQL = """time_us, CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 WHEN 2 THEN 2 ELSE 3 END,
  platform_id NULLS FIRST, cpus NULLS FIRST, memory NULLS FIRST"""

NUMBERED_MACHINE_EVENTS_SQL = f"""numbered AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY {MACHINE_ORDER_SQL}) AS n
  FROM machine_events)"""

CPU_DISTRIBUTION_SQL = "SELECT cpus, count(*) AS events FROM machine_events GROUP BY cpus"

MAINTENANCE_INTERVALS_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL}
SELECT a.machine_id, r.time_us AS down_us, a.time_us AS up_us, a.time_us - r.time_us AS downtime_us,
       coalesce(r.cpus, a.cpus) AS cpus, (a.time_us - r.time_us) * coalesce(r.cpus, a.cpus) AS cpu_loss
FROM numbered a JOIN numbered r ON r.machine_id = a.machine_id AND r.n = a.n - 1
WHERE a.event_type = 0 AND r.event_type = 1"""

MACHINE_DOWNTIME_BY_PLATFORM_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL}
SELECT coalesce(r.platform_id, a.platform_id) AS platform_id, count(DISTINCT a.machine_id) AS machines,
       count(*) AS outages, sum(a.time_us - r.time_us) AS downtime_us, avg(a.time_us - r.time_us) AS mean_downtime_us,
       coalesce(sum((a.time_us - r.time_us) * coalesce(r.cpus, a.cpus)), 0.0) AS lost_cpu_time
FROM numbered a JOIN numbered r ON r.machine_id = a.machine_id AND r.n = a.n - 1
WHERE a.event_type = 0 AND r.event_type = 1
GROUP BY 1"""

CORRELATED_OUTAGES_SQL = """WITH r AS (SELECT * FROM machine_events WHERE event_type = 1 AND time_us > 0),
t AS (SELECT DISTINCT time_us FROM r),
q AS (SELECT least(60000000, coalesce((max(time_us) - min(time_us)) / nullif(count(*) - 1, 0) / 10, 60000000)) AS gap FROM t),
f AS (SELECT time_us, CASE WHEN lag(time_us) OVER (ORDER BY time_us) IS NULL
                            OR time_us - lag(time_us) OVER (ORDER BY time_us) > gap THEN 1 ELSE 0 END AS s FROM t, q),
n AS (SELECT time_us, sum(s) OVER (ORDER BY time_us) AS g FROM f),
b AS (SELECT g, min(time_us) AS start_us FROM n GROUP BY g)
SELECT b.start_us, max(r.time_us) AS end_us, count(*) AS removals, count(DISTINCT r.machine_id) AS machines,
       count(DISTINCT r.platform_id) AS platforms
FROM r JOIN n USING (time_us) JOIN b USING (g) GROUP BY b.start_us"""

MACHINE_CAPACITY_TIME_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL}
SELECT machine_id, time_us AS first_us, cpus,
       (SELECT max(time_us) FROM machine_events) - time_us AS available_us,
       ((SELECT max(time_us) FROM machine_events) - time_us) * cpus AS cpu_time
FROM numbered WHERE n = 1"""

MAINTENANCE_LOSS_SQL = f"""WITH lost AS (SELECT coalesce(sum(cpu_loss), 0.0) AS v FROM ({MAINTENANCE_INTERVALS_SQL})),
total AS (SELECT coalesce(sum(cpu_time), 0.0) AS v FROM ({MACHINE_CAPACITY_TIME_SQL}))
SELECT lost.v AS lost_cpu_time, total.v AS total_cpu_time,
       CASE WHEN total.v > 0 THEN 100.0 * lost.v / total.v ELSE 0.0 END AS lost_pct
FROM lost, total"""

MAINTENANCE_RATE_BY_CLASS_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL},
downs AS (
  SELECT r.cpus, count(*) AS downs FROM numbered r JOIN numbered a
    ON a.machine_id = r.machine_id AND a.n = r.n - 1
  WHERE r.event_type = 1 AND a.event_type = 0 GROUP BY r.cpus)
SELECT m.cpus, coalesce(d.downs, 0) AS downs, m.machines,
       coalesce(d.downs, 0) / m.machines AS rate
FROM (SELECT cpus, count(DISTINCT machine_id) AS machines FROM machine_events GROUP BY cpus) m
LEFT JOIN downs d ON d.cpus IS NOT DISTINCT FROM m.cpus"""

MACHINE_TRANSITION_COUNTS_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL}
SELECT a.event_type AS from_type, b.event_type AS to_type, count(*) AS transitions,
       count(DISTINCT a.machine_id) AS machines, avg(b.time_us - a.time_us) AS avg_gap_us
FROM numbered a JOIN numbered b ON b.machine_id = a.machine_id AND b.n = a.n + 1
GROUP BY 1, 2"""

MACHINE_CAPACITY_HISTORY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM machine_events),
numbered AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY {MACHINE_ORDER_SQL}) AS n FROM d)
SELECT a.machine_id, a.time_us AS valid_from_us, b.time_us AS valid_to_us, a.event_type, a.platform_id,
       a.cpus, a.memory, a.event_type <> 1 AS up
FROM numbered a LEFT JOIN numbered b ON b.machine_id = a.machine_id AND b.n = a.n + 1"""

MACHINE_ORDER_DESC_SQL = """time_us DESC, CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 WHEN 2 THEN 2 ELSE 3 END DESC,
  platform_id DESC NULLS LAST, cpus DESC NULLS LAST, memory DESC NULLS LAST"""

MACHINE_STATE_SQL = f"""SELECT machine_id, time_us, event_type, platform_id, cpus, memory, event_type <> 1 AS present
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY {MACHINE_ORDER_DESC_SQL}) AS r
      FROM machine_events) WHERE r = 1"""

CLUSTER_CAPACITY_TIMELINE_SQL = f"""WITH hours AS (
  SELECT range AS hour FROM range(0, (
    SELECT max(time_us) FROM machine_events WHERE time_us < 9223372036854775807) // 3600000000 + 1)),
{NUMBERED_MACHINE_EVENTS_SQL},
latest AS (
  SELECT h.hour, e.machine_id, max(e.n) AS n FROM hours h JOIN numbered e ON e.time_us <= h.hour * 3600000000
  GROUP BY h.hour, e.machine_id)
SELECT h.hour, count(e.machine_id) AS machines_up,
       coalesce(sum(coalesce(e.cpus, 0)), 0) AS cpus_up, coalesce(sum(coalesce(e.memory, 0)), 0) AS memory_up
FROM hours h LEFT JOIN latest l ON l.hour = h.hour
LEFT JOIN numbered e ON e.machine_id = l.machine_id AND e.n = l.n AND e.event_type <> 1
GROUP BY h.hour"""

MACHINE_HETEROGENEITY_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL},
last AS (SELECT * FROM numbered x WHERE n = (SELECT max(n) FROM numbered y WHERE y.machine_id = x.machine_id)),
ran AS (SELECT machine_id, count(*) AS tasks FROM (
          SELECT DISTINCT machine_id, job_id, task_index FROM task_events
          WHERE event_type = 1 AND machine_id IS NOT NULL) GROUP BY machine_id)
SELECT platform_id, cpus, memory, count(*) AS machines,
       100.0 * count(*) / (SELECT count(*) FROM last) AS machine_pct,
       avg(coalesce(ran.tasks, 0)) AS avg_tasks
FROM last LEFT JOIN ran USING (machine_id)
GROUP BY platform_id, cpus, memory"""

FLEET_SUMMARY_SQL = f"""WITH {NUMBERED_MACHINE_EVENTS_SQL},
last AS (SELECT * FROM numbered x WHERE n = (SELECT max(n) FROM numbered y WHERE y.machine_id = x.machine_id))
SELECT (SELECT count(*) FROM last) AS machines,
       (SELECT count(*) FROM (SELECT DISTINCT platform_id, cpus, memory FROM last)) AS configurations,
       (SELECT count(DISTINCT cpus) FROM last) AS cpu_variants,
       (SELECT count(DISTINCT memory) FROM last) AS memory_variants"""

MACHINE_ATTRIBUTE_LATEST_SQL = """SELECT machine_id, attribute_name, attribute_value, time_us AS set_us FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
                               ORDER BY time_us DESC, deleted DESC, attribute_value DESC NULLS LAST) AS r
  FROM machine_attributes) WHERE r = 1 AND deleted = 0"""
