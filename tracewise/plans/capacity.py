"""Room for more work: what the cluster could still take, and what requests fitted to real needs would free."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.numeric import EXACT, exact
from tracewise.functions.ordering import machine_order, task_order
from tracewise.plans.allocation import HOURLY_ALLOCATION_BY_PRIORITY_SQL, requested_spans
from tracewise.plans.attempts import TASK, TASK_ORDER_SQL
from tracewise.plans.efficiency import REQUEST_RECOMMENDATIONS_SQL, programs_of_jobs
from tracewise.plans.machines import NUMBERED_MACHINE_EVENTS_SQL, trace_hours
from tracewise.plans.resources import OVERCOMMITMENT_FREQUENCY_SQL, REQUEST_DISTRIBUTION_SQL, overcommitment_flags, overcommitment_frequency
from tracewise.schema import HOUR_US, REMOVE, SCHEDULE, UPDATE_RUNNING
from tracewise.sources.paths import materialize


def _hourly_changes(periods: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """What periods ``time_us`` to ``_to`` add to their machine's values at whole hours, and take away again."""
    first, after = (F.ceil(F.col(c) / F.lit(HOUR_US)).cast("bigint") for c in ("time_us", "_to"))
    held = periods.select("machine_id", first.alias("_first"), after.alias("_after"), *[v.alias(n) for n, v in values.items()])
    return held.filter(F.col("_after").isNull() | (F.col("_after") > F.col("_first"))).select("machine_id", F.inline(F.filter(F.array(
        F.struct(F.col("_first").alias("hour"), *values), F.struct(F.col("_after").alias("hour"), *[(-F.col(n)).alias(n) for n in values]),
    ), lambda change: change.hour.isNotNull())))


def cluster_headroom(machine_events: DataFrame, task_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Per hour, the free CPU and memory of the machines up, and how many typical tasks would fit.

    ``room`` adds up what fits on each machine, ``pooled_room`` what would fit
    if all free CPU and memory were on one.  A typical task has the median
    requests of ``requests``, the table of
    :func:`tracewise.plans.resources.request_distribution`.  A machine gives a
    row only for hours since which something changed there; the sums over the
    cluster follow from these changes, in exact decimals.
    """
    typical = requests.agg(F.struct(*[
        F.nullif(F.max(F.when(F.col("resource") == r, F.col("p50"))), F.lit(0.0)).alias(r) for r in ("cpu", "memory")])).scalar()
    fits = lambda cpus, memory: F.least(
        F.col(cpus).cast("double") / F.col("_typical.cpu"), F.col(memory).cast("double") / F.col("_typical.memory"))
    amount = lambda column: F.coalesce(exact(column), F.lit(0).cast(EXACT))
    nothing = F.lit(0).cast(EXACT)
    capacity = machine_events.withColumn("_to", F.lead("time_us").over(Window.partitionBy("machine_id").orderBy(*machine_order())))
    tasks = task_events.repartition(*TASK).dropDuplicates().withColumn(
        "_to", F.lead("time_us").over(Window.partitionBy(*TASK).orderBy(*task_order())))
    changes = _hourly_changes(capacity.filter(F.col("event_type") != REMOVE), {
        "up": F.lit(1), "cpus": amount("cpus"), "memory": amount("memory")}).unionByName(
        _hourly_changes(tasks.filter(F.col("event_type").isin(SCHEDULE, UPDATE_RUNNING) & F.col("machine_id").isNotNull()), {
            "up": F.lit(0), "cpus": -amount("cpu_request"), "memory": -amount("memory_request")}))
    line = Window.partitionBy("machine_id").orderBy("hour")
    so_far = changes.groupBy("machine_id", "hour").agg(*[F.sum(c).alias(c) for c in ("up", "cpus", "memory")]).select(
        "machine_id", "hour", *[F.sum(c).over(line).alias(c) for c in ("up", "cpus", "memory")])
    free = so_far.select("machine_id", "hour", *[
        F.when(F.col("up") > 0, F.greatest(F.col(c).cast(EXACT), nothing)).otherwise(nothing).alias(c) for c in ("cpus", "memory")])
    free = free.withColumn("_typical", typical).withColumn("room", F.coalesce(fits("cpus", "memory").cast(EXACT), nothing))
    values = ("cpus", "memory", "room")
    by_hour = free.select("hour", *[(F.col(c) - F.coalesce(F.lag(c).over(line), nothing)).alias(c) for c in values]).groupBy("hour").agg(
        *[F.sum(c).alias(c) for c in values])
    running = Window.orderBy("hour")  # over the trace's hours, a short list
    totals = trace_hours(machine_events).join(by_hour, "hour", "left").select(
        "hour", *[F.coalesce(F.sum(c).over(running), nothing).cast("double").alias(c) for c in values]).withColumn("_typical", typical)
    pooled = fits("cpus", "memory")
    known = F.col("_typical.cpu").isNotNull() & F.col("_typical.memory").isNotNull()
    return totals.select(
        "hour", F.col("cpus").alias("cpus_free"), F.col("memory").alias("memory_free"),
        # Rounding must not lift the sum of the parts above the whole.
        F.when(known, F.least("room", pooled)).alias("room"), F.when(known, pooled).alias("pooled_room"))


def with_recommended_requests(task_events: DataFrame, job_events: DataFrame, recommendations: DataFrame) -> DataFrame:
    """``task_events`` with each request replaced by what is recommended for the job's program, where there is one."""
    per_job = programs_of_jobs(job_events).join(recommendations, "logical_job_name").select(
        F.col("job_id").alias("_job"), "cpu_recommended", "memory_recommended")
    joined = task_events.join(per_job, F.col("job_id") == F.col("_job"), "left")
    return joined.withColumns({
        f"{r}_request": F.when(F.col(f"{r}_request").isNotNull(), F.coalesce(f"{r}_recommended", f"{r}_request")) for r in ("cpu", "memory")
    }).select(*task_events.columns)


def rightsizing_effect(machine_events: DataFrame, job_events: DataFrame, task_events: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Overcommitment and reserved capacity with requests as they are, and with those recommended per program.

    Takes :func:`tracewise.plans.efficiency.request_recommendations`' rows.
    The changed task log is written once, as both figures read it.
    """
    def figures(scenario: str, events: DataFrame) -> DataFrame:
        spans = requested_spans(events).filter("_to > _from")
        hours = (F.col("_to") - F.col("_from")) / HOUR_US
        reserved = spans.agg(F.struct(*[
            F.coalesce(F.sum(F.col(f"{r}_requested") * hours), F.lit(0.0)).alias(r) for r in ("cpu", "memory")])).scalar()
        return overcommitment_frequency(overcommitment_flags(machine_events, events)).withColumn("_reserved", reserved).select(
            F.lit(scenario).alias("scenario"), "cpu_pct", "memory_pct", "any_pct",
            F.col("_reserved.cpu").alias("cpu_hours"), F.col("_reserved.memory").alias("memory_hours"))

    changed = materialize(with_recommended_requests(task_events, job_events, recommendations), "recommended-requests")
    return figures("as_requested", task_events).unionByName(figures("as_recommended", changed))


# Reference SQL (DuckDB).  Headroom is found machine by machine for every hour.

CLUSTER_HEADROOM_SQL = f"""WITH hours AS (SELECT range AS hour, range * {HOUR_US} AS t FROM range(0, (
  SELECT max(time_us) FROM machine_events WHERE time_us < 9223372036854775807) // {HOUR_US} + 1)),
{NUMBERED_MACHINE_EVENTS_SQL},
latest AS (SELECT hour, machine_id, max(n) AS n FROM hours JOIN numbered ON time_us <= t GROUP BY 1, 2),
up AS (SELECT hour, machine_id, coalesce(cpus, 0) AS cpus, coalesce(memory, 0) AS memory
  FROM latest JOIN numbered USING (machine_id, n) WHERE event_type <> 1),
spans AS (SELECT *, lead(time_us) OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS next
  FROM (SELECT DISTINCT * FROM task_events)),
held AS (SELECT hour, machine_id, sum(CAST(coalesce(cpu_request, 0) AS DECIMAL(38, 18))) AS c, sum(CAST(coalesce(memory_request, 0) AS DECIMAL(38, 18))) AS m
  FROM hours JOIN spans ON time_us <= t AND (next IS NULL OR next > t) WHERE event_type IN (1, 8) GROUP BY 1, 2),
free AS (SELECT hour, greatest(CAST(cpus AS DECIMAL(38, 18)) - coalesce(c, 0), 0) AS c, greatest(CAST(memory AS DECIMAL(38, 18)) - coalesce(m, 0), 0) AS m
  FROM up LEFT JOIN held USING (hour, machine_id)),
d AS ({REQUEST_DISTRIBUTION_SQL}),
typical AS (SELECT nullif(max(p50) FILTER (WHERE resource = 'cpu'), 0) AS tc, nullif(max(p50) FILTER (WHERE resource = 'memory'), 0) AS tm FROM d),
s AS (SELECT hour, coalesce(sum(c), 0) AS c, coalesce(sum(m), 0) AS m, coalesce(sum(least(c / tc, m / tm)), 0) AS room
  FROM hours LEFT JOIN free USING (hour), typical GROUP BY 1)
SELECT hour, CAST(c AS DOUBLE) AS cpus_free, CAST(m AS DOUBLE) AS memory_free,
       CASE WHEN tc IS NOT NULL AND tm IS NOT NULL THEN room END AS room,
       CASE WHEN tc IS NOT NULL AND tm IS NOT NULL THEN least(c / tc, m / tm) END AS pooled_room FROM s, typical"""

_FIGURES_SQL = f"""SELECT f.*, coalesce(cpu_hours, 0) AS cpu_hours, coalesce(memory_hours, 0) AS memory_hours FROM ({OVERCOMMITMENT_FREQUENCY_SQL}) f,
(SELECT sum(cpu_requested) AS cpu_hours, sum(memory_requested) AS memory_hours FROM ({HOURLY_ALLOCATION_BY_PRIORITY_SQL}))"""

RIGHTSIZING_EFFECT_SQL = f"""WITH recommended AS ({REQUEST_RECOMMENDATIONS_SQL}),
programs AS (SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY 1),
changed AS (SELECT e.* REPLACE (
    CASE WHEN cpu_request IS NOT NULL THEN coalesce(cpu_recommended, cpu_request) END AS cpu_request,
    CASE WHEN memory_request IS NOT NULL THEN coalesce(memory_recommended, memory_request) END AS memory_request)
  FROM task_events e LEFT JOIN programs USING (job_id) LEFT JOIN recommended USING (logical_job_name))
SELECT 'as_requested' AS scenario, * FROM ({_FIGURES_SQL})
UNION ALL SELECT 'as_recommended', * FROM ({_FIGURES_SQL.replace("task_events", "changed")})"""
