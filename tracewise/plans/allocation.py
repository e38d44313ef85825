"""Requested and used resources over time, and what interruptions of tasks cost.

Spans of time are never repeated for every hour they last: each one changes
the hourly totals where it starts and where it ends, and a running sum over
the hours, a small table, gives the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.labels import priority_group
from tracewise.functions.ordering import order_key, task_order
from tracewise.plans.attempts import TASK, TASK_ATTEMPTS_SQL, TASK_ORDER_SQL
from tracewise.schema import AFTER_TRACE_US, ENDINGS, HOUR_US, REMOVE, SCHEDULE, SECOND_US, UPDATE_RUNNING

OUTCOMES = dict(zip(ENDINGS, ("EVICT", "FAIL", "FINISH", "KILL", "LOST")))
OPEN, UNMATCHED = "OPEN", "UNMATCHED"


def distinct_by_task(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns``, which include the task's key, of the distinct rows of ``df``.

    Rows are told apart by a hash of all their columns, so only those needed
    are shuffled, by task; later steps per task need no further shuffle or
    sort.  Repeats are found next to each other in sorted rows: a hash table
    of all rows takes several times the memory.
    """
    # The hash passes over NULLs, so it also takes in which columns are NULL.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    before = F.lag("_row").over(Window.partitionBy(*TASK).orderBy("_row"))
    marked = df.select(*columns, row.alias("_row")).withColumn("_repeats", F.col("_row").eqNullSafe(before))
    return marked.filter(~F.col("_repeats")).drop("_row", "_repeats")


def hourly_means(spans: DataFrame, group: str, start: str, end: str, values: list[str]) -> DataFrame:
    """``hour``, ``group`` and the values that spans hold in each hour, weighted by how much of it they cover.

    One row for each hour and group that a span overlaps.  NULL values count
    as 0.  A span's start adds its value for the rest of that hour and for all
    later ones, and its end takes it away again, in exact decimals.
    """
    def edge(time: str, sign: int) -> Column:
        t = F.col(time)
        rest = (HOUR_US - t % HOUR_US).cast("decimal(11,0)")
        # A span that ends on the hour does not overlap the hour that begins there.
        runs = F.lit(1) if sign > 0 else F.when(t % HOUR_US == 0, -1).otherwise(0)
        held = [F.coalesce(F.col(v), F.lit(0.0)).cast("decimal(20,15)") * sign for v in values]
        return F.struct(
            F.floor(t / HOUR_US).alias("hour"), runs.alias("_runs_now"), F.lit(sign).alias("_runs_on"),
            *[(h * rest).alias(f"_{v}_now") for v, h in zip(values, held)],
            *[(h * F.lit(HOUR_US).cast("decimal(11,0)")).alias(f"_{v}_on") for v, h in zip(values, held)])

    names = ["_runs", *[f"_{v}" for v in values]]
    edges = spans.filter(F.col(end) > F.col(start)).select(group, F.inline(F.array(edge(start, 1), edge(end, -1))))
    changes = edges.groupBy(group, "hour").agg(*[F.sum(f"{n}_{k}").alias(f"{n}_{k}") for n in names for k in ("now", "on")])
    line = Window.partitionBy(group).orderBy("hour")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    known = changes.select(
        group, "hour", F.coalesce(F.lead("hour").over(line), F.col("hour") + 1).alias("_next"),
        *[(F.coalesce(F.sum(f"{n}_on").over(before), F.lit(0)) + F.col(f"{n}_now")).alias(n) for n in names],
        *[F.sum(f"{n}_on").over(line).alias(f"{n}_later") for n in names])
    # Hours in which nothing starts or ends go on as the hour before left them.
    first = F.col("_hour") == F.col("hour")
    every = known.withColumn("_hour", F.explode(F.sequence("hour", F.col("_next") - 1)))
    return every.filter(F.when(first, F.col("_runs")).otherwise(F.col("_runs_later")) > 0).select(
        F.col("_hour").cast("bigint").alias("hour"), group,
        *[(F.when(first, F.col(f"_{v}")).otherwise(F.col(f"_{v}_later")).cast("double") / HOUR_US).alias(v) for v in values])


def requested_spans(task_events: DataFrame) -> DataFrame:
    """What running tasks request, from ``_from`` to ``_to``, with the task's priority group.

    A SCHEDULE or UPDATE_RUNNING holds its request until the task's next
    event, or else until the log's last time.  A task's group is that of its
    first SCHEDULE.  All but the last of repeated rows hold it for no time, so
    they need not be removed.
    """
    last = task_events.filter(F.col("time_us") < AFTER_TRACE_US).agg(F.max("time_us")).scalar()
    within = F.when(F.col("time_us") == AFTER_TRACE_US, last).otherwise(F.col("time_us"))
    line = Window.partitionBy(*TASK).orderBy(*task_order())
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scheduled = F.when(F.col("event_type") == SCHEDULE, F.struct("priority"))
    ordered = task_events.select(
        "event_type", "cpu_request", "memory_request", within.alias("_from"), F.lead(within).over(line).alias("_to"),
        F.first(scheduled, ignorenulls=True).over(whole).alias("_first"))
    return ordered.filter(F.col("event_type").isin(SCHEDULE, UPDATE_RUNNING)).select(
        priority_group("_first.priority").alias("priority_group"), "_from", F.coalesce("_to", last).alias("_to"),
        F.col("cpu_request").alias("cpu_requested"), F.col("memory_request").alias("memory_requested"))


def hourly_allocation_by_priority(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per hour and priority group, the CPU and memory that running tasks request and use; see :func:`requested_spans`."""
    groups = task_events.filter(F.col("event_type") == SCHEDULE).groupBy(*TASK).agg(
        priority_group(F.min_by("priority", order_key(task_order()))).alias("_group"))
    used = distinct_by_task(task_usage, [*TASK, "start_us", "end_us", "cpu_rate", "canonical_memory"]).join(
        groups, list(TASK), "left").select(
        F.coalesce("_group", priority_group(F.lit(None).cast("int"))).alias("priority_group"), "start_us", "end_us",
        F.col("cpu_rate").alias("cpu_used"), F.col("canonical_memory").alias("memory_used"))
    columns = ["cpu_requested", "memory_requested", "cpu_used", "memory_used"]
    return (
        hourly_means(requested_spans(task_events), "priority_group", "_from", "_to", columns[:2])
        .join(hourly_means(used, "priority_group", "start_us", "end_us", columns[2:]), ["hour", "priority_group"], "full")
        .select("hour", "priority_group", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in columns]))


def unfinished_work_cost(attempts: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Attempts and measured CPU seconds by how the attempt ended, with each outcome's share.

    A usage row belongs to the task's latest attempt at its start, unless that
    attempt had ended by then; rows of no attempt are UNMATCHED.  Attempts and
    usage are put in one line per task, so each usage row is handled once
    however many attempts its task had.
    """
    outcome = F.lit(OPEN)
    for code, name in OUTCOMES.items():
        outcome = F.when(F.col("end_type") == code, F.lit(name)).otherwise(outcome)
    usage = distinct_by_task(task_usage, [*TASK, "start_us", "end_us", "cpu_rate"]).filter("end_us > start_us").select(
        *TASK, F.col("start_us").alias("at"), F.lit(None).cast("int").alias("attempt"),
        F.lit(None).cast("struct<outcome: string, end_us: bigint>").alias("own"),
        (F.coalesce("cpu_rate", F.lit(0.0)) * (F.col("end_us") - F.col("start_us")) / SECOND_US).alias("cpu_seconds"))
    started = attempts.select(
        *TASK, F.col("schedule_us").alias("at"), "attempt", F.struct(outcome.alias("outcome"), "end_us").alias("own"),
        F.lit(0.0).alias("cpu_seconds"))
    so_far = Window.partitionBy(*TASK).orderBy("at", F.col("attempt").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    placed = started.unionByName(usage).withColumn("_in", F.last("own", ignorenulls=True).over(so_far))
    running = F.col("own").isNotNull() | (F.col("_in").isNotNull() & (F.col("_in.end_us").isNull() | (F.col("_in.end_us") > F.col("at"))))
    totals = placed.groupBy(F.when(running, F.col("_in.outcome")).otherwise(UNMATCHED).alias("outcome")).agg(
        F.count("own").alias("attempts"), F.sum("cpu_seconds").alias("cpu_seconds"))
    everything = F.sum("cpu_seconds").over(Window.partitionBy())  # over the outcomes, seven rows at most
    return totals.select("outcome", "attempts", "cpu_seconds", F.try_divide(100 * F.col("cpu_seconds"), everything).alias("pct"))


def removal_task_impact(machine_events: DataFrame, attempts: DataFrame) -> DataFrame:
    """For every removal of a machine, the attempts that it interrupts, their jobs and the run time behind them.

    An attempt is interrupted if it started before the removal and did not end
    before it.  Attempts without an ending last until the task's next one.
    Each attempt meets its machine's removals, a short list, once; only those
    within its run become rows.
    """
    removals = machine_events.filter(F.col("event_type") == REMOVE).select("machine_id", F.col("time_us").alias("removed_us")).distinct()
    listed = removals.groupBy(F.col("machine_id").alias("_machine")).agg(F.collect_list("removed_us").alias("_removals"))
    following = F.lead("schedule_us").over(Window.partitionBy(*TASK).orderBy("attempt"))
    spans = attempts.select("job_id", "machine_id", "schedule_us", F.coalesce("end_us", following).alias("_end"))
    interrupted = spans.join(listed, F.col("machine_id") == F.col("_machine")).select(
        "machine_id", "job_id", "schedule_us",
        F.explode(F.filter("_removals", lambda r: (F.col("schedule_us") < r) & (F.col("_end").isNull() | (F.col("_end") >= r)))).alias("removed_us"))
    behind = F.when(F.col("schedule_us") > 0, F.col("removed_us") - F.col("schedule_us")).otherwise(0)
    by_job = interrupted.groupBy("machine_id", "removed_us", "job_id").agg(F.count(F.lit(1)).alias("n"), F.sum(behind).alias("us"))
    hit = by_job.groupBy("machine_id", "removed_us").agg(
        F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("jobs"), F.sum("us").alias("us"))
    return removals.join(hit, ["machine_id", "removed_us"], "left").select(
        "machine_id", "removed_us", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("attempts", "jobs")],
        (F.coalesce("us", F.lit(0)) / SECOND_US).alias("runtime_s"))


# Reference SQL (DuckDB).  Hours are found by listing all hours of the trace
# and joining every span that overlaps them.

HOURLY_ALLOCATION_BY_PRIORITY_SQL = f"""WITH z AS (SELECT max(time_us) AS last FROM task_events WHERE time_us < {AFTER_TRACE_US}),
d AS (SELECT DISTINCT * FROM task_events),
n AS (SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS rn FROM d),
f AS (SELECT job_id, task_index, first(priority ORDER BY rn) AS p FROM n WHERE event_type = 1 GROUP BY 1, 2),
g AS (SELECT job_id, task_index, CASE WHEN p = 0 THEN 'free_tier' WHEN p = 1 THEN 'low_priority'
       WHEN p IN (2, 3, 5) THEN 'medium_priority' WHEN p = 4 THEN 'production_tier'
       WHEN p BETWEEN 6 AND 11 THEN 'high_priority' ELSE 'unknown' END AS priority_group FROM f),
r AS (SELECT job_id, task_index, event_type, least(time_us, last) AS a,
       least(coalesce(lead(time_us) OVER (PARTITION BY job_id, task_index ORDER BY rn), last), last) AS b,
       coalesce(cpu_request, 0) AS cr, coalesce(memory_request, 0) AS mr, 0.0 AS cu, 0.0 AS mu FROM n, z),
s AS (SELECT job_id, task_index, a, b, cr, mr, cu, mu FROM r WHERE event_type IN (1, 8)
  UNION ALL SELECT job_id, task_index, start_us, end_us, 0, 0, coalesce(cpu_rate, 0), coalesce(canonical_memory, 0)
  FROM (SELECT DISTINCT * FROM task_usage)),
h AS (SELECT unnest(range(0, (SELECT max(b) // {HOUR_US} + 1 FROM s))) AS hour),
o AS (SELECT hour, coalesce(priority_group, 'unknown') AS priority_group, cr, mr, cu, mu,
       (least(b, (hour + 1) * {HOUR_US}) - greatest(a, hour * {HOUR_US})) / {HOUR_US}.0 AS share
  FROM s JOIN h ON a < (hour + 1) * {HOUR_US} AND b > hour * {HOUR_US} AND b > a LEFT JOIN g USING (job_id, task_index))
SELECT hour, priority_group, sum(cr * share) AS cpu_requested, sum(mr * share) AS memory_requested,
       sum(cu * share) AS cpu_used, sum(mu * share) AS memory_used FROM o GROUP BY 1, 2"""

UNFINISHED_WORK_COST_SQL = f"""WITH a AS ({TASK_ATTEMPTS_SQL}),
n AS (SELECT *, CASE end_type WHEN 2 THEN 'EVICT' WHEN 3 THEN 'FAIL' WHEN 4 THEN 'FINISH' WHEN 5 THEN 'KILL'
       WHEN 6 THEN 'LOST' ELSE 'OPEN' END AS outcome FROM a),
u AS (SELECT row_number() OVER () AS i, job_id, task_index, start_us, coalesce(cpu_rate, 0) * (end_us - start_us) / 1000000 AS cpu
  FROM (SELECT DISTINCT * FROM task_usage) WHERE end_us > start_us),
m AS (SELECT i, any_value(cpu) AS cpu, any_value(start_us) AS start_us, arg_max(n.outcome, attempt) AS outcome,
       arg_max(coalesce(n.end_us, {AFTER_TRACE_US}), attempt) AS ended
  FROM u LEFT JOIN n ON n.job_id = u.job_id AND n.task_index = u.task_index AND n.schedule_us <= u.start_us GROUP BY i),
c AS (SELECT CASE WHEN ended > start_us THEN outcome ELSE 'UNMATCHED' END AS outcome, cpu, 0 AS k FROM m
  UNION ALL SELECT outcome, 0, 1 FROM n)
SELECT outcome, CAST(sum(k) AS BIGINT) AS attempts, sum(cpu) AS cpu_seconds,
       100 * sum(cpu) / nullif((SELECT sum(cpu) FROM c), 0) AS pct FROM c GROUP BY outcome"""

REMOVAL_TASK_IMPACT_SQL = f"""WITH a AS ({TASK_ATTEMPTS_SQL}),
s AS (SELECT *, coalesce(end_us, lead(schedule_us) OVER (PARTITION BY job_id, task_index ORDER BY attempt), {AFTER_TRACE_US}) AS e FROM a),
r AS (SELECT DISTINCT machine_id, time_us AS removed_us FROM machine_events WHERE event_type = 1)
SELECT r.machine_id, removed_us, count(s.job_id) AS attempts, count(DISTINCT s.job_id) AS jobs,
       coalesce(sum(CASE WHEN schedule_us > 0 THEN removed_us - schedule_us ELSE 0 END) FILTER (WHERE s.job_id IS NOT NULL), 0) / 1000000.0 AS runtime_s
FROM r LEFT JOIN s ON s.machine_id = r.machine_id AND schedule_us < removed_us AND e >= removed_us GROUP BY 1, 2"""
