"""Task attempts: one row per scheduling of a task, and what follows from them.

An attempt starts at a SCHEDULE and ends at the first ending (codes 2-6)
after it and before the task's next SCHEDULE.  Exact repeated rows are
removed first.  Attempts are numbered with one window per task; grouping by
(task, attempt) afterwards reuses that window's partitioning, so building the
attempts table costs a single shuffle of the task log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.ordering import order_key, task_order
from tracewise.functions.time import to_seconds
from tracewise.operators.events import exact_quantiles
from tracewise.operators.graph import connected_components
from tracewise.operators.segments import HOUR_US, running_sum_in_segments
from tracewise.schema import EVICT, MINUTE_US, SCHEDULE, SUBMIT
from tracewise.sources.paths import materialize

TASK = ("job_id", "task_index")


def task_attempts(task_events: DataFrame) -> DataFrame:
    """One row per SCHEDULE: attempt number, machine, start, ending and run time.

    Open attempts (no ending before the next SCHEDULE) have NULL end_us,
    end_type and runtime_us.  Rows with a NULL task key are ignored.
    """
    events = task_events.filter(F.col("job_id").isNotNull() & F.col("task_index").isNotNull()).distinct()
    w = Window.partitionBy(*TASK).orderBy(*task_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = events.withColumn(
        "attempt", F.sum(F.when(F.col("event_type") == SCHEDULE, 1).otherwise(0)).over(w)
    ).filter(F.col("attempt") > 0)
    is_schedule = F.col("event_type") == SCHEDULE
    is_end = F.col("event_type").between(2, 6)
    per_attempt = numbered.groupBy(*TASK, "attempt").agg(
        F.min_by(F.struct("machine_id", "time_us"), F.when(is_schedule, order_key(task_order()))).alias("_s"),
        F.min_by(F.struct("time_us", "event_type"), F.when(is_end, order_key(task_order()))).alias("_e"),
    )
    return per_attempt.select(
        *TASK, F.col("attempt").cast("int").alias("attempt"),
        F.col("_s.machine_id").alias("machine_id"), F.col("_s.time_us").alias("schedule_us"),
        F.col("_e.time_us").alias("end_us"), F.col("_e.event_type").alias("end_type"),
        (F.col("_e.time_us") - F.col("_s.time_us")).alias("runtime_us"),
    )


def attempt_runtime_by_outcome(attempts: DataFrame) -> DataFrame:
    """Attempts per ending type with mean and longest run time in seconds (start > 0)."""
    return (
        attempts.filter(F.col("schedule_us") > 0)
        .groupBy("end_type")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.avg(to_seconds("runtime_us")).alias("mean_runtime_s"),
            F.max(to_seconds("runtime_us")).alias("max_runtime_s"),
        )
    )


def approx_runtime_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 run time in seconds per ending type (bounded memory)."""
    q = F.percentile_approx(to_seconds("runtime_us"), [0.5, 0.9, 0.99], accuracy)
    return (
        attempts.filter((F.col("schedule_us") > 0) & F.col("runtime_us").isNotNull())
        .groupBy("end_type")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
        .select("end_type", "attempts", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                F.col("_q")[2].alias("p99_s"))
    )


def task_waits(task_events: DataFrame) -> DataFrame:
    """Each SCHEDULE with the task's last SUBMIT since its previous SCHEDULE.

    Rows are grouped by (task, schedules seen before the row), which holds
    one SCHEDULE and the SUBMITs that precede it.  Pairs without a SUBMIT, or
    whose SUBMIT is at time 0, are dropped.
    """
    events = task_events.distinct()
    before = Window.partitionBy(*TASK).orderBy(*task_order()).rowsBetween(Window.unboundedPreceding, -1)
    seg = events.withColumn(
        "_seg", F.coalesce(F.sum(F.when(F.col("event_type") == SCHEDULE, 1).otherwise(0)).over(before), F.lit(0))
    )
    pairs = seg.groupBy(*TASK, "_seg").agg(
        F.max_by(F.col("time_us"), F.when(F.col("event_type") == SUBMIT, order_key(task_order()))).alias("submit_us"),
        F.min_by(F.struct("time_us", "scheduling_class"),
                 F.when(F.col("event_type") == SCHEDULE, order_key(task_order()))).alias("_s"),
    )
    return pairs.filter(
        F.col("_s").isNotNull() & F.col("submit_us").isNotNull() & (F.col("submit_us") != 0)
    ).select(
        *TASK, F.col("_s.scheduling_class").alias("scheduling_class"), "submit_us",
        F.col("_s.time_us").alias("schedule_us"),
        to_seconds(F.col("_s.time_us") - F.col("submit_us")).alias("wait_s"),
    )


def task_wait_times(task_events: DataFrame) -> DataFrame:
    """Per scheduling class: waits from submission to scheduling, mean, exact p50/p90 and max."""
    waits = materialize(task_waits(task_events).select("scheduling_class", "wait_s"), "task-waits")
    stats = waits.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("waits"), F.avg("wait_s").alias("mean_s"), F.max("wait_s").alias("max_s")
    )
    qs = exact_quantiles(
        waits, ["scheduling_class"], "wait_s", {"p50_s": 0.5, "p90_s": 0.9}, materialize_input=False
    ).withColumnRenamed(
        "scheduling_class", "_class"
    )
    return stats.join(qs, stats["scheduling_class"].eqNullSafe(qs["_class"])).select(
        "scheduling_class", "waits", "mean_s", "p50_s", "p90_s", "max_s"
    )


def machine_concurrency_peak(attempts: DataFrame, task_events: DataFrame, *, width_us: int = HOUR_US) -> DataFrame:
    """Per machine: the most attempts running at once and the first instant it is reached.

    Attempts run over [schedule_us, end_us), open ones up to the log's last
    time.  Each attempt adds +1 at its start and -1 at its end; deltas are
    summed per instant (ends before starts, so the instant's net value is
    its high point) and a running sum per machine, split into time segments
    with carried offsets, gives the concurrency.
    """
    last = task_events.agg(F.max("time_us")).scalar()
    spans = attempts.filter(F.col("machine_id").isNotNull()).select(
        "machine_id", F.col("schedule_us").alias("_from"), F.coalesce(F.col("end_us"), last).alias("_to")
    )
    # A zero-length attempt never runs: it adds 0 at its start, which keeps
    # its machine in the result without changing the counts.
    runs = (F.col("_to") > F.col("_from")).cast("int")
    deltas = spans.select("machine_id", F.col("_from").alias("t"), runs.alias("d")).unionByName(
        spans.filter(F.col("_to") > F.col("_from")).select("machine_id", F.col("_to").alias("t"), F.lit(-1).alias("d"))
    ).groupBy("machine_id", "t").agg(F.sum("d").alias("d"))
    running = running_sum_in_segments(deltas, "machine_id", "t", [F.col("t")], {"running": F.col("d")}, width_us=width_us)
    peak = running.groupBy("machine_id").agg(F.max(F.struct(F.col("running"), (-F.col("t")).alias("neg_t"))).alias("_p"))
    # Machines whose attempts all have zero length never run anything: peak 0, no instant.
    return peak.select(
        "machine_id",
        F.col("_p.running").cast("int").alias("peak_running"),
        F.when(F.col("_p.running") > 0, -F.col("_p.neg_t")).alias("peak_at_us"),
    )


def machine_migration_components(attempts: DataFrame) -> DataFrame:
    """Machines grouped by task migrations: attempts k and k+1 of a task link their machines.

    Each machine gets the smallest machine id reachable through links and
    the size of that group; unlinked machines are groups of one.
    """
    placed = attempts.filter(F.col("machine_id").isNotNull())
    w = Window.partitionBy(*TASK).orderBy("attempt")
    pairs = placed.select(
        "machine_id", "attempt",
        F.lead("machine_id").over(w).alias("_next_machine"),
        F.lead("attempt").over(w).alias("_next_attempt"),
    )
    edges = (
        pairs.filter((F.col("_next_attempt") == F.col("attempt") + 1) & (F.col("_next_machine") != F.col("machine_id")))
        .select(F.col("machine_id").alias("src"), F.col("_next_machine").alias("dst"))
        .distinct()
    )
    vertices = placed.select(F.col("machine_id").alias("id")).distinct()
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("id").alias("machine_id"), "component", "component_size")


def preemption_links(task_events: DataFrame, window_us: int = MINUTE_US) -> DataFrame:
    """Per eviction: other tasks scheduled on its machine in the preceding minute at higher priority.

    A range join written as an equi-join: schedules are keyed by (machine,
    minute), each eviction probes its own minute and the one before, and the
    exact window and priority test follow.  Evictions without candidates keep
    a count of 0.  A NULL priority is never higher or lower.
    """
    events = task_events.distinct()
    evictions = events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
    ev = evictions.select(
        F.struct(*[F.col(c) for c in events.columns]).alias("_ev"),
        F.col("machine_id").alias("_m"),
        F.explode(F.array(
            F.floor(F.col("time_us") / window_us), F.floor((F.col("time_us") - window_us) / window_us)
        )).alias("_b"),
    )
    sched = events.filter(
        (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull() & F.col("priority").isNotNull()
    ).select(
        F.col("machine_id").alias("_sm"), F.floor(F.col("time_us") / window_us).alias("_sb"),
        F.col("time_us").alias("_st"), F.col("priority").alias("_sp"),
        F.col("job_id").alias("_sj"), F.col("task_index").alias("_si"),
    )
    hit = (
        (F.col("_m") == F.col("_sm")) & (F.col("_b") == F.col("_sb"))
        & (F.col("_st") >= F.col("_ev.time_us") - window_us) & (F.col("_st") <= F.col("_ev.time_us"))
        & (F.col("_sp") > F.col("_ev.priority"))
        & ~((F.col("_sj") == F.col("_ev.job_id")) & (F.col("_si") == F.col("_ev.task_index")))
    )
    matched = ev.join(sched, hit, "left")
    preemptor = F.when(F.col("_st").isNotNull(), F.struct("_sj", "_si"))
    per_eviction = matched.groupBy("_ev").agg(
        F.count_distinct(preemptor).alias("preemptors"), F.max("_sp").alias("max_preemptor_priority")
    )
    return per_eviction.select(
        F.col("_ev.job_id").alias("job_id"), F.col("_ev.task_index").alias("task_index"),
        F.col("_ev.machine_id").alias("machine_id"), F.col("_ev.time_us").alias("time_us"),
        F.col("_ev.priority").alias("priority"), "preemptors", "max_preemptor_priority",
    )


def preemption_matrix(links: DataFrame) -> DataFrame:
    """Evictions counted by the evicted task's priority group and the highest preemptor's group.

    Takes :func:`preemption_links`' rows; evictions without a likely
    preemptor have preemptor_group 'none'.  ``pct`` is the share of each
    cell within its evicted group, rounded half up to 2 decimals.
    """
    from tracewise.functions.labels import priority_group
    from tracewise.operators.events import share_of_total

    cells = links.select(
        priority_group("priority").alias("evicted_group"),
        F.when(F.col("max_preemptor_priority").isNull(), F.lit("none"))
        .otherwise(priority_group("max_preemptor_priority")).alias("preemptor_group"),
    )
    return share_of_total(cells, ["preemptor_group"], within=["evicted_group"], count="evictions").select(
        "evicted_group", "preemptor_group", "evictions", "pct"
    )


# Reference SQL (DuckDB) stating what each analysis returns.  Attempts are
# found by joining each SCHEDULE to the events between it and the next one,
# components by a recursive closure, preemptors by correlated subqueries.

TASK_ORDER_SQL = """time_us,
  CASE WHEN event_type BETWEEN 2 AND 6 THEN event_type - 2 WHEN event_type = 0 THEN 5 WHEN event_type = 7 THEN 6
       WHEN event_type = 1 THEN 7 WHEN event_type = 8 THEN 8 ELSE 9 END,
  machine_id NULLS FIRST, missing_info NULLS FIRST, user_name NULLS FIRST, scheduling_class NULLS FIRST,
  priority NULLS FIRST, cpu_request NULLS FIRST, memory_request NULLS FIRST, disk_request NULLS FIRST,
  different_machine NULLS FIRST"""

NUMBERED_TASK_EVENTS_SQL = f"""d AS (SELECT DISTINCT * FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS rn FROM d)"""

TASK_ATTEMPTS_SQL = f"""WITH {NUMBERED_TASK_EVENTS_SQL},
s AS (SELECT job_id, task_index, rn, machine_id, time_us,
             row_number() OVER (PARTITION BY job_id, task_index ORDER BY rn) AS attempt,
             lead(rn) OVER (PARTITION BY job_id, task_index ORDER BY rn) AS next_rn
      FROM n WHERE event_type = 1),
e AS (SELECT s.job_id, s.task_index, s.attempt, min(x.rn) AS end_rn
      FROM s JOIN n x ON x.job_id = s.job_id AND x.task_index = s.task_index AND x.rn > s.rn
        AND (s.next_rn IS NULL OR x.rn < s.next_rn) AND x.event_type BETWEEN 2 AND 6
      GROUP BY 1, 2, 3)
SELECT s.job_id, s.task_index, CAST(s.attempt AS INTEGER) AS attempt, s.machine_id, s.time_us AS schedule_us,
       x.time_us AS end_us, x.event_type AS end_type, x.time_us - s.time_us AS runtime_us
FROM s LEFT JOIN e ON e.job_id = s.job_id AND e.task_index = s.task_index AND e.attempt = s.attempt
LEFT JOIN n x ON x.job_id = s.job_id AND x.task_index = s.task_index AND x.rn = e.end_rn"""

ATTEMPT_RUNTIME_BY_OUTCOME_SQL = f"""SELECT end_type, count(*) AS attempts, avg(runtime_us / 1000000.0) AS mean_runtime_s,
       max(runtime_us / 1000000.0) AS max_runtime_s
FROM ({TASK_ATTEMPTS_SQL}) WHERE schedule_us > 0 GROUP BY end_type"""

TASK_WAIT_TIMES_SQL = f"""WITH d AS (SELECT DISTINCT * FROM task_events),
n AS (SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS rn FROM d),
s AS (SELECT job_id, task_index, rn, time_us, scheduling_class,
             coalesce(lag(rn) OVER (PARTITION BY job_id, task_index ORDER BY rn), 0) AS prev_rn
      FROM n WHERE event_type = 1),
w AS (SELECT s.scheduling_class, (s.time_us - (
        SELECT x.time_us FROM n x WHERE x.job_id = s.job_id AND x.task_index = s.task_index AND x.event_type = 0
          AND x.rn > s.prev_rn AND x.rn < s.rn ORDER BY x.rn DESC LIMIT 1)) / 1000000.0 AS wait_s,
        (SELECT x.time_us FROM n x WHERE x.job_id = s.job_id AND x.task_index = s.task_index AND x.event_type = 0
          AND x.rn > s.prev_rn AND x.rn < s.rn ORDER BY x.rn DESC LIMIT 1) AS submit_us
      FROM s)
SELECT scheduling_class, count(*) AS waits, avg(wait_s) AS mean_s, quantile_cont(wait_s, 0.5) AS p50_s,
       quantile_cont(wait_s, 0.9) AS p90_s, max(wait_s) AS max_s
FROM w WHERE submit_us IS NOT NULL AND submit_us <> 0 GROUP BY scheduling_class"""

MACHINE_CONCURRENCY_PEAK_SQL = f"""WITH a AS (SELECT machine_id, schedule_us AS f,
                  coalesce(end_us, (SELECT max(time_us) FROM task_events)) AS t
           FROM ({TASK_ATTEMPTS_SQL}) WHERE machine_id IS NOT NULL),
runs AS (SELECT * FROM a WHERE t > f),
instants AS (SELECT DISTINCT machine_id, f AS inst FROM runs),
counts AS (SELECT i.machine_id, i.inst, count(r.f) AS running FROM instants i
           JOIN runs r ON r.machine_id = i.machine_id AND r.f <= i.inst AND r.t > i.inst GROUP BY 1, 2),
peaks AS (SELECT machine_id, CAST(running AS INTEGER) AS peak_running, inst AS peak_at_us FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY running DESC, inst) AS r FROM counts)
  WHERE r = 1)
SELECT m.machine_id, coalesce(p.peak_running, 0) AS peak_running, p.peak_at_us
FROM (SELECT DISTINCT machine_id FROM a) m LEFT JOIN peaks p ON p.machine_id = m.machine_id"""

MACHINE_MIGRATION_COMPONENTS_SQL = f"""WITH RECURSIVE a AS (SELECT * FROM ({TASK_ATTEMPTS_SQL}) WHERE machine_id IS NOT NULL),
links AS (SELECT x.machine_id AS src, y.machine_id AS dst FROM a x JOIN a y
            ON y.job_id = x.job_id AND y.task_index = x.task_index AND y.attempt = x.attempt + 1),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(m, r) AS (SELECT DISTINCT machine_id, machine_id FROM a
                UNION SELECT reach.m, edges.dst FROM reach JOIN edges ON edges.src = reach.r),
comp AS (SELECT m AS machine_id, min(r) AS component FROM reach GROUP BY m)
SELECT machine_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""

PREEMPTION_LINKS_SQL = """WITH d AS (SELECT DISTINCT * FROM task_events)
SELECT e.job_id, e.task_index, e.machine_id, e.time_us, e.priority,
  (SELECT count(DISTINCT (s.job_id, s.task_index)) FROM d s WHERE s.event_type = 1 AND s.machine_id = e.machine_id
     AND s.time_us BETWEEN e.time_us - 60000000 AND e.time_us AND s.priority > e.priority
     AND NOT (s.job_id = e.job_id AND s.task_index = e.task_index)) AS preemptors,
  (SELECT max(s.priority) FROM d s WHERE s.event_type = 1 AND s.machine_id = e.machine_id
     AND s.time_us BETWEEN e.time_us - 60000000 AND e.time_us AND s.priority > e.priority
     AND NOT (s.job_id = e.job_id AND s.task_index = e.task_index)) AS max_preemptor_priority
FROM d e WHERE e.event_type = 2 AND e.machine_id IS NOT NULL"""

PREEMPTION_MATRIX_SQL = f"""WITH l AS ({PREEMPTION_LINKS_SQL}),
c AS (SELECT
  CASE WHEN priority = 0 THEN 'free_tier' WHEN priority = 1 THEN 'low_priority'
       WHEN priority IN (2, 3, 5) THEN 'medium_priority' WHEN priority = 4 THEN 'production_tier'
       WHEN priority BETWEEN 6 AND 11 THEN 'high_priority' ELSE 'unknown' END AS evicted_group,
  CASE WHEN max_preemptor_priority IS NULL THEN 'none'
       WHEN max_preemptor_priority = 0 THEN 'free_tier' WHEN max_preemptor_priority = 1 THEN 'low_priority'
       WHEN max_preemptor_priority IN (2, 3, 5) THEN 'medium_priority' WHEN max_preemptor_priority = 4 THEN 'production_tier'
       WHEN max_preemptor_priority BETWEEN 6 AND 11 THEN 'high_priority' ELSE 'unknown' END AS preemptor_group
  FROM l),
g AS (SELECT evicted_group, count(*) AS n FROM c GROUP BY 1)
SELECT c.evicted_group, preemptor_group, count(*) AS evictions, ((count(*) * 20000 + g.n) // (2 * g.n)) / 100.0 AS pct
FROM c JOIN g USING (evicted_group) GROUP BY c.evicted_group, preemptor_group, g.n"""
