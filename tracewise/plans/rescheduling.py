"""Rescheduling analyses: eviction runs and how tasks finally end.

Both families keep only events with ``time_us > 0`` (time 0 means "before the
trace began").  An *eviction run* is an EVICT whose directly preceding event of
the same user and task is a SCHEDULE; the minutes between are the run's
uptime.  A task's *outcome* is its last FAIL, FINISH or KILL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions.labels import priority_group, schedule_category
from tracewise.functions.numeric import percent
from tracewise.functions.ordering import order_key, task_order
from tracewise.functions.time import to_minutes
from tracewise.operators.events import share_of_total, top_k, transitions
from tracewise.operators.segments import HOUR_US, session_starts
from tracewise.schema import EVICT, FINISH, LOST, MINUTE_US, OUTCOME_NAMES, OUTCOMES, SCHEDULE

RUN_KEY = ("user_name", "job_id", "task_index")


def eviction_runs(task_events: DataFrame) -> DataFrame:
    """Every EVICT that directly follows a SCHEDULE of the same user and task.

    Any event in between, even an update, hides the run.  Repeated rows are
    separate events.
    """
    live = task_events.filter(F.col("time_us") > 0)
    pairs = transitions(live, list(RUN_KEY), task_order(), "event_type", from_state=SCHEDULE, to_state=EVICT)
    return pairs.select(
        *RUN_KEY, "time_us", "priority",
        to_minutes(F.col("time_us") - F.col("prev.time_us")).alias("uptime_min"),
    )


def reschedule_patterns(task_events: DataFrame, *, min_runs: int = 2, tolerance: float = 0.2,
                        spread_min: float = 1.0) -> DataFrame:
    """Tasks with two or more eviction runs, their uptime statistics and pattern.

    ``consistent`` when the sample standard deviation is below ``tolerance``
    times the mean, or the range is below ``spread_min`` minutes; else
    ``variable``.  ``priority`` is that of the earliest run's EVICT row.
    """
    live = task_events.filter(F.col("time_us") > 0)
    runs = transitions(live, list(RUN_KEY), task_order(), "event_type", from_state=SCHEDULE, to_state=EVICT)
    runs = runs.withColumn("uptime_min", to_minutes(F.col("time_us") - F.col("prev.time_us")))
    stats = (
        runs.groupBy(*RUN_KEY)
        .agg(
            F.count(F.lit(1)).alias("reschedules"),
            F.avg("uptime_min").alias("avg_min"),
            F.stddev_samp("uptime_min").alias("stddev_min"),
            F.min("uptime_min").alias("min_min"),
            F.max("uptime_min").alias("max_min"),
            F.min_by("priority", order_key(task_order())).alias("priority"),
        )
        .filter(F.col("reschedules") >= min_runs)
    )
    consistent = (F.col("stddev_min") < F.lit(tolerance) * F.col("avg_min")) | (
        (F.col("max_min") - F.col("min_min")) < F.lit(spread_min)
    )
    return stats.withColumn(
        "pattern", F.when(F.coalesce(consistent, F.lit(False)), F.lit("consistent")).otherwise(F.lit("variable"))
    )


def top_rescheduled_tasks(patterns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tasks with the most eviction runs; ties by user, job, task ascending."""
    return top_k(patterns, [F.col("reschedules").desc(), *[F.col(c).asc_nulls_first() for c in RUN_KEY]], k)


def user_reschedule_summary(patterns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most reschedules: tasks, reschedules, mean of task mean uptimes."""
    per_user = patterns.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("reschedules").cast("bigint").alias("reschedules"),
        F.avg("avg_min").alias("avg_uptime_min"),
    )
    return top_k(per_user, [F.col("reschedules").desc(), F.col("user_name").asc_nulls_first()], k)


def pattern_distribution(patterns: DataFrame) -> DataFrame:
    """Tasks per uptime pattern and their share, rounded half up to 2 decimals."""
    return share_of_total(patterns, ["pattern"], count="tasks").select("pattern", "tasks", "pct")


def pattern_totals(patterns: DataFrame) -> DataFrame:
    """One row: repeatedly evicted tasks, split by pattern, with unrounded shares."""
    return patterns.agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("pattern") == "consistent").alias("consistent"),
        F.count_if(F.col("pattern") == "variable").alias("variable"),
    ).select(
        "tasks", "consistent", "variable",
        percent("consistent", "tasks").alias("consistent_pct"),
        percent("variable", "tasks").alias("variable_pct"),
    )


def task_outcomes(task_events: DataFrame, *, priority_groups: dict[int, str] | None = None) -> DataFrame:
    """Per task: schedules, final FAIL/FINISH/KILL, priority group and reschedule category.

    One aggregation over the task's events: schedule count, whether it was
    ever LOST, the first SCHEDULE's priority and class (``min_by`` with an order
    key that is NULL on other rows), and the last ending (``max_by`` likewise).
    Tasks with a LOST, without a SCHEDULE, or without an ending are dropped.
    ``priority_groups`` maps priorities to group labels (others are
    'unknown'); the default is :data:`tracewise.functions.labels.PRIORITY_GROUPS`.
    """
    live = task_events.filter(
        (F.col("time_us") > 0) & F.col("job_id").isNotNull() & F.col("task_index").isNotNull()
    )
    is_schedule = F.col("event_type") == SCHEDULE
    is_outcome = F.col("event_type").isin(*OUTCOMES)
    first_schedule = F.min_by(
        F.struct("priority", "scheduling_class"), F.when(is_schedule, order_key(task_order()))
    )
    last_outcome = F.max_by(
        F.col("event_type"), F.when(is_outcome, F.struct("time_us", "event_type"))
    )
    per_task = (
        live.groupBy("job_id", "task_index")
        .agg(
            F.count_if(is_schedule).alias("schedules"),
            F.bool_or(F.col("event_type") == LOST).alias("_lost"),
            first_schedule.alias("_first"),
            last_outcome.alias("final_event_type"),
        )
        .filter(~F.col("_lost") & (F.col("schedules") > 0) & F.col("final_event_type").isNotNull())
    )
    outcome = F.element_at(
        F.create_map(*[x for code, name in OUTCOME_NAMES.items() for x in (F.lit(code), F.lit(name))]),
        F.col("final_event_type"),
    )
    return per_task.select(
        "job_id", "task_index", "schedules",
        F.col("_first.priority").alias("priority"),
        F.col("_first.scheduling_class").alias("scheduling_class"),
        "final_event_type",
        outcome.alias("outcome"),
        schedule_category("schedules").alias("category"),
        priority_group(F.col("_first.priority"), priority_groups).alias("priority_group"),
    )


def reschedule_distribution(outcomes: DataFrame) -> DataFrame:
    """Tasks per reschedule category and their share, rounded half up to 2 decimals."""
    return share_of_total(outcomes, ["category"], count="tasks").select("category", "tasks", "pct")


def first_attempt_success(outcomes: DataFrame) -> DataFrame:
    """Of tasks scheduled exactly once, the percentage that finished (one row)."""
    once = F.col("schedules") == 1
    return outcomes.agg(
        F.count_if(once).alias("tasks"),
        F.count_if(once & (F.col("final_event_type") == FINISH)).alias("finished"),
    ).withColumn("pct", percent("finished", "tasks"))


def reschedules_by_priority(outcomes: DataFrame) -> DataFrame:
    """Share of each reschedule category within each priority group (2 decimals)."""
    return share_of_total(outcomes, ["category"], within=["priority_group"], count="tasks").select(
        "priority_group", "category", "tasks", "pct"
    )


def schedule_stats_by_priority(outcomes: DataFrame) -> DataFrame:
    """Per priority group: mean, sample deviation and range of schedule counts."""
    return outcomes.groupBy("priority_group").agg(
        F.avg("schedules").alias("avg_schedules"),
        F.stddev_samp("schedules").alias("stddev_schedules"),
        F.min("schedules").alias("min_schedules"),
        F.max("schedules").alias("max_schedules"),
        F.count(F.lit(1)).alias("tasks"),
    )


def eviction_cascades(task_events: DataFrame, *, gap_us: int = MINUTE_US, width_us: int = HOUR_US) -> DataFrame:
    """Evictions on one machine, each within ``gap_us`` of the previous, grouped into cascades.

    Exact repeated rows are removed and only evictions with a machine and
    ``time_us > 0`` count.  An eviction more than ``gap_us`` after the
    machine's previous eviction starts a new cascade.  Per cascade: machine,
    start and end time, evictions (rows) and distinct evicted tasks.

    Sessionization without a window over a whole machine: instants are
    grouped by (machine, hour segment); the last instant of the previous
    segment and the last cascade start before the segment come from small
    per-segment tables, so a machine with many evictions spreads over its
    segments.
    """
    ev = (
        task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull() & (F.col("time_us") > 0))
        .distinct()
        .select("machine_id", "time_us", "job_id", "task_index")
    )
    instants = ev.select("machine_id", "time_us").distinct()
    sessions = session_starts(instants, "machine_id", "time_us", gap_us, width_us=width_us).withColumnRenamed(
        "session_start", "start_us"
    )
    return ev.join(sessions, ["machine_id", "time_us"]).groupBy("machine_id", "start_us").agg(
        F.max("time_us").alias("end_us"),
        F.count(F.lit(1)).alias("evictions"),
        F.count_distinct("job_id", "task_index").alias("tasks"),
    )


# Reference SQL (DuckDB) stating what each analysis returns.  Runs are found
# with a row-number self-join, outcomes with an anti join and ranking, unlike
# the DataFrame plans above.

TASK_ORDER_SQL = """time_us,
  CASE WHEN event_type BETWEEN 2 AND 6 THEN event_type - 2 WHEN event_type = 0 THEN 5 WHEN event_type = 7 THEN 6
       WHEN event_type = 1 THEN 7 WHEN event_type = 8 THEN 8 ELSE 9 END,
  machine_id NULLS FIRST, missing_info NULLS FIRST, user_name NULLS FIRST, scheduling_class NULLS FIRST,
  priority NULLS FIRST, cpu_request NULLS FIRST, memory_request NULLS FIRST, disk_request NULLS FIRST,
  different_machine NULLS FIRST"""

EVICTION_RUNS_SQL = f"""WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_name, job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS r
  FROM task_events WHERE time_us > 0)
SELECT e.user_name, e.job_id, e.task_index, e.time_us, e.priority, (e.time_us - s.time_us) / 60000000.0 AS uptime_min
FROM n e JOIN n s ON s.user_name IS NOT DISTINCT FROM e.user_name AND s.job_id = e.job_id
  AND s.task_index = e.task_index AND s.r = e.r - 1
WHERE e.event_type = 2 AND s.event_type = 1"""

RESCHEDULE_PATTERNS_SQL = f"""WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_name, job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS r
  FROM task_events WHERE time_us > 0),
runs AS (
  SELECT e.user_name, e.job_id, e.task_index, e.r, e.priority, (e.time_us - s.time_us) / 60000000.0 AS up
  FROM n e JOIN n s ON s.user_name IS NOT DISTINCT FROM e.user_name AND s.job_id = e.job_id
    AND s.task_index = e.task_index AND s.r = e.r - 1
  WHERE e.event_type = 2 AND s.event_type = 1),
stats AS (
  SELECT user_name, job_id, task_index, count(*) AS reschedules, avg(up) AS avg_min, stddev_samp(up) AS stddev_min,
         min(up) AS min_min, max(up) AS max_min, first(priority ORDER BY r) AS priority
  FROM runs GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT *, CASE WHEN stddev_min < 0.2 * avg_min OR max_min - min_min < 1 THEN 'consistent' ELSE 'variable' END AS pattern
FROM stats"""

TOP_RESCHEDULED_TASKS_SQL = f"""SELECT * FROM ({RESCHEDULE_PATTERNS_SQL})
ORDER BY reschedules DESC, user_name NULLS FIRST, job_id, task_index LIMIT 20"""

USER_RESCHEDULE_SUMMARY_SQL = f"""SELECT user_name, count(*) AS tasks, sum(reschedules) AS reschedules,
       avg(avg_min) AS avg_uptime_min
FROM ({RESCHEDULE_PATTERNS_SQL}) GROUP BY user_name
ORDER BY reschedules DESC, user_name NULLS FIRST LIMIT 20"""

PATTERN_DISTRIBUTION_SQL = f"""WITH p AS ({RESCHEDULE_PATTERNS_SQL})
SELECT pattern, count(*) AS tasks,
       ((count(*) * 20000 + (SELECT count(*) FROM p)) // (2 * (SELECT count(*) FROM p))) / 100.0 AS pct
FROM p GROUP BY pattern"""

PATTERN_TOTALS_SQL = f"""SELECT count(*) AS tasks, count(*) FILTER (WHERE pattern = 'consistent') AS consistent,
       count(*) FILTER (WHERE pattern = 'variable') AS variable,
       100.0 * count(*) FILTER (WHERE pattern = 'consistent') / nullif(count(*), 0) AS consistent_pct,
       100.0 * count(*) FILTER (WHERE pattern = 'variable') / nullif(count(*), 0) AS variable_pct
FROM ({RESCHEDULE_PATTERNS_SQL})"""

TASK_OUTCOMES_SQL = f"""WITH live AS (
  SELECT * FROM task_events t WHERE time_us > 0 AND job_id IS NOT NULL AND task_index IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM task_events l WHERE l.job_id = t.job_id AND l.task_index = t.task_index
                  AND l.event_type = 6 AND l.time_us > 0)),
sched AS (
  SELECT job_id, task_index, count(*) AS schedules FROM live WHERE event_type = 1 GROUP BY 1, 2),
first_sched AS (
  SELECT job_id, task_index, priority, scheduling_class FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS r
    FROM live WHERE event_type = 1) WHERE r = 1),
final AS (
  SELECT job_id, task_index, event_type AS final_event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time_us DESC, event_type DESC) AS r
    FROM live WHERE event_type IN (3, 4, 5)) WHERE r = 1)
SELECT s.job_id, s.task_index, s.schedules, f.priority, f.scheduling_class, e.final_event_type,
       CASE e.final_event_type WHEN 3 THEN 'FAIL' WHEN 4 THEN 'FINISH' ELSE 'KILL' END AS outcome,
       CASE WHEN s.schedules = 1 THEN 'first_attempt' WHEN s.schedules = 2 THEN '1_reschedule'
            WHEN s.schedules <= 5 THEN '2-4_reschedules' WHEN s.schedules <= 10 THEN '5-10_reschedules'
            ELSE '10+_reschedules' END AS category,
       CASE WHEN f.priority = 0 THEN 'free_tier' WHEN f.priority = 1 THEN 'low_priority'
            WHEN f.priority IN (2, 3, 5) THEN 'medium_priority' WHEN f.priority = 4 THEN 'production_tier'
            WHEN f.priority BETWEEN 6 AND 11 THEN 'high_priority' ELSE 'unknown' END AS priority_group
FROM sched s JOIN first_sched f USING (job_id, task_index) JOIN final e USING (job_id, task_index)"""

RESCHEDULE_DISTRIBUTION_SQL = f"""WITH o AS ({TASK_OUTCOMES_SQL})
SELECT category, count(*) AS tasks,
       ((count(*) * 20000 + (SELECT count(*) FROM o)) // (2 * (SELECT count(*) FROM o))) / 100.0 AS pct
FROM o GROUP BY category"""

FIRST_ATTEMPT_SUCCESS_SQL = f"""SELECT count(*) FILTER (WHERE schedules = 1) AS tasks,
       count(*) FILTER (WHERE schedules = 1 AND final_event_type = 4) AS finished,
       100.0 * count(*) FILTER (WHERE schedules = 1 AND final_event_type = 4)
             / nullif(count(*) FILTER (WHERE schedules = 1), 0) AS pct
FROM ({TASK_OUTCOMES_SQL})"""

RESCHEDULES_BY_PRIORITY_SQL = f"""WITH o AS ({TASK_OUTCOMES_SQL}),
g AS (SELECT priority_group, count(*) AS n FROM o GROUP BY 1)
SELECT o.priority_group, category, count(*) AS tasks, ((count(*) * 20000 + g.n) // (2 * g.n)) / 100.0 AS pct
FROM o JOIN g USING (priority_group) GROUP BY o.priority_group, category, g.n"""

SCHEDULE_STATS_BY_PRIORITY_SQL = f"""SELECT priority_group, avg(schedules) AS avg_schedules,
       stddev_samp(schedules) AS stddev_schedules, min(schedules) AS min_schedules,
       max(schedules) AS max_schedules, count(*) AS tasks
FROM ({TASK_OUTCOMES_SQL}) GROUP BY priority_group"""

EVICTION_CASCADES_SQL = """WITH ev AS (SELECT DISTINCT * FROM task_events
            WHERE event_type = 2 AND machine_id IS NOT NULL AND time_us > 0),
inst AS (SELECT DISTINCT machine_id, time_us FROM ev),
flagged AS (SELECT machine_id, time_us,
              CASE WHEN lag(time_us) OVER (PARTITION BY machine_id ORDER BY time_us) IS NULL
                     OR time_us - lag(time_us) OVER (PARTITION BY machine_id ORDER BY time_us) > 60000000
                   THEN 1 ELSE 0 END AS s FROM inst),
numbered AS (SELECT machine_id, time_us, sum(s) OVER (PARTITION BY machine_id ORDER BY time_us) AS cascade FROM flagged),
bounds AS (SELECT machine_id, cascade, min(time_us) AS start_us FROM numbered GROUP BY 1, 2)
SELECT ev.machine_id, b.start_us, max(ev.time_us) AS end_us, count(*) AS evictions,
       count(DISTINCT (ev.job_id, ev.task_index)) AS tasks
FROM ev JOIN numbered n ON n.machine_id = ev.machine_id AND n.time_us = ev.time_us
JOIN bounds b ON b.machine_id = n.machine_id AND b.cascade = n.cascade
GROUP BY ev.machine_id, b.start_us"""
