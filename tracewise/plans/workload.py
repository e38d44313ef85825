"""Workload analyses: how jobs and tasks spread over classes, users, time and machines.

Inputs are the ``job_events`` and ``task_events`` logs.  Counts of "events"
are rows (repeats counted); counts of tasks are distinct (job_id, task_index).
Aggregations that need both a row count and a distinct count first reduce the
log to one row per task, so no distinct count expands the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.labels import job_size_band
from tracewise.functions.numeric import percent, percent_or_zero
from tracewise.functions.ordering import job_order, order_key
from tracewise.functions.time import hour_of
from tracewise.operators.events import entity_rate, with_previous
from tracewise.schema import ENDINGS, EVICT, KILL, SUBMIT

EVENT_NAMES = (
    (0, "submit"), (1, "schedule"), (2, "evict"), (3, "fail"), (4, "finish"),
    (5, "kill"), (6, "lost"), (7, "update_pending"), (8, "update_running"),
)


def scheduling_class_distribution(job_events: DataFrame, task_events: DataFrame, *, unit: str = "rows") -> DataFrame:
    """Job event rows and task event rows per scheduling class, side by side.

    Rows are counted, not distinct jobs or tasks.  NULL is a class of its own.
    Both logs feed one aggregation (a union of tagged rows), so neither side is
    joined or scanned twice.  ``unit='entities'`` counts distinct tasks and
    jobs per class instead.
    """
    if unit == "entities":
        t = task_events.groupBy("scheduling_class").agg(F.count_distinct("job_id", "task_index").alias("tasks"))
        j = job_events.groupBy("scheduling_class").agg(F.count_distinct("job_id").alias("jobs"))
        both = t.select("scheduling_class", "tasks", F.lit(0).cast("bigint").alias("jobs")).unionByName(
            j.select("scheduling_class", F.lit(0).cast("bigint").alias("tasks"), "jobs")
        )
        return both.groupBy("scheduling_class").agg(
            F.sum("tasks").cast("bigint").alias("tasks"), F.sum("jobs").cast("bigint").alias("jobs")
        )
    tasks = task_events.select("scheduling_class", F.lit(1).alias("_t"), F.lit(0).alias("_j"))
    jobs_ = job_events.select("scheduling_class", F.lit(0).alias("_t"), F.lit(1).alias("_j"))
    return tasks.unionByName(jobs_).groupBy("scheduling_class").agg(
        F.sum("_t").cast("bigint").alias("tasks"), F.sum("_j").cast("bigint").alias("jobs")
    )


def killed_or_evicted_share(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Share of distinct jobs, and of distinct tasks, ever evicted or killed (two rows)."""
    hit = F.col("event_type").isin(EVICT, KILL)
    jobs_ = entity_rate(job_events.filter(F.col("job_id").isNotNull()), ["job_id"], hit)
    tasks = entity_rate(
        task_events.filter(F.col("job_id").isNotNull() & F.col("task_index").isNotNull()),
        ["job_id", "task_index"], hit,
    )
    both = jobs_.select(F.lit("jobs").alias("entity"), "*").unionByName(
        tasks.select(F.lit("tasks").alias("entity"), "*")
    )
    return both.withColumn("pct", percent_or_zero("affected", "total"))


def eviction_by_class(task_events: DataFrame) -> DataFrame:
    """Evicted share of distinct tasks in the low (class < 3) and high (class 3) bands.

    A task whose class changes can count in both bands; NULL and other
    classes are in neither.  NULL key parts are kept as values.
    """
    band = F.when(F.col("scheduling_class") < 3, F.lit("low")).when(F.col("scheduling_class") == 3, F.lit("high"))
    rows = task_events.withColumn("class_band", band).filter(F.col("class_band").isNotNull())
    return (
        entity_rate(rows, ["job_id", "task_index"], F.col("event_type") == EVICT, by=["class_band"],
                    total="tasks", affected="evicted")
        .withColumn("pct", percent("evicted", "tasks"))
    )


def job_locality(task_events: DataFrame, *, unit: str = "rows") -> DataFrame:
    """Per job: distinct machines over event rows, as a percentage; higher is more spread.

    ``unit='entities'`` divides by the job's distinct tasks instead of its
    event rows (the column keeps its name).
    """
    denominator = F.count_distinct("task_index") if unit == "entities" else F.count("task_index")
    return (
        task_events.groupBy("job_id")
        .agg(denominator.alias("task_events"), F.count_distinct("machine_id").alias("machines"))
        .withColumn("spread_pct", percent("machines", "task_events"))
    )


def event_type_shares(task_events: DataFrame) -> DataFrame:
    """Share of each event type among all task events (unrounded)."""
    counts = task_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn("pct", percent(F.col("events"), F.sum("events").over(Window.partitionBy())))


def event_counts_rollup(task_events: DataFrame) -> DataFrame:
    """Task events and distinct tasks by (class, priority), per class, and in total.

    The log is first reduced to one row per (class, priority, task); the
    rollup then expands only that reduced table.
    """
    per_task = task_events.groupBy("scheduling_class", "priority", "job_id", "task_index").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    rolled = per_task.rollup("scheduling_class", "priority").agg(
        F.sum("_rows").cast("bigint").alias("events"),
        F.count_distinct("job_id", "task_index").alias("tasks"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, F.lit("class_priority")).otherwise(F.lit("class"))
    # The grand total is a global aggregate, so an empty log still gives its one row.
    total = per_task.agg(
        F.lit("all").alias("level"), F.lit(None).cast("int").alias("scheduling_class"),
        F.lit(None).cast("int").alias("priority"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("events"),
        F.count_distinct("job_id", "task_index").alias("tasks"),
    )
    return rolled.filter(F.col("_level") < 3).select(
        level.alias("level"), "scheduling_class", "priority", "events", "tasks"
    ).unionByName(total)


def event_type_pivot_by_class(task_events: DataFrame) -> DataFrame:
    """One row per scheduling class with a count column per task event type."""
    return task_events.groupBy("scheduling_class").agg(
        *[F.count_if(F.col("event_type") == code).alias(name) for code, name in EVENT_NAMES]
    )


def hourly_event_counts(task_events: DataFrame) -> DataFrame:
    """Task events and distinct tasks per hour and event type (time 0 dropped)."""
    return (
        task_events.filter(F.col("time_us") > 0)
        .groupBy(hour_of("time_us").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("job_id", "task_index").alias("tasks"))
    )


def job_size_distribution(task_events: DataFrame) -> DataFrame:
    """Jobs per size band (distinct task indexes) and the tasks each band holds."""
    sizes = (
        task_events.filter(F.col("task_index").isNotNull())
        .groupBy("job_id")
        .agg(F.count_distinct("task_index").alias("size"))
    )
    return sizes.groupBy(job_size_band("size").alias("size_band")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("size").cast("bigint").alias("tasks")
    )


def job_durations(job_events: DataFrame) -> DataFrame:
    """Per job: submission time, final outcome and the time between.

    The outcome is the last event's code when it ends the job (2-6), else
    NULL (still live).  A submission at time 0 began before the trace, so its
    duration is unknown.
    """
    last = F.max_by(F.struct("event_type", "time_us"), order_key(job_order()))
    per_job = job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("submit_us"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    ended = F.col("_last.event_type").isin(*ENDINGS)
    outcome = F.when(ended, F.col("_last.event_type"))
    end_us = F.when(ended, F.col("_last.time_us"))
    duration = F.when(F.col("submit_us") != 0, end_us - F.col("submit_us"))
    return per_job.select(
        "job_id", "submit_us", outcome.alias("outcome"), end_us.alias("end_us"),
        duration.alias("duration_us"), "events",
    )


def job_retry_chains(job_events: DataFrame, *, segment_us: int = 3_600_000_000) -> DataFrame:
    """How often a program is rerun after a failed run, and how soon.

    Jobs sharing a ``logical_job_name`` are runs of one program.  Each job's
    submission is its earliest SUBMIT, its outcome the last event's code when
    it ends the job (2-6) and its end that event's time (as in
    :func:`job_durations`).  Per program, jobs with a submission are ordered
    by submission time, then job id; each job after the first is a rerun of
    the one before.  Per program (jobs without a logical name are left out):
    jobs, reruns, reruns_after_failure (the previous run was evicted, failed,
    killed or lost: codes 2, 3, 5, 6), and mean_retry_delay_us, the mean time
    from such a failed run's end to the rerun's submission.
    """
    last = F.max_by(F.struct("event_type", "time_us"), order_key(job_order()))
    has_name = F.col("logical_job_name").isNotNull()
    jobs_ = job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("submit_us"),
        last.alias("_last"),
        F.max_by("logical_job_name", F.when(has_name, order_key(job_order()))).alias("logical_job_name"),
    ).filter(F.col("submit_us").isNotNull() & F.col("logical_job_name").isNotNull())
    runs = jobs_.select(
        "logical_job_name", "job_id", "submit_us",
        F.when(F.col("_last.event_type").isin(*ENDINGS), F.col("_last.event_type")).alias("outcome"),
        F.when(F.col("_last.event_type").isin(*ENDINGS), F.col("_last.time_us")).alias("end_us"),
    )
    pairs = with_previous(
        runs, ["logical_job_name"], [F.col("submit_us"), F.col("job_id")], ["outcome", "end_us"],
        segment_time="submit_us", segment_us=segment_us,
    )
    failed_before = F.col("prev.outcome").isin(2, 3, 5, 6)
    return pairs.groupBy("logical_job_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("prev").alias("reruns"),
        F.count_if(F.coalesce(failed_before, F.lit(False))).alias("reruns_after_failure"),
        F.avg(F.when(failed_before, F.col("submit_us") - F.col("prev.end_us"))).alias("mean_retry_delay_us"),
    )


def user_workload_summary(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per user: jobs submitted, tasks run, task events, and tasks evicted or killed.

    The task log is reduced to one row per (user, task) before counting per
    user; the job side contributes distinct jobs.  Both feed one aggregation.
    """
    per_task = task_events.groupBy("user_name", "job_id", "task_index").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bool_or(F.col("event_type") == EVICT).alias("_evicted"),
        F.bool_or(F.col("event_type") == KILL).alias("_killed"),
    )
    task_side = per_task.groupBy("user_name").agg(
        F.lit(0).cast("bigint").alias("jobs"),
        F.count(F.lit(1)).alias("tasks"),
        F.sum("_rows").cast("bigint").alias("task_events"),
        F.count_if(F.col("_evicted")).alias("evicted_tasks"),
        F.count_if(F.col("_killed")).alias("killed_tasks"),
    )
    job_side = job_events.groupBy("user_name").agg(
        F.count_distinct("job_id").alias("jobs"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("tasks", "task_events", "evicted_tasks", "killed_tasks")],
    )
    cols = ("jobs", "tasks", "task_events", "evicted_tasks", "killed_tasks")
    return (
        task_side.unionByName(job_side)
        .groupBy("user_name")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    )


def orphan_task_events(task_events: DataFrame, job_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Jobs and machines named by task events that have no events of their own.

    Task events are aggregated per id first, so the anti joins run on one row
    per job or machine.
    """
    per_job = task_events.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("job_id", "task_index").alias("tasks")
    )
    per_machine = (
        task_events.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("job_id", "task_index").alias("tasks"))
    )
    jobs_ = per_job.join(job_events.select("job_id").distinct(), "job_id", "left_anti").select(
        F.lit("job").alias("kind"), F.col("job_id").alias("id"), "events", "tasks"
    )
    machines = per_machine.join(machine_events.select("machine_id").distinct(), "machine_id", "left_anti").select(
        F.lit("machine").alias("kind"), F.col("machine_id").alias("id"), "events", "tasks"
    )
    return jobs_.unionByName(machines)


def approx_distinct_machines_per_job(task_events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per job: its distinct machines (an estimate within 5 %) and its exact event rows.

    By default the count is exact and still cheap: distinct (job, machine)
    pairs are reduced map-side and counted per job, so the shuffle carries at
    most one row per pair and no per-job buffer grows with the job.  A
    HyperLogLog++ sketch (``rsd``) costs a fixed buffer per job in every
    partial aggregation: about 13 KB at the 1 % deviation that keeps every
    job inside the 5 % bound, which across millions of jobs outweighs the
    pairs it saves.  Pass ``rsd`` when jobs are few and touch very many
    machines.
    """
    if rsd is not None:
        return task_events.groupBy("job_id").agg(
            F.approx_count_distinct("machine_id", rsd).alias("machines_est"),
            F.count(F.lit(1)).alias("events"),
        )
    pairs = task_events.groupBy("job_id", "machine_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("job_id").agg(
        F.count("machine_id").alias("machines_est"), F.sum("_rows").cast("bigint").alias("events")
    )


def approx_request_quantiles(task_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of CPU and memory requests per scheduling class.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most 1 / accuracy), so a class holding most rows costs no more memory.
    """
    long = task_events.select(
        "scheduling_class",
        F.explode(F.array(
            F.struct(F.lit("cpu").alias("resource"), F.col("cpu_request").alias("value")),
            F.struct(F.lit("memory").alias("resource"), F.col("memory_request").alias("value")),
        )).alias("_r"),
    ).select("scheduling_class", "_r.resource", "_r.value").filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return long.groupBy("scheduling_class", "resource").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "scheduling_class", "resource", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# Reference SQL (DuckDB) stating what each analysis returns, over the trace
# tables registered as views under their own names.

SCHEDULING_CLASS_DISTRIBUTION_SQL = """WITH t AS (SELECT scheduling_class, count(*) AS tasks FROM task_events GROUP BY 1),
j AS (SELECT scheduling_class, count(*) AS jobs FROM job_events GROUP BY 1)
SELECT coalesce(t.scheduling_class, j.scheduling_class) AS scheduling_class,
       coalesce(t.tasks, 0) AS tasks, coalesce(j.jobs, 0) AS jobs
FROM t FULL OUTER JOIN j ON t.scheduling_class IS NOT DISTINCT FROM j.scheduling_class"""

KILLED_OR_EVICTED_SHARE_SQL = """WITH j AS (
  SELECT count(DISTINCT job_id) AS total,
         count(DISTINCT job_id) FILTER (WHERE event_type IN (2, 5)) AS affected
  FROM job_events WHERE job_id IS NOT NULL),
t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE hit) AS affected FROM (
    SELECT job_id, task_index, bool_or(event_type IN (2, 5)) AS hit FROM task_events
    WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY 1, 2))
SELECT 'jobs' AS entity, total, affected, CASE WHEN total > 0 THEN 100.0 * affected / total ELSE 0.0 END AS pct FROM j
UNION ALL
SELECT 'tasks', total, affected, CASE WHEN total > 0 THEN 100.0 * affected / total ELSE 0.0 END FROM t"""

EVICTION_BY_CLASS_SQL = """WITH b AS (
  SELECT CASE WHEN scheduling_class < 3 THEN 'low' WHEN scheduling_class = 3 THEN 'high' END AS class_band,
         job_id, task_index, event_type FROM task_events),
per AS (SELECT class_band, job_id, task_index, max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS ev
        FROM b WHERE class_band IS NOT NULL GROUP BY 1, 2, 3)
SELECT class_band, count(*) AS tasks, sum(ev) AS evicted, 100.0 * sum(ev) / count(*) AS pct
FROM per GROUP BY 1"""

JOB_LOCALITY_SQL = """SELECT job_id, count(task_index) AS task_events, count(DISTINCT machine_id) AS machines,
       CASE WHEN count(task_index) > 0 THEN 100.0 * count(DISTINCT machine_id) / count(task_index) END AS spread_pct
FROM task_events GROUP BY job_id"""

EVENT_TYPE_SHARES_SQL = """SELECT event_type, count(*) AS events, 100.0 * count(*) / (SELECT count(*) FROM task_events) AS pct
FROM task_events GROUP BY event_type"""

EVENT_COUNTS_ROLLUP_SQL = """SELECT 'class_priority' AS level, scheduling_class, priority, count(*) AS events,
       count(DISTINCT (job_id, task_index)) AS tasks FROM task_events GROUP BY 2, 3
UNION ALL
SELECT 'class', scheduling_class, NULL, count(*), count(DISTINCT (job_id, task_index)) FROM task_events GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT (job_id, task_index)) FROM task_events"""

EVENT_TYPE_PIVOT_BY_CLASS_SQL = """SELECT scheduling_class,
  count(*) FILTER (WHERE event_type = 0) AS submit, count(*) FILTER (WHERE event_type = 1) AS schedule,
  count(*) FILTER (WHERE event_type = 2) AS evict, count(*) FILTER (WHERE event_type = 3) AS fail,
  count(*) FILTER (WHERE event_type = 4) AS finish, count(*) FILTER (WHERE event_type = 5) AS kill,
  count(*) FILTER (WHERE event_type = 6) AS lost, count(*) FILTER (WHERE event_type = 7) AS update_pending,
  count(*) FILTER (WHERE event_type = 8) AS update_running
FROM task_events GROUP BY scheduling_class"""

HOURLY_EVENT_COUNTS_SQL = """SELECT time_us // 3600000000 AS hour, event_type, count(*) AS events,
       count(DISTINCT (job_id, task_index)) AS tasks
FROM task_events WHERE time_us > 0 GROUP BY 1, 2"""

JOB_SIZE_DISTRIBUTION_SQL = """WITH s AS (SELECT job_id, count(DISTINCT task_index) AS size FROM task_events
                                 WHERE task_index IS NOT NULL GROUP BY job_id)
SELECT CASE WHEN size = 1 THEN '1' WHEN size <= 10 THEN '2-10' WHEN size <= 100 THEN '11-100'
            WHEN size <= 1000 THEN '101-1000' ELSE '1000+' END AS size_band,
       count(*) AS jobs, sum(size) AS tasks
FROM s GROUP BY 1"""

JOB_ORDER_DESC_SQL = """time_us DESC,
  CASE WHEN event_type BETWEEN 2 AND 6 THEN event_type - 2 WHEN event_type = 0 THEN 5 WHEN event_type = 7 THEN 6
       WHEN event_type = 1 THEN 7 WHEN event_type = 8 THEN 8 ELSE 9 END DESC,
  missing_info DESC NULLS LAST, user_name DESC NULLS LAST, scheduling_class DESC NULLS LAST,
  job_name DESC NULLS LAST, logical_job_name DESC NULLS LAST"""

JOB_DURATIONS_SQL = f"""WITH last AS (
  SELECT job_id, event_type, time_us FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {JOB_ORDER_DESC_SQL}) AS r FROM job_events)
  WHERE r = 1),
agg AS (SELECT job_id, min(time_us) FILTER (WHERE event_type = 0) AS submit_us, count(*) AS events
        FROM job_events GROUP BY job_id)
SELECT agg.job_id, submit_us,
       CASE WHEN last.event_type BETWEEN 2 AND 6 THEN last.event_type END AS outcome,
       CASE WHEN last.event_type BETWEEN 2 AND 6 THEN last.time_us END AS end_us,
       CASE WHEN last.event_type BETWEEN 2 AND 6 AND submit_us <> 0 THEN last.time_us - submit_us END AS duration_us,
       events
FROM agg JOIN last USING (job_id)"""

USER_WORKLOAD_SUMMARY_SQL = """WITH users AS (SELECT user_name FROM job_events UNION SELECT user_name FROM task_events),
j AS (SELECT user_name, count(DISTINCT job_id) AS jobs FROM job_events GROUP BY 1),
t AS (SELECT user_name, count(DISTINCT (job_id, task_index)) AS tasks, count(*) AS task_events,
             count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 2) AS evicted_tasks,
             count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 5) AS killed_tasks
      FROM task_events GROUP BY 1)
SELECT u.user_name, coalesce(j.jobs, 0) AS jobs, coalesce(t.tasks, 0) AS tasks,
       coalesce(t.task_events, 0) AS task_events, coalesce(t.evicted_tasks, 0) AS evicted_tasks,
       coalesce(t.killed_tasks, 0) AS killed_tasks
FROM users u LEFT JOIN j ON j.user_name IS NOT DISTINCT FROM u.user_name
LEFT JOIN t ON t.user_name IS NOT DISTINCT FROM u.user_name"""

ORPHAN_TASK_EVENTS_SQL = """SELECT 'job' AS kind, job_id AS id, count(*) AS events, count(DISTINCT (job_id, task_index)) AS tasks
FROM task_events WHERE job_id NOT IN (SELECT job_id FROM job_events WHERE job_id IS NOT NULL) GROUP BY job_id
UNION ALL
SELECT 'machine', machine_id, count(*), count(DISTINCT (job_id, task_index))
FROM task_events WHERE machine_id IS NOT NULL
  AND machine_id NOT IN (SELECT machine_id FROM machine_events WHERE machine_id IS NOT NULL) GROUP BY machine_id"""

JOB_RETRY_CHAINS_SQL = f"""WITH last AS (
  SELECT job_id, event_type, time_us FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {JOB_ORDER_DESC_SQL}) AS r FROM job_events)
  WHERE r = 1),
names AS (
  SELECT job_id, logical_job_name FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {JOB_ORDER_DESC_SQL}) AS r FROM job_events
    WHERE logical_job_name IS NOT NULL)
  WHERE r = 1),
runs AS (
  SELECT s.job_id, n.logical_job_name, s.submit_us,
         CASE WHEN l.event_type BETWEEN 2 AND 6 THEN l.event_type END AS outcome,
         CASE WHEN l.event_type BETWEEN 2 AND 6 THEN l.time_us END AS end_us
  FROM (SELECT job_id, min(time_us) FILTER (WHERE event_type = 0) AS submit_us FROM job_events GROUP BY job_id) s
  JOIN last l USING (job_id) JOIN names n USING (job_id)
  WHERE s.submit_us IS NOT NULL),
chained AS (
  SELECT *, lag(outcome) OVER w AS prev_outcome, lag(end_us) OVER w AS prev_end,
         row_number() OVER w AS rn
  FROM runs WINDOW w AS (PARTITION BY logical_job_name ORDER BY submit_us, job_id))
SELECT logical_job_name, count(*) AS jobs, count(*) FILTER (WHERE rn > 1) AS reruns,
       count(*) FILTER (WHERE prev_outcome IN (2, 3, 5, 6)) AS reruns_after_failure,
       avg(CASE WHEN prev_outcome IN (2, 3, 5, 6) THEN submit_us - prev_end END) AS mean_retry_delay_us
FROM chained GROUP BY logical_job_name"""
