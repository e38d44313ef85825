"""What programs need of a machine, and how jobs that share machines slow each other down."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracewise.functions.time import time_bucket
from tracewise.operators.events import exact_quantiles
from tracewise.plans.allocation import distinct_by_task
from tracewise.plans.attempts import TASK
from tracewise.plans.resources import REQUEST_VS_USAGE_SQL
from tracewise.schema import SECOND_US
from tracewise.sources.paths import materialize


def programs_of_jobs(job_events: DataFrame) -> DataFrame:
    """``job_id`` and its program: the smallest logical job name on its rows.  Jobs without one are left out."""
    return job_events.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name")).filter("logical_job_name IS NOT NULL")


def request_recommendations(job_events: DataFrame, per_task: DataFrame, *, share: float = 0.95) -> DataFrame:
    """Per program, what its tasks request of CPU and memory on average, and what they should.

    Takes the table of tasks' largest requests and uses.  The recommendation
    is the smallest use that occurred and that at least ``share`` of the
    measured tasks do not exceed; it is NULL if none was measured.
    """
    tasks = materialize(per_task.join(programs_of_jobs(job_events), "job_id").select(
        "logical_job_name", "cpu_requested", "memory_requested", "cpu_used", "memory_used"), "program-tasks")
    totals = tasks.groupBy("logical_job_name").agg(
        F.count(F.lit(1)).alias("tasks"), F.avg("cpu_requested").alias("cpu_requested"), F.avg("memory_requested").alias("memory_requested"))
    uses = tasks.select("logical_job_name", F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(f"{r}_used").alias("used")) for r in ("cpu", "memory")])))
    needed = exact_quantiles(uses, ["logical_job_name", "resource"], "used", {"needed": share}, observed=True)
    pivoted = needed.groupBy("logical_job_name").agg(*[
        F.max(F.when(F.col("resource") == r, F.col("needed"))).alias(f"{r}_recommended") for r in ("cpu", "memory")])
    return totals.join(pivoted, "logical_job_name", "left").select(
        "logical_job_name", "tasks", "cpu_requested", "cpu_recommended", "memory_requested", "memory_recommended")


def neighbour_slowdown(task_usage: DataFrame) -> DataFrame:
    """Per pair of jobs, the first one's cycles per instruction beside the other and elsewhere.

    Jobs meet where they have usage on the same machine in the same five
    minutes.  Samples are summed per job and place before jobs are paired, so
    the work follows the number of jobs that share a machine, not that of
    their tasks.  Sums are exact decimals, so what is left without a neighbour
    is exact too.
    """
    rows = distinct_by_task(task_usage, [*TASK, "machine_id", "start_us", "end_us", "cycles_per_instruction"]).filter("end_us > start_us")
    cpi = F.col("cycles_per_instruction").cast("decimal(28,14)")
    places = materialize(rows.groupBy("machine_id", time_bucket("start_us").alias("place"), "job_id").agg(
        F.count(cpi).alias("samples"), F.sum(cpi).alias("total")), "job-places")
    others = places.select("machine_id", "place", F.col("job_id").alias("neighbour_job_id"))
    pairs = places.filter("samples > 0").join(others, ["machine_id", "place"]).filter("job_id != neighbour_job_id")
    beside = pairs.groupBy("job_id", "neighbour_job_id").agg(F.sum("samples").alias("samples_with"), F.sum("total").alias("with"))
    overall = places.groupBy("job_id").agg(F.sum("samples").alias("samples"), F.sum("total").alias("total"))
    means = beside.join(overall, "job_id").select(
        "job_id", "neighbour_job_id", "samples_with", (F.col("with").cast("double") / F.col("samples_with")).alias("cpi_with"),
        F.try_divide((F.col("total") - F.col("with")).cast("double"), F.col("samples") - F.col("samples_with")).alias("cpi_without"))
    return means.withColumn("slowdown", F.try_divide("cpi_with", "cpi_without"))


def _medians_so_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each program's runs and add the median cost of those before; rows are sorted by program and time.

    The lower half of the costs so far and the upper half are kept as heaps,
    so a run takes time in the logarithm of the number before it.
    """
    program, run, low, high = None, 0, [], []
    for batch in batches:
        runs, usual = [], []
        for name, cost in zip(batch["logical_job_name"].to_pylist(), batch["cpu_per_task"].to_pylist()):
            if name != program:
                program, run, low, high = name, 0, [], []
            run += 1
            runs.append(run)
            usual.append(None if not low else -low[0] if len(low) > len(high) else (high[0] - low[0]) / 2)
            if cost is None:
                continue
            if len(low) > len(high):
                heappush(high, -heappushpop(low, -cost))
            else:
                heappush(low, -heappushpop(high, cost))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, pa.int64()), pa.array(usual, pa.float64())],
                                         [*batch.schema.names, "run", "usual"])


def program_cost_changes(job_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Run by run, a program's measured CPU seconds per task beside the median of its earlier runs.

    A job is a run of its program; runs without usage are listed with 0 tasks.
    Usage is summed up per job before programs are looked at, so a program's
    history is one narrow row per run.
    """
    started = job_events.groupBy("job_id").agg(
        F.min("logical_job_name").alias("logical_job_name"), F.min("time_us").alias("started_us")).filter("logical_job_name IS NOT NULL")
    used = distinct_by_task(task_usage, [*TASK, "start_us", "end_us", "cpu_rate"]).filter("end_us > start_us")
    seconds = F.coalesce("cpu_rate", F.lit(0.0)) * (F.col("end_us") - F.col("start_us")) / SECOND_US
    measured = used.groupBy(*TASK).agg(F.sum(seconds).alias("_s")).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("_s").alias("cpu_seconds"))
    runs = started.join(measured, "job_id", "left").select(
        "logical_job_name", "job_id", "started_us", F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.coalesce("cpu_seconds", F.lit(0.0)).alias("cpu_seconds"), (F.col("cpu_seconds") / F.col("tasks")).alias("cpu_per_task"))
    in_turn = runs.repartition("logical_job_name").sortWithinPartitions("logical_job_name", "started_us", "job_id")
    return in_turn.mapInArrow(_medians_so_far, StructType([*runs.schema]).add("run", "long").add("usual", "double")).select(
        "logical_job_name", "job_id", "run", "started_us", "tasks", "cpu_seconds", "cpu_per_task", "usual",
        F.try_divide("cpu_per_task", "usual").alias("change"))


# Reference SQL (DuckDB).

REQUEST_RECOMMENDATIONS_SQL = f"""WITH p AS (SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY 1),
t AS (SELECT * FROM ({REQUEST_VS_USAGE_SQL}) JOIN p USING (job_id) WHERE logical_job_name IS NOT NULL)
SELECT logical_job_name, count(*) AS tasks, avg(cpu_requested) AS cpu_requested, quantile_disc(cpu_used, 0.95) AS cpu_recommended,
       avg(memory_requested) AS memory_requested, quantile_disc(memory_used, 0.95) AS memory_recommended
FROM t GROUP BY 1"""

NEIGHBOUR_SLOWDOWN_SQL = """WITH u AS (SELECT row_number() OVER () AS i, job_id, machine_id, start_us - start_us % 300000000 AS place,
       cycles_per_instruction AS cpi FROM (SELECT DISTINCT * FROM task_usage) WHERE end_us > start_us),
s AS (SELECT * FROM u WHERE cpi IS NOT NULL),
b AS (SELECT DISTINCT s.i, s.job_id, n.job_id AS neighbour_job_id, s.cpi FROM s
      JOIN u n ON n.machine_id = s.machine_id AND n.place = s.place AND n.job_id <> s.job_id),
w AS (SELECT job_id, neighbour_job_id, count(*) AS samples_with, avg(cpi) AS cpi_with FROM b GROUP BY 1, 2),
o AS (SELECT w.job_id, w.neighbour_job_id, avg(s.cpi) AS cpi_without FROM w JOIN s ON s.job_id = w.job_id
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.i = s.i AND b.neighbour_job_id = w.neighbour_job_id) GROUP BY 1, 2)
SELECT job_id, neighbour_job_id, samples_with, cpi_with, cpi_without, cpi_with / nullif(cpi_without, 0) AS slowdown
FROM w LEFT JOIN o USING (job_id, neighbour_job_id)"""

PROGRAM_COST_CHANGES_SQL = """WITH p AS (SELECT job_id, min(logical_job_name) AS logical_job_name, min(time_us) AS started_us
  FROM job_events GROUP BY 1 HAVING min(logical_job_name) IS NOT NULL),
u AS (SELECT job_id, count(DISTINCT task_index) AS tasks, sum(coalesce(cpu_rate, 0) * (end_us - start_us) / 1000000) AS s
  FROM (SELECT DISTINCT * FROM task_usage) WHERE end_us > start_us GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY logical_job_name ORDER BY started_us, job_id) AS run, s / tasks AS cpu_per_task
  FROM p LEFT JOIN u USING (job_id)),
m AS (SELECT r.job_id, median(b.cpu_per_task) AS usual FROM r LEFT JOIN r b
  ON b.logical_job_name = r.logical_job_name AND b.run < r.run GROUP BY 1)
SELECT logical_job_name, job_id, run, started_us, coalesce(tasks, 0) AS tasks, coalesce(s, 0) AS cpu_seconds, cpu_per_task,
       usual, cpu_per_task / nullif(usual, 0) AS change FROM r JOIN m USING (job_id)"""
