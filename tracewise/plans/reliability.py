"""Where work goes wrong: machines and machine attributes with many failures, and tasks that hold up their job.

All three take :func:`tracewise.plans.attempts.task_attempts`' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.numeric import percent
from tracewise.operators.events import exact_quantiles, join_busy_keys
from tracewise.operators.segments import asof_by_periods, validity_periods
from tracewise.plans.attempts import TASK_ATTEMPTS_SQL
from tracewise.schema import EVICT, FAIL, FINISH, SECOND_US
from tracewise.sources.paths import materialize


def suspect_machines(attempts: DataFrame) -> DataFrame:
    """Per machine, its failed attempts beside those to expect from the jobs that ran there.

    A job fails at the same rate everywhere if machines make no difference, so
    a machine's expected failures are its attempts weighted by their jobs'
    failure rates.  A ``ratio`` well above 1 over many attempts points at the
    machine.  Attempts are counted per machine and job first; a job's rate and
    a machine's sums follow from these counts.
    """
    ended = attempts.filter(F.col("machine_id").isNotNull() & F.col("end_type").isNotNull())
    counts = materialize(ended.groupBy("machine_id", "job_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("end_type") == FAIL).alias("failures")), "machine-jobs")
    rates = counts.groupBy("job_id").agg((F.sum("failures") / F.sum("attempts")).alias("_rate"))
    return counts.join(rates, "job_id").groupBy("machine_id").agg(
        F.sum("attempts").alias("attempts"), F.count(F.lit(1)).alias("jobs"), F.sum("failures").alias("failures"),
        F.sum(F.col("attempts") * F.col("_rate")).alias("expected_failures"),
    ).withColumn("ratio", F.try_divide("failures", "expected_failures"))


def failures_by_machine_attribute(attempts: DataFrame, machine_attributes: DataFrame) -> DataFrame:
    """Per attribute value, how many attempts on machines that had it failed or were evicted, and how many of all others.

    An attempt sees its machine's attributes as they were when it was
    scheduled.  Attempts are counted once per machine and change of its
    attributes, and summed up over the machine's changes; what a value saw is
    the difference of two such sums, where it was set and where it was
    replaced.  So no attempt is repeated for each attribute of its machine.
    """
    kinds = ["attempts", "failed", "evicted"]
    ended = attempts.filter(F.col("machine_id").isNotNull() & F.col("end_type").isNotNull()).select("machine_id", "schedule_us", "end_type")
    changes = machine_attributes.select("machine_id", "time_us").distinct()
    periods = validity_periods(changes, "machine_id", "time_us", [F.col("time_us")], {"since": "time_us"})
    counted = materialize(
        asof_by_periods(ended, periods, "machine_id", "schedule_us", ["since"], how="left").groupBy("machine_id", "since").agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("end_type") == FAIL).alias("failed"),
            F.count_if(F.col("end_type") == EVICT).alias("evicted")), "attempts-by-change")
    line = Window.partitionBy("machine_id").orderBy("time_us")
    sums = lambda window: F.struct(*[F.coalesce(F.sum(k).over(window), F.lit(0)).alias(k) for k in kinds])
    so_far = changes.join(counted.withColumnRenamed("since", "time_us"), ["machine_id", "time_us"], "left").select(
        "machine_id", "time_us", sums(line.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        sums(Window.partitionBy("machine_id")).alias("_all"))
    values = Window.partitionBy("machine_id", "attribute_name").orderBy("time_us", "deleted", "attribute_value")
    held = machine_attributes.join(so_far, ["machine_id", "time_us"]).withColumn(
        "_until", F.coalesce(F.lead("_before").over(values), F.col("_all"))).filter("deleted = 0")
    per_machine = held.groupBy("attribute_name", "attribute_value", "machine_id").agg(
        *[F.sum(F.col(f"_until.{k}") - F.col(f"_before.{k}")).alias(k) for k in kinds]).filter("attempts > 0")
    total = counted.agg(F.struct(*[F.sum(k).alias(k) for k in kinds])).scalar()
    found = per_machine.groupBy("attribute_name", "attribute_value").agg(
        F.count(F.lit(1)).alias("machines"), *[F.sum(k).alias(k) for k in kinds]).withColumn("_total", total)
    others = lambda k: F.col(f"_total.{k}") - F.col(k)
    return found.select(
        "attribute_name", "attribute_value", "machines", "attempts",
        *[percent(k, "attempts").alias(f"{k}_pct") for k in kinds[1:]],
        *[percent(others(k), others("attempts")).alias(f"other_{k}_pct") for k in kinds[1:]])


def job_stragglers(attempts: DataFrame, *, factor: float = 1.5) -> DataFrame:
    """Per job with two or more finished attempts, those that ran over ``factor`` times the median, and the delay they caused.

    The delay is how much earlier the job's last attempt would have ended if
    every straggler had stopped after ``factor`` times the median.
    """
    finished = materialize(attempts.filter((F.col("end_type") == FINISH) & (F.col("schedule_us") > 0)).select(
        "job_id", "schedule_us", "end_us", "runtime_us"), "finished-attempts")
    medians = exact_quantiles(finished, ["job_id"], "runtime_us", {"median": 0.5})
    jobs = finished.groupBy("job_id").agg(F.count(F.lit(1)).alias("finished")).filter("finished > 1").join(medians, "job_id")
    limit = F.lit(factor) * F.col("median")
    slow = F.col("runtime_us") > limit
    return join_busy_keys(finished, jobs, "job_id", "finished").groupBy("job_id", "finished", "median").agg(
        F.max("runtime_us").alias("longest"), F.count_if(slow).alias("stragglers"), F.max("end_us").alias("end"),
        F.max(F.when(slow, F.col("schedule_us") + limit).otherwise(F.col("end_us"))).alias("without"),
    ).select(
        "job_id", "finished", (F.col("median") / SECOND_US).alias("median_s"), (F.col("longest") / SECOND_US).alias("max_s"),
        "stragglers", ((F.col("end") - F.col("without")) / SECOND_US).alias("delay_s"))


# Reference SQL (DuckDB).

SUSPECT_MACHINES_SQL = f"""WITH a AS (SELECT *, CAST(end_type = 3 AS INTEGER) AS f FROM ({TASK_ATTEMPTS_SQL})
  WHERE machine_id IS NOT NULL AND end_type IS NOT NULL),
r AS (SELECT *, avg(f) OVER (PARTITION BY job_id) AS rate FROM a)
SELECT machine_id, count(*) AS attempts, count(DISTINCT job_id) AS jobs, CAST(sum(f) AS BIGINT) AS failures,
       sum(rate) AS expected_failures, sum(f) / nullif(sum(rate), 0) AS ratio FROM r GROUP BY 1"""

FAILURES_BY_MACHINE_ATTRIBUTE_SQL = f"""WITH a AS (SELECT row_number() OVER () AS i, * FROM ({TASK_ATTEMPTS_SQL})
  WHERE machine_id IS NOT NULL AND end_type IS NOT NULL),
l AS (SELECT a.i, a.machine_id, a.end_type, m.attribute_name, m.attribute_value, m.deleted FROM a JOIN machine_attributes m
  ON m.machine_id = a.machine_id AND m.time_us <= a.schedule_us
  QUALIFY row_number() OVER (PARTITION BY a.i, m.attribute_name
                             ORDER BY m.time_us DESC, m.deleted DESC, m.attribute_value DESC NULLS LAST) = 1),
g AS (SELECT attribute_name, attribute_value, count(DISTINCT machine_id) AS machines, count(*) AS n,
        count(*) FILTER (WHERE end_type = 3) AS f, count(*) FILTER (WHERE end_type = 2) AS e FROM l WHERE deleted = 0 GROUP BY 1, 2),
t AS (SELECT count(*) AS tn, count(*) FILTER (WHERE end_type = 3) AS tf, count(*) FILTER (WHERE end_type = 2) AS te FROM a)
SELECT attribute_name, attribute_value, machines, n AS attempts, 100.0 * f / n AS failed_pct, 100.0 * e / n AS evicted_pct,
       100.0 * (tf - f) / nullif(tn - n, 0) AS other_failed_pct, 100.0 * (te - e) / nullif(tn - n, 0) AS other_evicted_pct FROM g, t"""

JOB_STRAGGLERS_SQL = f"""WITH a AS (SELECT *, median(runtime_us) OVER (PARTITION BY job_id) AS m, count(*) OVER (PARTITION BY job_id) AS n
  FROM ({TASK_ATTEMPTS_SQL}) WHERE end_type = 4 AND schedule_us > 0)
SELECT job_id, n AS finished, m / 1000000 AS median_s, max(runtime_us) / 1000000 AS max_s,
       count(*) FILTER (WHERE runtime_us > 1.5 * m) AS stragglers,
       (max(end_us) - max(schedule_us + least(runtime_us, 1.5 * m))) / 1000000 AS delay_s
FROM a WHERE n > 1 GROUP BY job_id, n, m"""
