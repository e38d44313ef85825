"""Resource analyses: requests against measured use, peaks, and overcommitment.

Inputs are ``task_events`` (requests), ``task_usage`` (measured use per
period) and ``machine_events`` (capacities).  Per-task figures are aggregated
on each side before any join, so joins run on one row per task.  Running
loads are summed as exact decimals, so a comparison with a capacity does not
depend on the order of the terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.numeric import EXACT, exact
from tracewise.functions.ordering import machine_order, task_event_rank, task_order
from tracewise.functions.time import time_bucket
from tracewise.operators.events import average_ranks, exact_quantiles, latest_per_key, pearson, weighted_pearson
from tracewise.operators.segments import HOUR_US, asof_by_periods, running_sum_in_segments, validity_periods
from tracewise.plans.machines import MACHINE_ORDER_DESC_SQL
from tracewise.schema import EVICT, FIVE_MINUTES_US, SCHEDULE, SECOND_US, UPDATE_RUNNING
from tracewise.sources.paths import materialize

RESOURCES = ("cpu", "memory", "disk")
TASK = ("job_id", "task_index")


def task_requests(task_events: DataFrame) -> DataFrame:
    """Per task: the largest CPU, memory and disk request (NULLs skipped)."""
    return task_events.groupBy(*TASK).agg(
        F.max("cpu_request").alias("cpu_requested"),
        F.max("memory_request").alias("memory_requested"),
        F.max("disk_request").alias("disk_requested"),
    )


def request_vs_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task in both tables: its largest requests beside its largest measured use.

    Use is the maximum of ``max_cpu_rate``, ``max_memory`` and ``disk_usage``.
    """
    used = task_usage.groupBy(*TASK).agg(
        F.max("max_cpu_rate").alias("cpu_used"),
        F.max("max_memory").alias("memory_used"),
        F.max("disk_usage").alias("disk_used"),
    )
    return task_requests(task_events).join(used, list(TASK)).select(
        *TASK, "cpu_requested", "memory_requested", "disk_requested", "cpu_used", "memory_used", "disk_used"
    )


def _top_by(per_task: DataFrame, side: str, k: int) -> DataFrame:
    """The ``k`` tasks with the largest ``side`` value of each resource, ranked 1..k.

    One pass: each task becomes one row per resource, and a row-number
    window per resource keeps the first ``k``.  Spark applies that limit
    inside every input partition before the shuffle (``WindowGroupLimit``),
    so each partition sends at most ``k`` rows per resource.
    """
    long = per_task.select(
        *TASK,
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("resource"), F.col(f"{r}_requested").alias("requested"),
                     F.col(f"{r}_used").alias("used"))
            for r in RESOURCES
        ])).alias("_r"),
    ).select("_r.resource", *TASK, "_r.requested", "_r.used")
    w = Window.partitionBy("resource").orderBy(
        F.col(side).desc_nulls_last(), F.col("job_id").asc(), F.col("task_index").asc()
    )
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("resource", F.col("rank").cast("int").alias("rank"), *TASK, "requested", "used")


def top_requesters(per_task: DataFrame, k: int = 10) -> DataFrame:
    """For CPU, memory and disk: the ``k`` tasks with the largest requests.

    Takes :func:`request_vs_usage`'s table; every partition sends at most
    ``k`` rows per resource.
    """
    return _top_by(per_task, "requested", k)


def top_consumers(per_task: DataFrame, k: int = 10) -> DataFrame:
    """For CPU, memory and disk: the ``k`` tasks with the largest measured use."""
    return _top_by(per_task, "used", k)


def request_usage_correlation(per_task: DataFrame) -> DataFrame:
    """Do tasks that request more also use more?  One row for each of CPU, memory and disk.

    Takes :func:`request_vs_usage`'s table.  Over the tasks whose request and
    use of the resource are both known: their number, the Pearson correlation
    of request and use, and that of their ranks (equal values share the mean
    of their ranks), which a few huge tasks cannot dominate.  NULL for fewer
    than two tasks, or when all requests or all uses are equal.
    """
    both = per_task.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(f"{r}_requested").alias("requested"), F.col(f"{r}_used").alias("used"))
        for r in RESOURCES
    ])).alias("_r")).select("_r.*").filter(F.col("requested").isNotNull() & F.col("used").isNotNull())
    # Requests take few values: equal pairs count as one with its number, and sums are weighted by it.
    both = materialize(both.groupBy("resource", "requested", "used").agg(F.count(F.lit(1)).alias("_n")), "request-use-pairs")
    ranked = both.join(average_ranks(both, ["resource"], "requested", "_rx", weight="_n"), ["resource", "requested"]).join(
        average_ranks(both, ["resource"], "used", "_ry", weight="_n"), ["resource", "used"])
    found = weighted_pearson(ranked, "resource", {"correlation": ("requested", "used"), "rank_correlation": ("_rx", "_ry")}, "_n", "tasks")
    resources = per_task.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, RESOURCES))).alias("resource"))
    return resources.join(found, "resource", "left").select(
        "resource", F.coalesce("tasks", F.lit(0)).alias("tasks"), "correlation", "rank_correlation")


def machine_usage_peaks(task_usage: DataFrame, *, align: bool = False) -> DataFrame:
    """Per machine and usage period start: summed peak CPU, largest memory and disk.

    Memory and disk are maxima, not totals; usage times are used as they are.
    With ``align`` start times are cut to 5-minute buckets and each task's
    maximum in the bucket is taken before summing, so repeated or split
    periods do not inflate the CPU sum.
    """
    if align:
        per_task = task_usage.groupBy(
            "machine_id", time_bucket("start_us").alias("start_us"), *TASK
        ).agg(F.max("max_cpu_rate").alias("max_cpu_rate"), F.max("max_memory").alias("max_memory"),
              F.max("disk_usage").alias("disk_usage"))
        return machine_usage_peaks(per_task)
    return task_usage.groupBy("machine_id", "start_us").agg(
        F.sum("max_cpu_rate").alias("cpu"),
        F.max("max_memory").alias("memory"),
        F.max("disk_usage").alias("disk"),
    )


def eviction_buckets(task_events: DataFrame, width_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Distinct (machine_id, bucket_us) with at least one EVICT on the machine."""
    return (
        task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
        .select("machine_id", time_bucket("time_us", width_us).alias("bucket_us"))
        .distinct()
    )


def peaks_with_evictions(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Each machine usage peak flagged when its machine had an EVICT in that 5-minute bucket.

    The flag needs the usage start to equal the bucket start exactly; usage
    periods starting off the grid never match.
    """
    peaks = machine_usage_peaks(task_usage)
    ev = eviction_buckets(task_events).select("machine_id", F.col("bucket_us").alias("start_us"), F.lit(1).alias("_ev"))
    return peaks.join(ev, ["machine_id", "start_us"], "left").select(
        "machine_id", "start_us", "cpu", "memory", "disk",
        F.coalesce(F.col("_ev"), F.lit(0)).alias("has_eviction"),
    )


def peak_eviction_correlation(flagged: DataFrame) -> DataFrame:
    """Pearson correlation of peak CPU, and of peak memory, with the eviction flag.

    NULL peaks count as 0.  NULL when a column has zero variance.
    """
    flag = F.col("has_eviction").cast("double")
    return flagged.agg(
        pearson(F.coalesce(F.col("cpu"), F.lit(0.0)), flag).alias("cpu_corr"),
        pearson(F.coalesce(F.col("memory"), F.lit(0.0)), flag).alias("memory_corr"),
    )


def machine_usage_aligned(task_events: DataFrame, task_usage: DataFrame,
                          width_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Per machine and 5-minute bucket: summed per-task peaks and an eviction flag.

    Each task's peak in the bucket is taken first, so repeated usage rows do
    not inflate the sums.
    """
    per_task = task_usage.groupBy(
        "machine_id", time_bucket("start_us", width_us).alias("bucket_us"), *TASK
    ).agg(F.max("max_cpu_rate").alias("_cpu"), F.max("max_memory").alias("_mem"))
    per_bucket = per_task.groupBy("machine_id", "bucket_us").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("_cpu").alias("cpu"), F.sum("_mem").alias("memory")
    )
    ev = eviction_buckets(task_events, width_us).withColumn("_ev", F.lit(1))
    return per_bucket.join(ev, ["machine_id", "bucket_us"], "left").select(
        "machine_id", "bucket_us", "tasks", "cpu", "memory",
        F.coalesce(F.col("_ev"), F.lit(0)).alias("has_eviction"),
    )


def request_distribution(task_events: DataFrame) -> DataFrame:
    """Count, mean, extremes and exact quartiles of each task's maximum request, per resource."""
    per_task = task_requests(task_events)
    long = per_task.select(
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("resource"), F.col(f"{r}_requested").alias("value")) for r in RESOURCES
        ])).alias("_r")
    ).select("_r.resource", "_r.value").filter(F.col("value").isNotNull())
    long = materialize(long, "request-maxima")
    stats = long.groupBy("resource").agg(
        F.count(F.lit(1)).alias("tasks"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(
        long, ["resource"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, materialize_input=False
    )
    return stats.join(quartiles, "resource").select("resource", "tasks", "mean", "min", "p25", "p50", "p75", "max")


def task_overprovisioning(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task: requested CPU and memory beyond the time-weighted mean use.

    Use is weighted by period length over periods with ``end_us > start_us``;
    ``used_seconds`` is the total length of those periods.
    """
    length = (F.col("end_us") - F.col("start_us")).cast("double")
    valid = F.col("end_us") > F.col("start_us")
    used = task_usage.groupBy(*TASK).agg(
        F.sum(F.when(valid & F.col("cpu_rate").isNotNull(), F.col("cpu_rate") * length)).alias("_cpu_w"),
        F.sum(F.when(valid & F.col("cpu_rate").isNotNull(), length)).alias("_cpu_len"),
        F.sum(F.when(valid & F.col("canonical_memory").isNotNull(), F.col("canonical_memory") * length)).alias("_mem_w"),
        F.sum(F.when(valid & F.col("canonical_memory").isNotNull(), length)).alias("_mem_len"),
        F.sum(F.when(valid, length)).alias("_len"),
    )
    req = task_events.groupBy(*TASK).agg(
        F.max("cpu_request").alias("cpu_requested"), F.max("memory_request").alias("memory_requested")
    )
    cpu_used = F.try_divide(F.col("_cpu_w"), F.col("_cpu_len"))
    mem_used = F.try_divide(F.col("_mem_w"), F.col("_mem_len"))
    return req.join(used, list(TASK)).select(
        *TASK,
        "cpu_requested", cpu_used.alias("cpu_used"), (F.col("cpu_requested") - cpu_used).alias("cpu_slack"),
        "memory_requested", mem_used.alias("memory_used"),
        (F.col("memory_requested") - mem_used).alias("memory_slack"),
        (F.coalesce(F.col("_len"), F.lit(0.0)) / F.lit(SECOND_US)).alias("used_seconds"),
    )


def user_resource_waste(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per user: requested versus used CPU-seconds over all measured task periods.

    A task's user is its smallest non-NULL user name; its request its largest
    CPU request.  Usage is reduced to one row per task before the join.
    """
    seconds = (F.col("end_us") - F.col("start_us")).cast("double") / F.lit(SECOND_US)
    used = (
        task_usage.filter(F.col("end_us") > F.col("start_us"))
        .groupBy(*TASK)
        .agg(F.sum(seconds).alias("_s"), F.sum(F.coalesce(F.col("cpu_rate"), F.lit(0.0)) * seconds).alias("_u"))
    )
    req = (
        task_events.groupBy(*TASK)
        .agg(F.min("user_name").alias("user_name"), F.max("cpu_request").alias("_req"))
        .filter(F.col("_req").isNotNull())
    )
    per_user = req.join(used, list(TASK)).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(F.col("_req") * F.col("_s")).alias("requested_cpu_s"),
        F.sum("_u").alias("used_cpu_s"),
    )
    waste = F.when(
        F.col("requested_cpu_s") != 0,
        F.lit(100.0) * (F.lit(1.0) - F.col("used_cpu_s") / F.col("requested_cpu_s")),
    )
    return per_user.withColumn("waste_pct", waste)


def usage_vs_request_by_class(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per scheduling class: how much of its requested CPU a task uses, as a distribution.

    A task's class is the one on its last event having a class (task event
    order); its request is its largest CPU request, kept when above 0; its use
    is the period-weighted mean ``cpu_rate`` over periods with end after
    start (NULL rates skipped).  Per class (NULL its own): tasks, the mean,
    exact median and 90th percentile of use / request, and the share of
    tasks using more than they requested.  Both logs are reduced to one row
    per task before the join.
    """
    from tracewise.functions.ordering import order_key

    has_class = F.col("scheduling_class").isNotNull()
    req = task_events.groupBy(*TASK).agg(
        F.max("cpu_request").alias("_req"),
        F.max_by("scheduling_class", F.when(has_class, order_key(task_order()))).alias("scheduling_class"),
    ).filter(F.col("_req") > 0)
    length = (F.col("end_us") - F.col("start_us")).cast("double")
    valid = (F.col("end_us") > F.col("start_us")) & F.col("cpu_rate").isNotNull()
    used = task_usage.groupBy(*TASK).agg(
        F.sum(F.when(valid, F.col("cpu_rate") * length)).alias("_w"),
        F.sum(F.when(valid, length)).alias("_len"),
    ).filter(F.col("_len") > 0)
    ratios = materialize(
        req.join(used, list(TASK)).select(
            "scheduling_class", ((F.col("_w") / F.col("_len")) / F.col("_req")).alias("ratio")
        ),
        "usage-ratios",
    )
    stats = ratios.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("tasks"), F.avg("ratio").alias("mean_ratio"),
        (F.avg((F.col("ratio") > 1).cast("double")) * 100).alias("over_request_pct"),
    )
    qs = exact_quantiles(ratios, ["scheduling_class"], "ratio", {"p50_ratio": 0.5, "p90_ratio": 0.9},
                         materialize_input=False).withColumnRenamed("scheduling_class", "_class")
    return stats.join(qs, stats["scheduling_class"].eqNullSafe(qs["_class"])).select(
        "scheduling_class", "tasks", "mean_ratio", "p50_ratio", "p90_ratio", "over_request_pct"
    )


def machine_utilization_5min(task_usage: DataFrame, machine_events: DataFrame,
                             width_us: int = FIVE_MINUTES_US) -> DataFrame:
    """Per machine and 5-minute bucket: measured CPU use against the machine's capacity.

    Use is the period-weighted ``cpu_rate``; capacity is the ``cpus`` of the
    machine's last event at or before the bucket start (as-of join on the
    already aggregated buckets).
    """
    length = (F.col("end_us") - F.col("start_us")).cast("double")
    buckets = (
        task_usage.filter(F.col("end_us") > F.col("start_us"))
        .groupBy("machine_id", time_bucket("start_us", width_us).alias("bucket_us"))
        .agg(F.sum(F.coalesce(F.col("cpu_rate"), F.lit(0.0)) * length / F.lit(float(width_us))).alias("cpu_used"))
    )
    # Buckets with no machine event at or before them keep a NULL capacity.
    periods = capacity_periods(machine_events).withColumnRenamed("cpus", "capacity")
    out = asof_by_periods(buckets, periods, "machine_id", "bucket_us", ["capacity"], how="left")
    util = F.when(F.col("capacity") != 0, F.col("cpu_used") / F.col("capacity"))
    return out.select("machine_id", "bucket_us", "cpu_used", "capacity", util.alias("utilization"))


def machine_cpi_summary(task_usage: DataFrame) -> DataFrame:
    """Per machine: usage rows, rows with a CPI counter, and CPI and MAI statistics."""
    return task_usage.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("cycles_per_instruction").alias("samples"),
        F.avg("cycles_per_instruction").alias("avg_cpi"),
        F.max("cycles_per_instruction").alias("max_cpi"),
        F.avg("memory_accesses_per_instruction").alias("avg_mai"),
    )


# Overcommitment

def request_deltas(task_events: DataFrame) -> DataFrame:
    """Each task event with the change it makes to its machine's requested load.

    +request on SCHEDULE; request minus the task's previous row's request on
    UPDATE_RUNNING (machine-less rows included); -request on an ending (2-6);
    0 otherwise; NULL when an operand is NULL.  Deltas are exact decimals.
    """
    w = Window.partitionBy(*TASK).orderBy(*task_order())
    code = F.col("event_type")

    def delta(col: str) -> F.Column:
        value = exact(col)
        return (
            F.when(code == SCHEDULE, value)
            .when(code == UPDATE_RUNNING, value - exact(F.lag(col).over(w)))
            .when(code.between(2, 6), -value)
            .otherwise(F.lit(0).cast(EXACT))
        )

    # _seq numbers the task's events, so that repeated rows keep the same
    # relative order (and so the same deltas) when re-sorted per machine.
    return task_events.withColumns({
        "_d_cpu": delta("cpu_request"), "_d_mem": delta("memory_request"), "_seq": F.row_number().over(w),
    })


def _machine_task_order() -> list[F.Column]:
    return [F.col("time_us"), task_event_rank(), F.col("job_id"), F.col("task_index"), F.col("_seq")]


def _requested_loads(task_events: DataFrame, width_us: int, rebase: bool = True) -> DataFrame:
    deltas = request_deltas(task_events).filter(F.col("machine_id").isNotNull()).select(
        "machine_id", "time_us", *TASK, "event_type", "_seq", "_d_cpu", "_d_mem"
    )
    return running_sum_in_segments(
        deltas, "machine_id", "time_us", _machine_task_order(),
        {"_load_cpu": F.col("_d_cpu"), "_load_mem": F.col("_d_mem")}, width_us=width_us, rebase=rebase,
        keep_segment=True,
    )


def machine_requested_load(task_events: DataFrame, *, width_us: int = HOUR_US, rebase: bool = True) -> DataFrame:
    """Running requested CPU and memory per machine, event by event, rebased to a minimum of 0.

    The per-task previous request is taken while machine-less events are
    still present; those events are then dropped before the machine-level
    sum.  The machine's minimum is subtracted even when it is positive.  The
    running sum is split into time segments of ``width_us`` with carried
    offsets, so a machine with a large share of the events is spread over
    many tasks.  ``rebase=False`` keeps the raw running sums.
    """
    loads = _requested_loads(task_events, width_us, rebase)
    return loads.select(
        "machine_id", "time_us", *TASK, "event_type",
        F.col("_load_cpu").cast("double").alias("cpu_load"),
        F.col("_load_mem").cast("double").alias("memory_load"),
    )


def capacity_periods(machine_events: DataFrame) -> DataFrame:
    """Each machine event as the period its capacity is in force (up to the machine's next event)."""
    return validity_periods(
        machine_events, "machine_id", "time_us", machine_order(),
        {"machine_time_us": "time_us", "machine_event_type": "event_type", "cpus": "cpus", "memory": "memory"},
    )


def overcommitment_flags(machine_events: DataFrame, task_events: DataFrame, *, width_us: int = HOUR_US) -> DataFrame:
    """Task events whose machine's requested load is above its capacity at that moment.

    Loads come from :func:`machine_requested_load`; the capacity is that of
    the machine's latest event at or before the task event (an as-of join on
    capacity periods, matched per (machine, time segment)).  Task events
    before the machine's first event are dropped; per (machine, time, task)
    the last row stays.  Loads and capacities compare as exact decimals; NULL
    is not over.
    """
    loads = _requested_loads(task_events, width_us)
    placed = asof_by_periods(loads, capacity_periods(machine_events), "machine_id", "time_us",
                             ["cpus", "memory"], width_us=width_us)
    # _seg is a function of time_us: partitioning by it too keeps the
    # (machine, segment) partitioning of the loads, so this needs no shuffle.
    last = Window.partitionBy("machine_id", "_seg", "time_us", *TASK).orderBy(F.col("_seq").desc())
    kept = placed.withColumn("_rn", F.row_number().over(last)).filter(F.col("_rn") == 1)
    over_cpu = F.coalesce(F.col("_load_cpu") > exact("cpus"), F.lit(False))
    over_mem = F.coalesce(F.col("_load_mem") > exact("memory"), F.lit(False))
    return kept.select(
        "machine_id", "time_us", *TASK, "event_type",
        F.col("_load_cpu").cast("double").alias("cpu_load"), F.col("_load_mem").cast("double").alias("memory_load"),
        "cpus", "memory",
        over_cpu.cast("int").alias("over_cpu"), over_mem.cast("int").alias("over_memory"),
        (over_cpu | over_mem).cast("int").alias("over_any"),
    )


def overcommitment_frequency(flags: DataFrame) -> DataFrame:
    """Percent of flagged task events over CPU, over memory, and over either (one row)."""
    return flags.agg(
        (F.avg("over_cpu") * 100).alias("cpu_pct"),
        (F.avg("over_memory") * 100).alias("memory_pct"),
        (F.avg("over_any") * 100).alias("any_pct"),
    )


def allocation_by_configuration(machine_events: DataFrame, flags: DataFrame, utilization: DataFrame) -> DataFrame:
    """How hardware differences affect allocation: overcommitment and CPU use per machine configuration.

    Takes :func:`overcommitment_flags`'s and :func:`machine_utilization_5min`'s
    tables.  A machine counts with all its rows for the platform, CPU and
    memory of its last event.  Per configuration: machines, flagged task
    events and the percentages of them over capacity, and measured CPU use as
    a share of capacity; NULL where there are no rows.
    """
    config = latest_per_key(machine_events.filter("machine_id IS NOT NULL"), ["machine_id"], machine_order(), ["platform_id", "cpus", "memory"])
    kinds = ("cpu", "memory", "any")
    over = flags.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("_events"), *[F.sum(f"over_{k}").alias(f"_{k}") for k in kinds])
    used = utilization.filter(F.col("capacity") > 0).groupBy("machine_id").agg(
        F.sum("cpu_used").alias("_used"), F.sum("capacity").alias("_capacity"))
    return config.join(over, "machine_id", "left").join(used, "machine_id", "left").groupBy(
        "platform_id", "cpus", "memory"
    ).agg(
        F.count(F.lit(1)).alias("machines"), F.coalesce(F.sum("_events"), F.lit(0)).alias("events"),
        *[(F.sum(f"_{k}") / F.sum("_events") * 100).alias(f"over_{k}_pct") for k in kinds],
        (F.sum("_used") / F.sum("_capacity")).alias("cpu_utilization"),
    )


def task_capacity_asof(task_events: DataFrame, machine_events: DataFrame, *, width_us: int = HOUR_US) -> DataFrame:
    """Each task event with a machine, beside its machine's latest event at or before it.

    An as-of join on capacity periods, matched per (machine, time segment).
    Task events before their machine's first event, or on unknown machines,
    give no row.
    """
    left = task_events.filter(F.col("machine_id").isNotNull()).select(*TASK, "machine_id", "time_us", "event_type")
    return asof_by_periods(
        left, capacity_periods(machine_events), "machine_id", "time_us",
        ["machine_time_us", "machine_event_type", "cpus", "memory"], width_us=width_us,
    )


# Reference SQL (DuckDB) stating what each analysis returns, over the trace
# tables registered as views under their own names.  The as-of steps use
# DuckDB's ASOF JOIN rather than a carried-forward window.

REQUEST_VS_USAGE_SQL = """SELECT r.job_id, r.task_index, cpu_requested, memory_requested, disk_requested,
       cpu_used, memory_used, disk_used
FROM (SELECT job_id, task_index, max(cpu_request) AS cpu_requested, max(memory_request) AS memory_requested,
             max(disk_request) AS disk_requested FROM task_events GROUP BY 1, 2) r
JOIN (SELECT job_id, task_index, max(max_cpu_rate) AS cpu_used, max(max_memory) AS memory_used,
             max(disk_usage) AS disk_used FROM task_usage GROUP BY 1, 2) u
  ON r.job_id = u.job_id AND r.task_index = u.task_index"""


def _top_sql(side: str) -> str:
    parts = []
    for r in RESOURCES:
        parts.append(
            f"""SELECT '{r}' AS resource, CAST(row_number() OVER (ORDER BY {r}_{side} DESC NULLS LAST, job_id, task_index) AS INTEGER) AS rank,
       job_id, task_index, {r}_requested AS requested, {r}_used AS used
FROM p QUALIFY rank <= 10"""
        )
    return f"WITH p AS ({REQUEST_VS_USAGE_SQL})\n" + "\nUNION ALL\n".join(parts)


TOP_REQUESTERS_SQL = _top_sql("requested")
TOP_CONSUMERS_SQL = _top_sql("used")

REQUEST_USAGE_CORRELATION_SQL = f"""WITH p AS ({REQUEST_VS_USAGE_SQL}),
l AS (SELECT 'cpu' AS resource, cpu_requested AS x, cpu_used AS y FROM p
      UNION ALL SELECT 'memory', memory_requested, memory_used FROM p
      UNION ALL SELECT 'disk', disk_requested, disk_used FROM p),
r AS (SELECT *, rank() OVER (PARTITION BY resource ORDER BY x) + (count(*) OVER (PARTITION BY resource, x) - 1) / 2 AS rx,
             rank() OVER (PARTITION BY resource ORDER BY y) + (count(*) OVER (PARTITION BY resource, y) - 1) / 2 AS ry
      FROM l WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT n.resource, count(x) AS tasks, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS rank_correlation
FROM (SELECT unnest(['cpu', 'memory', 'disk']) AS resource) n LEFT JOIN r ON r.resource = n.resource
GROUP BY n.resource"""

MACHINE_USAGE_PEAKS_SQL = """SELECT machine_id, start_us, sum(max_cpu_rate) AS cpu, max(max_memory) AS memory,
       max(disk_usage) AS disk FROM task_usage GROUP BY 1, 2"""

PEAKS_WITH_EVICTIONS_SQL = f"""SELECT p.machine_id, p.start_us, p.cpu, p.memory, p.disk,
       CASE WHEN EXISTS (SELECT 1 FROM task_events e WHERE e.event_type = 2 AND e.machine_id = p.machine_id
                         AND e.time_us - e.time_us % 300000000 = p.start_us) THEN 1 ELSE 0 END AS has_eviction
FROM ({MACHINE_USAGE_PEAKS_SQL}) p"""

PEAK_EVICTION_CORRELATION_SQL = f"""SELECT
  CASE WHEN count(*) >= 2 AND var_pop(coalesce(cpu, 0)) > 0 AND var_pop(has_eviction) > 0
       THEN corr(coalesce(cpu, 0), has_eviction) END AS cpu_corr,
  CASE WHEN count(*) >= 2 AND var_pop(coalesce(memory, 0)) > 0 AND var_pop(has_eviction) > 0
       THEN corr(coalesce(memory, 0), has_eviction) END AS memory_corr
FROM ({PEAKS_WITH_EVICTIONS_SQL})"""

MACHINE_USAGE_ALIGNED_SQL = """WITH t AS (
  SELECT machine_id, start_us - start_us % 300000000 AS bucket_us, job_id, task_index,
         max(max_cpu_rate) AS c, max(max_memory) AS m FROM task_usage GROUP BY 1, 2, 3, 4),
ev AS (SELECT DISTINCT machine_id, time_us - time_us % 300000000 AS bucket_us FROM task_events
       WHERE event_type = 2 AND machine_id IS NOT NULL)
SELECT t.machine_id, t.bucket_us, count(*) AS tasks, sum(c) AS cpu, sum(m) AS memory,
       CASE WHEN max(ev.bucket_us) IS NOT NULL THEN 1 ELSE 0 END AS has_eviction
FROM t LEFT JOIN ev ON ev.machine_id = t.machine_id AND ev.bucket_us = t.bucket_us
GROUP BY 1, 2"""

REQUEST_DISTRIBUTION_SQL = """WITH p AS (SELECT job_id, task_index, max(cpu_request) AS cpu, max(memory_request) AS memory,
                          max(disk_request) AS disk FROM task_events GROUP BY 1, 2),
l AS (SELECT 'cpu' AS resource, cpu AS v FROM p UNION ALL SELECT 'memory', memory FROM p
      UNION ALL SELECT 'disk', disk FROM p)
SELECT resource, count(v) AS tasks, avg(v) AS mean, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY resource"""

TASK_OVERPROVISIONING_SQL = """WITH r AS (SELECT job_id, task_index, max(cpu_request) AS cpu_requested,
                          max(memory_request) AS memory_requested FROM task_events GROUP BY 1, 2),
u AS (SELECT job_id, task_index,
        sum(CASE WHEN end_us > start_us AND cpu_rate IS NOT NULL THEN cpu_rate * (end_us - start_us) END)
          / sum(CASE WHEN end_us > start_us AND cpu_rate IS NOT NULL THEN (end_us - start_us) END) AS cpu_used,
        sum(CASE WHEN end_us > start_us AND canonical_memory IS NOT NULL THEN canonical_memory * (end_us - start_us) END)
          / sum(CASE WHEN end_us > start_us AND canonical_memory IS NOT NULL THEN (end_us - start_us) END) AS memory_used,
        coalesce(sum(CASE WHEN end_us > start_us THEN end_us - start_us END), 0) / 1000000.0 AS used_seconds
      FROM task_usage GROUP BY 1, 2)
SELECT r.job_id, r.task_index, cpu_requested, cpu_used, cpu_requested - cpu_used AS cpu_slack,
       memory_requested, memory_used, memory_requested - memory_used AS memory_slack, used_seconds
FROM r JOIN u ON r.job_id = u.job_id AND r.task_index = u.task_index"""

USER_RESOURCE_WASTE_SQL = """WITH r AS (SELECT job_id, task_index, min(user_name) AS user_name, max(cpu_request) AS req
           FROM task_events GROUP BY 1, 2 HAVING max(cpu_request) IS NOT NULL),
u AS (SELECT job_id, task_index, (end_us - start_us) / 1000000.0 AS s, coalesce(cpu_rate, 0) AS rate
      FROM task_usage WHERE end_us > start_us),
agg AS (SELECT r.user_name, count(DISTINCT (r.job_id, r.task_index)) AS tasks, sum(r.req * u.s) AS requested_cpu_s,
               sum(u.rate * u.s) AS used_cpu_s
        FROM r JOIN u ON r.job_id = u.job_id AND r.task_index = u.task_index GROUP BY r.user_name)
SELECT *, CASE WHEN requested_cpu_s <> 0 THEN 100.0 * (1 - used_cpu_s / requested_cpu_s) END AS waste_pct FROM agg"""

LAST_MACHINE_EVENT_PER_TIME_SQL = """me_last AS (
  SELECT machine_id, time_us, event_type, cpus, memory FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id, time_us ORDER BY
      CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 WHEN 2 THEN 2 ELSE 3 END DESC,
      platform_id DESC NULLS LAST, cpus DESC NULLS LAST, memory DESC NULLS LAST) AS r
    FROM machine_events WHERE machine_id IS NOT NULL) WHERE r = 1)"""

MACHINE_UTILIZATION_5MIN_SQL = f"""WITH {LAST_MACHINE_EVENT_PER_TIME_SQL},
b AS (SELECT machine_id, start_us - start_us % 300000000 AS bucket_us,
             sum(coalesce(cpu_rate, 0) * (end_us - start_us) / 300000000.0) AS cpu_used
      FROM task_usage WHERE end_us > start_us GROUP BY 1, 2)
SELECT b.machine_id, b.bucket_us, b.cpu_used, m.cpus AS capacity,
       CASE WHEN m.cpus <> 0 THEN b.cpu_used / m.cpus END AS utilization
FROM b ASOF LEFT JOIN me_last m ON m.machine_id = b.machine_id AND b.bucket_us >= m.time_us"""

MACHINE_CPI_SUMMARY_SQL = """SELECT machine_id, count(*) AS rows, count(cycles_per_instruction) AS samples,
       avg(cycles_per_instruction) AS avg_cpi, max(cycles_per_instruction) AS max_cpi,
       avg(memory_accesses_per_instruction) AS avg_mai
FROM task_usage GROUP BY machine_id"""

TASK_ORDER_SQL = """time_us,
  CASE WHEN event_type BETWEEN 2 AND 6 THEN event_type - 2 WHEN event_type = 0 THEN 5 WHEN event_type = 7 THEN 6
       WHEN event_type = 1 THEN 7 WHEN event_type = 8 THEN 8 ELSE 9 END,
  machine_id NULLS FIRST, missing_info NULLS FIRST, user_name NULLS FIRST, scheduling_class NULLS FIRST,
  priority NULLS FIRST, cpu_request NULLS FIRST, memory_request NULLS FIRST, disk_request NULLS FIRST,
  different_machine NULLS FIRST"""

MACHINE_TASK_ORDER_SQL = """time_us,
  CASE WHEN event_type BETWEEN 2 AND 6 THEN event_type - 2 WHEN event_type = 0 THEN 5 WHEN event_type = 7 THEN 6
       WHEN event_type = 1 THEN 7 WHEN event_type = 8 THEN 8 ELSE 9 END,
  job_id, task_index, seq"""

# Doubles become exact decimals through their shortest text form.
_DEC = "CAST(CAST({} AS VARCHAR) AS DECIMAL(38,18))"

REQUESTED_LOAD_ROWS_SQL = f"""lagged AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS seq,
            lag(cpu_request) OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS prev_cpu,
            lag(memory_request) OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL}) AS prev_mem
  FROM task_events),
deltas AS (
  SELECT *,
    CASE WHEN event_type = 1 THEN {_DEC.format('cpu_request')}
         WHEN event_type = 8 THEN {_DEC.format('cpu_request')} - {_DEC.format('prev_cpu')}
         WHEN event_type BETWEEN 2 AND 6 THEN -{_DEC.format('cpu_request')}
         ELSE CAST(0 AS DECIMAL(38,18)) END AS d_cpu,
    CASE WHEN event_type = 1 THEN {_DEC.format('memory_request')}
         WHEN event_type = 8 THEN {_DEC.format('memory_request')} - {_DEC.format('prev_mem')}
         WHEN event_type BETWEEN 2 AND 6 THEN -{_DEC.format('memory_request')}
         ELSE CAST(0 AS DECIMAL(38,18)) END AS d_mem
  FROM lagged WHERE machine_id IS NOT NULL),
raw AS (
  SELECT *, sum(d_cpu) OVER (PARTITION BY machine_id ORDER BY {MACHINE_TASK_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS raw_cpu,
            sum(d_mem) OVER (PARTITION BY machine_id ORDER BY {MACHINE_TASK_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS raw_mem
  FROM deltas),
loads AS (
  SELECT *, raw_cpu - min(raw_cpu) OVER (PARTITION BY machine_id) AS cpu_dec,
            raw_mem - min(raw_mem) OVER (PARTITION BY machine_id) AS mem_dec
  FROM raw)"""

MACHINE_REQUESTED_LOAD_SQL = f"""WITH {REQUESTED_LOAD_ROWS_SQL}
SELECT machine_id, time_us, job_id, task_index, event_type, CAST(cpu_dec AS DOUBLE) AS cpu_load,
       CAST(mem_dec AS DOUBLE) AS memory_load FROM loads"""

OVERCOMMITMENT_FLAGS_SQL = f"""WITH {REQUESTED_LOAD_ROWS_SQL}, {LAST_MACHINE_EVENT_PER_TIME_SQL},
last_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id, time_us, job_id, task_index ORDER BY seq DESC) AS rn
    FROM loads) WHERE rn = 1),
flagged AS (
  SELECT l.machine_id, l.time_us, l.job_id, l.task_index, l.event_type, l.cpu_dec, l.mem_dec, m.cpus, m.memory,
         coalesce(l.cpu_dec > {_DEC.format('m.cpus')}, false) AS oc,
         coalesce(l.mem_dec > {_DEC.format('m.memory')}, false) AS om
  FROM last_rows l ASOF JOIN me_last m ON m.machine_id = l.machine_id AND l.time_us >= m.time_us)
SELECT machine_id, time_us, job_id, task_index, event_type, CAST(cpu_dec AS DOUBLE) AS cpu_load,
       CAST(mem_dec AS DOUBLE) AS memory_load, cpus, memory, CAST(oc AS INTEGER) AS over_cpu,
       CAST(om AS INTEGER) AS over_memory, CAST(oc OR om AS INTEGER) AS over_any
FROM flagged"""

OVERCOMMITMENT_FREQUENCY_SQL = f"""SELECT 100.0 * avg(over_cpu) AS cpu_pct, 100.0 * avg(over_memory) AS memory_pct,
       100.0 * avg(over_any) AS any_pct FROM ({OVERCOMMITMENT_FLAGS_SQL})"""

ALLOCATION_BY_CONFIGURATION_SQL = f"""WITH c AS (
  SELECT machine_id, platform_id, cpus, memory FROM machine_events
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY {MACHINE_ORDER_DESC_SQL}) = 1),
o AS (SELECT machine_id, count(*) AS n, sum(over_cpu) AS oc, sum(over_memory) AS om, sum(over_any) AS oa
      FROM ({OVERCOMMITMENT_FLAGS_SQL}) GROUP BY 1),
u AS (SELECT machine_id, sum(cpu_used) AS used, sum(capacity) AS capacity
      FROM ({MACHINE_UTILIZATION_5MIN_SQL}) WHERE capacity > 0 GROUP BY 1)
SELECT c.platform_id, c.cpus, c.memory, count(*) AS machines, CAST(coalesce(sum(n), 0) AS BIGINT) AS events,
       100.0 * sum(oc) / sum(n) AS over_cpu_pct, 100.0 * sum(om) / sum(n) AS over_memory_pct,
       100.0 * sum(oa) / sum(n) AS over_any_pct, sum(used) / sum(u.capacity) AS cpu_utilization
FROM c LEFT JOIN o ON o.machine_id = c.machine_id LEFT JOIN u ON u.machine_id = c.machine_id
GROUP BY c.platform_id, c.cpus, c.memory"""

TASK_CAPACITY_ASOF_SQL = f"""WITH {LAST_MACHINE_EVENT_PER_TIME_SQL}
SELECT t.job_id, t.task_index, t.machine_id, t.time_us, t.event_type, m.time_us AS machine_time_us,
       m.event_type AS machine_event_type, m.cpus, m.memory
FROM (SELECT * FROM task_events WHERE machine_id IS NOT NULL) t
ASOF JOIN me_last m ON m.machine_id = t.machine_id AND t.time_us >= m.time_us"""

USAGE_VS_REQUEST_BY_CLASS_SQL = f"""WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY {TASK_ORDER_SQL} ) AS rn FROM task_events),
cls AS (SELECT job_id, task_index, scheduling_class FROM (
  SELECT job_id, task_index, scheduling_class,
         row_number() OVER (PARTITION BY job_id, task_index ORDER BY rn DESC) AS r
  FROM n WHERE scheduling_class IS NOT NULL) WHERE r = 1),
req AS (SELECT job_id, task_index, max(cpu_request) AS req FROM task_events GROUP BY 1, 2 HAVING max(cpu_request) > 0),
u AS (SELECT job_id, task_index,
        sum(cpu_rate * (end_us - start_us)) / sum(end_us - start_us) AS used
      FROM task_usage WHERE end_us > start_us AND cpu_rate IS NOT NULL GROUP BY 1, 2),
r AS (SELECT cls.scheduling_class, u.used / req.req AS ratio
      FROM req JOIN u USING (job_id, task_index) LEFT JOIN cls USING (job_id, task_index))
SELECT scheduling_class, count(*) AS tasks, avg(ratio) AS mean_ratio, quantile_cont(ratio, 0.5) AS p50_ratio,
       quantile_cont(ratio, 0.9) AS p90_ratio, 100.0 * avg(CASE WHEN ratio > 1 THEN 1.0 ELSE 0.0 END) AS over_request_pct
FROM r GROUP BY scheduling_class"""
