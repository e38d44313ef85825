"""Analyses as jobs over a trace folder.

Each function takes a Spark session and a folder holding the trace's Parquet
tables (``machine_events.parquet``, ``task_events.parquet``, ...) and returns
the analysis as a DataFrame.  Most are lazy; the few that read an
intermediate result twice write it once under the session's checkpoint
directory while the plan is built.  The ``write_*`` jobs write their tables
to the paths they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.plans import activity, allocation, attempts, capacity, efficiency, machines, quality, reliability, rescheduling, resources, workload
from tracewise.sources.paths import fresh_dir
from tracewise.sources.tables import Trace


def _trace(spark: SparkSession, trace_dir: str) -> Trace:
    return Trace(spark, trace_dir)


# Machines

def cpu_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.cpu_distribution(_trace(spark, trace_dir).machine_events)


def maintenance_intervals(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.maintenance_intervals(_trace(spark, trace_dir).machine_events)


def machine_downtime_by_platform(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.machine_downtime_by_platform(_trace(spark, trace_dir).machine_events)


def correlated_outages(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.correlated_outages(_trace(spark, trace_dir).machine_events)


def machine_capacity_time(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.machine_capacity_time(_trace(spark, trace_dir).machine_events)


def maintenance_loss(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.maintenance_loss(_trace(spark, trace_dir).machine_events)


def maintenance_rate_by_class(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.maintenance_rate_by_class(_trace(spark, trace_dir).machine_events)


def machine_transition_counts(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.machine_transition_counts(_trace(spark, trace_dir).machine_events)


def machine_capacity_history(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Every machine's capacity periods, written as a table and read back."""
    return write_table(machines.machine_capacity_history(_trace(spark, trace_dir).machine_events),
                       fresh_dir(spark, "capacity-history"))


def cluster_capacity_timeline(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.cluster_capacity_timeline(_trace(spark, trace_dir).machine_events)


def machine_heterogeneity(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return machines.machine_heterogeneity(t.machine_events, t.task_events)


def fleet_summary(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.fleet_summary(_trace(spark, trace_dir).machine_events)


def machine_attribute_latest(spark: SparkSession, trace_dir: str) -> DataFrame:
    return machines.machine_attribute_latest(_trace(spark, trace_dir).machine_attributes)


# Workload

def scheduling_class_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return workload.scheduling_class_distribution(t.job_events, t.task_events)


def killed_or_evicted_share(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return workload.killed_or_evicted_share(t.job_events, t.task_events)


def eviction_by_class(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.eviction_by_class(_trace(spark, trace_dir).task_events)


def job_locality(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.job_locality(_trace(spark, trace_dir).task_events)


def event_type_shares(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.event_type_shares(_trace(spark, trace_dir).task_events)


def event_counts_rollup(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.event_counts_rollup(_trace(spark, trace_dir).task_events)


def event_type_pivot_by_class(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.event_type_pivot_by_class(_trace(spark, trace_dir).task_events)


def hourly_event_counts(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.hourly_event_counts(_trace(spark, trace_dir).task_events)


def job_size_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.job_size_distribution(_trace(spark, trace_dir).task_events)


def job_durations(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.job_durations(_trace(spark, trace_dir).job_events)


def job_retry_chains(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.job_retry_chains(_trace(spark, trace_dir).job_events)


def user_workload_summary(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return workload.user_workload_summary(t.job_events, t.task_events)


def orphan_task_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return workload.orphan_task_events(t.task_events, t.job_events, t.machine_events)


def approx_distinct_machines_per_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.approx_distinct_machines_per_job(_trace(spark, trace_dir).task_events)


def approx_request_quantiles(spark: SparkSession, trace_dir: str) -> DataFrame:
    return workload.approx_request_quantiles(_trace(spark, trace_dir).task_events)


# Rescheduling

def eviction_runs(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.eviction_runs(_trace(spark, trace_dir).task_events)


def reschedule_patterns(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.reschedule_patterns(_trace(spark, trace_dir).task_events)


def top_rescheduled_tasks(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.top_rescheduled_tasks(reschedule_patterns(spark, trace_dir))


def user_reschedule_summary(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.user_reschedule_summary(reschedule_patterns(spark, trace_dir))


def pattern_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.pattern_distribution(reschedule_patterns(spark, trace_dir))


def pattern_totals(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.pattern_totals(reschedule_patterns(spark, trace_dir))


def eviction_cascades(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.eviction_cascades(_trace(spark, trace_dir).task_events)


def task_outcomes(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.task_outcomes(_trace(spark, trace_dir).task_events)


def reschedule_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.reschedule_distribution(task_outcomes(spark, trace_dir))


def first_attempt_success(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.first_attempt_success(task_outcomes(spark, trace_dir))


def reschedules_by_priority(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.reschedules_by_priority(task_outcomes(spark, trace_dir))


def schedule_stats_by_priority(spark: SparkSession, trace_dir: str) -> DataFrame:
    return rescheduling.schedule_stats_by_priority(task_outcomes(spark, trace_dir))


# Resources

def request_vs_usage(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.request_vs_usage(t.task_events, t.task_usage)


def top_requesters(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.top_requesters(request_vs_usage(spark, trace_dir))


def top_consumers(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.top_consumers(request_vs_usage(spark, trace_dir))


def request_usage_correlation(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.request_usage_correlation(request_vs_usage(spark, trace_dir))


def machine_usage_peaks(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.machine_usage_peaks(_trace(spark, trace_dir).task_usage)


def peaks_with_evictions(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.peaks_with_evictions(t.task_events, t.task_usage)


def peak_eviction_correlation(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.peak_eviction_correlation(peaks_with_evictions(spark, trace_dir))


def machine_usage_aligned(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.machine_usage_aligned(t.task_events, t.task_usage)


def request_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.request_distribution(_trace(spark, trace_dir).task_events)


def task_overprovisioning(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.task_overprovisioning(t.task_events, t.task_usage)


def user_resource_waste(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.user_resource_waste(t.task_events, t.task_usage)


def usage_vs_request_by_class(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.usage_vs_request_by_class(t.task_events, t.task_usage)


def machine_utilization_5min(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.machine_utilization_5min(t.task_usage, t.machine_events)


def machine_cpi_summary(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.machine_cpi_summary(_trace(spark, trace_dir).task_usage)


def machine_requested_load(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.machine_requested_load(_trace(spark, trace_dir).task_events)


def overcommitment_flags(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.overcommitment_flags(t.machine_events, t.task_events)


def overcommitment_frequency(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.overcommitment_frequency(overcommitment_flags(spark, trace_dir))


def allocation_by_configuration(spark: SparkSession, trace_dir: str) -> DataFrame:
    return resources.allocation_by_configuration(
        _trace(spark, trace_dir).machine_events, overcommitment_flags(spark, trace_dir),
        machine_utilization_5min(spark, trace_dir))


def task_capacity_asof(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return resources.task_capacity_asof(t.task_events, t.machine_events)


# Attempts

def task_attempts(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Every task's attempts, written as a table and read back."""
    return write_table(attempts.task_attempts(_trace(spark, trace_dir).task_events), fresh_dir(spark, "task-attempts"))


def attempt_runtime_by_outcome(spark: SparkSession, trace_dir: str) -> DataFrame:
    return attempts.attempt_runtime_by_outcome(task_attempts(spark, trace_dir))


def approx_runtime_quantiles(spark: SparkSession, trace_dir: str) -> DataFrame:
    return attempts.approx_runtime_quantiles(task_attempts(spark, trace_dir))


def task_wait_times(spark: SparkSession, trace_dir: str) -> DataFrame:
    return attempts.task_wait_times(_trace(spark, trace_dir).task_events)


def hourly_allocation_by_priority(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return allocation.hourly_allocation_by_priority(t.task_events, t.task_usage)


def unfinished_work_cost(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return allocation.unfinished_work_cost(attempts.task_attempts(t.task_events), t.task_usage)


def removal_task_impact(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return allocation.removal_task_impact(t.machine_events, attempts.task_attempts(t.task_events))


def request_recommendations(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return efficiency.request_recommendations(t.job_events, resources.request_vs_usage(t.task_events, t.task_usage))


def neighbour_slowdown(spark: SparkSession, trace_dir: str) -> DataFrame:
    return efficiency.neighbour_slowdown(_trace(spark, trace_dir).task_usage)


def program_cost_changes(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return efficiency.program_cost_changes(t.job_events, t.task_usage)


def cluster_headroom(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return capacity.cluster_headroom(t.machine_events, t.task_events, request_distribution(spark, trace_dir))


def rightsizing_effect(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return capacity.rightsizing_effect(t.machine_events, t.job_events, t.task_events, request_recommendations(spark, trace_dir))


def suspect_machines(spark: SparkSession, trace_dir: str) -> DataFrame:
    return reliability.suspect_machines(attempts.task_attempts(_trace(spark, trace_dir).task_events))


def failures_by_machine_attribute(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return reliability.failures_by_machine_attribute(attempts.task_attempts(t.task_events), t.machine_attributes)


def job_stragglers(spark: SparkSession, trace_dir: str) -> DataFrame:
    return reliability.job_stragglers(attempts.task_attempts(_trace(spark, trace_dir).task_events))


def machine_concurrency_peak(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return attempts.machine_concurrency_peak(attempts.task_attempts(t.task_events), t.task_events)


def machine_migration_components(spark: SparkSession, trace_dir: str) -> DataFrame:
    return attempts.machine_migration_components(task_attempts(spark, trace_dir))


def preemption_links(spark: SparkSession, trace_dir: str) -> DataFrame:
    return attempts.preemption_links(_trace(spark, trace_dir).task_events)


def preemption_matrix(spark: SparkSession, trace_dir: str) -> DataFrame:
    return attempts.preemption_matrix(preemption_links(spark, trace_dir))


# Quality

TRACE_TABLES = ("machine_events", "machine_attributes", "job_events", "task_events", "task_usage")


def validate_task_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Write the valid and the quarantined task events and the count per broken rule; return the quarantine."""
    return _validated(spark, trace_dir, "task_events")


def validate_machine_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Write the valid and the quarantined machine events and the count per broken rule; return the quarantine."""
    return _validated(spark, trace_dir, "machine_events")


def dedupe_task_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Task events without exact repeats, written as a table and read back."""
    return write_deduplicated(spark, trace_dir, "task_events", fresh_dir(spark, "distinct-task-events"))


def usage_period_check(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return quality.usage_period_check(t.task_usage, t.task_events)


def validate_against_catalog(spark: SparkSession, trace_dir: str) -> DataFrame:
    t = _trace(spark, trace_dir)
    return quality.validate_against_catalog(t.schema_catalog, {name: t.table(name) for name in TRACE_TABLES})


def _validated(spark: SparkSession, trace_dir: str, table: str) -> DataFrame:
    out = fresh_dir(spark, f"validated-{table}")
    counts = write_validated(spark, trace_dir, table, f"{out}/valid", f"{out}/quarantine")
    counts.write.parquet(f"{out}/reasons")
    return spark.read.parquet(f"{out}/quarantine")


def write_validated(spark: SparkSession, trace_dir: str, table: str, valid_path: str, quarantine_path: str) -> DataFrame:
    """Split a trace table into valid rows and a quarantine, write both, return counts per reason."""
    rules = {"task_events": quality.task_event_rules, "machine_events": quality.machine_event_rules}[table]()
    valid, quarantine = quality.split_valid(_trace(spark, trace_dir).table(table), rules)
    valid.write.mode("overwrite").parquet(valid_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return quality.reason_counts(spark.read.parquet(quarantine_path))


def write_deduplicated(spark: SparkSession, trace_dir: str, table: str, target: str) -> DataFrame:
    """Write a trace table with exact repeated rows removed; return the written table."""
    quality.dedupe(_trace(spark, trace_dir).table(table)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Write an analysis result as a Parquet table and return it, read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def trace_analysis_run(spark: SparkSession, trace_dir: str) -> DataFrame:
    """The full run over a trace folder, written under the shared checkpoint directory."""
    from tracewise.run import trace_analysis_run as run

    return run(spark, trace_dir)


# Activity logs: the generic operators on the ``events`` table of a folder

def _events(spark: SparkSession, trace_dir: str) -> DataFrame:
    return _trace(spark, trace_dir).table("events")


def event_transitions(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.event_transitions(_events(spark, trace_dir))


def latest_user_event(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.latest_user_event(_events(spark, trace_dir))


def user_value_balance(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.user_value_balance(_events(spark, trace_dir))


def purchase_last_view(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.purchase_last_view(_events(spark, trace_dir))


def users_with_errors(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.users_with_errors(_events(spark, trace_dir))


def value_purchase_correlation(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.value_purchase_correlation(_events(spark, trace_dir))


def event_type_share(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.event_type_share(_events(spark, trace_dir))


def top_users_by_value(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.top_users_by_value(_events(spark, trace_dir))


def events_per_5min(spark: SparkSession, trace_dir: str) -> DataFrame:
    return activity.events_per_5min(_events(spark, trace_dir))
