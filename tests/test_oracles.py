"""Each analysis against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, duck, duck_pandas, to_pandas, trace_dir
from tracewise import jobs
from tracewise.plans import activity as V
from tracewise.plans import allocation as L
from tracewise.plans import attempts as A
from tracewise.plans import capacity as C
from tracewise.plans import efficiency as E
from tracewise.plans import machines as M
from tracewise.plans import quality as Q
from tracewise.plans import reliability as B
from tracewise.plans import rescheduling as R
from tracewise.plans import resources as X
from tracewise.plans import workload as W

CASES = {
    "cpu_distribution": (jobs.cpu_distribution, M.CPU_DISTRIBUTION_SQL),
    "maintenance_intervals": (jobs.maintenance_intervals, M.MAINTENANCE_INTERVALS_SQL),
    "machine_downtime_by_platform": (jobs.machine_downtime_by_platform, M.MACHINE_DOWNTIME_BY_PLATFORM_SQL),
    "correlated_outages": (jobs.correlated_outages, M.CORRELATED_OUTAGES_SQL),
    "machine_capacity_time": (jobs.machine_capacity_time, M.MACHINE_CAPACITY_TIME_SQL),
    "maintenance_loss": (jobs.maintenance_loss, M.MAINTENANCE_LOSS_SQL),
    "maintenance_rate_by_class": (jobs.maintenance_rate_by_class, M.MAINTENANCE_RATE_BY_CLASS_SQL),
    "machine_transition_counts": (jobs.machine_transition_counts, M.MACHINE_TRANSITION_COUNTS_SQL),
    "machine_capacity_history": (jobs.machine_capacity_history, M.MACHINE_CAPACITY_HISTORY_SQL),
    "cluster_capacity_timeline": (jobs.cluster_capacity_timeline, M.CLUSTER_CAPACITY_TIMELINE_SQL),
    "fleet_summary": (jobs.fleet_summary, M.FLEET_SUMMARY_SQL),
    "machine_heterogeneity": (jobs.machine_heterogeneity, M.MACHINE_HETEROGENEITY_SQL),
    "machine_attribute_latest": (jobs.machine_attribute_latest, M.MACHINE_ATTRIBUTE_LATEST_SQL),
    "scheduling_class_distribution": (jobs.scheduling_class_distribution, W.SCHEDULING_CLASS_DISTRIBUTION_SQL),
    "killed_or_evicted_share": (jobs.killed_or_evicted_share, W.KILLED_OR_EVICTED_SHARE_SQL),
    "eviction_by_class": (jobs.eviction_by_class, W.EVICTION_BY_CLASS_SQL),
    "job_locality": (jobs.job_locality, W.JOB_LOCALITY_SQL),
    "event_type_shares": (jobs.event_type_shares, W.EVENT_TYPE_SHARES_SQL),
    "event_counts_rollup": (jobs.event_counts_rollup, W.EVENT_COUNTS_ROLLUP_SQL),
    "event_type_pivot_by_class": (jobs.event_type_pivot_by_class, W.EVENT_TYPE_PIVOT_BY_CLASS_SQL),
    "hourly_event_counts": (jobs.hourly_event_counts, W.HOURLY_EVENT_COUNTS_SQL),
    "job_size_distribution": (jobs.job_size_distribution, W.JOB_SIZE_DISTRIBUTION_SQL),
    "job_durations": (jobs.job_durations, W.JOB_DURATIONS_SQL),
    "job_retry_chains": (jobs.job_retry_chains, W.JOB_RETRY_CHAINS_SQL),
    "user_workload_summary": (jobs.user_workload_summary, W.USER_WORKLOAD_SUMMARY_SQL),
    "orphan_task_events": (jobs.orphan_task_events, W.ORPHAN_TASK_EVENTS_SQL),
    "eviction_runs": (jobs.eviction_runs, R.EVICTION_RUNS_SQL),
    "reschedule_patterns": (jobs.reschedule_patterns, R.RESCHEDULE_PATTERNS_SQL),
    "top_rescheduled_tasks": (jobs.top_rescheduled_tasks, R.TOP_RESCHEDULED_TASKS_SQL),
    "user_reschedule_summary": (jobs.user_reschedule_summary, R.USER_RESCHEDULE_SUMMARY_SQL),
    "pattern_distribution": (jobs.pattern_distribution, R.PATTERN_DISTRIBUTION_SQL),
    "pattern_totals": (jobs.pattern_totals, R.PATTERN_TOTALS_SQL),
    "eviction_cascades": (jobs.eviction_cascades, R.EVICTION_CASCADES_SQL),
    "task_outcomes": (jobs.task_outcomes, R.TASK_OUTCOMES_SQL),
    "reschedule_distribution": (jobs.reschedule_distribution, R.RESCHEDULE_DISTRIBUTION_SQL),
    "first_attempt_success": (jobs.first_attempt_success, R.FIRST_ATTEMPT_SUCCESS_SQL),
    "reschedules_by_priority": (jobs.reschedules_by_priority, R.RESCHEDULES_BY_PRIORITY_SQL),
    "schedule_stats_by_priority": (jobs.schedule_stats_by_priority, R.SCHEDULE_STATS_BY_PRIORITY_SQL),
    "request_vs_usage": (jobs.request_vs_usage, X.REQUEST_VS_USAGE_SQL),
    "top_requesters": (jobs.top_requesters, X.TOP_REQUESTERS_SQL),
    "top_consumers": (jobs.top_consumers, X.TOP_CONSUMERS_SQL),
    "request_usage_correlation": (jobs.request_usage_correlation, X.REQUEST_USAGE_CORRELATION_SQL),
    "machine_usage_peaks": (jobs.machine_usage_peaks, X.MACHINE_USAGE_PEAKS_SQL),
    "peaks_with_evictions": (jobs.peaks_with_evictions, X.PEAKS_WITH_EVICTIONS_SQL),
    "peak_eviction_correlation": (jobs.peak_eviction_correlation, X.PEAK_EVICTION_CORRELATION_SQL),
    "machine_usage_aligned": (jobs.machine_usage_aligned, X.MACHINE_USAGE_ALIGNED_SQL),
    "request_distribution": (jobs.request_distribution, X.REQUEST_DISTRIBUTION_SQL),
    "task_overprovisioning": (jobs.task_overprovisioning, X.TASK_OVERPROVISIONING_SQL),
    "user_resource_waste": (jobs.user_resource_waste, X.USER_RESOURCE_WASTE_SQL),
    "machine_utilization_5min": (jobs.machine_utilization_5min, X.MACHINE_UTILIZATION_5MIN_SQL),
    "machine_cpi_summary": (jobs.machine_cpi_summary, X.MACHINE_CPI_SUMMARY_SQL),
    "usage_vs_request_by_class": (jobs.usage_vs_request_by_class, X.USAGE_VS_REQUEST_BY_CLASS_SQL),
    "machine_requested_load": (jobs.machine_requested_load, X.MACHINE_REQUESTED_LOAD_SQL),
    "overcommitment_flags": (jobs.overcommitment_flags, X.OVERCOMMITMENT_FLAGS_SQL),
    "overcommitment_frequency": (jobs.overcommitment_frequency, X.OVERCOMMITMENT_FREQUENCY_SQL),
    "allocation_by_configuration": (jobs.allocation_by_configuration, X.ALLOCATION_BY_CONFIGURATION_SQL),
    "task_capacity_asof": (jobs.task_capacity_asof, X.TASK_CAPACITY_ASOF_SQL),
    "task_attempts": (jobs.task_attempts, A.TASK_ATTEMPTS_SQL),
    "attempt_runtime_by_outcome": (jobs.attempt_runtime_by_outcome, A.ATTEMPT_RUNTIME_BY_OUTCOME_SQL),
    "task_wait_times": (jobs.task_wait_times, A.TASK_WAIT_TIMES_SQL),
    "hourly_allocation_by_priority": (jobs.hourly_allocation_by_priority, L.HOURLY_ALLOCATION_BY_PRIORITY_SQL),
    "unfinished_work_cost": (jobs.unfinished_work_cost, L.UNFINISHED_WORK_COST_SQL),
    "removal_task_impact": (jobs.removal_task_impact, L.REMOVAL_TASK_IMPACT_SQL),
    "request_recommendations": (jobs.request_recommendations, E.REQUEST_RECOMMENDATIONS_SQL),
    "neighbour_slowdown": (jobs.neighbour_slowdown, E.NEIGHBOUR_SLOWDOWN_SQL),
    "program_cost_changes": (jobs.program_cost_changes, E.PROGRAM_COST_CHANGES_SQL),
    "cluster_headroom": (jobs.cluster_headroom, C.CLUSTER_HEADROOM_SQL),
    "rightsizing_effect": (jobs.rightsizing_effect, C.RIGHTSIZING_EFFECT_SQL),
    "suspect_machines": (jobs.suspect_machines, B.SUSPECT_MACHINES_SQL),
    "failures_by_machine_attribute": (jobs.failures_by_machine_attribute, B.FAILURES_BY_MACHINE_ATTRIBUTE_SQL),
    "job_stragglers": (jobs.job_stragglers, B.JOB_STRAGGLERS_SQL),
    "machine_concurrency_peak": (jobs.machine_concurrency_peak, A.MACHINE_CONCURRENCY_PEAK_SQL),
    "machine_migration_components": (jobs.machine_migration_components, A.MACHINE_MIGRATION_COMPONENTS_SQL),
    "preemption_links": (jobs.preemption_links, A.PREEMPTION_LINKS_SQL),
    "preemption_matrix": (jobs.preemption_matrix, A.PREEMPTION_MATRIX_SQL),
    "validate_task_events": (jobs.validate_task_events, Q.VALIDATE_TASK_EVENTS_SQL),
    "validate_machine_events": (jobs.validate_machine_events, Q.VALIDATE_MACHINE_EVENTS_SQL),
    "dedupe_task_events": (jobs.dedupe_task_events, Q.DEDUPE_TASK_EVENTS_SQL),
    "usage_period_check": (jobs.usage_period_check, Q.USAGE_PERIOD_CHECK_SQL),
    "validate_against_catalog": (jobs.validate_against_catalog, Q.VALIDATE_AGAINST_CATALOG_SQL),
    "event_transitions": (jobs.event_transitions, V.EVENT_TRANSITIONS_SQL),
    "latest_user_event": (jobs.latest_user_event, V.LATEST_USER_EVENT_SQL),
    "user_value_balance": (jobs.user_value_balance, V.USER_VALUE_BALANCE_SQL),
    "purchase_last_view": (jobs.purchase_last_view, V.PURCHASE_LAST_VIEW_SQL),
    "users_with_errors": (jobs.users_with_errors, V.USERS_WITH_ERRORS_SQL),
    "value_purchase_correlation": (jobs.value_purchase_correlation, V.VALUE_PURCHASE_CORRELATION_SQL),
    "event_type_share": (jobs.event_type_share, V.EVENT_TYPE_SHARE_SQL),
    "top_users_by_value": (jobs.top_users_by_value, V.TOP_USERS_BY_VALUE_SQL),
    "events_per_5min": (jobs.events_per_5min, V.EVENTS_PER_5MIN_SQL),
}

TRACES = ("odd", "sf0.001", "sf0.01")


@pytest.mark.parametrize("trace", TRACES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, trace):
    job, sql = CASES[name]
    folder = trace_dir(trace)
    actual = to_pandas(job(spark, folder))
    expected = duck_pandas(duck(folder), sql, list(actual.columns))
    assert_same_rows(actual, expected)
