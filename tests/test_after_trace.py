"""Events marked as after the trace's end, whose time is the largest 64-bit number."""

from __future__ import annotations

from tracewise.plans import machines, resources
from tracewise.schema import AFTER_TRACE_US, HOUR_US

MACHINES = "time_us long, machine_id long, event_type int, platform_id string, cpus double, memory double"
TASKS = "time_us long, job_id long, task_index long, machine_id long, event_type int"


def test_capacity_lookup_reaches_over_many_segments(spark):
    events = spark.createDataFrame(
        [(0, 1, 0, "p", 0.25, 0.5), (5 * HOUR_US + 1, 1, 2, "p", 0.5, 0.5), (5 * HOUR_US + 9, 1, 2, "p", 1.0, 0.5),
         (HOUR_US, 2, 0, "p", 0.75, 0.5)], MACHINES)
    times = {0: 0.25, 5 * HOUR_US: 0.25, 5 * HOUR_US + 1: 0.5, 5 * HOUR_US + 8: 0.5, 7 * HOUR_US: 1.0, AFTER_TRACE_US: 1.0}
    tasks = spark.createDataFrame([(t, 1, 0, 1, 1) for t in times] + [(0, 1, 0, 2, 1)], TASKS)
    found = resources.task_capacity_asof(tasks, events).collect()
    assert {r.time_us: r.cpus for r in found} == times and len(found) == len(times)


def test_timeline_ends_with_the_trace(spark):
    events = spark.createDataFrame(
        [(0, 1, 0, "p", 0.5, 0.5), (2 * HOUR_US, 2, 0, "p", 0.5, 0.5), (AFTER_TRACE_US, 2, 1, "p", 0.5, 0.5)], MACHINES)
    rows = machines.cluster_capacity_timeline(events).collect()
    assert sorted((r.hour, r.machines_up) for r in rows) == [(0, 1), (1, 1), (2, 2)]
