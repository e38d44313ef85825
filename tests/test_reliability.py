"""Failures by machine, stragglers, running medians and headroom, on made-up rows."""

from __future__ import annotations

import random
from statistics import median

import pytest

from tracewise.operators.events import join_busy_keys
from tracewise.plans import capacity, efficiency, reliability
from tracewise.schema import HOUR_US, MACHINE_EVENTS, TASK_EVENTS

ATTEMPTS = "job_id long, task_index long, attempt int, machine_id long, schedule_us long, end_us long, end_type int, runtime_us long"


def test_busy_keys_join_like_others(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(k, k) for k in range(2, 12)] + [(None, 0), (99, 0)], "k long, v long")
    table = spark.createDataFrame([(1, 50, "busy")] + [(k, 1, f"x{k}") for k in range(2, 12)], "k long, n long, name string")
    found = join_busy_keys(rows, table, "k", "n", share=3)
    assert found.columns == ["k", "v", "n", "name"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(table, "k").collect()))


def test_program_costs_follow_earlier_runs_only(spark):
    rng = random.Random(3)
    costs = {(program, run): rng.choice([None, 0.0, rng.random(), 0.5]) for program in "ab" for run in range(40)}
    ids = {key: i for i, key in enumerate(costs)}
    jobs = spark.createDataFrame([(run, ids[p, run], p) for p, run in costs] + [(0, 999, None)], "time_us long, job_id long, logical_job_name string")
    usage = spark.createDataFrame(
        [(ids[key], task, 0, 1_000_000, cost) for key, cost in costs.items() if cost is not None for task in (0, 1)],
        "job_id long, task_index long, start_us long, end_us long, cpu_rate double")
    found = {(r.logical_job_name, r.run - 1): r for r in efficiency.program_cost_changes(jobs, usage).collect()}
    assert found.keys() == costs.keys()
    for (program, run), row in found.items():
        before = [costs[program, r] for r in range(run) if costs[program, r] is not None]
        usual = median(before) if before else None
        assert row.cpu_per_task == (costs[program, run] and pytest.approx(costs[program, run]))
        assert row.usual == (usual and pytest.approx(usual))
        assert (row.change is None) == (not usual or costs[program, run] is None)


def test_stragglers_delay_only_what_they_end_last(spark):
    s = 1_000_000
    runs = [(1, 10, 10), (1, 10, 10), (1, 5, 40), (2, 1, 10), (2, 1, 20), (2, 90, 10), (3, 1, 1)]  # job, start, seconds
    attempts = spark.createDataFrame(
        [(j, i, 1, 7, a * s, (a + d) * s, 4, d * s) for i, (j, a, d) in enumerate(runs)] + [(1, 9, 1, 7, s, 900 * s, 3, 899 * s)], ATTEMPTS)
    found = {r.job_id: tuple(r)[1:] for r in reliability.job_stragglers(attempts).collect()}
    assert found == {1: (3, 10.0, 40.0, 1, 25.0), 2: (3, 10.0, 20.0, 1, 0.0)}


def test_attributes_count_while_they_are_set(spark):
    attributes = spark.createDataFrame(
        [(10, 1, "v", "old", 0), (10, 1, "v", "old", 0), (20, 1, "v", "new", 0), (30, 1, "v", None, 1), (15, 1, "flag", None, 0), (0, 2, "v", "old", 0)],
        "time_us long, machine_id long, attribute_name string, attribute_value string, deleted int")
    ends = [(1, 5, 3), (1, 10, 3), (1, 19, 4), (1, 20, 2), (1, 30, 4), (2, 5, 4), (3, 5, 3)]  # machine, start, ending
    attempts = spark.createDataFrame([(1, i, 1, m, t, t + 1, e, 1) for i, (m, t, e) in enumerate(ends)], ATTEMPTS)
    found = {(r.attribute_name, r.attribute_value): tuple(r)[2:] for r in reliability.failures_by_machine_attribute(attempts, attributes).collect()}
    assert found == {
        ("v", "old"): (2, 3, pytest.approx(100 / 3), 0.0, 50.0, 25.0),
        ("v", "new"): (1, 1, 0.0, 100.0, 50.0, 0.0),
        ("flag", None): (1, 3, 0.0, pytest.approx(100 / 3), 75.0, 0.0)}


def test_expected_failures_add_up_to_failures(spark):
    rng = random.Random(5)
    attempts = spark.createDataFrame(
        [(rng.randrange(6), i, 1, rng.choice([None, 1, 2, 3]), 1, 2, rng.choice([None, 2, 3, 4]), 1) for i in range(300)], ATTEMPTS)
    rows = reliability.suspect_machines(attempts).collect()
    assert sum(r.expected_failures for r in rows) == pytest.approx(sum(r.failures for r in rows)) and len(rows) == 3


def test_scattered_room_is_less_than_pooled(spark):
    machines = spark.createDataFrame(
        [(0, 1, 0, None, 1.0, 0.5), (0, 2, 0, None, 0.5, 1.0), (HOUR_US + 1, 2, 1, None, 0.5, 1.0), (3 * HOUR_US, 3, 0, None, None, None)], MACHINE_EVENTS)
    event = lambda t, task, machine, code: (t, None, 1, task, machine, code, None, None, None, 0.25, 0.25, None, None)
    tasks = spark.createDataFrame([event(5, 0, 1, 1), event(2 * HOUR_US, 0, 1, 4), event(7, 1, 8, 1)], TASK_EVENTS)
    typical = spark.createDataFrame([("cpu", 0.25), ("memory", 0.25)], "resource string, p50 double")
    found = sorted(map(tuple, capacity.cluster_headroom(machines, tasks, typical).collect()))
    assert found == [(0, 1.5, 1.5, 4.0, 6.0), (1, 1.25, 1.25, 3.0, 5.0), (2, 1.0, 0.5, 2.0, 2.0), (3, 1.0, 0.5, 2.0, 2.0)]
    without = capacity.cluster_headroom(machines, tasks, typical.filter("resource = 'cpu'")).collect()
    assert {(r.room, r.pooled_room) for r in without} == {(None, None)} and without[0].cpus_free is not None
