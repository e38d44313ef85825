"""Hourly shares of spans, and interrupted attempts, on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from tests.support import to_pandas, trace_dir
from tracewise.plans import allocation, efficiency
from tracewise.schema import AFTER_TRACE_US, HOUR_US

USAGE = "start_us long, end_us long, job_id long, task_index long, machine_id long, cpu_rate double, canonical_memory double, cycles_per_instruction double"


def test_hourly_means_match_a_sum_over_all_hours(spark):
    rng = random.Random(1)
    spans = [("a", 2 * HOUR_US, 5 * HOUR_US, 0.5), ("a", 9 * HOUR_US, 9 * HOUR_US, 1.0), ("b", 7, HOUR_US, None), ("c", 5, 3, 1.0)]
    spans += [(rng.choice("ab"), f, f + rng.randrange(30 * HOUR_US), rng.random()) for f in (rng.randrange(50 * HOUR_US) for _ in range(60))]
    expected = {}
    for group, start, end, value in spans:
        for hour in range(90):
            inside = min(end, (hour + 1) * HOUR_US) - max(start, hour * HOUR_US)
            if inside > 0:
                expected[hour, group] = expected.get((hour, group), 0) + (value or 0) * inside / HOUR_US
    found = allocation.hourly_means(spark.createDataFrame(spans, "g string, f long, t long, v double"), "g", "f", "t", ["v"]).collect()
    assert {(r.hour, r.g): r.v for r in found} == pytest.approx(expected, abs=1e-12) and len(found) == len(expected)


def test_allocation_after_the_trace_and_without_requests(spark):
    events = spark.createDataFrame(
        [(0, 1, 0, 1, 1, 4, 0.5, None), (HOUR_US // 2, 1, 0, 1, 8, 9, 1.0, 0.25), (AFTER_TRACE_US, 1, 0, 1, 4, 4, None, None),
         (2 * HOUR_US, 2, 0, None, 0, None, 0.5, 0.5)],
        "time_us long, job_id long, task_index long, machine_id long, event_type int, priority int, cpu_request double, memory_request double")
    events = events.selectExpr("*", *[f"CAST(NULL AS {t}) AS {c}" for c, t in {
        "missing_info": "int", "user_name": "string", "scheduling_class": "int", "disk_request": "double", "different_machine": "string"}.items()])
    usage = spark.createDataFrame([(0, HOUR_US, 3, 0, 1, 0.5, None, 1.0)] * 2, USAGE)
    rows = to_pandas(allocation.hourly_allocation_by_priority(events, usage))
    assert sorted(rows.itertuples(index=False, name=None)) == [
        (0, "production_tier", 0.75, 0.125, 0.0, 0.0), (0, "unknown", 0.0, 0.0, 0.5, 0.0), (1, "production_tier", 1.0, 0.25, 0.0, 0.0)]


def test_rows_are_told_apart_by_which_value_is_missing(spark):
    rows = spark.createDataFrame([(1, 0, 0.5, None), (1, 0, None, 0.5), (1, 0, None, 0.5), (1, 1, None, None), (1, 1, None, None)],
                                 "job_id long, task_index long, a double, b double")
    assert sorted(map(tuple, allocation.distinct_by_task(rows, ["job_id", "task_index"]).collect())) == [(1, 0), (1, 0), (1, 1)]


def test_spans_and_distinct_rows_need_no_hash_table_of_all_rows(spark):
    path = trace_dir("sf0.001")
    events, usage = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("task_events", "task_usage"))
    for df in (allocation.requested_spans(events), allocation.distinct_by_task(usage, ["job_id", "task_index", "cpu_rate"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and not re.search(r"Aggregate\(keys=\[\w", plan)


def test_removals_hit_attempts_that_run_or_end_just_then(spark):
    events = spark.createDataFrame([(100, 1, 1), (100, 1, 1), (900, 1, 1), (50, 2, 1), (60, 1, 0)], "time_us long, machine_id long, event_type int")
    runs = spark.createDataFrame(
        [(1, 0, 1, 1, 40, 100), (1, 1, 1, 1, 0, None), (2, 0, 1, 1, 100, None), (3, 0, 1, 1, 10, None), (3, 0, 2, 5, 99, None), (4, 0, 1, 1, 5, 99)],
        "job_id long, task_index long, attempt int, machine_id long, schedule_us long, end_us long")
    rows = allocation.removal_task_impact(events, runs).collect()
    assert sorted(map(tuple, rows)) == [(1, 100, 2, 1, 60e-6), (1, 900, 2, 2, 800e-6), (2, 50, 0, 0, 0.0)]


def test_usage_after_an_ending_belongs_to_no_attempt(spark):
    runs = spark.createDataFrame([(1, 0, 1, 10, 20, 2), (1, 0, 2, 30, None, None), (2, 0, 1, 5, 9, 4)],
                                 "job_id long, task_index long, attempt int, schedule_us long, end_us long, end_type int")
    usage = spark.createDataFrame([(s, s + 1_000_000, j, 0, 1, 1.0, None, None) for j, s in ((1, 9), (1, 10), (1, 19), (1, 20), (1, 30), (3, 1))], USAGE)
    rows = allocation.unfinished_work_cost(runs, usage).collect()
    assert {r.outcome: (r.attempts, r.cpu_seconds) for r in rows} == {"EVICT": (1, 2.0), "OPEN": (1, 1.0), "FINISH": (1, 0.0), "UNMATCHED": (0, 3.0)}


def test_neighbours_count_once_per_sample(spark):
    usage = spark.createDataFrame(
        [(0, 9, 1, 0, 1, None, None, 2.0), (0, 9, 2, 0, 1, None, None, None), (5, 9, 2, 1, 1, None, None, 1.0), (300_000_000, 300_000_001, 1, 0, 1, None, None, 0.5)], USAGE)
    rows = efficiency.neighbour_slowdown(usage).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 1, 2.0, 0.5, 4.0), (2, 1, 1, 1.0, None, None)]
