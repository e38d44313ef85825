"""Approximate analyses against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from tests.support import duck, trace_dir
from tracewise import jobs

TRACES = ("odd", "sf0.01")


@pytest.mark.parametrize("trace", TRACES)
def test_distinct_machines_within_five_percent(spark, trace):
    folder = trace_dir(trace)
    got = {r.job_id: (r.machines_est, r.events) for r in jobs.approx_distinct_machines_per_job(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT job_id, count(DISTINCT machine_id), count(*) FROM task_events GROUP BY job_id"
    ).fetchall()
    assert len(got) == len(exact)
    for job, machines, events in exact:
        est, ev = got[job]
        assert ev == events
        assert abs(est - machines) <= math.ceil(0.05 * machines)
        assert (est == 0) == (machines == 0)


def _rank_ok(values: list[float], estimate: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    lo = values.index(estimate)
    hi = n - 1 - values[::-1].index(estimate)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("trace", TRACES)
def test_request_quantiles_within_rank_error(spark, trace):
    folder = trace_dir(trace)
    con = duck(folder)
    for r in jobs.approx_request_quantiles(spark, folder).collect():
        col = {"cpu": "cpu_request", "memory": "memory_request"}[r.resource]
        cond = "scheduling_class IS NULL" if r.scheduling_class is None else f"scheduling_class = {r.scheduling_class}"
        values = [v for (v,) in con.execute(f"SELECT {col} FROM task_events WHERE {cond} AND {col} IS NOT NULL").fetchall()]
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, est, q), (r, q)


@pytest.mark.parametrize("trace", TRACES)
def test_runtime_quantiles_within_rank_error(spark, trace):
    folder = trace_dir(trace)
    attempts = jobs.task_attempts(spark, folder).filter("schedule_us > 0 AND runtime_us IS NOT NULL")
    by_type: dict = {}
    for a in attempts.collect():
        by_type.setdefault(a.end_type, []).append(a.runtime_us / 1e6)
    rows = jobs.approx_runtime_quantiles(spark, folder).collect()
    assert {r.end_type for r in rows} == set(by_type)
    for r in rows:
        values = by_type[r.end_type]
        assert r.attempts == len(values)
        for q, est in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert _rank_ok(values, est, q), (r, q)
