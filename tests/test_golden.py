"""Hand-sized traces with results worked out by hand.

All rows here are made up for the tests; they pin the semantics that a
reference query written by the same author could get wrong the same way.
"""

from __future__ import annotations

import math

import pytest

from tracewise import schema as S
from tracewise.plans import machines as M
from tracewise.plans import rescheduling as R
from tracewise.plans import resources as X
from tracewise.plans import workload as W

MIN = 60_000_000


def frame(spark, schema, columns, rows):
    """A DataFrame of ``schema`` holding ``rows`` for ``columns``; other columns are NULL."""
    full = [tuple(dict(zip(columns, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def case_m(spark):
    rows = [
        (0, 1, 0, 0.5), (100, 1, 1, 0.5), (300, 1, 0, 0.5), (1000, 1, 2, 0.5),
        (0, 2, 0, 1.0), (200, 2, 2, 1.0), (400, 2, 1, None), (500, 2, 0, 1.0), (900, 2, 1, 1.0),
        (600, 3, 0, None), (700, 3, 2, 0.25),
    ]
    return frame(spark, S.MACHINE_EVENTS, ["time_us", "machine_id", "event_type", "cpus"], rows)


def test_cpu_distribution_counts_rows(case_m):
    got = {r.cpus: r.events for r in M.cpu_distribution(case_m).collect()}
    assert got == {0.25: 1, 0.5: 4, 1.0: 4, None: 2}


def test_maintenance_intervals_fallback_and_open_outage(case_m):
    got = sorted((r.machine_id, r.downtime_us, r.cpu_loss) for r in M.maintenance_intervals(case_m).collect())
    assert got == [(1, 200, 100.0), (2, 100, 100.0)]


def test_capacity_time_uses_first_cpus_even_null(case_m):
    got = {r.machine_id: r.cpu_time for r in M.machine_capacity_time(case_m).collect()}
    assert got == {1: 500.0, 2: 1000.0, 3: None}


def test_maintenance_loss(case_m):
    row = M.maintenance_loss(case_m).collect()[0]
    assert math.isclose(row.lost_pct, 100 * 200 / 1500)


def test_rate_by_class_ignores_update_then_remove(case_m):
    got = {r.cpus: (r.downs, r.machines) for r in M.maintenance_rate_by_class(case_m).collect()}
    assert got == {0.25: (0, 1), 0.5: (1, 1), 1.0: (1, 1), None: (0, 2)}


def test_maintenance_loss_of_empty_table_is_zero(spark):
    row = M.maintenance_loss(spark.createDataFrame([], S.MACHINE_EVENTS)).collect()[0]
    assert tuple(row) == (0.0, 0.0, 0.0)


CASE_L = [
    (1, 1, 0, 1, 1, "a", 0, 0), (11, 1, 0, 1, 2, "a", 0, 0), (12, 1, 0, 2, 1, "a", 0, 0),
    (22, 1, 0, 2, 2, "a", 0, 0), (23, 1, 0, 2, 1, "a", 0, 0), (30, 1, 0, 2, 4, "a", 0, 0),
    (1, 1, 1, 1, 1, "a", 0, 0), (3, 1, 1, 1, 2, "a", 0, 0), (4, 1, 1, 1, 1, "a", 0, 0),
    (24, 1, 1, 1, 2, "a", 0, 0), (25, 1, 1, 1, 1, "a", 0, 0), (26, 1, 1, 1, 5, "a", 0, 0),
    (1, 2, 0, 3, 1, "b", 3, 9), (5, 2, 0, 3, 4, "b", 3, 9), (0, 2, 1, 3, 1, "b", 3, 9),
    (2, 2, 1, 3, 2, "b", 3, 9), (3, 2, 1, 4, 1, "b", 3, 9), (4, 2, 1, 4, 3, "b", 3, 9),
    (1, 3, 0, 4, 1, "b", 1, 4), (2, 3, 0, 4, 6, "b", 1, 4), (3, 3, 0, 5, 1, "b", 1, 4),
    (4, 3, 0, 5, 4, "b", 1, 4), (1, 3, 1, None, 0, "b", 1, 4), (2, 3, 2, 6, 1, "b", 1, 4),
]
L_COLUMNS = ["time_us", "job_id", "task_index", "machine_id", "event_type", "user_name", "scheduling_class", "priority"]


@pytest.fixture()
def case_l(spark):
    return frame(spark, S.TASK_EVENTS, L_COLUMNS, [(m * MIN, *rest) for m, *rest in CASE_L])


def test_killed_or_evicted_tasks(spark, case_l):
    rows = {r.entity: r for r in W.killed_or_evicted_share(spark.createDataFrame([], S.JOB_EVENTS), case_l).collect()}
    assert (rows["tasks"].affected, rows["tasks"].total) == (3, 7)
    assert math.isclose(rows["tasks"].pct, 300 / 7)
    assert (rows["jobs"].total, rows["jobs"].pct) == (0, 0.0)


def test_eviction_by_class(case_l):
    got = {r.class_band: (r.evicted, r.tasks, r.pct) for r in W.eviction_by_class(case_l).collect()}
    assert got == {"low": (2, 5, 40.0), "high": (1, 2, 50.0)}


def test_job_locality_counts_event_rows(case_l):
    got = {r.job_id: (r.task_events, r.machines) for r in W.job_locality(case_l).collect()}
    assert got == {1: (12, 2), 2: (6, 2), 3: (6, 3)}


def test_reschedule_patterns_and_users(case_l):
    patterns = R.reschedule_patterns(case_l)
    got = {(r.job_id, r.task_index): r for r in patterns.collect()}
    assert set(got) == {(1, 0), (1, 1)}
    a, b = got[(1, 0)], got[(1, 1)]
    assert (a.reschedules, a.avg_min, a.stddev_min, a.pattern) == (2, 10.0, 0.0, "consistent")
    assert b.reschedules == 2 and b.avg_min == 11.0 and b.pattern == "variable"
    assert math.isclose(b.stddev_min, 12.727922, rel_tol=1e-6)
    user = R.user_reschedule_summary(patterns).collect()
    assert [(u.user_name, u.tasks, u.reschedules, u.avg_uptime_min) for u in user] == [("a", 2, 4, 10.5)]


def test_task_outcomes_and_first_attempt(case_l):
    outcomes = R.task_outcomes(case_l)
    got = {(r.job_id, r.task_index): (r.schedules, r.outcome) for r in outcomes.collect()}
    assert got == {(1, 0): (3, "FINISH"), (1, 1): (3, "KILL"), (2, 0): (1, "FINISH"), (2, 1): (1, "FAIL")}
    first = R.first_attempt_success(outcomes).collect()[0]
    assert (first.tasks, first.finished, first.pct) == (2, 1, 50.0)


def test_usage_peaks_and_correlation(spark, case_l):
    rows = [
        (1, 1, 1, 1, 0.5, 0.25, 0.125), (5, 1, 0, 1, 0.125, 0.125, 0.125), (5, 1, 1, 1, 0.125, 0.25, 0.125),
        (10, 1, 0, 1, 0.5, 0.5, 0.25), (10, 1, 1, 1, 0.25, 0.25, 0.125), (20, 1, 0, 2, 0.5, None, 0.125),
    ]
    cols = ["start_us", "job_id", "task_index", "machine_id", "max_cpu_rate", "max_memory", "disk_usage"]
    usage = frame(spark, S.TASK_USAGE, cols, [(m * MIN, *rest) for m, *rest in rows])
    flagged = X.peaks_with_evictions(case_l, usage)
    got = sorted((r.machine_id, r.start_us // MIN, r.cpu, r.memory, r.has_eviction) for r in flagged.collect())
    assert got == [(1, 1, 0.5, 0.25, 0), (1, 5, 0.25, 0.25, 0), (1, 10, 0.75, 0.5, 1), (2, 20, 0.5, None, 1)]
    corr = X.peak_eviction_correlation(flagged).collect()[0]
    assert math.isclose(corr.cpu_corr, 0.707107, rel_tol=1e-5)
    assert corr.memory_corr == pytest.approx(0.0, abs=1e-12)


def test_overcommitment_case(spark):
    machines = frame(spark, S.MACHINE_EVENTS, ["time_us", "machine_id", "event_type", "cpus", "memory"],
                     [(0, 1, 0, 0.5, 0.5), (35, 1, 2, 1.0, 0.5)])
    tasks = frame(
        spark, S.TASK_EVENTS,
        ["time_us", "job_id", "task_index", "machine_id", "event_type", "cpu_request", "memory_request"],
        [(5, 1, 0, None, 0, 0.25, 0.25), (10, 1, 0, 1, 1, 0.25, 0.25), (20, 1, 1, 1, 1, 0.5, 0.125),
         (30, 1, 0, 1, 8, 0.25, 0.5), (40, 1, 2, 1, 1, 0.125, 0.125), (50, 1, 0, 1, 4, 0.25, 0.5),
         (60, 1, 1, 1, 2, 0.5, 0.125)],
    )
    loads = sorted((r.time_us, r.cpu_load, r.memory_load) for r in X.machine_requested_load(tasks).collect())
    assert [x[1] for x in loads] == [0.125, 0.625, 0.625, 0.75, 0.5, 0.0]
    assert [x[2] for x in loads] == [0.125, 0.25, 0.5, 0.625, 0.125, 0.0]
    flags = X.overcommitment_flags(machines, tasks)
    got = {r.time_us: (r.over_cpu, r.over_memory) for r in flags.collect()}
    assert {t for t, (c, _) in got.items() if c} == {20, 30}
    assert {t for t, (_, m) in got.items() if m} == {40}
    freq = X.overcommitment_frequency(flags).collect()[0]
    assert math.isclose(freq.cpu_pct, 100 / 3) and math.isclose(freq.memory_pct, 100 / 6)
    assert math.isclose(freq.any_pct, 50.0)


def test_eviction_cascades_cross_segments(spark):
    # Made-up evictions on two machines; with 100 µs segments the cascade
    # starting at 120 spans segments 1 and 2.
    times = [10, 50, 120, 150, 210, 260, 500, 530, 590, 1000]
    rows = [(t, 1, i % 3, 7, S.EVICT) for i, t in enumerate(times)] + [(50, 1, 0, 7, S.EVICT), (70, 2, 0, 8, S.EVICT)]
    te = frame(spark, S.TASK_EVENTS, ["time_us", "job_id", "task_index", "machine_id", "event_type"], rows)
    got = sorted(tuple(r) for r in R.eviction_cascades(te, gap_us=60, width_us=100).collect())
    assert got == [
        (7, 10, 50, 3, 2),
        (7, 120, 260, 4, 3),
        (7, 500, 590, 3, 3),
        (7, 1000, 1000, 1, 1),
        (8, 70, 70, 1, 1),
    ]


def test_entity_and_alignment_options(spark, case_m, case_l):
    machines_per_cpus = {r.cpus: r.events for r in M.cpu_distribution(case_m, unit="entities").collect()}
    assert machines_per_cpus == {0.25: 1, 0.5: 1, 1.0: 1, None: 2}
    spread = {r.job_id: (r.task_events, r.machines) for r in W.job_locality(case_l, unit="entities").collect()}
    assert spread == {1: (2, 2), 2: (2, 2), 3: (3, 3)}
    rows = [(1, 1, 0, 7, S.SCHEDULE, 0.5), (2, 1, 0, 7, S.FINISH, 0.5), (3, 2, 0, 7, S.FINISH, 0.25)]  # the last one started before the trace
    te = frame(spark, S.TASK_EVENTS, ["time_us", "job_id", "task_index", "machine_id", "event_type", "cpu_request"], rows)
    loads = {rebase: [float(r.cpu_load) for r in X.machine_requested_load(te, rebase=rebase).orderBy("time_us").collect()] for rebase in (False, True)}
    assert loads == {False: [0.5, 0.0, -0.25], True: [0.75, 0.25, 0.0]}
    groups = {r.priority_group for r in R.task_outcomes(case_l, priority_groups={9: "batch"}).collect()}
    assert groups == {"batch", "unknown"}


def test_aligned_usage_peaks_take_task_maxima(spark):
    cols = ["start_us", "job_id", "task_index", "machine_id", "max_cpu_rate", "max_memory", "disk_usage"]
    # Made-up periods: the same task twice in one 5-minute bucket, another task once.
    usage = frame(spark, S.TASK_USAGE, cols, [
        (0, 1, 0, 1, 0.25, 0.5, 0.1), (60 * 10**6, 1, 0, 1, 0.5, 0.25, 0.2), (30 * 10**6, 1, 1, 1, 0.125, 0.125, 0.3),
    ])
    got = [tuple(r) for r in X.machine_usage_peaks(usage, align=True).collect()]
    assert got == [(1, 0, 0.625, 0.5, 0.3)]


def test_correlated_outages_group_fleet_removals(spark):
    # Made-up removals: machines 1-3 leave within 60 µs of each other across a
    # 100 µs segment boundary; machine 4 leaves alone later.
    rows = [(90, 1, S.REMOVE, "p1"), (130, 2, S.REMOVE, "p2"), (170, 3, S.REMOVE, None), (175, 3, S.ADD, None),
            (400, 4, S.REMOVE, "p1"), (0, 5, S.REMOVE, "p1")]
    me = frame(spark, S.MACHINE_EVENTS, ["time_us", "machine_id", "event_type", "platform_id"], rows)
    got = sorted(tuple(r) for r in M.correlated_outages(me, gap_us=60, width_us=100).collect())
    assert got == [(90, 170, 3, 3, 2), (400, 400, 1, 1, 1)]


def test_unrelated_removals_in_a_busy_fleet_stay_apart(spark):
    # Made-up removals: one every 10 seconds, and five within a second.
    times = [10**7 * i for i in range(1, 60)] + [10**7 * 30 + 10**5 * i for i in range(1, 5)]
    me = frame(spark, S.MACHINE_EVENTS, ["time_us", "machine_id", "event_type"], [(t, i, S.REMOVE) for i, t in enumerate(times)])
    assert sorted(r.removals for r in M.correlated_outages(me).collect()) == [1] * 58 + [5]


def test_machines_without_an_id_are_not_counted(spark):
    me = frame(spark, S.MACHINE_EVENTS, ["time_us", "machine_id", "event_type", "cpus"], [(1, 1, S.ADD, 0.5), (1, None, S.ADD, 0.25)])
    te = frame(spark, S.TASK_EVENTS, ["time_us"], [])
    assert M.fleet_summary(me).first().machines == 1
    assert [r.machines for r in M.machine_heterogeneity(me, te).collect()] == [1]
