"""Every analysis runs on an empty trace; one-row summaries keep their one row."""

from __future__ import annotations

import inspect

import pytest

from tracewise import jobs
from tracewise import schema as S
from tracewise.plans.activity import ACTIVITY_EVENTS

ONE_ROW = {
    "maintenance_loss": (0.0, 0.0, 0.0),
    "fleet_summary": (0, 0, 0, 0),
    "pattern_totals": (0, 0, 0, None, None),
    "first_attempt_success": (0, 0, None),
    "overcommitment_frequency": (None, None, None),
    "peak_eviction_correlation": (None, None),
    "users_with_errors": (0, 0, None),
    "value_purchase_correlation": (None, 0),
}

NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith(("_", "write"))
    and list(inspect.signature(fn).parameters) == ["spark", "trace_dir"]
)


@pytest.fixture(scope="module")
def empty_trace(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-trace"))
    for name, schema in {**S.TABLES, "events": ACTIVITY_EVENTS}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_empty_trace(spark, empty_trace, name):
    rows = getattr(jobs, name)(spark, empty_trace).collect()
    if name in ONE_ROW:
        assert [tuple(r) for r in rows] == [ONE_ROW[name]]
    elif name == "killed_or_evicted_share":
        assert sorted(tuple(r) for r in rows) == [("jobs", 0, 0, 0.0), ("tasks", 0, 0, 0.0)]
    elif name == "event_counts_rollup":
        assert [tuple(r) for r in rows] == [("all", None, None, 0, 0)]
    elif name == "request_usage_correlation":
        assert sorted(tuple(r) for r in rows) == [(r, 0, None, None) for r in ("cpu", "disk", "memory")]
    elif name == "rightsizing_effect":
        assert sorted(tuple(r) for r in rows) == [(s, None, None, None, 0.0, 0.0) for s in ("as_recommended", "as_requested")]
    elif name == "trace_analysis_run":
        assert len(rows) > 10
    else:
        assert rows == []
