"""Physical plans of the batch analyses: JVM-only, no cartesian products, no round-robin shuffles."""

from __future__ import annotations

import inspect

import pytest

from tests.support import trace_dir
from tracewise import jobs

NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith(("_", "write"))
    and list(inspect.signature(fn).parameters) == ["spark", "trace_dir"] and name != "trace_analysis_run"
)

FORBIDDEN = ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin", "RoundRobinPartitioning")


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_without_pairs(spark, name):
    df = getattr(jobs, name)(spark, trace_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [word for word in FORBIDDEN if word in plan]
    assert not found, f"{name}: {found}"
