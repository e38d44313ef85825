"""Results do not depend on the order or partitioning of the input rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_pandas, trace_dir
from tracewise.plans import attempts, machines, rescheduling, resources

CASES = {
    "maintenance_intervals": lambda me, te: machines.maintenance_intervals(me),
    "overcommitment_flags": lambda me, te: resources.overcommitment_flags(me, te),
    "task_outcomes": lambda me, te: rescheduling.task_outcomes(te),
    "reschedule_patterns": lambda me, te: rescheduling.reschedule_patterns(te),
    "task_attempts": lambda me, te: attempts.task_attempts(te),
    "task_capacity_asof": lambda me, te: resources.task_capacity_asof(te, me),
}


def _shuffled(df, seed: int, parts: int):
    return df.repartition(parts).withColumn("_k", F.rand(seed)).orderBy("_k").drop("_k")


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffled_input_gives_same_rows(spark, name):
    folder = trace_dir("odd")
    me = spark.read.parquet(f"{folder}/machine_events.parquet")
    te = spark.read.parquet(f"{folder}/task_events.parquet")
    plain = to_pandas(CASES[name](me, te))
    shuffled = to_pandas(CASES[name](_shuffled(me, 1, 3), _shuffled(te, 2, 5)))
    assert_same_rows(shuffled, plain)
