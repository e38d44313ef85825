"""The load kept from a stream does not depend on how its events are dealt into batches."""

from __future__ import annotations

from itertools import permutations

import pytest

from tracewise import schema as S
from tracewise.streaming import task_state
from tracewise.streaming.windows import read_stream


def _event(t, code, machine, cpu, task=0):
    row = dict.fromkeys(f.name for f in S.TASK_EVENTS.fields)
    row.update(time_us=t, job_id=1, task_index=task, event_type=code, machine_id=machine, cpu_request=cpu)
    return tuple(row.values())


LATE = [_event(1, 1, 5, 0.25), _event(3, 8, 7, 0.75), _event(2, 8, None, None)]
WITHOUT_REQUESTS = [_event(1, 1, 5, None), _event(2, 1, 5, None, task=1)]


def _load(spark, scratch, batches, **options):
    source, target, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for batch in batches:
        spark.createDataFrame(batch, S.TASK_EVENTS).coalesce(1).write.mode("append").parquet(f"{source}/piece=1")
        task_state.start_machine_load(read_stream(spark, source, S.TASK_EVENTS), target, checkpoint, **options).awaitTermination()
    return sorted(tuple(r) for r in task_state.machine_load(spark, target).collect())


@pytest.mark.parametrize("events", [LATE, WITHOUT_REQUESTS], ids=["late event", "no requests"])
def test_batches_do_not_change_the_load(spark, tmp_path, events):
    expected = _load(spark, tmp_path / "whole", [events])
    for i, order in enumerate(list(permutations(events))[:3]):
        assert _load(spark, tmp_path / str(i), [[e] for e in order]) == expected


def test_snapshots_do_not_change_the_load(spark, tmp_path):
    events = [*LATE, *WITHOUT_REQUESTS, _event(9, 4, 5, 0.25), _event(2, 4, 5, 0.125)]
    expected = _load(spark, tmp_path / "whole", [events])
    assert _load(spark, tmp_path / "pieces", [[e] for e in events], compact_every=2) == expected
    kept = {p.name for p in (tmp_path / "pieces" / "out").iterdir() if p.is_dir()}
    assert {"through_id=1", "through_id=3", "through_id=5"} <= kept
