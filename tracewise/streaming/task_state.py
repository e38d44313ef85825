"""Machine loads, task states and attempts, kept up to date from the task event stream.

Task events can arrive late and out of order, so a task's result cannot be
advanced from its last row alone.  A streaming aggregation keeps each task's
events, tens of them, in Spark's state store on local disk.  Every micro-batch
gives the tasks that it touched with all their events so far; the same
expressions as in the batch analyses derive their results, which replace the
tasks' earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracewise.config import keep_state_on_disk
from tracewise.functions.ordering import order_key, task_order
from tracewise.operators.events import latest_per_key
from tracewise.plans import attempts, resources
from tracewise.schema import ENDINGS, SCHEDULE, SUBMIT, TASK_KEY, UPDATE_PENDING, UPDATE_RUNNING
from tracewise.streaming.partials import read_partials, start_partials


class TaskResult(NamedTuple):
    """A table derived from tasks' events, one row per task and ``part`` of it."""

    derive: Callable[[DataFrame], DataFrame]
    part: tuple[str, ...]
    values: dict[str, str]  # columns and their types
    repeats: bool = False  # whether exact repeated events count

    @property
    def keys(self) -> list[str]:
        return [*TASK_KEY, *self.part]

    @property
    def schema(self) -> str:
        types = {**dict.fromkeys(TASK_KEY, "long"), **self.values, "version": "long"}
        return ", ".join(f"{name} {kind}" for name, kind in types.items())

    def latest(self, versions: DataFrame) -> DataFrame:
        """The rows of each task's latest batch; a task never loses a part."""
        values = [c for c in self.values if c not in self.part]
        return latest_per_key(versions, self.keys, [F.col("version")], [*values, "version"])


def _loads(events: DataFrame) -> DataFrame:
    """What each task adds to the requested load of each machine that it has events on."""
    return resources.request_deltas(events).filter("machine_id IS NOT NULL").groupBy(*TASK_KEY, "machine_id").agg(
        F.sum("_d_cpu").cast("decimal(38,18)").alias("cpu_load"), F.sum("_d_mem").cast("decimal(38,18)").alias("memory_load"),
        F.count(F.lit(1)).alias("events"))


def _states(events: DataFrame) -> DataFrame:
    """Each task's last event and what it says about the task, its last machine, and its schedules."""
    order, code = order_key(task_order()), F.col("_last.event_type")
    state = F.when(code.isin(SUBMIT, UPDATE_PENDING), "pending").when(code.isin(SCHEDULE, UPDATE_RUNNING), "running").when(
        code.isin(*ENDINGS), "dead")
    return events.groupBy(*TASK_KEY).agg(
        F.max_by(F.struct("time_us", "event_type"), order).alias("_last"),
        F.max_by("machine_id", F.when(F.col("machine_id").isNotNull(), order)).alias("machine_id"),
        F.count_if(F.col("event_type") == SCHEDULE).alias("schedules"),
    ).select(*TASK_KEY, F.col("_last.time_us").alias("last_time_us"), code.alias("last_event_type"), state.alias("state"),
             "machine_id", "schedules")


LOADS = TaskResult(_loads, ("machine_id",), {
    "machine_id": "long", "cpu_load": "decimal(38,18)", "memory_load": "decimal(38,18)", "events": "long"}, repeats=True)
STATES = TaskResult(_states, (), {
    "last_time_us": "long", "last_event_type": "int", "state": "string", "machine_id": "long", "schedules": "long"})
ATTEMPTS = TaskResult(attempts.task_attempts, ("attempt",), {
    "attempt": "int", "machine_id": "long", "schedule_us": "long", "end_us": "long", "end_type": "int", "runtime_us": "long"})


def _start(result: TaskResult, stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    keep_state_on_disk(stream.sparkSession)
    event = F.struct(*[c for c in stream.columns if c not in TASK_KEY])
    held = (F.collect_list if result.repeats else F.collect_set)(event)
    known = stream.filter("job_id IS NOT NULL AND task_index IS NOT NULL").groupBy(*TASK_KEY).agg(held.alias("_events"))

    def changed(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = result.derive(batch.select(*TASK_KEY, F.inline("_events")))
        return rows.select(*TASK_KEY, *result.values, F.lit(batch_id).cast("long").alias("version"))

    return start_partials(known, changed, result.latest, target, checkpoint, output_mode="update", **trigger)


def _read(result: TaskResult, spark: SparkSession, target: str) -> DataFrame:
    return result.latest(read_partials(spark, target, result.schema)).select(*TASK_KEY, *result.values)


def start_machine_load(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Maintain the CPU and memory requested on each machine; repeated events count."""
    return _start(LOADS, stream, target, checkpoint, **trigger)


def machine_load(spark: SparkSession, target: str) -> DataFrame:
    """Current requested load per machine: the sum of what its tasks add to it."""
    return _read(LOADS, spark, target).groupBy("machine_id").agg(
        F.sum("cpu_load").cast("double").alias("cpu_load"), F.sum("memory_load").cast("double").alias("memory_load"),
        F.sum("events").alias("events"))


def start_task_state(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Maintain every task's current state, machine and schedule count; repeats are ignored."""
    return _start(STATES, stream, target, checkpoint, **trigger)


def task_state(spark: SparkSession, target: str) -> DataFrame:
    """Current task states."""
    return _read(STATES, spark, target)


def start_task_attempts(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Turn task events into attempt records, written again whenever late events change them."""
    return _start(ATTEMPTS, stream, target, checkpoint, **trigger)


def task_attempts(spark: SparkSession, target: str) -> DataFrame:
    """Current attempts, open ones included."""
    return _read(ATTEMPTS, spark, target)
