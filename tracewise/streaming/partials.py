"""Results kept up to date by micro-batches, exactly once and without rewriting them.

Each micro-batch writes its rows to ``<target>/batch_id=<n>``; a replayed
batch (after a failure or restart) overwrites its own folder, so nothing
counts twice.  The current result is a merge of all batches, and a row may
arrive however late.  Every so many batches the merged rows are written as
``<target>/through_id=<n>``, and readers start from the latest such snapshot:
what they read grows with the result, not with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracewise.sources.paths import exists, folders_in, remove_own

COMPACT_EVERY = 50  # batches


def start_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame, int], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    *,
    output_mode: str = "append",
    compact_every: int = COMPACT_EVERY,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query writing ``partial(batch, batch_id)`` for every micro-batch under ``target``.

    ``merge`` combines rows of several batches into fewer of the same columns,
    in any order.  Progress is recorded in ``checkpoint``; restarting with the
    same folders resumes after the last committed batch.  With
    ``available_now`` the query processes everything present and stops;
    otherwise it runs on a ``processing_time`` trigger.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch_id={batch_id}"
        partial(batch, batch_id).write.mode("overwrite").parquet(path)
        made.append(path)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, target, merge, batch_id)
            # Readers may still be at what the snapshot before this one replaced; older folders of this run can go.
            old = [p for p in made if int(p.rsplit("=", 1)[1]) <= batch_id - compact_every]
            for p in old:
                remove_own(batch.sparkSession, p)
            made[:] = [p for p in made if p not in old]

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _finished(spark: SparkSession, target: str, kind: str) -> dict[int, str]:
    """Wholly written folders of a kind by their batch number."""
    found = {int(p.rsplit("=", 1)[1]): p for p in folders_in(spark, target) if f"/{kind}=" in p}
    return {n: p for n, p in found.items() if exists(spark, f"{p}/_SUCCESS")}


def compact(spark: SparkSession, target: str, merge: Callable[[DataFrame], DataFrame], through: int) -> None:
    """Write the merged rows of all batches up to ``through`` as one snapshot, unless it is there."""
    if through not in _finished(spark, target, "through_id"):
        paths = _current(spark, target, through)
        merge(spark.read.parquet(*paths)).write.mode("overwrite").parquet(f"{target}/through_id={through}")


def _current(spark: SparkSession, target: str, through: int | None = None) -> list[str]:
    """The latest snapshot and the batches after it, up to batch ``through``."""
    snapshots, batches = (_finished(spark, target, kind) for kind in ("through_id", "batch_id"))
    last = max((n for n in snapshots if through is None or n <= through), default=-1)
    later = [p for n, p in sorted(batches.items()) if n > last and (through is None or n <= through)]
    return [*([snapshots[last]] if last in snapshots else []), *later]


def read_partials(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows to merge for the current result; none before the first batch."""
    paths = _current(spark, target)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
