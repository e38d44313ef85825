"""Interleaving sources so that every stretch of the mixture holds their target weights.

Each source's documents form blocks.  With weight w, block i of a source may
not start before slot i/w and must be placed by slot (i+1)/w; the earliest
deadline among the blocks that may start goes next (proportionate fairness).
So a source is always less than one block away from its exact share.

Tasks work this out for the cycles of slots that their documents are in.  What
every source has had when a cycle begins follows from the exact weights alone:
its share rounded down, and one block more for as many sources as slots are
left, earliest deadlines first, as far as these blocks fit in before.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracewise.llm.ranks import number_rows

CYCLE = 1000  # slots
BLOCK = 16  # documents
LEAST = 1e-9  # of all weights together: a source's least weight, so that positions stay whole numbers of 64 bits


class Plan:
    """The slots of every source's blocks; sources go by their place in the list of weights."""

    def __init__(self, weights: list[float], cycle: int = CYCLE):
        least = math.fsum(weights) * LEAST
        exact = [Fraction(max(w, least)) for w in weights]
        unit = math.lcm(*[w.denominator for w in exact])
        self.parts = [int(w * unit) for w in exact]  # weights as whole numbers, without rounding
        self.total, self.cycle = sum(self.parts), cycle
        self.before = lru_cache(maxsize=4096)(self._before)
        self.turns = lru_cache(maxsize=256)(self._turns)

    def release(self, source: int, block: int) -> int:
        return block * self.total // self.parts[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.total // self.parts[source])

    def _before(self, number: int) -> list[int]:
        """How many blocks each source has had when cycle ``number`` begins."""
        now = number * self.cycle
        had = [p * now // self.total for p in self.parts]
        left = now - sum(had)
        begun = sorted((self.deadline(i, had[i]), i) for i, p in enumerate(self.parts) if p * now % self.total)
        # Slots from a release on that blocks due by now do not need.
        room = {t: now - t - sum(max(0, n + p * -t // self.total) for n, p in zip(had, self.parts))
                for t in {self.release(i, had[i]) for _, i in begun}}
        for _, i in begun if left else []:
            since = [t for t in room if t <= self.release(i, had[i])]
            if left and all(room[t] for t in since):
                room |= {t: room[t] - 1 for t in since}
                had[i] += 1
                left -= 1
        return had

    def _turns(self, number: int) -> dict[int, list[int]]:
        """Each source's slots in one cycle, by earliest deadline among released blocks."""
        first, start, stop = number * self.cycle, self.before(number), self.before(number + 1)
        waiting = [(self.release(i, block), i, block) for i, block in enumerate(start) if block < stop[i]]
        ready: list[tuple[int, int, int]] = []
        turns: dict[int, list[int]] = {}
        heapq.heapify(waiting)
        for slot in range(self.cycle):
            while waiting and waiting[0][0] <= first + slot:
                _, i, block = heapq.heappop(waiting)
                heapq.heappush(ready, (min(self.deadline(i, block), first + self.cycle), i, block))
            _, i, block = heapq.heappop(ready)
            turns.setdefault(i, []).append(slot)
            if block + 1 < stop[i]:
                heapq.heappush(waiting, (self.release(i, block + 1), i, block + 1))
        return turns

    def slot(self, source: int, block: int) -> int:
        number = self.release(source, block) // self.cycle
        while self.before(number + 1)[source] <= block:
            number += 1
        while self.before(number)[source] > block:
            number -= 1
        return number * self.cycle + self.turns(number)[source][block - self.before(number)[source]]


@lru_cache(maxsize=2)
def _plan(weights: tuple[float, ...], cycle: int) -> Plan:
    """One plan per mixture and worker, with the cycles it remembers."""
    return Plan(list(weights), cycle)


def slot_of(source: Column, block: Column, weights: list[float], cycle: int) -> Column:
    """The slot of a source's block, as a column."""
    weights = tuple(weights)

    @arrow_udf("long")
    def slots(sources: pa.Array, blocks: pa.Array) -> pa.Array:
        plan, pairs = _plan(weights, cycle), list(zip(sources.to_pylist(), blocks.to_pylist()))
        known = {pair: plan.slot(*pair) for pair in sorted(set(pairs), key=lambda p: plan.release(*p))}
        return pa.array([known[pair] for pair in pairs], pa.int64())

    return slots(source, block)


def tempered_weights(counts: dict, exponent: float = 0.7) -> dict:
    """Target weights between the natural shares (exponent 1) and equal ones (0): small sources come up more often."""
    return {source: n**exponent for source, n in counts.items()}


def mix_sources(documents: DataFrame, weights: dict | None = None, *, block: int = BLOCK, cycle: int = CYCLE) -> DataFrame:
    """``documents`` with ``slot`` and ``position``: reading by position gives the mixture.

    Columns of these names that ``documents`` may have are replaced.

    ``weights`` maps sources to target weights of any scale; by default they
    are tempered from the sources' sizes.  Sources that it lacks share the
    least weight given.  A null source is a source of its own.  No document is
    dropped or repeated: once a source has run out, its later slots stay
    empty and the others go on in their proportions.  Which documents of a
    source come first depends on their ids only.  Only one row per source
    passes through the Spark driver.
    """
    spark = documents.sparkSession
    counts = {r[0]: r[1] for r in documents.groupBy("source").count().collect()}
    given = dict(weights or tempered_weights(counts))
    given = {s: given.get(s, min(given.values())) for s in counts}
    order = sorted(given, key=str)
    sources = spark.createDataFrame([(s, i) for i, s in enumerate(order)], "_of string, _index long")
    packed = documents.select("source", "doc_id", F.struct(*documents.columns).alias("_row"))  # so no name can clash
    numbered = number_rows(packed, ["source"], F.xxhash64("doc_id"), "_number")
    placed = numbered.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_of"))).withColumn(
        "_slot", slot_of(F.col("_index"), F.floor(F.col("_number") / block), [given[s] for s in order], cycle))
    slot = F.col("_slot")
    return placed.select(
        *[F.col("_row")[c].alias(c) for c in documents.columns if c not in ("slot", "position")],
        slot.alias("slot"), (slot * block + F.col("_number") % block).alias("position")
    )
