"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Equal texts form a group.  Large groups are dealt out first, each to the shard
with the least so far.  Then the smallest capacity is searched with which the
others, in a fixed order, fit the room that is left: for a capacity, shards are
filled greedily one after the other.  The search never looks at
single groups where it need not.  It works on sums over ranges of the order,
and asks Spark for finer sums only where a cut can still fall.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.ranks import number_rows
from tracewise.sources.paths import discard, materialize

FIRST_BITS, FINER_BITS = 12, 6
LARGE = 1 / 256  # of an even share: groups from this size on are dealt out one by one


class Range(NamedTuple):
    """Groups whose order key starts with the ``bits`` highest bits ``prefix``."""

    start: int  # the least key of the range
    bits: int
    bytes: int
    groups: int


def _sums(groups: DataFrame, bits: int, within: list[Range] | None = None) -> list[Range]:
    """Bytes and numbers of groups per key range, over all groups or those in ``within``."""
    if within:
        starts = groups.sparkSession.createDataFrame(
            [(r.start >> (64 - r.bits),) for r in within], "_p long")
        groups = groups.join(F.broadcast(starts), F.shiftright("key", 64 - within[0].bits) == F.col("_p"), "left_semi")
    prefix = F.shiftright("key", 64 - bits).alias("p")
    found = groups.groupBy(prefix).agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n"), F.min("key").alias("k"))
    return [Range(r.k if r.n == 1 else r.p << (64 - bits), 64 if r.n == 1 else bits, r.b, r.n) for r in found.collect()]


def _fill(ends: list[int], capacity: int, taken: list[int], whole: bool, ranges: list[Range]) -> list[int]:
    """Where greedy shards of ``capacity``, of which some is ``taken``, end, in bytes.

    With ``whole``, ranges are not cut.  Otherwise a range of several groups
    can be cut at any byte, which is never worse than what its groups allow.
    """
    cuts, at = [], 0
    for used in taken:
        room = max(capacity - used, 0)
        place = bisect_right(ends, at + room)  # ranges that fit whole
        fits = ends[place - 1] if place else 0
        if not whole and place < len(ends) and ranges[place].groups > 1:
            fits = at + room
        at = max(at, fits)
        cuts.append(at)
    return cuts


def _least(ranges: list[Range], taken: list[int], whole: bool) -> int:
    """The smallest capacity with which greedy filling gets all ranges into the shards."""
    ends = list(accumulate(r.bytes for r in ranges))
    low, high = -(-ends[-1] // len(taken)), ends[-1] + min(taken)
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, taken, whole, ranges)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(groups: DataFrame, shards: int, taken: list[int] | None = None) -> list[int]:
    """First keys of the shards after the first, with the largest shard as small as possible.

    ``groups`` has one row per group: its order ``key`` (any long) and its
    ``bytes`` (over 0).  Ranges that a cut may fall in are split until they
    hold one group each; what reaches the Spark driver is some thousand sums.
    ``taken`` has the bytes that each shard holds already; a shard without
    room gets no keys, so that two cuts are the same.
    """
    taken = taken or [0] * shards
    ranges = sorted(_sums(groups, FIRST_BITS))
    if not ranges:
        return []
    while True:
        ends = list(accumulate(r.bytes for r in ranges))
        low, high = _least(ranges, taken, False), _least(ranges, taken, True)
        first, last = _fill(ends, low, taken, True, ranges), _fill(ends, high, taken, False, ranges)
        open_ranges = [
            r for r, end in zip(ranges, ends)
            if r.groups > 1 and any(a < end and end - r.bytes <= b for a, b in zip(first, last))
        ]
        if low == high or not open_ranges:
            cuts = _fill(ends, high, taken, True, ranges)[:-1]
            return [ranges[bisect_right(ends, c)].start for c in cuts if c < ends[-1]]
        coarsest = min(r.bits for r in open_ranges)
        chosen = [r for r in open_ranges if r.bits == coarsest]
        ranges = sorted(set(ranges) - set(chosen) | set(_sums(groups, min(coarsest + FINER_BITS, 64), chosen)))


def deal_large(large: list[tuple[int, int]], shards: int) -> tuple[list[tuple[int, int]], list[int]]:
    """The shard of each large group (key, bytes), largest first to the emptiest shard, and the bytes of every shard."""
    heap, placed = [(0, shard) for shard in range(shards)], []
    for key, size in sorted(large, key=lambda g: (-g[1], g[0])):
        used, shard = heap[0]
        heapq.heapreplace(heap, (used + size, shard))
        placed.append((key, shard))
    return placed, [used for used, _ in sorted(heap, key=lambda h: h[1])]


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end; a null text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_by_bytes(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Shards are near equal in bytes, equal texts share a shard (null counts as
    empty), and slots number a shard's documents from 0 without gaps.  A text
    repeated so often that its copies outweigh an even share fills a shard of
    its own, and the others share the rest evenly.  Texts are never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_key"))
    sized = materialize(sized, "sized-texts")
    groups = materialize(sized.groupBy(F.col("_key").alias("key")).agg(F.sum("size").alias("bytes")), "text-groups")
    least = (groups.agg(F.sum("bytes")).first()[0] or 0) / shards * LARGE
    large, taken = deal_large(groups.filter(F.col("bytes") >= least).select("key", "bytes").collect(), shards)
    cuts = minimax_cuts(groups.filter(F.col("bytes") < least), shards, taken)
    discard(groups)
    dealt = F.broadcast(sized.sparkSession.createDataFrame(large, "_large long, _shard int"))
    shard = sum(((F.col("_key") >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
    placed = sized.join(dealt, F.col("_key") == F.col("_large"), "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("_shard", shard).alias("shard"))
    return number_rows(placed, ["shard"], F.xxhash64("doc_id", "text_crc32"), "slot")


def byte_law(placed: DataFrame) -> DataFrame:
    """The placement with the law it follows: near-equal bytes; no shard count is built in, so none has grown."""
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
