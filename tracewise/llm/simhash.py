"""Near-duplicate documents by SimHash fingerprints, with vantage-point trees for the search.

Fingerprints are partitioned into shards by their Hamming distance on a part
of their bits: of six blocks of bits, two fingerprints that differ in at most
four bits agree on at least two blocks whole.  Every fingerprint goes to the
15 shards of its pairs of blocks, so each close pair meets in one of them and
none is missed.  Within a shard a vantage-point tree prunes branches by the
triangle inequality.  (Over all 64 bits at once distances of unlike texts
cluster around 32, and a tree alone would prune next to nothing.)
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracewise.operators.graph import component_links
from tracewise.sources.paths import materialize

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
_SEED = 42
_LEAF = 64
# A shard with more fingerprints is dealt into parts, and every two parts meet in a task of their own.
PART = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is 1 if it is in over half of the shingles' XXH64 hashes.

    A-Z count as small letters; words are what stands between ASCII white
    space; shingles are runs of words joined by a space, repeats included.
    A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    stops, begins = ends[size - 1:].tolist(), starts[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(begins, stops)], ">u8").view(np.uint8)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 8 << 14):
        ones += np.unpackbits(hashes[low:low + (8 << 14)].reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(begins)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a column, as a signed long; null texts count as empty."""

    @arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text)


class VantageTree:
    """Distinct 64-bit fingerprints, split again and again by distance to one of them."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.left = np.ones(len(points), bool)  # not yet taken
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, own: np.ndarray):
        if len(own) > _LEAF:
            vantage = self.points[own[0]]
            distance = np.bitwise_count(self.points[own] ^ vantage)
            radius = int(np.median(distance))
            inner = distance <= radius
            if not inner.all():
                return vantage, radius, self._grow(own[inner]), self._grow(own[~inner])
        return own

    def take_near(self, point: np.uint64, reach: int) -> np.ndarray:
        """Positions of the points within ``reach`` that no earlier call returned."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                vantage, radius, inner, outer = node
                distance = int(np.bitwise_count(point ^ vantage))
                if distance <= radius + reach:
                    open_nodes.append(inner)
                if distance > radius - reach:
                    open_nodes.append(outer)
                continue
            node = node[self.left[node]]
            found.append(node[np.bitwise_count(self.points[node] ^ point) <= reach])
        near = np.concatenate(found)
        self.left[near] = False
        return near


def shard_links(points: np.ndarray, reach: int = MAX_DISTANCE) -> list[tuple[np.uint64, np.uint64]]:
    """Links between points within ``reach`` that connect all such points: one less than each group has members."""
    tree, links = VantageTree(points), []
    for start in range(len(points)):
        if not tree.left[start]:
            continue
        tree.left[start] = False
        frontier = [start]
        while frontier:
            here = frontier.pop()
            for near in tree.take_near(points[here], reach).tolist():
                links.append((points[here], points[near]))
                frontier.append(near)
    return links


def _link_shards(reach: int):
    """Links of all shards of a partition whose rows (``shard``, ``print``) are sorted by shard."""

    def emit(pairs: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.uint64).view(np.int64)) for x in pairs], ["src", "dst"])

    def of(shard: np.ndarray, point: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        size = np.diff(np.append(edge, len(shard)))
        room = np.repeat(np.where(size <= _LEAF, edge + size, 0), size)  # end of the row's shard, if it is a small one
        at = np.arange(len(shard))
        for step in range(1, int(size[size <= _LEAF].max(initial=1))):
            first = at[at + step < room]
            close = first[np.bitwise_count(point[first] ^ point[first + step]) <= reach]
            if len(close):
                yield emit((point[close], point[close + step]))
        for low, count in zip(edge[size > _LEAF], size[size > _LEAF]):
            links = shard_links(np.unique(point[low:low + count]), reach)
            if links:
                yield emit(tuple(np.array(links, np.uint64).T))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, point = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column(0).to_numpy()])
            point = np.concatenate([point, batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(shard == shard[-1], True)) if len(shard) else 0
            if last:
                yield from of(shard[:last], point[:last])
                shard, point = shard[last:], point[last:]
        if len(shard):
            yield from of(shard, point)

    return link


def _masks(reach: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``reach`` agree on at least one: pairs of reach + 2 blocks."""
    bounds = [64 * i // (reach + 2) for i in range(reach + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def near_links(prints: DataFrame, reach: int = MAX_DISTANCE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``reach`` bits of each other.

    ``prints`` has one column, ``print``, of distinct longs.  No shard's pairs
    are listed: its links form trees.
    """
    masks = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(reach))])
    sharded = prints.select("print", F.explode(masks).alias("shard"))
    large = sharded.groupBy("shard").count().filter(F.col("count") > PART).select(
        F.col("shard").alias("_large"), F.ceil(F.col("count") / (PART // 2)).cast("int").alias("_parts"))
    joined = sharded.join(large, F.col("shard") == F.col("_large"), "left")
    part = F.pmod(F.xxhash64("print"), F.col("_parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("_parts") - 1), lambda other: F.xxhash64("shard", F.least(part, other), F.greatest(part, other)))
    dealt = joined.select(F.explode(F.when(F.col("_parts").isNull(), F.array("shard")).otherwise(meetings)).alias("shard"), "print")
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(_link_shards(reach), "src long, dst long")


def _components(documents: DataFrame, reach: int, shingle_words: int) -> DataFrame:
    """Every document's id, text hash and fingerprint, with its component's root and smallest id."""
    printed = materialize(documents.select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        simhash(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = printed.groupBy("print").agg(F.min("doc_id").alias("_first"))
    links = component_links(near_links(prints.select("print"), reach))
    rooted = prints.join(links, F.col("print") == F.col("src"), "left").select(
        "print", "_first", F.coalesce("dst", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    components = rooted.join(lowest, "root").select(F.col("print").alias("_print"), "root", "component_id")
    return printed.join(components, F.col("print") == F.col("_print")).drop("_print")


def near_duplicates(documents: DataFrame, *, reach: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``reach`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  One row per row of ``documents``.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Only ``doc_id`` and ``text``
    are read.  Equal fingerprints are one vertex, however many documents
    share them.
    """
    return _components(documents, reach, shingle_words).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, *, reach: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one document of each group of near duplicates: the one with the smallest id.

    All columns are kept.  Of rows with equal id and text one stays; a
    document without an id stays only if no document of its group has one.
    """
    kept = _components(documents, reach, shingle_words).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("_none"), F.col("doc_id"), F.col("text_hash"))).alias("_k")
    ).select(F.col("_k.doc_id").alias("_kept_id"), F.col("_k.text_hash").alias("_kept_hash"))
    packed = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_hash"),
                              F.struct(*documents.columns).alias("_row"))  # so no name can clash
    stays = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_hash"))
    return packed.join(kept, stays, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select("_row.*")
