"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of their projection
on a random direction.  Vectors close to a split go to both sides, so near
neighbours seldom part, and a pair that one tree parts is found by another.
Within the leaves every pair is compared exactly, so no false link is reported.

All tasks know the upper splits, whose size is limited.  Where a table is so
large that their leaves hold too many vectors, each leaf is split further on a
sample of its own, by trees that only the tasks with its vectors read.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import count as numbers_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.graph import component_links
from tracewise.sources.paths import materialize

TREES = 8
LEAF = 512  # vectors a leaf should hold
SPILL = 0.02  # distance from a split within which vectors go to both sides; vectors have length 1
SAMPLE = 50_000  # vectors that the upper splits are fitted on
FOREST = 64 << 20  # bytes that the upper splits may take, about
FIT = 8  # sampled vectors that a leaf needs, so that its edges lie well
INNER = 8192  # vectors of a leaf that its further splits are fitted on, about
_INNER_LEAVES = 1 << 14  # more than a leaf can be split into at once
_STREAM = 1 << 18  # vectors of a leaf that one task splits further, about
# A leaf that holds more (vectors too alike to split) is dealt into parts, and every two parts meet in a task.
PART = 4096
_ROWS = 512  # rows of a similarity matrix made at once


class Split(NamedTuple):
    """Where a tree parts its vectors: below and above ``middle`` along ``direction``."""

    direction: np.ndarray
    middle: float
    below: Split | int
    above: Split | int


def grow(sample: np.ndarray, leaf: float, random: np.random.Generator, numbers: Iterator[int]) -> Split | int:
    """A tree over unit vectors whose leaves hold about ``leaf`` of the sample; leaves are numbers.

    A split runs where fewest vectors lie close to it.  A group too alike to
    be split without sending a quarter of it both ways stays one leaf.
    """
    if len(sample) <= max(leaf, 2):
        return next(numbers)
    for _ in range(5):
        direction = random.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = np.sort(sample @ direction)
        middles = np.quantile(along, np.linspace(0.3, 0.7, 21))
        close = np.searchsorted(along, middles + SPILL) - np.searchsorted(along, middles - SPILL)
        if close.min() <= len(sample) / 4:
            middle = float(middles[close.argmin()])
            along = sample @ direction
            return Split(direction, middle, grow(sample[along < middle + SPILL], leaf, random, numbers),
                         grow(sample[along >= middle - SPILL], leaf, random, numbers))
    return next(numbers)


def leaves_of(tree: Split | int, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves and the rows of the vectors that reach them; a vector can reach several."""
    ahead = [(tree, np.arange(len(vectors)))]
    while ahead:
        node, rows = ahead.pop()
        if not isinstance(node, Split):
            yield node, rows
            continue
        along = vectors[rows] @ node.direction
        ahead += [(node.below, rows[along < node.middle + SPILL]), (node.above, rows[along >= node.middle - SPILL])]


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare(vectors: np.ndarray, weight: np.ndarray, leaves: np.ndarray, here: int, part: np.ndarray, least: float):
    """Linked weight of each vector of a leaf, and the first vector that its links lead to.

    Pairs that share a lower-numbered leaf are linked but not counted: that
    leaf counts them.  With two parts only pairs across them are compared.
    """
    n = len(vectors)
    unit, linked = _unit(vectors), np.zeros((n, n), bool)
    crossing = part.min() != part.max()
    for low in range(0, n, _ROWS):
        rows = slice(low, min(low + _ROWS, n))
        close = unit[rows] @ unit.T >= least
        close[np.arange(rows.stop - low), np.arange(low, rows.stop)] = False
        if crossing:
            close &= part[rows, None] != part
        linked[rows] = close
    count, first = np.zeros(n, np.int64), np.arange(n)
    # Most vectors of a leaf have no link and need no further look. Rounding can show a link from one side only.
    near = np.flatnonzero(linked.any(0) | linked.any(1))
    if len(near):
        linked = linked[np.ix_(near, near)]
        count[near] = _new_weight(linked, weight[near], leaves[near], here)
        first[near] = near[_first_linked(linked)]
    return count, first


def _new_weight(linked: np.ndarray, weight: np.ndarray, leaves: np.ndarray, here: int) -> np.ndarray:
    """Weight that each vector is linked to, without pairs that share a leaf with a number below ``here``."""
    lower = (leaves >= 0) & (leaves < here)
    earlier, column = np.unique(leaves[lower], return_inverse=True)
    member = np.zeros((len(leaves), len(earlier)), np.float32)
    member[np.nonzero(lower)[0], column] = 1
    count = np.zeros(len(leaves), np.int64)
    for low in range(0, len(leaves), _ROWS):
        rows = slice(low, low + _ROWS)
        count[rows] = (linked[rows] & (member[rows] @ member.T == 0)) @ weight
    return count


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """The lowest row that links lead to from each row."""
    n = len(linked)
    first = np.arange(n)
    while True:
        lower = np.minimum(first, np.where(linked, first, n).min(1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _padded(lists: pa.ListArray) -> np.ndarray:
    """Lists of whole numbers as rows of equal length, filled up with -1."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.full((len(lists), sizes.max()), -1, np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _compare_leaves(least: float):
    """Compare the leaves of a partition whose rows are sorted by ``task``."""

    def of(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids = rows["id"].to_numpy()
        count, first = compare(_matrix(rows["vector"].chunk(0)), rows["copies"].to_numpy(), _padded(rows["leaves"].chunk(0)),
                               rows["leaf"][0].as_py(), rows["part"].to_numpy(), least)
        some = (count > 0) | (first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(ids[first[some]]), pa.array(count[some])], ["src", "dst", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            task = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.append(True, task[1:] != task[:-1])) if len(task) else []
            for low, high in zip(edges, [*edges[1:], len(task)]):
                if held and held[-1].column(0)[0].as_py() != task[low]:
                    yield of(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(low, high - low))
        if held:
            yield of(pa.Table.from_batches(held))

    return run


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _forest(vectors: DataFrame, rows: int, trees: int) -> tuple[list[Split | int], float]:
    """All trees, fitted on a sample of at most SAMPLE vectors chosen by hash, and how many vectors their leaves hold."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    known = _unit(_matrix(sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample))
    # Spilled vectors make for some four times as many splits as there would be without.
    leaf = max(LEAF * len(known) / rows, FIT, 4 * trees * known.nbytes / FOREST)
    numbers, random = iter(range(1 << 62)), np.random.default_rng(5)
    return [grow(known, leaf, random, numbers) for _ in range(trees)], leaf * rows / len(known)


def _grow_within(wanted: int):
    """Grow a tree for each leaf, with leaves of ``wanted`` vectors, from its sampled vectors; they come sorted by leaf."""

    def grown(leaf: int, size: int, held: list[np.ndarray]) -> pa.RecordBatch:
        known = _unit(np.concatenate(held))
        tree = grow(known, max(wanted * len(known) / size, FIT), np.random.default_rng(leaf), numbers_from())
        return pa.RecordBatch.from_arrays([pa.array([leaf], pa.int64()), pa.array([pickle.dumps(tree)], pa.binary())], ["leaf", "tree"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, size, held = -1, 0, []
        for batch in batches:
            of = batch["leaf"].to_numpy()
            edges = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else []
            for low, high in zip(edges, [*edges[1:], len(of)]):
                if held and leaf != of[low]:
                    yield grown(leaf, size, held)
                    held = []
                leaf, size = int(of[low]), batch["size"][int(low)].as_py()
                held.append(_matrix(batch["vector"].slice(low, high - low)))
        if held:
            yield grown(leaf, size, held)

    return run


def _place_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The new leaves of vectors, which come sorted by leaf, each leaf's tree before its vectors."""
    tree = 0
    for batch in batches:
        leaf, trees = batch["leaf"].to_numpy(), batch["tree"]
        starts = np.flatnonzero(trees.is_valid().to_numpy(zero_copy_only=False))
        for low, high in zip([0, *starts], [*starts, len(leaf)]):
            if low < high and trees[int(low)].is_valid:
                tree, low = pickle.loads(trees[int(low)].as_py()), low + 1
            if low == high:
                continue
            ids = batch["id"].slice(low, high - low).to_numpy()
            for number, rows in leaves_of(tree, _unit(_matrix(batch["vector"].slice(low, high - low)))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(np.full(len(rows), leaf[low] * _INNER_LEAVES + number))], ["id", "leaf"])


def _split_leaves(placed: DataFrame) -> DataFrame:
    """``placed`` with every leaf split further by a tree fitted on a sample of its vectors.

    A leaf's tree goes only to the tasks that hold its vectors, and a leaf of
    many vectors is dealt to several tasks.
    """
    inside = placed.select("id", "vector", F.explode("leaves").alias("leaf"))
    sizes = inside.groupBy("leaf").agg(F.count(F.lit(1)).alias("size"))
    parts = F.ceil(F.col("size") / _STREAM).cast("int")
    inside = materialize(inside.join(sizes, "leaf").withColumn("part", F.pmod("id", parts).cast("int")), "leaf-vectors")
    chosen = F.pmod(F.xxhash64("id", "leaf"), "size") < INNER
    trees = materialize(inside.filter(chosen).select("leaf", "size", "vector").repartition("leaf").sortWithinPartitions("leaf").mapInArrow(
        _grow_within(LEAF), "leaf long, tree binary"), "leaf-trees")
    first = trees.join(sizes, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "tree", F.lit(None).cast("long").alias("id"),
        F.lit(None).cast(inside.schema["vector"].dataType).alias("vector"))
    rows = first.unionByName(inside.select("leaf", "part", F.lit(None).cast("binary").alias("tree"), "id", "vector"))
    found = rows.repartition("leaf", "part").sortWithinPartitions("leaf", "part", F.col("tree").isNull()).mapInArrow(
        _place_within, "id long, leaf long")
    leaves = found.groupBy("id").agg(F.collect_list("leaf").alias("leaves"))  # some tens for each vector
    return placed.drop("leaves").join(leaves, "id")


def near_vectors(embeddings: DataFrame, *, least: float = 0.9, trees: int = TREES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings``.

    Vectors with a cosine of at least ``least``, in double precision, are
    linked.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links lead to, and the row whose
    id that is is ``kept``.  Vectors that are null, zero or hold a null or
    non-finite component link with nothing, and vectors of different lengths
    do not link with each other.  Equal vectors are compared as one.  Only
    ``vec_id`` and ``embedding`` are read.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    good = rows.filter(usable("vector"))
    distinct = materialize(good.groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("id", F.xxhash64("vector")), "vectors")
    found = None
    for size, count in sorted(distinct.groupBy(F.size("vector")).count().collect()):
        links = _leaf_links(distinct.filter(F.size("vector") == size), count, least, trees)
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = spark.createDataFrame([], "src long, dst long, links long")
    found = materialize(found, "vector-links")
    counted = found.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    roots = component_links(found.select("src", "dst")).withColumnsRenamed({"src": "id", "dst": "root"})
    placed = distinct.join(counted, "id", "left").join(roots, "id", "left").select(
        "id", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    result = placed.join(lowest, "root").select("id", "vector", "n_links", "component_id")
    # The id tells nearly all vectors apart, so sorting for the join seldom compares their components.
    linked = good.withColumn("id", F.xxhash64("vector")).join(result, ["id", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable("vector")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _leaf_links(vectors: DataFrame, count: int, least: float, trees: int) -> DataFrame:
    """Links between vectors of one length: ``src``, a vector it is connected to, and the weight of new links."""
    upper, held = _forest(vectors, count, trees)
    forest = vectors.sparkSession.sparkContext.broadcast(upper)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            unit, reached = _unit(_matrix(batch.column(2))), [[] for _ in range(batch.num_rows)]
            for tree in forest.value:
                for leaf, rows in leaves_of(tree, unit):
                    for row in rows.tolist():
                        reached[row].append(leaf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reached, pa.list_(pa.int64()))],
                                             ["id", "copies", "vector", "leaves"])

    placed = vectors.select("id", "copies", "vector").mapInArrow(
        place, vectors.select("id", "copies", "vector", F.array(F.lit(0).cast("long")).alias("leaves")).schema)
    while held > 2 * LEAF:
        placed = _split_leaves(materialize(placed, "placed-vectors"))
        held *= FIT / INNER
    inside = placed.withColumn("leaf", F.explode("leaves"))
    large = inside.groupBy("leaf").count().filter(F.col("count") > PART).select(
        F.col("leaf").alias("_large"), F.ceil(F.col("count") / (PART // 2)).cast("int").alias("_parts"))
    part = F.pmod("id", F.coalesce("_parts", F.lit(1))).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1), lambda other: F.xxhash64(
        "leaf", F.least(part, other), F.greatest(part, other)))
    return (
        inside.join(F.broadcast(large), F.col("leaf") == F.col("_large"), "left")  # a few of the forest's leaves
        .select(F.explode(tasks).alias("task"), "leaf", part.alias("part"), "id", "copies", "vector", "leaves")
        .repartition("task").sortWithinPartitions("task").mapInArrow(_compare_leaves(least), "src long, dst long, links long")
    )
