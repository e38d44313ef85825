"""The best documents for each query text, by words in common, without scoring all documents.

Documents are sparse vectors of term scores, and tasks arrange theirs in trees
of balls.  A ball knows its centroid and how far its documents reach from it,
which bounds the score of every document inside.  For each query the most
promising ball is opened first, and the search ends when no ball left can beat
the documents found.  Bounds are rounded up and scores are whole numbers, so
the ranking is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.sources.paths import materialize

LEAF = 32  # documents
TREE = 8192  # documents; a tree's postings are bounded by POSTINGS as well
POSTINGS = 2_000_000
QUERY_BYTES = 8 << 20  # query texts searched for at once; more are searched for in blocks
_SKETCH = 64  # columns of the short vectors that documents are grouped by
_SAFE = 1 + 1e-9  # more than the rounding of any sum of bounds


def _folding() -> bytes:
    table = bytearray(b" " * 128) + bytearray(range(128, 256))
    for c in range(128):
        if chr(c).isalnum():
            table[c] = ord(chr(c).lower())
    return bytes(table)


_FOLDED = _folding()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters and digits, A-Z in lower case; signs outside ASCII count as letters."""
    return (text or b"").translate(_FOLDED).split()


class Postings(NamedTuple):
    """Documents and their terms: those of document i lie between ``starts[i]`` and ``starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray  # what a term adds to a document's score per unit of its weight

    def take(self, rows: np.ndarray) -> Postings:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        places = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Postings(self.ids[rows], starts, self.terms[places], self.values[places])


class Ball(NamedTuple):
    """Bounds on the documents between ``low`` and ``high``: none lies further from the centroid than ``radius``,
    nor further up along a term than ``reach``."""

    low: int
    high: int
    terms: np.ndarray
    centroid: np.ndarray
    reach: np.ndarray
    radius: float
    inside: tuple[Ball, ...]

    def most(self, weights: np.ndarray, length: float) -> float:
        """At least the score of every document inside, for a query of these weights and their Euclidean length."""
        own = weights[self.terms]
        return (own @ self.centroid + min(own @ self.reach, length * self.radius)) * _SAFE + 1


def _parted(points: np.ndarray) -> np.ndarray:
    """Two groups of near points: by the nearer of two far-off ones, or at the middle if one would hold nearly all."""
    one = points[((points - points.mean(0)) ** 2).sum(1).argmax()]
    apart = ((points - one) ** 2).sum(1)
    other = points[apart.argmax()]
    first = apart < ((points - other) ** 2).sum(1)
    if not len(points) / 8 <= first.sum() <= len(points) * 7 / 8:
        first = np.zeros(len(points), bool)
        first[np.argsort(points @ (one - other), kind="stable")[:len(points) // 2]] = True
    return first


def grow(found: Postings) -> tuple[Postings, Ball]:
    """A tree over some documents, and the documents in the order of its leaves."""
    spread = np.random.default_rng(9)
    sign, column = spread.choice([-1.0, 1.0], 4096), spread.integers(0, _SKETCH, 4096)
    row = np.repeat(np.arange(len(found.ids)), np.diff(found.starts))
    points = np.bincount(row * _SKETCH + column[found.terms % 4096], found.values * sign[found.terms % 4096],
                         len(found.ids) * _SKETCH).reshape(-1, _SKETCH)
    order, cuts = [], {}

    def part(rows: np.ndarray, low: int) -> None:
        if len(rows) <= LEAF:
            order.append(rows)
            return
        first = _parted(points[rows])
        middle = low + int(first.sum())
        cuts[low, low + len(rows)] = middle
        part(rows[first], low)
        part(rows[~first], middle)

    part(np.arange(len(found.ids)), 0)
    found = found.take(np.concatenate(order))

    def ball(low: int, high: int) -> Ball:
        terms, values = (x[found.starts[low]:found.starts[high]] for x in (found.terms, found.values))
        known, place = np.unique(terms, return_inverse=True)
        centroid = np.bincount(place, values) / (high - low)
        top = np.zeros(len(known))
        np.maximum.at(top, place, values)
        # Squared distance to the centroid, from its own length and what differs at the document's terms.
        change = (values - centroid[place]) ** 2 - centroid[place] ** 2
        radius = math.sqrt(max(np.add.reduceat(change, found.starts[low:high] - found.starts[low]).max() + centroid @ centroid, 0) * _SAFE)
        middle = cuts.get((low, high))
        inside = () if middle is None else (ball(low, middle), ball(middle, high))
        return Ball(low, high, known, centroid, top - centroid, radius, inside)

    return found, ball(0, len(found.ids))


class Best:
    """The highest-scoring documents of one query so far; equal scores go by id."""

    def __init__(self, count: int, least: int):
        self.count, self.least = count, least  # lower scores cannot be among the best
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            first = np.lexsort((ids, -scores))[:self.count]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.count:
                self.least = max(self.least, int(self.scores[-1]))


def look_up(found: Postings, root: Ball, weights: np.ndarray, best: Best) -> int:
    """Add a tree's best documents for one query to ``best``; the number of documents scored."""
    length, scored = math.sqrt(float((weights.astype(float) ** 2).sum())), 0
    ahead = [(-root.most(weights, length), root.low, root.high, root)]
    while ahead and -ahead[0][0] >= best.least:
        *_, ball = heapq.heappop(ahead)
        for inner in ball.inside:
            heapq.heappush(ahead, (-inner.most(weights, length), inner.low, inner.high, inner))
        if not ball.inside:
            low, high = found.starts[ball.low], found.starts[ball.high]
            gains = weights[found.terms[low:high]] * found.values[low:high]
            best.add(np.add.reduceat(gains, found.starts[ball.low:ball.high] - low), found.ids[ball.low:ball.high])
            scored += ball.high - ball.low
    return scored


def _count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of all terms, and each known term's number and count, of documents with any term."""
    known = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                counts = Counter(numbers[t] for t in terms if t in numbers)
                if terms:
                    rows.append((doc_id, len(terms), list(counts), list(counts.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, _COUNTED.values())], list(_COUNTED))

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<long>")


_COUNTED = {"doc_id": pa.int64(), "size": pa.int64(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}


def _postings(batches: Iterator[pa.RecordBatch], texts: int, words: int) -> Iterator[Postings]:
    """The documents of a partition, as many at a time as one tree takes."""
    held: list[Postings] = []

    def joined() -> Postings:
        starts = np.append(0, np.cumsum(np.concatenate([np.diff(p.starts) for p in held])))
        return Postings(np.concatenate([p.ids for p in held]), starts, *[np.concatenate([p[i] for p in held]) for i in (2, 3)])

    for batch in batches:
        for low in range(0, batch.num_rows, LEAF * 8):
            ids, sizes, terms, counts = batch.slice(low, LEAF * 8).columns
            lengths = terms.value_lengths().to_numpy()
            extra = 20 * (50 + 50 * sizes.to_numpy() * texts // words)
            counts = counts.flatten().to_numpy()
            values = 1_000_000_000 * counts // (1000 * counts + np.repeat(extra, lengths))
            held.append(Postings(ids.to_numpy(), np.append(0, np.cumsum(lengths)), terms.flatten().to_numpy(), values))
            if sum(len(p.ids) for p in held) >= TREE or sum(len(p.terms) for p in held) >= POSTINGS:
                yield joined()
                held = []
    if held:
        yield joined()


def _search(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], least: list[int], top: int,
            texts: int, words: int, vocabulary: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each task's best documents."""
    asked = counted.sparkSession.sparkContext.broadcast((queries, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = asked.value
        best = [Best(top, x) for x in least]
        weights = np.zeros(vocabulary, np.int64)
        for some in _postings(batches, texts, words):
            found, root = grow(some)
            for (terms, weight), kept in zip(queries, best):
                weights[terms] = weight
                look_up(found, root, weights, kept)
                weights[terms] = 0
        for i, kept in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kept.ids), i)), pa.array(kept.ids), pa.array(kept.scores)], ["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def _ranked_block(documents: DataFrame, items: list, top: int) -> DataFrame:
    """The ranking for query texts that fit the driver and every task."""
    spark = documents.sparkSession
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    counted = materialize(_count_terms(documents, numbers), "term-counts")
    texts, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(max(len(numbers), 1))
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms
        holding[term] = count
    weight = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()]
    ids = list(wanted)
    queries = []
    for item_id in ids:
        terms = np.array(sorted(numbers[t] for t in wanted[item_id]), np.int64)
        queries.append((terms, np.array([weight[t] for t in terms], np.int64)))
    usable = counted.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    size = texts, words, len(holding)
    # What a first tree of documents reaches is the least that any task has to beat.
    first = _search(usable.limit(TREE), queries, [1] * len(ids), top, *size)
    least = [1] * len(ids)
    for query, rows, lowest in first.groupBy("query").agg(F.count(F.lit(1)), F.min("score")).collect():
        least[query] = lowest if rows >= top else 1
    found = _search(usable, queries, least, top, *size)
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    names = spark.createDataFrame(list(enumerate(ids)), "_query long, item_id long")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .join(F.broadcast(names), F.col("query") == F.col("_query")).select("item_id", "rank", "doc_id", "score"))


def rank_documents(documents: DataFrame, queries: DataFrame, *, top: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents for each query text.

    A document's score adds up, over the query's distinct terms, the term's
    weight (rarer terms weigh more) times its frequency in the document,
    damped and set against the document's length.  Only scores above 0 are
    listed, and equal ones go by ``doc_id``.  Null texts have no terms;
    documents without an id count in the statistics but are not listed.
    Repeated documents are ranked one by one.  Queries of the same ``item_id``
    are one query with the terms of all.  Empty tables give an empty result.
    Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES)
    result = None
    for block in range(max(blocks, 1)):
        items = [tuple(r) for r in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))) == block).collect()]
        ranked = _ranked_block(documents, items, top)
        result = ranked if result is None else result.unionByName(ranked)
    return result
