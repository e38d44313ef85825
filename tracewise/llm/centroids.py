"""k-means over embeddings in whole numbers, so that every run gives the same clusters.

Vectors and centroids are compared by their Walsh-Hadamard coefficients: the
transform keeps squared distances up to a fixed factor, and its first
coefficients hold the coarse shape of a vector.  Differences are summed from
coarse to fine, and a centroid is given up as soon as its partial sum exceeds
the whole distance to a better one.  Only centroids that may be nearest, ties
included, are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.sources.paths import materialize

SCALE = 1024  # steps per unit of a component
FARTHEST = 1 << 27  # scaled components are held to this range: squared distances of up to 64 components then fit a long


@lru_cache(maxsize=4)
def _order(size: int) -> np.ndarray:
    """Places of the coefficients from coarse to fine: by how often their pattern changes sign."""
    signs = transform(np.eye(size, dtype=np.int64))
    return np.argsort((signs[1:] != signs[:-1]).sum(0), kind="stable")


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, in the transform's own order; a row's length is a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        half *= 2
    return rows


def padded(width: int) -> int:
    """The next power of two; added components are zero and change no distance."""
    return 1 << max(width - 1, 0).bit_length()


def coefficients(rows: np.ndarray) -> np.ndarray:
    """Coefficients of whole-number vectors, from coarse to fine."""
    size = padded(rows.shape[1])
    wide = np.zeros((len(rows), size), np.int64)
    wide[:, :rows.shape[1]] = rows
    return transform(wide)[:, _order(size)]


def components(spectra: np.ndarray, width: int) -> np.ndarray:
    """The vectors that ``coefficients`` turns into these; the inverse is exact."""
    size = spectra.shape[1]
    plain = np.empty_like(spectra)
    plain[:, _order(size)] = spectra
    return transform(plain)[:, :width] // size


def nearest(spectra: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance to it."""
    size = spectra.shape[1]
    largest = max(int(np.abs(spectra).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if size * (2 * largest) ** 2 >= 1 << 63:  # too large for sums in 64 bits
        spectra, centroids = spectra.astype(object), centroids.astype(object)

    def apart(rows: np.ndarray, number, low: int, high: int) -> np.ndarray:
        return ((spectra[rows, low:high] - centroids[number, low:high]) ** 2).sum(1)

    everyone = np.arange(len(spectra))
    edges = [0, *[1 << i for i in range(2, size.bit_length())]] if size > 2 else [0, size]
    sums = np.stack([apart(everyone, j, 0, edges[1]) for j in range(len(centroids))], 1)
    leader = sums.argmin(1)
    bound = sums[everyone, leader] + apart(everyone, leader, edges[1], size)
    near = sums <= bound[:, None]
    for low, high in zip(edges[1:], edges[2:]):
        for j in range(len(centroids)):
            rows = np.flatnonzero(near[:, j])
            sums[rows, j] += apart(rows, j, low, high)
            near[rows, j] = sums[rows, j] <= bound[rows]
    best = np.where(near, sums, bound[:, None] + 1).argmin(1)
    return best, (sums[everyone, best] // size).astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whole_vectors(embeddings: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``spectrum`` of the usable vectors."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.filter(F.coalesce((F.size("embedding") == width) & finite, F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.clip(np.floor(_matrix(batch.column(1), width) * SCALE), -FARTHEST, FARTHEST).astype(np.int64)
            spectra = coefficients(whole)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(spectra)], ["vec_id", "spectrum"])

    return usable.select("vec_id", number.alias("embedding")).mapInArrow(
        run, usable.select("vec_id", F.array(F.lit(0).cast("long")).alias("spectrum")).schema)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The spectra of ``clusters`` vectors picked by a hash of their ids."""
    pick = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(pick.asc_nulls_last(), "spectrum").limit(clusters).select("spectrum").collect()
    return np.array([r[0] for r in rows], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after one round: each the mean of its vectors, rounded down; those without vectors stay.

    Tasks send one sum per centroid and batch; the transform is linear, so sums of
    coefficients give the sums of components.
    """
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spectra = _matrix(batch.column(0), size)
                best, _ = nearest(spectra, centroids)
                some = np.unique(best)
                sums = np.stack([spectra[best == j].sum(0) for j in some])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(np.bincount(best)[some]), _lists(sums)], ["cluster", "rows", "sums"])

    partial = vectors.select("spectrum").mapInArrow(run, "cluster long, rows long, sums array<long>")
    totals = partial.select("cluster", "rows", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total"))
    sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), object)
    for cluster, place, rows, total in totals.collect():  # one row per centroid and coefficient
        sums[cluster, place], counts[cluster] = int(total), rows
    some = np.flatnonzero(counts > 0)
    moved = centroids.copy()
    moved[some] = coefficients((components(sums[some], width) // counts[some, None]).astype(np.int64))
    return moved


def cluster_vectors(embeddings: DataFrame, *, clusters: int = 8, rounds: int = 10, width: int = 64,
                    seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` of every usable vector, and the final centroids.

    Vectors of ``width`` components, none of them null or non-finite, take
    part; other rows have no result.  Components become ``floor(1024 * x)``,
    held to +-2^27, and all further work is in whole numbers.  ``distance`` is
    the squared distance to the centroid; of equally near centroids the first
    counts.  Repeated rows weigh as often as they occur.  With fewer vectors
    than ``clusters`` each one starts a cluster, and an empty table gives an
    empty result without centroids.  Only ``vec_id`` and ``embedding`` are read.
    """
    vectors = materialize(_whole_vectors(embeddings, width), "spectra")
    centroids = _first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        moved = _moved(vectors, centroids, width)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = nearest(_matrix(batch.column(1), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = vectors.mapInArrow(run, vectors.select(
        "vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema)
    return materialize(placed, "clusters"), components(centroids, width).tolist()


def cluster_digests(placed: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Clustered vectors with their cluster's and the whole table's summed distance, and a digest of the centroid.

    A sum beyond the range of a long is null.
    """
    spark = placed.sparkSession
    sums = {r[0]: int(r[1]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    long = {n: n if n < 1 << 63 else None for n in (0, sum(sums.values()), *sums.values())}
    rows = [(j, long[sums.get(j, 0)], long[sum(sums.values())], hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for j, c in enumerate(centroids)]
    known = spark.createDataFrame(rows, "_of int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), F.col("cluster") == F.col("_of")).select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
