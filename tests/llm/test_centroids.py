"""Whole-number k-means against a plain version."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tracewise.llm import centroids


def _plain_clusters(rows, clusters=8, rounds=10):
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    good.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centres = [v for _, v in good[:clusters]]

    def place(v):
        apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        of = [place(v)[0] for _, v in good]
        for j in range(len(centres)):
            mine = [v for (_, v), k in zip(good, of) if k == j]
            centres[j] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centres[j]
    placed = [(i, *place(v)) for i, v in good]
    total = sum(d for *_, d in placed)
    return sorted((i, j, d, sum(x[2] for x in placed if x[1] == j), total,
                   hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest()) for i, j, d in placed)


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, sums string")


@pytest.mark.parametrize("count", [0, 3, 400])
def test_clusters_match_a_plain_version(spark, count):
    rng = random.Random(count)
    centres = [[rng.gauss(0, 0.1) for _ in range(64)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.03) for x in rng.choice(centres)]) for i in range(count)]
    rows += [(1000 + i, v) for i, (_, v) in enumerate(rows[:5])] + rows[5:8]  # equal vectors, and repeated rows
    rows += [(2000, None), (2001, [0.1] * 63), (2002, [None] + [0.1] * 63), (2003, [float("nan")] * 64), (2004, [float("-inf")] * 64)]
    if count:
        rows += [(2005, [0.0] * 64), (2006, [-100_000.0] * 64), (2007, [-100_000.0] * 63 + [100_000.0])]
    found = centroids.cluster_digests(*centroids.cluster_vectors(_frame(spark, rows)))
    assert sorted(map(tuple, found.collect())) == _plain_clusters(rows)


def test_given_up_centroids_are_never_nearest():
    rng = np.random.default_rng(1)
    vectors, centres = rng.integers(-3, 4, (500, 16)), rng.integers(-3, 4, (40, 16))  # small steps make many ties
    apart = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    best, distance = centroids.nearest(centroids.coefficients(vectors), centroids.coefficients(centres))
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert (centroids.components(centroids.coefficients(vectors), 16) == vectors).all()
