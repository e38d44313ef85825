"""Generic operators against brute-force answers on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewise.operators.events import asof_join, exact_quantiles, latest_per_key
from tracewise.operators.graph import connected_components


@pytest.mark.parametrize("digits", [1, 3])
def test_exact_quantiles_match_numpy(spark, digits):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 3000), ("b", 1), ("c", 250), (None, 40)):
        for _ in range(n):
            v = rng.choice([rng.randint(-20, 20) / 4, rng.random() * 100])  # many ties and many distinct values
            rows.append((g, v))
    rows += [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, digits=digits).collect()}
    assert set(got) == {"a", "b", "c", None}
    for g in got:
        values = np.array([v for k, v in rows if k == g and v is not None])
        for name, q in qs.items():
            assert getattr(got[g], name) == pytest.approx(float(np.quantile(values, q)), rel=1e-12), (g, name)


def test_exact_quantiles_without_groups(spark):
    df = spark.range(1001).select((F.col("id") % 97).cast("double").alias("v"))
    row = exact_quantiles(df, [], "v", {"p50": 0.5, "p75": 0.75}).collect()[0]
    values = np.array([i % 97 for i in range(1001)], dtype=float)
    assert row.p50 == np.quantile(values, 0.5) and row.p75 == np.quantile(values, 0.75)


def test_asof_join_equals_join_then_rank(spark):
    rng = random.Random(11)
    left = [(rng.randint(1, 4), rng.randint(0, 50), i) for i in range(300)] + [(None, 5, 999)]
    right = [(rng.randint(1, 4), rng.randint(0, 50), rng.randint(0, 3), rng.choice([None, 0.5, 1.0])) for _ in range(60)]
    ldf = spark.createDataFrame(left, "k long, t long, id long")
    rdf = spark.createDataFrame(right, "k long, t long, tie int, cap double")
    got = {r.id: r.cap_t for r in asof_join(ldf, rdf, "k", "t", "t", [F.col("tie"), F.col("cap")],
                                             {"cap_t": "t"}).collect()}
    full = {r.id: (r.cap_t, r.cap) for r in asof_join(ldf, rdf, "k", "t", "t", [F.col("tie"), F.col("cap")],
                                                      {"cap_t": "t", "cap": "cap"}).collect()}
    expected = {}
    for k, t, i in left:
        cands = [r for r in right if k is not None and r[0] == k and r[1] <= t]
        if cands:
            best = max(cands, key=lambda r: (r[1], r[2], (0,) if r[3] is None else (1, r[3])))
            expected[i] = (best[1], best[3])
    assert {i: v[0] for i, v in expected.items()} == got
    assert expected == full


def test_latest_per_key_nulls_first_order(spark):
    df = spark.createDataFrame(
        [(1, 5, None, "a"), (1, 5, 2, "b"), (1, 3, 9, "c"), (2, None, None, "x")], "k int, t int, u int, v string"
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t"), F.col("u")], ["v"]).collect()}
    assert got == {1: "b", 2: "x"}
    first = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t"), F.col("u")], ["v"], earliest=True).collect()}
    assert first == {1: "c", 2: "x"}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for v in vertices:
        expected[v] = min(u for u in vertices if find(u) == find(v))
    vdf = spark.createDataFrame([(v,) for v in vertices], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(vdf, edf).collect()}
    assert got == expected


def test_connected_components_follow_a_long_chain(spark):
    order = list(range(2000))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = connected_components(spark.range(2001), edges)
    assert {(r.component, r["count"]) for r in labels.groupBy("component").count().collect()} == {(0, 2000), (2000, 1)}


def test_segmented_running_sum_equals_plain_window(spark):
    from pyspark.sql import Window

    from tracewise.operators.segments import running_sum_in_segments

    rng = random.Random(5)
    rows = [(rng.randint(1, 3), rng.randint(0, 200), i, rng.choice([None, 1.0, -2.0, 0.5])) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t long, i long, v double")
    order = [F.col("t"), F.col("i")]
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.withColumn("s", F.sum("v").over(w))
    plain = plain.withColumn("r", F.col("s") - F.min("s").over(Window.partitionBy("k")))
    expected = {r.i: (r.s, r.r) for r in plain.collect()}
    seg = running_sum_in_segments(df, "k", "t", order, {"s": F.col("v")}, width_us=17)
    rebased = running_sum_in_segments(df, "k", "t", order, {"r": F.col("v")}, width_us=17, rebase=True)
    got = {r.i: r.s for r in seg.collect()}
    got_r = {r.i: r.r for r in rebased.collect()}
    assert got == {i: s for i, (s, _) in expected.items()}
    assert got_r == {i: r for i, (_, r) in expected.items()}


def test_period_asof_equals_union_asof(spark):
    from tracewise.operators.segments import asof_by_periods, validity_periods

    rng = random.Random(9)
    left = [(rng.randint(1, 4), rng.randint(0, 300), i) for i in range(300)]
    right = [(rng.randint(1, 4), rng.randint(0, 300), rng.randint(0, 2), rng.choice([None, 0.25, 1.0])) for _ in range(40)]
    ldf = spark.createDataFrame(left, "k long, t long, id long")
    rdf = spark.createDataFrame(right, "k long, t long, tie int, cap double")
    order = [F.col("t"), F.col("tie"), F.col("cap")]
    union = {r.id: (r.ct, r.cap) for r in asof_join(ldf, rdf, "k", "t", "t", order[1:], {"ct": "t", "cap": "cap"}).collect()}
    periods = validity_periods(rdf, "k", "t", order, {"ct": "t", "cap": "cap"})
    inner = {r.id: (r.ct, r.cap) for r in asof_by_periods(ldf, periods, "k", "t", ["ct", "cap"], width_us=23).collect()}
    assert inner == union
    kept = asof_by_periods(ldf, periods, "k", "t", ["ct", "cap"], width_us=23, how="left")
    assert kept.count() == len(left)


def test_segmented_asof_equals_plain(spark):
    rng = random.Random(21)
    left = [(rng.choice([1, 2, 3, None]), rng.choice([rng.randint(0, 400), None]), i) for i in range(400)]
    right = [(rng.randint(1, 3), rng.choice([rng.randint(0, 400), None]), rng.randint(0, 2), rng.choice([None, 0.5]))
             for _ in range(50)]
    ldf = spark.createDataFrame(left, "k long, t long, id long")
    rdf = spark.createDataFrame(right, "k long, t long, tie int, cap double")
    order = [F.col("tie"), F.col("cap")]
    for how in ("inner", "left"):
        plain = {r.id: (r.ct, r.cap) for r in asof_join(ldf, rdf, "k", "t", "t", order, {"ct": "t", "cap": "cap"},
                                                         how).collect()}
        seg = {r.id: (r.ct, r.cap) for r in asof_join(ldf, rdf, "k", "t", "t", order, {"ct": "t", "cap": "cap"},
                                                       how, segment_us=37).collect()}
        assert seg == plain
        if how == "left":
            assert len(seg) == len(left)


def test_segmented_previous_equals_plain(spark):
    from tracewise.operators.events import with_previous

    rng = random.Random(4)
    rows = [(rng.choice([1, 2, None]), rng.choice([rng.randint(0, 300), None]), i, rng.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, t long, i long, s int")
    order = [F.col("t"), F.col("i")]
    plain = {r.i: r.prev for r in with_previous(df, ["k"], order, ["i", "s"]).collect()}
    seg = {r.i: r.prev for r in with_previous(df, ["k"], order, ["i", "s"], segment_time="t", segment_us=29).collect()}
    assert seg == plain
