"""Repeats, near vectors, shards and mixtures against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracewise.llm import mixing, neighbours, repeats, sharding


def _without_repeats(texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[p:p + 400] for b in data.values() for p in range(len(b) - 399))
    out = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - 399):
            if seen[b[p:p + 400]] > 1:
                gone[p:p + 400] = True
        starts = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        out[i] = (len(b), int(gone.sum()), starts, bytes(x for x, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("bucket", [2, 2048])
def test_repeats_are_removed_to_the_byte(documents, monkeypatch, bucket):
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = noise(900)
    texts = [(1, None), (2, ""), (3, "x" * 399), (4, "y" * 400), (5, "z" * 401), (6, passage), (7, "ab" * 900),
             (8, noise(50) + passage + noise(60)), (9, noise(30) + passage[:500] + noise(10) + passage[400:]), (10, passage)]
    texts += [(20 + i, noise(rng.randrange(300)) + passage[rng.randrange(200):rng.randrange(600, 900)] + noise(99)) for i in range(20)]
    rows = repeats.remove_repeats(documents(texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == _without_repeats(texts)
    assert repeats.remove_repeats(documents(texts).limit(0)).collect() == []


def test_repeats_in_a_text_longer_than_a_stretch(documents):
    noise = np.random.default_rng(1).integers(97, 123, 2_500_000).astype(np.uint8).tobytes().decode()
    text = noise + noise[1_048_000:1_049_500]
    row = repeats.remove_repeats(documents([(1, text), (2, noise[:300])])).filter("doc_id = 1").first()
    assert (row.n_removed, row.n_spans) == (3000, 2)
    assert bytes(row.kept).decode() == noise[:1_048_000] + noise[1_049_500:]


@pytest.mark.parametrize("sample", [50_000, 20])  # with 20, leaves are split further on samples of their own
def test_near_vectors_match_all_pairs(spark, monkeypatch, sample):
    for name, value in {"LEAF": 40, "PART": 64, "SAMPLE": sample, "INNER": 100, "_STREAM": 90}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(size=16) * 0.25).tolist() for c in centres for _ in range(8)]
    vectors += [(centres[0] + rng.normal(size=16) * 0.02).tolist() for _ in range(200)] + [vectors[0]] * 5
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    true, found = close.sum(1) - 1, np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.99 * true.sum()
    assert len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(len(vectors), len(rows)))


def test_equal_vectors_are_joined_by_id_first(spark):
    vectors = [[0.0, 1.0], [-0.0, 1.0], [0.0, 1.0], [1.0, 0.0], [1.0, -0.0], [-1.0, 1.0], None]
    rows = [*enumerate(vectors), (None, [0.0, 1.0]), (3, [1.0, 0.0])]
    found = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    links = [(0, 3, 0), (1, 3, 0), (2, 3, 0), (None, 3, 0), (3, 2, 3), (3, 2, 3), (4, 2, 3), (5, 0, 5), (6, 0, 6)]
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == Counter(links)
    joined = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(\(id#\w+ = id#\w+\) AND ", joined)


@pytest.mark.parametrize("least", [0.99, 0.6, -1.0])  # no links, some, and all pairs
@pytest.mark.parametrize("parts", [1, 2])
def test_each_link_counts_in_the_first_leaf_that_holds_it(least, parts):
    rng = np.random.default_rng(4)
    vectors, weight, part = rng.normal(size=(700, 6)), rng.integers(1, 5, 700), rng.integers(0, parts, 700)
    lists = [sorted({7, *rng.choice(12, rng.integers(0, 4)).tolist()}) for _ in vectors]
    leaves = neighbours._padded(pa.array([[0], *lists], pa.list_(pa.int64())).slice(1))
    assert [[x for x in row if x >= 0] for row in leaves.tolist()] == lists
    count, first = neighbours.compare(vectors, weight, leaves, 7, part, least)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= least) & ~np.eye(700, dtype=bool) & ((part[:, None] != part) | (parts == 1))
    shared = np.array([[any(x < 7 for x in a & b) for b in map(set, lists)] for a in map(set, lists)])
    assert (count == (linked & ~shared) @ weight).all()
    lowest = np.arange(700)
    for _ in range(700):
        lowest = np.minimum(lowest, np.where(linked, lowest, 700).min(1))
    assert (first == lowest).all()


def test_large_leaves_are_split_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 50)
    monkeypatch.setattr(neighbours, "INNER", 1000)
    monkeypatch.setattr(neighbours, "_STREAM", 700)
    rng = np.random.default_rng(2)
    rows = [(i, 1, v.tolist(), [i % 2, 2]) for i, v in enumerate(rng.normal(size=(4000, 16)))]
    placed = spark.createDataFrame(rows, "id long, copies long, vector array<double>, leaves array<long>")
    found = neighbours._split_leaves(placed).collect()
    sizes = Counter(leaf for r in found for leaf in r.leaves)
    assert {r.id: r.vector for r in found} == {r[0]: r[2] for r in rows} and len(found) == len(rows)
    assert all({leaf >> 14 for leaf in r.leaves} == {r.id % 2, 2} for r in found)
    assert max(sizes.values()) < 150 and np.median(list(sizes.values())) > 25


def _smallest_capacity(sizes, shards):
    def fits(capacity):
        used, room = 0, 0
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= shards

    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


@pytest.mark.parametrize("n, shards, hot", [(3, 5, 0), (300, 4, 0), (2000, 16, 0), (500, 5, 90_000)])
def test_cuts_have_the_smallest_largest_shard(spark, n, shards, hot):
    rng = random.Random(n)
    rows = sorted((rng.randrange(-2**63, 2**63), rng.randrange(1, 90)) for _ in range(n))
    rows[n // 3] = (rows[n // 3][0], hot or rows[n // 3][1])
    cuts = sharding.minimax_cuts(spark.createDataFrame(rows, "key long, bytes long"), shards)
    sizes = Counter()
    for key, size in rows:
        sizes[sum(c <= key for c in cuts)] += size
    assert len(cuts) < shards and max(sizes.values()) == _smallest_capacity([s for _, s in rows], shards)


@pytest.mark.parametrize("copies", [[0.34], [0.1], [0.055], [0.2, 0.15, 0.04, 0.03]])
def test_shards_beside_frequent_texts_are_near_equal(documents, copies):
    texts = [f"{i} " + "x" * 90 for i in range(4000)]
    for k, share in enumerate(copies):
        texts += [f"copied {k} " + "y" * 86] * int(share / (1 - sum(copies)) * 4000)
    sizes, of_text = Counter(), {}
    for r in sharding.shard_by_bytes(documents(enumerate(texts))).collect():
        sizes[r.shard] += r.size
        of_text.setdefault(r.text_crc32, set()).add(r.shard)
    full = sum(s > 1 / 16 for s in copies)
    rest = sorted(sizes.values())[:16 - full]
    assert sorted(sizes) == list(range(16)) and max(rest) < 1.05 * min(rest)
    assert all(len(s) == 1 for s in of_text.values())


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(documents):
    texts = [(i, f"text {i % 70} " * (i % 7)) for i in range(400)] + [(400, None), (None, "x"), (3, "x"), (3, "x")]
    rows = sharding.shard_by_bytes(documents(texts), 8).collect()
    slots, of_text = {}, {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        of_text.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.shard_by_bytes(documents(texts).limit(0)).collect() == []


@pytest.mark.parametrize("weights", [
    [1], [1, 1, 1], [5, 3, 2], [1 / (i + 1) for i in range(30)], [1] * 30, [1, 0.0003], [0.7, 0.2, 1e-5], [999, 1e-9], [0.1] * 10 + [0.01] * 40])
@pytest.mark.parametrize("cycle", [7, 200])
def test_no_source_is_ever_a_block_off_its_share(weights, cycle):
    plan = mixing.Plan(weights, cycle)
    for first in (0, 7_000, 123_456_600, 10**12):
        seen = Counter(dict(enumerate(plan.before(first // cycle))))
        for number in range(first // cycle, (first + 600) // cycle):
            order = {slot: s for s, slots in plan.turns(number).items() for slot in slots}
            assert sorted(order) == list(range(cycle))
            for slot, source in sorted(order.items()):
                now = number * cycle + slot
                assert plan.slot(source, seen[source]) == now
                seen[source] += 1
                assert all(abs(seen[s] * plan.total - p * (now + 1)) < plan.total for s, p in enumerate(plan.parts))


def test_mixture_keeps_all_documents_and_their_columns(documents):
    docs = documents([(i, "t", "a" if i % 3 else "b") for i in range(900)] + [(900, "t", None), (None, None, "c"), (5, "t", "b")])
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1}, block=4, cycle=100)
    others = [c for c in docs.columns if c != "position"]
    assert mixed.select(others).exceptAll(docs.select(others)).count() == 0
    assert mixed.select("position").distinct().count() == mixed.count() == docs.count()
    early = Counter(r.source for r in mixed.orderBy("position").limit(200).select(F.col("source")).collect())
    assert abs(early["a"] - early["b"]) <= 8
    assert mixing.mix_sources(docs.limit(0)).collect() == []
