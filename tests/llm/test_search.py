"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tracewise.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _plain_ranking(docs, items, top):
    counted = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted, out = {}, []
    for item_id, text in items:
        if text is not None:
            wanted.setdefault(item_id, set()).update(_terms(text))
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in terms if t in c), doc_id))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:top]
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tree, query_bytes", [(8192, 8 << 20), (100, 700)])
def test_ranking_matches_scores_of_all_documents(spark, documents, monkeypatch, tree, query_bytes):
    monkeypatch.setattr(search, "TREE", tree)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Émile", "été", "X", "x", "no"]
    prose = lambda n: " ".join(vocabulary[min(int(rng.paretovariate(0.4)), 304)] for _ in range(n))
    docs = [(i, prose(rng.randrange(80))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(70)] + [(9, docs[6][1]), (2000, None), (2001, " ,"), (None, docs[7][1]), (2002, prose(4000))]
    items = [(i, prose(rng.randrange(30))) for i in range(15)] + [(20, docs[5][1]), (21, None), (22, "?"), (23, "unknown"), (3, "Émile-X"), (None, "no")]
    queries = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    found = search.rank_documents(documents(docs), queries).collect()
    assert sorted([tuple(r) for r in found], key=repr) == _plain_ranking(docs, items, 50)


def test_empty_tables_rank_nothing(spark, documents):
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    docs = documents([(1, "some text")])
    assert search.rank_documents(docs.limit(0), queries).collect() == []
    assert search.rank_documents(docs, queries.limit(0)).collect() == []


def test_far_balls_are_not_opened():
    rng = np.random.default_rng(2)
    topics = np.repeat(np.arange(20), 50)  # each topic has terms of its own
    terms = np.concatenate([t * 30 + rng.permutation(30)[:10] for t in topics])
    found, root = search.grow(search.Postings(np.arange(1000), np.arange(0, 10_001, 10), terms, rng.integers(1, 1000, 10_000)))
    weights = np.zeros(600, np.int64)
    weights[60:70] = 5
    best = search.Best(10, 1)
    assert search.look_up(found, root, weights, best) < 500
    gains = np.add.reduceat(weights[found.terms] * found.values, found.starts[:-1])
    assert sorted(best.scores) == sorted(gains)[-10:]
