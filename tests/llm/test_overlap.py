"""Benchmark overlaps against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from tracewise.llm import overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain_overlaps(docs, items, span):
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, asked in items:
            asked = _words(asked)
            size = min(span, len(asked))
            windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if size else set()
            starts = [i for i in range(len(words) - size + 1) if size and tuple(words[i:i + size]) in windows]
            hit |= {j for i in starts for j in range(i, i + size)}
            found |= {str(item_id)} if starts and item_id is not None else set()
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("short", [False, True])
@pytest.mark.parametrize("limit", [0, 500_000])
def test_overlaps_match_a_plain_search(spark, documents, monkeypatch, short, limit):
    monkeypatch.setattr(overlap, "MOST_BROADCAST", limit)
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["the", "a", "Émile", "été", "x1", "on-off", "ÀB", "no", "İx", "Ka"]) for _ in range(n))
    items = [(i, prose(rng.randrange(10, 40))) for i in range(12)] + [(3, prose(12)), (None, prose(15)), (50, None), (51, " .,")]
    items += [(60, "only three words"), (61, "the the the"), (62, "été")] if short else []
    items += [(70, items[0][1]), (9, items[1][1])]
    docs = [(i, prose(rng.randrange(60))) for i in range(60)]
    for i in range(60):
        passage = _words(rng.choice(items[:14])[1])
        low = rng.randrange(len(passage))
        docs.append((100 + i, f"{prose(5)}.{'; '.join(passage[low:low + rng.randrange(8, 25)]).upper()}, {prose(5)}"))
    docs += [(300, None), (301, ""), (302, "Only THREE\nwords"), (None, items[0][1]), (303, items[0][1]), (303, items[0][1])]
    benchmark = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, digest string")
    rows = overlap.find_overlaps(documents(docs), benchmark).collect()
    assert sorted([tuple(r) for r in rows], key=repr) == _plain_overlaps(docs, items, 10)
    if limit and short:
        assert overlap.find_overlaps(documents(docs).limit(0), benchmark).collect() == []
        none = overlap.overlap_digests(overlap.find_overlaps(documents(docs[:2]), benchmark.limit(0))).collect()
        assert [(r.n_hit, r.n_items, r.contaminated) for r in none] == [(0, 0, False)] * 2
