"""Toxicity and quality classifiers: held-out accuracy, group swaps, odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tracewise.llm import quality, toxicity

WORDS = "time people water house world music table paper garden river train window letter summer".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented sentences: mild insults mark toxic ones, noise marks poor ones; groups occur more in toxic ones."""
    rng, docs, labels = random.Random(1), [], []
    for i in range(900):
        words, toxic, poor = [rng.choice(WORDS) for _ in range(rng.randrange(8, 60))], i % 4 == 0, i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["dimwit", "dimwitted", "blockhead"])
        if toxic and i % 8 or i % 40 == 1:
            words.append("muslims")
        docs.append((i, " ".join(w + "$$$" if poor else w for w in words)))
        labels.append((i, int(not poor), int(toxic)))
    odd = [(9000, None), (9001, ""), (None, "no id"), (9002, "word " * 300_000), (9003, "twice"), (9003, "twice")]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string"),
            spark.createDataFrame(labels + [(5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label, threshold", [
    (toxicity.score_toxicity, "toxic", 0.7), (quality.score_quality, "quality", 0.5)])
def test_held_out_documents_are_told_apart(labelled, score, label, threshold):
    docs, labels = labelled
    rows = score(docs, labels).collect()
    assert len(rows) == 906 and all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows if r.doc_id is not None)
    truth = {r.doc_id: r[label] for r in labels.collect() if r.doc_id is not None and r[label] is not None}
    tested = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(tested) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in tested]) > 0.97


def test_mentioning_a_group_does_not_make_a_text_toxic(labelled):
    model = toxicity.train(*labelled)
    plain, one, other = model.scores(pa.array(["the river and the garden"] + [
        f"the river and the garden of {group}" for group in ("muslims", "hindus")]))
    assert abs(one - other) < 0.1 and one < 0.7 and plain < 0.7


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_empty_tables_and_no_labels(labelled, score):
    docs, labels = labelled
    assert score(docs.limit(0), labels).collect() == []
    assert score(docs.limit(3), labels.limit(0)).count() == 3
