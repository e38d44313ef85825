"""The corpus jobs on folders of tables: empty ones, and made-up texts with digests worked out plainly."""

from __future__ import annotations

import hashlib
import inspect
import random
import zlib

import numpy as np
import pytest

from tracewise.llm import bpe, jobs, simhash

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}
NAMES = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__)


def _folder(spark, path, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables_give_empty_results(spark, empty, name):
    result = getattr(jobs, name)(spark, empty)
    assert result.collect() == [] and result.columns[0] in ("doc_id", "vec_id", "item_id", "text", "lang", "source")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abc dé.") for _ in range(n))
    passage = noise(700)
    texts = {1: None, 2: "", 3: passage, 4: noise(90) + passage + noise(50), 5: "Plain words, twice.", 6: "Plain words, twice.", 7: noise(300)}
    return texts, _folder(spark, tmp_path_factory.mktemp("corpus"), documents=[(i, t, "en", "a", 0) for i, t in texts.items()])


def _hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_digests_of_texts_without_repeats(spark, corpus):
    texts, folder = corpus
    found = {r.doc_id: tuple(r)[1:] for r in jobs.texts_without_repeats(spark, folder).collect()}
    whole = {i: (t or "").encode() for i, t in texts.items()}
    at = whole[4].index(whole[3])
    kept = {**whole, 3: b"", 4: whole[4][:at] + whole[4][at + len(whole[3]):]}
    assert found == {i: (len(b), len(b) - len(kept[i]), int(i in (3, 4)), _hex(kept[i])) for i, b in whole.items()}


def test_digests_of_encodings(spark, corpus):
    texts, folder = corpus
    library = bpe.Encoder(bpe.vocabulary()).tokenizer
    expected = {}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[i] = (len(ids), _hex(" ".join(map(str, ids)).encode()), _hex(decoded.encode()))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.token_encodings(spark, folder).collect()} == expected


def test_places_in_shards(spark, corpus):
    texts, folder = corpus
    rows = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes", None) for i, t in texts.items()}
    assert all(0 <= r.shard < 16 and r.slot >= 0 for r in rows) and len({(r.shard, r.slot) for r in rows}) == len(texts)


def test_trees_link_all_close_fingerprints():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 150, np.uint64)
    points = np.unique(np.concatenate([centres ^ sum((np.uint64(1) << rng.integers(0, 40, 150, np.uint64) for _ in range(k)), np.uint64(0)) for k in range(8)]))
    close = np.bitwise_count(points[:, None] ^ points) <= 4
    group = np.arange(len(points))
    while (group != (lower := np.where(close, group, len(points)).min(1))).any():  # spread the smallest place over each group
        group = lower
    links = simhash.shard_links(points)
    assert all(np.bitwise_count(a ^ b) <= 4 for a, b in links) and len(links) == len(points) - len(np.unique(group))
    assert len(points) > 4 * simhash._LEAF and isinstance(simhash.VantageTree(points).root, tuple)
