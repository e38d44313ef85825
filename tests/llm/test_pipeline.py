"""The corpus pipeline: each stage's decisions take effect, and odd rows pass through."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as P


def test_stages_filter_deduplicate_redact_and_encode(spark, tmp_path):
    rng = random.Random(8)
    words = [rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(300)]
    good = lambda: " ".join(rng.choice(words) + rng.choice(["", "", ",", ".", " a@b"]) for _ in range(60))
    docs = [(i, good() if i % 4 else good().replace(" ", "### "), "en", f"s{i % 3}", 0) for i in range(400)]
    docs += [(1000, docs[1][1], "en", "s1", 0), (1001, good() + " mail jo@example.org", None, None, None)]  # made-up address
    labels = [(i, int(i % 4 != 0), 0) for i in range(300)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in P.STAGES:
        kept = P.materialize(stage(spark, kept, str(tmp_path)), "stage")
        by_stage[name] = kept
    assert all(by_stage[n].columns == ["doc_id", "text", "lang", "source", "n_chars"] for n, _ in P.STAGES[:-1])
    ids = lambda n: {r.doc_id for r in by_stage[n].select("doc_id").collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(ids("quality") ^ (clean | {1000, 1001})) <= 4
    assert 1000 not in ids("near duplicates") and len(ids("quality") - ids("near duplicates")) == 1
    masked = by_stage["personal data"].filter("doc_id = 1001").first()
    assert masked.text.endswith(" mail <EMAIL>") and masked.n_chars == len(masked.text)
    assert ids("tokens") == ids("mixture") == ids("near duplicates")
    assert by_stage["tokens"].filter("size(ids) = 0").count() == 0


def test_tokens_keep_the_order_of_the_mixture(spark, tmp_path):
    texts = [f"{i} " + "word " * (20_000 if i % 50 == 7 else 2000 * (i > 250)) for i in range(300)]  # later files are larger
    docs = spark.createDataFrame([(i * 7 % 300, t) for i, t in enumerate(texts)], "doc_id long, text string")
    mixture = P.materialize(docs.coalesce(1).repartitionById(6, F.expr("int(substring_index(text, ' ', 1) / 50)")), "mixture")
    tokens = P.materialize(P.encode(spark, mixture, str(tmp_path)), "tokens")
    rows = tokens.select("doc_id", "position", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.position)] == [i * 7 % 300 for i in range(300)]
    assert [r.position for r in sorted(rows, key=lambda r: (r.file, r.row))] == list(range(300))
    assert P.encode(spark, P.materialize(docs.limit(0), "mixture"), str(tmp_path)).collect() == []
