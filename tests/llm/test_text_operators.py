"""Personal data, encoding and fingerprints against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tracewise.llm import bpe, pii, simhash, sketch

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_mail_addresses_match_the_plain_pattern():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("ab.@-_ é1") for _ in range(rng.randrange(40)))
        assert [s[1:3] for s in pii.find(text) if s.kind == "email"] == [m.span() for m in EMAIL.finditer(text)]


@pytest.mark.parametrize("text, kinds", [  # numbers made up to pass or fail their checks
    ("pay 4111 1111 1111 1111 now", ["card"]), ("pay 4111 1111 1111 1112 now", []), ("at 10.0.0.255", ["ip"]),
    ("at 10.0.0.256", []), ("+44 (20) 7946-0958", ["phone"]), ("IBAN GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("GB83 WEST 1234 5698 7654 32", []), ("social security 078-05-1120", ["ssn"]), ("part 078-05-1120", []),
    ("AT61 1904 3002 3457 3201 BIC GIBAATWW", ["iban"]), ("BE68539007547034 GKCCBEBB", ["iban"]),
    ("AT61 1904 3002 3457 3201 BE68 5390 0754 7034", ["iban", "iban"]), ("AB12 3456 7890 AT61 1904 3002 3457 3201", ["iban"]),
    ("AT61 1904 3002 3457 3201BIC", []), ("XX36 1904 3002 3457 3201 2024", ["iban"]),
    (None, []), ("", []), ("1" * 100_000 + ".", []), ("a" * 100_000, []),
])
def test_checksums_and_context_decide(text, kinds):
    assert [s.kind for s in pii.find(text)] == kinds


def test_only_the_account_number_is_redacted():
    assert pii.redact("IBAN AT61 1904 3002 3457 3201 BIC GIBAATWW") == "IBAN <IBAN> BIC GIBAATWW"  # a made-up account


def test_redacting_leaves_nothing_to_find(documents):
    docs = documents([(1, "Ask jo@example.org or +44 20 7946 0958."), (2, None), (3, "nothing here")])
    out = {r[0]: r[1] for r in docs.select("doc_id", pii.redacted(F.col("text"))).collect()}
    assert out == {1: "Ask <EMAIL> or <PHONE>.", 2: None, 3: "nothing here"}


def test_summary_counts_and_digests_finds_by_kind(documents):
    text = "é jo@example.org, 10.0.0.1 and al@example.org; IBAN GB82 WEST 1234 5698 7654 32"  # made up
    found = pii.find_personal_data(documents([(1, text), (2, None), (2, None), (3, "")]))
    rows = sorted(map(tuple, pii.personal_data_summary(found).collect()))
    base = "email:2:16,email:31:45,ip:18:26"
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows == [(1, 2, 1, 0, 0, hashlib.sha256(base.encode()).hexdigest(), base + ",iban:52:79")] + [
        (i, 0, 0, 0, 0, nothing, "") for i in (2, 2, 3)]


PIECES = ["tion", "é", "É", "İ", "'s", "'re", "!!", " ", "\n", "<|endoftext|>", "<|", "漢字", "1", "²", "x" * 9, " the ", "Əliyev", "Ɓ", "Ⱥ"]


def test_pieces_join_to_the_encoding_of_the_whole():
    encoder, rng = bpe.Encoder(bpe.vocabulary()), random.Random(3)
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(10, 60)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == whole
        parts = [encoder.spans(text, i, min(i + 37, len(text))) for i in range(0, len(text), 37)]
        assert bpe.join_pieces(encoder, text, parts, 37).tolist() == whole
        assert encoder.decode(whole) == encoder.tokenizer.decode(whole, skip_special_tokens=False)


def test_every_latin_letter_is_encoded_as_the_library_does():
    encoder = bpe.Encoder(bpe.vocabulary())
    for text in (f"a{chr(c)}b {chr(c)}" for c in range(0x20, 0x250)):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_documents_are_encoded_whole(documents):
    texts = [(1, None), (2, ""), (3, "Hello, world"), (4, "unsplit" * 400), (5, "many words " * 300), (5, "many words " * 300)]
    encoder = bpe.Encoder(bpe.vocabulary())
    encoded = bpe.encode_documents(documents(texts), piece=500)
    again = bpe.decode_ids(F.col("ids"), bpe.vocabulary(), encoded.sparkSession)
    rows = encoded.withColumn("again", again).collect()
    assert all(r.decoded == r.again == encoder.tokenizer.decode(r.ids, skip_special_tokens=False) for r in rows)
    assert sorted((r.doc_id, r.ids) for r in rows) == [
        (i, encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    assert bpe.encode_documents(documents([(1, "a")]).limit(0)).collect() == []


def _simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 8)  # deal out even small shards
    rng = random.Random(4)
    base = [rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(400)]
    texts = [(i, " ".join(base[:390] + [str(rng.randrange(3))] * rng.randrange(3))) for i in range(60)]
    texts += [(100 + i, " ".join(rng.choice(base) for _ in range(30))) for i in range(60)]
    texts += [(200, None), (201, ""), (202, "  \n"), (203, "Word"), (204, "word")]
    prints = {i: _simhash(t or "") for i, t in texts}
    group = {i: i for i in prints}
    while True:
        lower = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if lower == group:
            break
        group = lower
    rows = simhash.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(documents(texts + texts[:1]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and "position" in kept.columns
    assert simhash.near_duplicates(documents(texts).limit(0)).collect() == []


def test_sketches_estimate_containment(documents):
    words = [f"w{i}" for i in range(4000)]
    docs = documents([(1, " ".join(words)), (2, " ".join(words[:1000])), (3, " ".join(reversed(words))), (4, None), (5, "")])
    s = {r[0]: r[1] for r in docs.select("doc_id", sketch.sketch(F.col("text"), 1 / 8)).collect()}
    assert set(s[2]) - set(s[1]) == set() and 350 < len(s[1]) < 650 and not set(s[1]) & set(s[3]) and s[4] == s[5]


@pytest.mark.parametrize("length, error", [(8, 0.02), (20, 0.1), (100, 0.05)])
def test_likeness_is_right_for_short_texts_too(documents, length, error):
    words = [f"w{i}" for i in range(4000)]
    inside = [(i, " ".join(words[i * 13:i * 13 + length])) for i in range(1, 290)]
    half = [(1000 + i, " ".join(words[i * 13:i * 13 + length // 2] + [f"new{i}_{k}" for k in range(length // 2)])) for i in range(1, 290)]
    docs = documents(inside + half).select("doc_id", sketch.sketch(F.col("text")).alias("a"))
    whole = documents([(0, " ".join(words))]).select(sketch.sketch(F.col("text")).alias("b"))
    found = {r[0]: r[1] for r in docs.crossJoin(whole).select("doc_id", sketch.likeness(F.col("a"), F.col("b"))).collect()}
    shared = max(length // 2 - 4, 0) / (length - 4)
    assert np.mean([1 - found[i] for i, _ in inside]) < 0.02
    assert np.mean([abs(shared - found[i]) for i, _ in half]) < error
