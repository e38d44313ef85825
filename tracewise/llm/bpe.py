"""Encoding texts with a public BPE vocabulary, and decoding them again.

Results equal those of the ``tokenizers`` library on the whole text.  Texts
longer than ``PIECE`` characters are not left to one task: they are cut in
pieces, the pieces are encoded in parallel, and neighbours are joined in a
tree.  Around each join a window of the text is encoded again, and grown until
its tokens agree with those of the piece on either side; only then are the
tokens beyond the window kept.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

PIECE = 1 << 16
REMEMBERED = 150_000  # words whose tokens a worker keeps
AT_ONCE = 256  # texts that a worker holds as Python objects

# Texts in which lower case, white space and letters are plain matters: ASCII and Latin letters that
# stay such letters in lower case.  All others take the library's own way through the whole text.
_LATIN = "".join(c for c in map(chr, range(0xA1, 0x250)) if max(c.lower()) <= "ɏ")
_OTHER = re.compile(f"[^\t\n\r -~{_LATIN}]|<\\|")
_LETTER, _NUMBER = "a-zªµºß-öø-ɏ", "0-9²³¹¼-¾"
_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")
# The steps before BPE for which _WORD and lower() stand.
_PLAIN_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "split": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
}


def vocabulary(path: str | None = None) -> str:
    """The content of a ``tokenizers`` file; by default the word-end BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class _Tokens(NamedTuple):
    """Tokens of a stretch of text: ids, and the characters each one covers."""

    ids: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def part(self, low: int | None, high: int | None) -> _Tokens:
        return _Tokens(*(x[low:high] for x in self))


class Encoder(dict):
    """Encodes texts; as a dict it holds the packed ids of words met before."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(content)
        split = ((steps.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0].get("pattern")
        self.by_word = steps.get("normalizer") == _PLAIN_STEPS["normalizer"] and split == _PLAIN_STEPS["split"]
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.token = None if steps.get("decoder") else [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed as 32-bit integers."""
        if self.by_word and not _OTHER.search(text):
            return b"".join(map(self.__getitem__, _WORD.findall(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def decode(self, ids: list[int]) -> str:
        if self.token is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join([self.token[i] for i in ids])  # without a decoder the library puts spaces between tokens

    def spans(self, text: str, low: int, high: int) -> _Tokens:
        """Tokens of ``text[low:high]`` taken by itself, placed in the whole text."""
        found = self.tokenizer.encode(text[low:high], add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2) + low
        return _Tokens(np.array(found.ids, np.int32), places[:, 0], places[:, 1])


def _independent(text: str, at: int) -> bool:
    """Whether no rule that prepares the text reaches across ``at``, other than BPE itself.

    So after white space, and well inside a run of Latin letters.
    """
    around = text[max(at - 8, 0):at + 8]
    return text[at - 1].isspace() or (len(around) == 16 and around.isalpha() and max(around) < "ɐ")


def _agreeing(text: str, window: _Tokens, side: _Tokens, low: int, high: int) -> list[tuple[int, int]]:
    """Positions in both of tokens that window and side share with both their neighbours, within low and high.

    A token sequence is what BPE gives if every two neighbours in it are, so
    from a shared token on either sequence can continue the other.
    """
    where = {(a, b, i): k for k, (i, a, b) in enumerate(zip(*(x.tolist() for x in window)))}
    inside = np.flatnonzero((side.start >= low) & (side.stop <= high)).tolist()
    keys = {k: where.get((int(side.start[k]), int(side.stop[k]), int(side.ids[k]))) for k in inside}
    return [
        (w, k) for k, w in keys.items()
        if w is not None and keys.get(k - 1) == w - 1 and keys.get(k + 1) == w + 1 and w > 0
        and _independent(text, int(side.start[k])) and side.start[k] < side.stop[k]
    ]


def join(encoder: Encoder, text: str, left: _Tokens, right: _Tokens, low: int, cut: int, high: int) -> _Tokens:
    """Tokens of ``text[low:high]`` from those of its parts before and after ``cut``."""
    reach = 128
    while True:
        a, b = max(low, cut - reach), min(high, cut + reach)
        window = encoder.spans(text, a, b)
        before = [(0, 0)] if a == low else _agreeing(text, window, left, a, cut - 32)[-1:]
        after = [(len(window.ids), len(right.ids))] if b == high else _agreeing(text, window, right, cut + 32, b)[:1]
        if before and after:
            (w, k), (v, m) = before[0], after[0]
            return _Tokens(*map(np.concatenate, zip(left.part(None, k), window.part(w, v), right.part(m, None))))
        reach *= 4


def join_pieces(encoder: Encoder, text: str, pieces: list[_Tokens], size: int) -> np.ndarray:
    """Ids of a whole text from the tokens of its pieces of ``size`` characters: join pairs, then pairs of pairs."""
    while len(pieces) > 1:
        joined = [
            join(encoder, text, pieces[i], pieces[i + 1], i * size, (i + 1) * size, min((i + 2) * size, len(text)))
            for i in range(0, len(pieces) - 1, 2)
        ]
        pieces, size = joined + pieces[len(joined) * 2:], size * 2
    return pieces[0].ids


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    """One encoder per vocabulary and worker, with the words it remembers."""
    return Encoder(content)


def _packed(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0] + [len(p) // 4 for p in ids])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_text(text: Column, content: str, spark: SparkSession) -> Column:
    """Each text's token ids, and the text that they stand for: a struct of ``ids`` and ``decoded``."""
    shared = spark.sparkContext.broadcast(content)

    def some(encoder: Encoder, texts: pa.Array) -> pa.Array:
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        decoded = pa.array([encoder.decode(np.frombuffer(p, np.int32).tolist()) for p in ids], pa.string())
        return pa.StructArray.from_arrays([_packed(ids), decoded], ["ids", "decoded"])

    @arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.concat_arrays([some(encoder, texts[i:i + AT_ONCE]) for i in range(0, max(len(texts), 1), AT_ONCE)])

    return encode(text)


def decode_ids(ids: Column, content: str, spark: SparkSession) -> Column:
    """The text that token ids stand for, special tokens included."""
    shared = spark.sparkContext.broadcast(content)

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.array([encoder.decode(x.as_py() or []) for x in column], pa.string())

    return decode(ids)


def _encode_long(texts: DataFrame, content: str, piece: int) -> DataFrame:
    """``_key``, ``ids`` and ``decoded`` of texts (``_key``, ``text``), each one's pieces encoded by several tasks.

    Decoding where the pieces are joined spares each task a second Python worker with its own vocabulary.
    """
    shared = texts.sparkSession.sparkContext.broadcast(content)
    tokens = "ids array<int>, start array<long>, stop array<long>"

    def cut(batches):
        """All pieces of a text in one pass, where a column expression would count each one's place from the start."""
        for batch in batches:
            for key, text in zip(batch["_key"], batch["text"]):
                for no, low in enumerate(range(0, len(text), piece)):
                    yield pd.DataFrame({"_key": [key], "no": [no], "text": [text[low:low + piece]]})

    # A number of partitions keeps pieces apart that are few in bytes but many in work.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = texts.select("_key", "text").mapInPandas(cut, "_key string, no int, text string").repartition(parts, "_key", "no")

    def encode(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = _encoder(shared.value).spans(row.text, 0, len(row.text))
                yield pd.DataFrame({"_key": [row[0]], "no": [row.no], "text": [row.text], "ids": [found.ids],
                                    "start": [found.start], "stop": [found.stop]})

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("no")
        parts = [_Tokens(np.asarray(r.ids, np.int32), np.asarray(r.start, np.int64) + r.no * piece,
                         np.asarray(r.stop, np.int64) + r.no * piece) for r in rows.itertuples()]
        encoder = _encoder(shared.value)
        ids = join_pieces(encoder, "".join(rows["text"]), parts, piece)
        return pd.DataFrame({"_key": [rows["_key"].iloc[0]], "ids": [ids], "decoded": [encoder.decode(ids.tolist())]})

    encoded = pieces.mapInPandas(encode, f"_key string, no int, text string, {tokens}")
    return encoded.groupBy("_key").applyInPandas(whole, "_key string, ids array<int>, decoded string")


def encode_documents(documents: DataFrame, content: str | None = None, *, piece: int = PIECE,
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (string) of every document.

    One row per row of ``documents``; null and empty texts have no ids.  Equal
    long texts are encoded once.  Only ``text`` and the columns to ``keep`` are read.
    """
    spark = documents.sparkSession
    content = content or vocabulary()
    docs = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    short = docs.filter(F.length("text") <= piece).select(*keep, encode_text(F.col("text"), content, spark).alias("_e"))
    long = docs.filter(F.length("text") > piece).withColumn("_key", F.sha2("text", 256))
    encoded = _encode_long(long.select("_key", "text").dropDuplicates(["_key"]), content, piece)
    return short.select(*keep, "_e.ids", "_e.decoded").unionByName(
        long.select(*keep, "_key").join(encoded, "_key").select(*keep, "ids", "decoded")
    )


def encoded_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of ids (joined by a space) and decoded texts, to compare encodings by."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
