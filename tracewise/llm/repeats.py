"""Removing long passages that occur more than once in a corpus, to the byte.

A position is repeated if the 400 bytes from there on also start anywhere
else.  Sorting all suffixes of a corpus would answer that, but moves many
times the corpus.  This is the bucket-pointer refinement of such a sort,
restricted to the buckets that can hold repeats:

1.  Every stretch of 400 bytes is represented by one 32-byte gram in it, the
    one with the lowest hash.  Equal stretches choose the same gram, so only
    grams that occur twice (buckets of two or more) go on; one gram stands
    for some hundred neighbouring stretches.
2.  Members of a bucket whose whole surroundings are equal are settled at once.
3.  The rest is refined.  A position's bucket identifier for 64 bytes follows
    from those for 32 bytes at the position and 32 bytes later; these give the
    identifiers for 128 and 256 bytes and in the end for 400.  Positions of one
    bucket that share the last identifier are repeats.

Identifiers are hashes, so tasks name a bucket alike without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.words import STRETCH, _powers, mixed, text_buffer
from tracewise.sources.paths import materialize

LENGTH = 400
GRAM = 32
_WINDOW = LENGTH - GRAM + 1  # grams in a stretch
# A bucket with more different surroundings than this is dealt into several by identifier.
BUCKET = 2048
MOST_BROADCAST = 1_000_000  # hashes


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that hold whole texts, or a part of a long text with room for its last stretch."""
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        text = int(np.searchsorted(offsets, low, "right"))  # the text after the one that low is in
        high = int(offsets[np.searchsorted(offsets, low + STRETCH, "right") - 1])
        if high > low:
            yield low, high
            low = high
        else:
            stop = int(offsets[text])
            yield low, low + STRETCH
            low += STRETCH - LENGTH + 1
            if stop - low < LENGTH:
                low = stop


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The gram chosen for each run of stretches: text row, gram hash, first and last stretch, and surroundings.

    Stretches are named by the place of their first byte in the text.
    ``surroundings`` hashes the gram's place in the run and all bytes of the run.
    """
    power, inverse = _powers()
    for low, high in _blocks(offsets):
        size = high - low
        if size < LENGTH:
            continue
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
        gram = mixed((total[GRAM:] - total[:-GRAM]) * inverse[:size - GRAM + 1])
        # The lowest gram of every window, the leftmost of equal ones: lowest of a block's end and the next one's start.
        place = np.uint64(STRETCH - 1)
        keys = np.full(-(-len(gram) // _WINDOW) * _WINDOW, ~np.uint64(0))
        keys[:len(gram)] = gram & ~place | np.arange(len(gram), dtype=np.uint64)
        keys = keys.reshape(-1, _WINDOW)
        starts = size - LENGTH + 1
        from_start = np.minimum.accumulate(keys, 1).ravel()[_WINDOW - 1:_WINDOW - 1 + starts]
        to_end = np.minimum.accumulate(keys[:, ::-1], 1)[:, ::-1].ravel()[:starts]
        chosen = (np.minimum(from_start, to_end) & place).astype(np.int64)
        inside = np.zeros(starts, bool)  # stretches that end in their own text
        first, last = np.searchsorted(offsets, low, "right") - 1, np.searchsorted(offsets, high, "left")
        for a, b in zip(offsets[first:last] - low, offsets[first + 1:last + 1] - low):
            inside[max(a, 0):max(min(b, size) - LENGTH + 1, 0)] = True
        change = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])))
        run, end = change, np.append(change[1:], starts) - 1
        run, end = run[inside[run]], end[inside[run]]
        at = chosen[run]
        bytes_of_run = (total[end + LENGTH] - total[run]) * inverse[run]
        shape = ((at - run) << 20 | (end - run)).astype(np.uint64)
        row = np.searchsorted(offsets, run + low, "right") - 1
        shift = low - offsets[row]
        yield row, gram[at], run + shift, end + shift, at + shift, mixed(bytes_of_run ^ mixed(shape + np.uint64(1)))


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = batch.column(0).to_numpy()
        for row, gram, first, last, at, around in grams(*text_buffer(batch.column(1))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key[row], gram.view(np.int64), around.view(np.int64), first.astype(np.int32),
                                       last.astype(np.int32), at.astype(np.int32))],
                ["key", "gram", "around", "first", "last", "at"])


def identifiers(text: np.ndarray) -> np.ndarray:
    """Bucket identifiers of all stretches of LENGTH bytes, from those of shorter ones at later offsets."""
    found, length = text.astype(np.uint64), 1
    while length < LENGTH:
        later = min(length, LENGTH - length)
        found = mixed(found[:-later] * np.uint64(0x9E3779B97F4A7C15) + mixed(found[later:] + np.uint64(length)))
        length += later
    return found


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open runs of each text, by bucket: their bytes or, in buckets of several parts, identifiers by part.

    Bytes take less room than the identifiers of their stretches, but only
    identifiers can be dealt out so that equal ones meet.
    """
    for batch in batches:
        rows = []
        for key, text, runs in zip(*(batch.column(i) for i in range(3))):
            data, name = np.frombuffer(text.as_py().encode(), np.uint8), key.as_py()
            for run in runs.as_py():
                first, own = run["first"], data[run["first"]:run["last"] + LENGTH]
                if run["parts"] == 1:
                    rows.append((run["gram"], name, first, own.tobytes(), None, None))
                    continue
                found = identifiers(own)
                part = found % np.uint64(run["parts"])
                for p in np.unique(part):
                    bucket = mixed(np.array([run["gram"]], np.int64).view(np.uint64) + p).view(np.int64)[0]
                    at = np.flatnonzero(part == p)
                    rows.append((bucket, name, first, None, at, found[at].view(np.int64)))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, kinds)],
            ["bucket", "key", "first", "bytes", "places", "ids"])


def _stretches(first: int, run: bytes | None, places: list[int] | None, ids: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and identifiers of a run's stretches."""
    if run is None:
        return np.array(places, np.int64) + first, np.array(ids, np.int64).view(np.uint64)
    found = identifiers(np.frombuffer(run, np.uint8))
    return np.arange(first, first + len(found)), found


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches whose identifier occurs twice in their bucket; rows come sorted by bucket."""
    def of(table: pa.Table) -> pa.RecordBatch:
        found = [_stretches(*row) for row in zip(*(table[c].to_pylist() for c in ("first", "bytes", "places", "ids")))]
        size = [len(ids) for _, ids in found]
        bucket, key = (np.repeat(table[c].to_numpy(), size) for c in ("bucket", "key"))
        place = np.concatenate([places for places, _ in found]).astype(np.int32)
        name = mixed(np.concatenate([ids for _, ids in found]) + mixed(bucket.view(np.uint64)))
        _, where, count = np.unique(name, return_inverse=True, return_counts=True)
        hit = count[where] > 1
        key, place = key[hit], place[hit]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (place[1:] != place[:-1] + 1))[:len(key)])
        last = np.append(new[1:], len(key))[:len(new)] - 1
        return pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(place[new]), pa.array(place[last])], ["key", "first", "last"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        bucket = batch.column(0).to_numpy()
        begin = int(np.searchsorted(bucket, bucket[-1]))  # of the last bucket, which may go on in the next batch
        if begin or (held and held[-1].column(0)[-1].as_py() != bucket[0]):
            yield of(pa.Table.from_batches([*held, batch.slice(0, begin)]))
            held = []
        held.append(batch.slice(begin))
    if held:
        yield of(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated bytes out of each text."""
    for batch in batches:
        out = []
        for key, text, copies, runs in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            if copies > 1 and len(data) >= LENGTH:
                runs = [{"first": 0, "last": len(data) - LENGTH}]
            kept, done, spans = [], 0, 0
            for run in sorted(runs or [], key=lambda r: r["first"]):
                if run["first"] > done or not spans:
                    kept.append(data[done:run["first"]])
                    spans += 1
                done = max(done, run["last"] + LENGTH)
            kept = b"".join(kept) + data[done:]
            out.append((key, len(data), len(data) - len(kept), spans, kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5,
                                            (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["_key", "n_bytes", "n_removed", "n_spans", "kept"])


def _without_repeats(keyed: DataFrame) -> DataFrame:
    """The result for every distinct text of ``keyed`` (``key``, ``text``), by ``_key``; texts are shuffled once."""
    long = keyed.filter(F.octet_length("text") >= LENGTH).select("key", "text")
    found = materialize(long.mapInArrow(
        _list_grams, "key long, gram long, around long, first int, last int, at int").drop("at"), "repeat-grams")

    # Equal surroundings have equal grams.  Two places show as different lowest and highest ones.
    alike = found.groupBy("around").agg(
        F.min(F.struct("key", "first", "last", "gram")).alias("run"), F.max(F.struct("key", "first")).alias("_other"))
    alike = alike.select("around", "run", (F.struct("run.key", "run.first") != F.col("_other")).alias("settled"))
    # Written, so that the join below reads both sides as they are: a passage that a third of all texts share
    # is then broadcast or split over tasks instead of gathered in one.
    repeated = materialize(alike.filter("settled").select("around"), "repeated-surroundings")
    few = repeated.count() <= MOST_BROADCAST
    settled = found.select("key", "first", "last", "around").join(
        F.broadcast(repeated) if few else repeated, "around", "left_semi").select("key", "first", "last")

    runs = alike.select("run.*")
    buckets = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("_members")).filter(F.col("_members") > 1)
    open_runs = runs.join(buckets, "gram").withColumn("parts", F.ceil(F.col("_members") / BUCKET).cast("int"))
    texts = keyed.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    per_text = open_runs.groupBy("key").agg(F.collect_list(F.struct("first", "last", "gram", "parts")).alias("runs"))
    surroundings = texts.join(per_text, "key").filter(F.col("copies") > 0).select("key", "text", "runs").mapInArrow(
        _surroundings, "bucket long, key long, first int, bytes binary, places array<int>, ids array<long>")
    refined = surroundings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _repeated, "key long, first int, last int")

    spans = settled.unionByName(refined).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return texts.join(spans, "key", "left").select("key", "text", "copies", "runs").mapInArrow(
        _remove, "_key long, n_bytes long, n_removed long, n_spans long, kept binary")


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.xxhash64(text).alias("key"), text.alias("text"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) of every document.

    Texts are taken as UTF-8 bytes; a null text is empty.  A byte is removed
    if any 400 bytes that cover it also start elsewhere, in the same document
    or another; every occurrence goes, the first one too.  Texts under 400
    bytes stay whole, as do repeats across a document's end.  What is left may
    be cut within a character, hence binary.  Only ``doc_id`` and ``text`` are
    read.
    """
    keyed = _keyed(documents)
    return keyed.select("doc_id", "key").join(_without_repeats(keyed), F.col("key") == F.col("_key")).drop("key", "_key")


def repeat_digests(documents: DataFrame) -> DataFrame:
    """``remove_repeats`` with a SHA-256 digest, ``kept_sha256``, in place of the remaining bytes."""
    keyed = _keyed(documents)
    digests = _without_repeats(keyed).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return keyed.select("doc_id", "key").join(digests, F.col("key") == F.col("_key")).drop("key", "_key")
