"""Benchmark passages in training documents, found by winnowed fingerprints.

A text's fingerprints are the smallest hashes of a few words in every sliding
window, so two texts that share a span as long as the window share a
fingerprint, whatever surrounds the span.  Documents that share none with any
benchmark item are done; in the others every hit is extended to the whole
window and compared word by word.  Only column expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.sources.paths import materialize

SPAN = 10  # words that a document and an item must share in a row
GRAM = 5  # words that are hashed together, fewer for items shorter than that
MOST_BROADCAST = 500_000  # rows of one hash or digest each

_CAPITALS = "".join(chr(c) for c in range(128) if chr(c).isupper())
_SIGNS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def plain_words(text: Column) -> Column:
    """The words of a text, as ASCII signs part them, with A-Z in lower case; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _SIGNS + _CAPITALS, " " * len(_SIGNS) + _CAPITALS.lower())
    return F.array_remove(F.split(spaced, " "), "")  # translating and splitting by a sign beats a regular expression 8 times


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once per row, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def sliding(values: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every ``width`` neighbours of an array, in about log2(width) passes.

    The stretches that are joined may overlap, which suits minima and hashes.
    """
    def doubled(reach: int) -> Callable[[Column], Column]:
        def step(v: Column) -> Column:
            if reach == width:
                return v
            by = min(reach, width - reach)
            return bound(F.zip_with(v, F.slice(v, F.lit(by + 1), F.size(v)), join), doubled(reach + by))

        return step

    def whole(v: Column) -> Column:
        return F.slice(bound(v, doubled(1)), F.lit(1), F.greatest(F.size(v) - (width - 1), F.lit(0)))

    return bound(values, whole)


def fingerprints(words: Column, span: int) -> Column:
    """For every ``span`` words in a row the smallest hash of GRAM words among them."""
    gram = min(GRAM, span)
    hashed = sliding(F.transform(words, lambda w: F.xxhash64(w)), gram, lambda a, b: F.xxhash64(a, b))
    return sliding(hashed, span - gram + 1, lambda a, b: F.least(a, b))


def _small(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def _windows(words: Column, spans: list[int]) -> Column:
    """``start``, ``stop`` and ``window``, the text, of all runs of as many words as any of ``spans``."""
    def of(w: Column, span: int) -> Column:
        starts = F.when(F.size(w) >= span, F.sequence(F.lit(0), F.size(w) - span)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), (i + span).alias("stop"), F.array_join(F.slice(w, i + 1, F.lit(span)), " ").alias("window")))

    return bound(words, lambda w: F.concat(*[of(w, span) for span in spans]))


def find_overlaps(documents: DataFrame, benchmark: DataFrame, *, span: int = SPAN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` of every document.

    A document word is hit if it lies in ``span`` words in a row that also
    occur in a benchmark item; an item of fewer words must occur whole.
    ``items`` lists the ids of the items that the document shares such words
    with, as text and in its order.  Null texts and texts without words have
    no hits.  Repeated documents each have their row, items of the same id
    count as one, and items without an id mark words but are not listed.  An
    empty benchmark hits nothing.  Only ``doc_id``, ``item_id`` and ``text``
    are read.
    """
    keyed = documents.select("doc_id", "text", F.md5("text").alias("digest"))
    counted = keyed.select("doc_id", "digest", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    asked = materialize(benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
                        .withColumn("span", F.least(F.size("words"), F.lit(span))).filter("span > 0"), "benchmark-words")
    spans = sorted(r[0] for r in asked.select("span").distinct().collect())  # at most as many as ``span``
    if not spans:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    # Texts with a fingerprint of the benchmark; copies of a text count as one from here on.
    of_items = asked.select(F.explode(F.flatten(F.array(*[
        F.when(F.col("span") == s, fingerprints(F.col("words"), s)).otherwise(F.array().cast("array<long>")) for s in spans]))).alias("print"))
    known = materialize(of_items.distinct(), "benchmark-prints")
    of_texts = keyed.filter("digest IS NOT NULL").select("digest", F.explode(bound(plain_words(F.col("text")), lambda w: F.array_distinct(
        F.concat(*[fingerprints(w, s) for s in spans])))).alias("print"))
    touched = materialize(of_texts.join(_small(known), "print", "left_semi").select("digest").distinct(), "touched-texts")

    # Their hits, extended to whole windows.
    texts = keyed.join(_small(touched), "digest", "left_semi").select("digest", "text").distinct()
    windows = texts.select("digest", F.inline(_windows(plain_words(F.col("text")), spans)))
    by_item = materialize(asked.select("item", "span", F.inline(_windows(F.col("words"), spans)))
                          .filter("stop - start = span").select("window", "item").distinct(), "benchmark-windows")
    hits = materialize(windows.join(_small(materialize(by_item.select("window").distinct(), "window-texts")), "window", "left_semi"), "overlaps")
    before = Window.partitionBy("digest").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))), F.lit(0))
    covered = hits.select("digest", new.alias("new")).groupBy("digest").agg(F.sum("new").alias("n_hit"))
    items = (hits.select("digest", "window").distinct().join(by_item, "window").select("digest", "item").distinct()
             .groupBy("digest").agg(F.array_sort(F.collect_list("item")).alias("items")))
    found = materialize(covered.join(items, "digest").withColumnRenamed("digest", "_digest"), "overlapping-texts")
    return counted.join(found, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def overlap_digests(overlaps: DataFrame) -> DataFrame:
    """Overlaps with their items counted and digested."""
    return overlaps.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
