"""Bounded, reproducible samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_class`` training documents of each label, 0 and 1.

    Held-out documents, null labels and documents with contradicting labels
    are left out.  Which ones are taken depends only on their ids, so a rerun
    fits the same model.  The sample's ids are few by construction and are
    broadcast; the documents themselves are not shuffled.  ``per_class``
    bounds the sample at every size of the corpus.
    """
    usable = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .filter(F.col("_id").isNotNull() & F.col("_label").isin(0, 1) & ~held_out(F.col("_id")))
        .groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
        .filter(F.col("_label") == F.col("_most"))
    )
    taken = [usable.filter(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for k in (0, 1)]
    chosen = taken[0].unionByName(taken[1]).select("_id", "_label")
    return (
        documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "text", F.col("_label").alias("label"))
    )
