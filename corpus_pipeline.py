"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Every stage takes the documents that the one before it kept and returns
documents; the last returns their tokens.  ``run`` writes each stage's result
as a Parquet table and reads it again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm import bpe, mixing, pii, quality, simhash
from tracewise.sources.paths import discard, materialize
from tracewise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than even odds."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model, spark) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    cleaned = docs.withColumn("text", pii.redacted(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which every source keeps its target weight."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(
        *[c for c in docs.columns if c in mixed.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, and the texts that these stand for, by ``position`` in the mixture.

    ``docs`` is a written table: its order is that of its files and of the
    rows in each.  The tokens are written in that order too, in as many files.
    """
    files = docs.groupBy(F.col("_metadata.file_name").alias("file")).count().collect()
    files.sort(key=lambda r: (len(r[0]), r[0]))  # numbers in names grow longer
    ends = [0, *accumulate(r[1] for r in files)]
    starts = spark.createDataFrame([(r[0], start) for r, start in zip(files, ends)], "_file string, _start long")
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_name"), F.col("_metadata.row_index").alias("_row")).join(
        F.broadcast(starts), F.col("_name") == F.col("_file")).select("doc_id", "text", (F.col("_start") + F.col("_row")).alias("position"))
    parts = max(len(files), 1)
    part = F.floor(F.col("position") * parts / F.lit(max(ends[-1], 1))).cast("int")
    return bpe.encode_documents(placed, keep=("doc_id", "position")).repartitionById(parts, part).sortWithinPartitions("position")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result.

    A stage's table is removed once the next one is written.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        if last is not None:
            discard(last)
        last = docs
    return docs
