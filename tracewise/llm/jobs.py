"""Corpus jobs over a folder of Parquet tables: documents with their labels, and embeddings.

Each function reads the tables it needs, whole, and returns one row per
document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.llm import bpe, centroids, mixing, neighbours, overlap, pii, quality, repeats, search, sharding, simhash, toxicity
from tracewise.sources.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier fitted on the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mixture that keeps every source at its target weight."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix_sources(documents)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates and its group of them."""
    return neighbours.near_vectors(read_table(spark, folder, "embeddings"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return pii.personal_data_summary(pii.find_personal_data(read_table(spark, folder, "documents")))


def token_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and decoded texts."""
    return bpe.encoded_digests(bpe.encode_documents(read_table(spark, folder, "documents")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a classifier fitted on the labelled ones."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of near-equal size."""
    return sharding.byte_law(sharding.shard_by_bytes(read_table(spark, folder, "documents")))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster of eight, its squared distance to the centroid, and the clusters' summed distances."""
    return centroids.cluster_digests(*centroids.cluster_vectors(read_table(spark, folder, "embeddings")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of how many items."""
    return overlap.overlap_digests(overlap.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that have most in common with each benchmark item."""
    return search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
