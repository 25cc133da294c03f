"""Corpus jobs over the tables of one folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import centroids, decontamination, language, linedup, minhash, mixing, packing, phrases, quality, repeats, sharding, toxicity, vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.document_shares(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 4096 tokens."""
    return packing.pack_documents(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language."""
    return language.identify_languages(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return quality.document_quality(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels table."""
    return toxicity.score_toxicity(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-copies."""
    return minhash.near_copies(_documents(spark, folder)).drop("mark", "component")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to near-equal embeddings of its label."""
    return vectors.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line but for a few edits."""
    return linedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return repeats.repeat_summary(_documents(spark, folder))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the items of the benchmark table."""
    return decontamination.leak_summary(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster around one of eight centroids."""
    return centroids.cluster_summary(spark.read.parquet(f"{folder}/embeddings.parquet"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return phrases.find_phrases(_documents(spark, folder))
