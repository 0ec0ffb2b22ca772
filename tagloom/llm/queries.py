"""Text-preparation queries over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (
    decontamination, jaccard_join, line_dedup, mixing, quality_classifier, quality_rules, sharding, suffix_dedup,
    vector_groups,
)
from tagloom.sources.tables import read_named


def documents_judged_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the voting rules keep it."""
    return quality_rules.judge_documents(read_named(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def documents_mixed_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the training mix takes of every document, sources weighted 3, 1, 2 in turn."""
    return mixing.mix_sources(read_named(spark, sf_dir, "documents"), [3, 1, 2]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def documents_in_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards."""
    return sharding.shard_documents(read_named(spark, sf_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_scored_for_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance of every document to be good, learned from the table of labels."""
    return quality_classifier.score_documents(
        read_named(spark, sf_dir, "documents"), read_named(spark, sf_dir, "labels"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without runs of three or more lines, or of 50 or more words, found earlier in the collection."""
    return line_dedup.remove_repeated_lines(read_named(spark, sf_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also one with other names or numbers filled in."""
    return decontamination.find_leaks(read_named(spark, sf_dir, "documents"), read_named(spark, sf_dir, "benchmark"))


def documents_linked_by_shingles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document among those sharing nine tenths of their three-word shingles."""
    return jaccard_join.group_documents(read_named(spark, sf_dir, "documents"), words=3, percent=90)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document because 100 or more in a row appeared earlier, and a digest of the rest."""
    return suffix_dedup.remove_repeated_strings(read_named(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vectors_linked_by_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding among the near duplicates of its label."""
    return vector_groups.link_vectors(read_named(spark, sf_dir, "embeddings"), min_cosine=0.93)
