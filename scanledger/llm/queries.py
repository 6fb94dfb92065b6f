"""The operators of this package applied to the tables under ``root``, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.llm import decontaminate, language_id, lexical_search, mixing, packing, pii, quality_rules, simhash_dedup, substring_dedup, suffix_dedup, token_shards


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier document."""
    return substring_dedup.passage_digest(_documents(spark, root))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat a string that starts earlier in the corpus."""
    return suffix_dedup.suffix_digest(_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that occur in a benchmark item."""
    return decontaminate.contamination_report(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to shard files and summarise what the files hold."""
    return token_shards.encode_and_verify(_documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    return quality_rules.quality_report(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return language_id.held_out_report(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken for the sources to reach their shares."""
    return mixing.mix_report(_documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return pii.personal_data_report(_documents(spark, root))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for the text of every benchmark item."""
    return lexical_search.search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in training sequences of 2048 tokens."""
    return packing.packing_report(_documents(spark, root))
