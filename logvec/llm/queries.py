"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.sources.tables import read_table

from . import (filter_audit, line_dedup, passage_tiling, pieces, pitman_yor, secret_scan, shards,
               simhash, suffix_dedup, toxicity, vector_search)
from .rows import prepare


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and random strings in every document, to redact before training."""
    prepare(spark)
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or reordered, with the share covered."""
    prepare(spark)
    return passage_tiling.find_passages(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    prepare(spark)
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 contiguous shards of equal bytes."""
    prepare(spark, 10_000)
    return shards.sharded_documents(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into sampled vocabulary pieces, with the digest of the text decoded from them."""
    prepare(spark)
    cut = pieces.encoded(read_table(spark, data_dir, "documents"), pieces.tokenizer_path(), with_text=True)
    return cut.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of three or more lines that appeared before."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    prepare(spark)
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    prepare(spark, 10_000)
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model of the corpus."""
    prepare(spark)
    return pitman_yor.corpus_scores(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings of 400 bytes that occur twice are cut."""
    prepare(spark)
    return suffix_dedup.repeated_string_report(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order they could run in."""
    prepare(spark, 10_000)
    return filter_audit.filter_audit(read_table(spark, data_dir, "documents"),
                                     read_table(spark, data_dir, "labels"))
