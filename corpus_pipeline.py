"""Clean a document corpus for language-model training, stage by stage.

Toxic documents go, passages seen before are cut, one document of each group of
near duplicates stays, documents that hold benchmark passages go, and the rest is
cut into vocabulary pieces. Every stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.llm import line_dedup, passage_tiling, pieces, simhash, toxicity
from logvec.llm.rows import prepare, saved
from logvec.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``n_chars``, where the table has it, follows the shortened text."""
    cut = line_dedup.without_repeated_lines(docs)
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return simhash.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return passage_tiling.without_passages(docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and its text as decoded from them."""
    prepare(spark)
    return pieces.encoded(docs, pieces.tokenizer_path(), with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
