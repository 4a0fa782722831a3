"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns token ids. ``run`` writes each
stage's result to the shared checkpoint folder and reads it again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, lines, mixing, near_duplicates, quality
from fleetscope.llm.queries import VOCABULARY, table, tokenizer_file
from fleetscope.llm.storage import land


def counted(docs: DataFrame) -> DataFrame:
    """Bring the number of characters up to date where texts have been shortened."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones."""
    return counted(lines.drop_repeats(docs))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.keep_one_of_each(spark, docs)


def in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the order and number in which the curriculum reads them."""
    return counted(mixing.training_order(spark, docs))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = bpe.rank_file(spark, tokenizer_file(f"{VOCABULARY}.tiktoken"))
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    return bpe.encode_documents(texts, ranks, "source", F.sha2("text", 256).alias("text_sha256")).select(
        "doc_id", "source", "token_ids", (F.sha2("decoded", 256) == F.col("text_sha256")).alias("decodes"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_passages),
    ("near-duplicate removal", one_of_each_copy),
    ("source mixing", in_training_order),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = land(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
