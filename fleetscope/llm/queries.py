"""The corpus operators applied to whole tables, each as a function of a session and a data folder.

Tokenizer files are found in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (
    alignment, bpe, centroids, credentials, hosts, language, lines, mixing, near_duplicates, pair_tree, quality,
    records, topk)

VOCABULARY = "byte_bpe_50k"
PIECE_MODEL = "piece_bpe_32k.model"
# Ends each document in record files; a special token of the vocabulary would do as well.
END_ID = 2
EMBEDDING_SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
EMBEDDING_SIZE = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, else by the trust that reaches its host."""
    return hosts.judge_pages(spark, table(spark, data_dir, "pages"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as record files and describe what reads back."""
    return records.sequence_digests(
        spark, table(spark, data_dir, "documents"), tokenizer_file(f"{VOCABULARY}.json"), END_ID)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of highest inner product for every fiftieth embedding."""
    return topk.nearest_embeddings(
        spark, table(spark, data_dir, "embeddings"), QUERY_EVERY, NEIGHBOURS, EMBEDDING_SCALE)


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, widely copied examples told from live ones."""
    return credentials.finding_digests(spark, table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each page by text, markup, address and host."""
    return language.identify(spark, table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a curriculum over the sources takes."""
    return mixing.mixed_words(spark, table(spark, data_dir, "documents"))


def copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(spark, table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that stand in earlier text."""
    return lines.deduplicated_texts(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and whether the quality rules keep it."""
    return quality.verdicts(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    return bpe.token_digests(
        table(spark, data_dir, "documents"), bpe.rank_file(spark, tokenizer_file(f"{VOCABULARY}.tiktoken")))


def pair_tree_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids, merged by a tree over pair ranks, and of the decoded text."""
    tokenizer = pair_tree.share_tokenizer(spark, tokenizer_file(f"{VOCABULARY}.json"))
    return pair_tree.encode_and_decode(table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding and how tight it is."""
    return centroids.cluster_embeddings(
        spark, table(spark, data_dir, "embeddings"), EMBEDDING_SIZE, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED, EMBEDDING_SCALE)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    tokenizers = alignment.share_tokenizers(
        spark, tokenizer_file(f"{VOCABULARY}.tiktoken"), tokenizer_file(PIECE_MODEL))
    return alignment.alignment_digests(spark, table(spark, data_dir, "documents"), tokenizers)
