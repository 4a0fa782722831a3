"""How two tokenizers cut the same texts, and how well their tokens correspond.

Both tokenizers encode a space followed by the text: a byte-level BPE (A) is given
that space, a sentencepiece model (B) adds it. Byte offsets at which tokens of both
end cut a text into groups. Two tokens are linked where their bytes overlap; the
number of texts in which a pair of ids is linked tells how common it is.

Documents are first reduced to distinct texts by a shuffle on the full text, so
each text is encoded and aligned once, however many copies it has. Its pairs
then count once for each copy, and what was measured is joined to all its documents.

Texts that are null, empty, or changed by a tokenizer have no tokens: zeros and an
empty string. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.llm import bpe
from fleetscope.llm.slices import slices
from fleetscope.llm.storage import land

# A pair of ids is one number: the id of A times 2**ID_BITS plus that of B.
ID_BITS = 24
ID = (1 << ID_BITS) - 1

# The most common pairs are looked up in a table that every worker holds; all
# others are joined. The table takes 16 bytes a pair.
COMMON_PAIRS = 1_000_000
# Partial counts that a worker holds before it passes them on.
HELD_PAIRS = 2_000_000
# The most copied texts, whose documents are not shuffled: no other text holds
# more than a thousandth of all documents.
MOST_COPIED = 1000

ALIGNED_SCHEMA = (
    "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "first_ids binary, second_ids binary, times binary")


class Links(NamedTuple):
    """Aligned tokens of several texts; arrays hold one entry for each text unless they say otherwise."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    # Distinct pairs of each text, text after text, and how often each is linked there.
    pairs: np.ndarray
    times: np.ndarray
    n_pairs: np.ndarray


class Aligner:
    """Two tokenizers with the bytes that each of their tokens stands for."""

    def __init__(self, ranks: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first = bpe._encoding(ranks)
        self.second = SentencePieceProcessor(model_proto=model)
        self.first_bytes = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        self.second_bytes = [self.piece_bytes(i) for i in range(self.second.vocab_size())]
        self.lengths = [np.array([len(t) for t in table]) for table in (self.first_bytes, self.second_bytes)]
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        # Each id in decimal, with what may follow it in a list of groups.
        self.names = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)

    def piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if either changes the text."""
        if text:
            data = f" {text}".encode()
            a = np.frombuffer(bpe.encode_text(self.first, f" {text}"), "<u4")
            b = self.second.encode(text)
            if (b"".join(map(self.first_bytes.__getitem__, a.tolist())) == data
                    == b"".join(map(self.second_bytes.__getitem__, b))):
                return a, np.array(b, np.uint32)
        return np.empty(0, np.uint32), np.empty(0, np.uint32)

    def align(self, texts: list[str | None]) -> Links:
        """Align several texts at once: their bytes are laid end to end, and each text's end is shared."""
        encoded = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
        a, b = (np.concatenate([e[side] for e in encoded]).astype(np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        marks = np.zeros(ends_a[-1] + 1 if len(a) else 1, np.int8)
        marks[ends_a] += 1
        marks[ends_b] += 2
        cuts = np.flatnonzero(marks)
        marks = marks[cuts]
        # Between two cuts lies the overlap of one token of A and one of B.
        is_a, is_b, shared = marks & 1 > 0, marks & 2 > 0, marks == 3
        at_a, at_b = np.cumsum(is_a) - is_a, np.cumsum(is_b) - is_b
        group = np.cumsum(shared) - shared
        owner = np.repeat(np.arange(len(texts)), n_a)[at_a]
        codes, times = np.unique((owner << 2 * ID_BITS) | (a[at_a] << ID_BITS) | b[at_b], return_counts=True)
        count = lambda owners: np.bincount(owners, minlength=len(texts))
        return Links(n_a, n_b, count(owner[shared]), count(owner),
                     self.write_groups(a, b, group[is_a], group[is_b], shared[is_a], shared[is_b], n_a + n_b),
                     codes & ((1 << 2 * ID_BITS) - 1), times, count(codes >> 2 * ID_BITS))

    def write_groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                     last_a: np.ndarray, last_b: np.ndarray, n_tokens: np.ndarray) -> list[str]:
        """Ids of each text as ``a,a|b;a|b,b``: commas within a side, a bar between sides, semicolons between groups."""
        n_groups = int(group_a[-1]) + 1 if len(a) else 0
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = self.names[last_a.astype(int), a]
        names[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = self.names[2 * last_b, b]
        ends = np.cumsum(n_tokens)
        return ["".join(names[end - n:end])[:-1] for n, end in zip(n_tokens, ends, strict=True)]


@lru_cache(maxsize=2)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def share_tokenizers(spark: SparkSession, rank_path: str, model_path: str) -> Broadcast:
    """Read both vocabularies on the driver and share them."""
    with open(rank_path, "rb") as ranks, open(model_path, "rb") as model:
        return spark.sparkContext.broadcast((ranks.read(), model.read()))


def pieces(values: np.ndarray, kind: str, sizes: np.ndarray) -> pa.Array:
    """Cut ``values`` into runs of ``sizes`` entries, each packed as one binary value."""
    data = values.astype(kind)
    offsets = np.append(0, np.cumsum(sizes * data.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def text_key(text: Column) -> Column:
    """A name for each distinct text, far shorter than the text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def align_texts(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Align each distinct ``text`` once; ``copies`` is the number of its documents.

    ``groups`` holds the aligned ids. ``first_ids``, ``second_ids`` and ``times`` are
    packed arrays: the distinct pairs linked in the text and how often each is.
    """

    names = StructType.fromDDL(ALIGNED_SCHEMA).names

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        kinds = [f"<u{2 if len(table) <= 1 << 16 else 4}" for table in aligner.lengths]
        for part in slices(batches, "text"):
            links = aligner.align(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([
                part["text_key"], part["copies"],
                *(pa.array(n, pa.int64()) for n in links[:4]), pa.array(links.groups, pa.string()),
                pieces(links.pairs >> ID_BITS, kinds[0], links.n_pairs),
                pieces(links.pairs & ID, kinds[1], links.n_pairs),
                pieces(links.times, "<u4", links.n_pairs)], names)

    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    return texts.select("text", "copies", text_key(F.col("text")).alias("text_key")).mapInArrow(align, ALIGNED_SCHEMA)


def read_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all texts in a batch, and how many each text has."""
    n_pairs = pc.binary_length(batch["times"]).to_numpy() // 4
    total = int(n_pairs.sum())

    def read(column: str) -> np.ndarray:
        data = b"".join(batch[column].to_pylist())
        return np.frombuffer(data, f"<u{len(data) // max(total, 1) or 4}").astype(np.int64)

    return read("first_ids") << ID_BITS | read("second_ids"), n_pairs


def combine(pairs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with the sum of their weights."""
    order = np.argsort(pairs, kind="stable")
    distinct, starts = np.unique(pairs[order], return_index=True)
    return distinct, np.add.reduceat(weights[order], starts) if len(starts) else weights


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each ``pair`` the number of ``documents`` that hold it, and whether no other pair of its A id has ``more``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64)
        write = lambda: pa.RecordBatch.from_arrays([pa.array(h) for h in held], ["pair", "documents"])
        for part in slices(batches, "times"):
            pairs, n_pairs = read_pairs(part)
            new = combine(pairs, np.repeat(part["copies"].to_numpy(), n_pairs))
            held = combine(*(np.concatenate(both) for both in zip(held, new, strict=True)))
            if len(held[0]) > HELD_PAIRS:
                yield write()
                held = held[0][:0], held[1][:0]
        yield write()

    counts = (aligned.select("copies", "first_ids", "second_ids", "times")
              .mapInArrow(count, "pair long, documents long")
              .groupBy("pair").agg(F.sum("documents").alias("documents")))
    # An A id has no more pairs than B has ids.
    same_id = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_id))


def weigh_links(spark: SparkSession, aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each text, ``n_best`` (links that are the best of their A id) and ``count_sum`` (documents, over all links)."""
    common = counts.orderBy(F.desc("documents"), "pair").limit(COMMON_PAIRS).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(
        common[c].to_numpy() for c in ("pair", "documents", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for part in slices(batches, "times"):
            pairs, n_pairs = read_pairs(part)
            times = np.frombuffer(b"".join(part["times"].to_pylist()), "<u4").astype(np.int64)
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            owner = np.repeat(np.arange(part.num_rows), n_pairs)
            n_best, count_sum = np.zeros((2, part.num_rows), np.int64)
            np.add.at(n_best, owner[found], times[found] * best[place[found]])
            np.add.at(count_sum, owner[found], times[found] * documents[place[found]])
            n_rare = np.bincount(owner[~found], minlength=part.num_rows)
            offsets = pa.array(np.append(0, np.cumsum(n_rare)), pa.int32())
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [part["text_key"], pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(offsets, rare)],
                ["text_key", "n_best", "count_sum", "rare"])

    weighed = land(spark, aligned.select("text_key", "first_ids", "second_ids", "times").mapInArrow(
        look_up, "text_key binary, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"), "weighed-links")
    rare = (weighed.filter("size(rare) > 0").select("text_key", F.inline("rare")).join(counts, "pair")
            .select("text_key", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("documents")).alias("count_sum")))
    return (weighed.select("text_key", "n_best", "count_sum").unionByName(rare)
            .groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def join_to_documents(docs: DataFrame, measures: DataFrame) -> DataFrame:
    """Give each document the measures of its text. The most copied texts reach their documents by broadcast."""
    columns = [c for c in measures.columns if c not in ("text_key", "copies")]
    found = F.struct(*columns)
    hot = (measures.orderBy(F.desc("copies")).limit(MOST_COPIED)
           .select("text_key", found.alias("hot")))
    keyed = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
             .join(F.broadcast(hot), "text_key", "left")
             # Documents that are served already spread by their id.
             .withColumn("text_key", F.when(F.col("hot").isNull(), F.col("text_key"))
                         .otherwise(F.encode(F.col("doc_id").cast("string"), "utf-8"))))
    return (keyed.join(measures.select("text_key", found.alias("cold")), "text_key", "left")
            .select("doc_id", F.coalesce("hot", "cold").alias("found")).select("doc_id", "found.*"))


def align_documents(spark: SparkSession, docs: DataFrame, tokenizers: Broadcast,
                    groups: Column | None = None) -> DataFrame:
    """Per document: tokens of A and B, groups, links, how common these are, and the aligned ids.

    ``groups`` is kept as it is, or as the given expression over it.
    """
    aligned = land(spark, align_texts(docs, tokenizers).withColumn(
        "groups", F.col("groups") if groups is None else groups), "aligned-texts")
    counts = land(spark, count_pairs(aligned), "linked-pairs")
    measures = land(spark, aligned.select("text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups").join(
        weigh_links(spark, aligned, counts), "text_key"), "text-alignments")
    return join_to_documents(docs, measures).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def alignment_digests(spark: SparkSession, docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """``align_documents`` with a checksum in place of the aligned ids."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_documents(spark, docs, tokenizers, digest).withColumnRenamed("groups", "groups_sha256")
