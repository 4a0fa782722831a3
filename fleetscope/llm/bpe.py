"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids travel as one binary value per text: unsigned 32-bit integers in
little-endian order. That is the form training readers memory-map, and a
quarter of the cost of an array column.

Nulls encode as an empty text. Decoding returns raw bytes, so a cut in the
middle of a character loses nothing.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.llm.slices import SPACE, slices

# How the vocabulary's texts are split into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts beyond this many characters are encoded in parts.
PART_CHARS = 1 << 16

# A match of the split pattern never holds a visible character followed by a
# space, so a text may be cut between the two.
SAFE_CUT = re.compile(r"[!-~](?= )")

# The split pattern's regex engine overflows its stack on white space of
# millions of characters; runs this long are handed over as one word.
LONG_SPACE = re.compile(f"[{SPACE}]{{20000,}}")


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes):
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in rank_file.splitlines() if line)
    }
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text at places where no word of the split pattern crosses."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding, text: str | None) -> bytes:
    """Ids of one text as little-endian unsigned 32-bit integers."""
    if not text:
        return b""
    if len(text) <= PART_CHARS and not LONG_SPACE.search(text):
        return np.asarray(encoding.encode_ordinary(text), dtype="<u4").tobytes()
    ids: list[int] = []
    start = 0
    for run in LONG_SPACE.finditer(text):
        # White space before a word leaves its last character to that word.
        end = run.end() - 1 if run.end() < len(text) else run.end()
        for part in parts(text[start:run.start()]):
            ids += encoding.encode_ordinary(part)
        ids += encoding._encode_single_piece(text[run.start():end])
        start = end
    for part in parts(text[start:]):
        ids += encoding.encode_ordinary(part)
    return np.asarray(ids, dtype="<u4").tobytes()


def rank_file(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file on the driver and share it; its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, ranks: Broadcast, *others: Column | str) -> DataFrame:
    """``doc_id``, any ``others``, ``token_ids`` and ``decoded`` for each row of ``docs``.

    ``token_ids`` are packed as binary, ``decoded`` holds the bytes they stand for.
    Repeated rows are encoded like any other; columns not asked for are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for part in slices(batches, "text to encode"):
            packed = [encode_text(encoding, text) for text in part["text to encode"].to_pylist()]
            decoded = [encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in packed]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[1:], pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], names)

    texts = docs.select(F.col("text").alias("text to encode"), "doc_id", *others)
    schema = StructType(texts.schema.fields[1:]).add("token_ids", "binary").add("decoded", "binary")
    names = schema.names
    return texts.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Number of tokens per document with checksums of its ids and of the decoded bytes."""
    return encode_documents(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
