"""Length-delimited binary record files for token sequences, with an offset index.

Each record is framed like this (integers are little-endian):

    8 bytes   length of the payload
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   payload
    4 bytes   masked CRC-32 of the payload

The mask rotates the checksum and adds a constant, so that the checksum of data
that itself holds checksums stays meaningful. A sequence's payload is one byte
that gives the width of an id (2 or 4), then the ids.

Every task writes one file in the shared folder under a name of its own and
returns the index rows of its records. Only the rows of a task that succeeded
reach the index, so a retried or repeated task leaves at most an unused file.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import land
from fleetscope.session import scratch_path

MASK_DELTA = 0xA282EAD8
HEADER = struct.Struct("<QI")
FOOTER = struct.Struct("<I")
INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, length long, shard_start long, n_tokens long")
INDEX_COLUMNS = ["doc_id", "shard", "offset", "length", "shard_start", "n_tokens"]

# Bytes of records that one reading task is given.
READ_BYTES = 64 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, payload, its checksum."""
    length = struct.pack("<Q", len(payload))
    return length + FOOTER.pack(masked_crc(length)) + payload + FOOTER.pack(masked_crc(payload))


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises ValueError if either checksum disagrees."""
    length, length_crc = HEADER.unpack_from(record)
    payload = record[HEADER.size:-FOOTER.size]
    if masked_crc(record[:8]) != length_crc or length != len(payload):
        raise ValueError("record length is damaged")
    if masked_crc(payload) != FOOTER.unpack(record[-FOOTER.size:])[0]:
        raise ValueError("record payload is damaged")
    return payload


def pack_ids(ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, dtype=f"<u{payload[0]}", offset=1)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or a URI."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_sequences(docs: DataFrame, folder: str,
                    encode: Callable[[Iterable[str | None]], Iterable[np.ndarray]]) -> DataFrame:
    """Encode ``text`` and write it as records in ascending ``doc_id`` order.

    Returns the offset index, which must be landed before it is used, since
    running it again writes new files. Repeated ids keep all their rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        file_system.create_dir(path, recursive=True)
        shard = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.records"
        offset = tokens = 0
        with file_system.open_output_stream(f"{path}/{shard}") as out:
            for batch in batches:
                rows = []
                for ids in encode(batch["text"].to_pylist()):
                    record = frame(pack_ids(ids))
                    out.write(record)
                    rows.append((shard, offset, len(record), tokens, len(ids)))
                    offset += len(record)
                    tokens += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], INDEX_COLUMNS)

    return (docs.select("doc_id", "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(write, INDEX_SCHEMA))


def read_sequences(index: DataFrame, folder: str) -> DataFrame:
    """``index`` rows with ``token_ids``: the ids as little-endian unsigned 32-bit integers.

    Any subset or order of index rows can be read; each record is fetched by
    its offset and checked. Tasks get neighbouring records of about equal bytes.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // READ_BYTES + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = []
                for shard, offset, length in zip(
                        *(part[c].to_pylist() for c in ("shard", "offset", "length")), strict=True):
                    if shard != name:
                        name, file = shard, file_system.open_input_file(f"{path}/{shard}")
                    record = file.read_at(length, offset)
                    ids.append(unpack_ids(unframe(record)).astype("<u4").tobytes())
                yield part.append_column("token_ids", pa.array(ids, pa.binary()))

    return (index.repartitionByRange(int(tasks), "shard", "offset")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read, f"{INDEX_SCHEMA}, token_ids binary"))


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    A byte-level vocabulary never merges across the end of a word or of a run of
    punctuation, nor from a visible character to a space. Texts are cut there and
    the ids of the pieces are joined. Whatever else a text holds (digits, other
    scripts, contractions, runs of white space) stays whole up to the next space
    that follows a visible character. Pieces are remembered in two generations:
    when the younger one is full it becomes the older, and only pieces that are
    still in use move on.
    """

    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    WORD = re.compile(rf" ?[{LETTERS}]+")
    PIECE = re.compile(
        rf"{WORD.pattern}(?=[!-/:-@[-`{{-~\s]|\Z)"       # a word
        rf"|[!-&(-/:-@[-`{{-~]+(?=[ \n{LETTERS}]|\Z)"    # punctuation
        rf"|\n(?=[{LETTERS}])"                          # a single line break
        r"|.+?(?:(?<=[!-~À-ÿ])(?= )|\Z)", re.DOTALL)   # anything else
    # Byte-level vocabularies write bytes that are no visible Latin-1 character as U+0100 and onwards.
    BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
    REMEMBERED = 250_000

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, piece: str) -> bytes:
        if self.WORD.fullmatch(piece):
            # A single word to the vocabulary.
            name = piece.encode().decode("latin-1").translate(self.BYTE_NAMES)
            ids = [token.id for token in self.model.tokenize(name)]
        else:
            ids = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            pieces = self.PIECE.findall(text or "")
            if len(self.young) > self.REMEMBERED:
                self.young, self.old = {}, self.young
            for piece in set(pieces).difference(self.young):
                self.young[piece] = self.old.get(piece) or self.encode(piece)
            yield np.frombuffer(b"".join(map(self.young.__getitem__, pieces)), dtype="<u4")


@lru_cache(maxsize=2)
def _word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def tokenize_and_end(tokenizer: Broadcast, end_id: int):
    """An encoder for ``write_sequences`` that appends ``end_id`` to each text."""

    def encode(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        for ids in _word_encoder(tokenizer.value)(texts):
            yield np.append(ids, np.uint32(end_id))

    return encode


def sequence_digests(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write all documents as records, read them back and describe each one.

    ``start`` counts the ids of all documents before it. A null text is an
    empty one and holds only the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    folder = scratch_path(spark, "token-records")
    index = land(spark, write_sequences(docs, folder, tokenize_and_end(tokenizer, end_id)), "record-index")
    # One row per file; file names sort in document order.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
              .select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("tokens_before")))
    return (read_sequences(index, folder)
            .select("doc_id", "shard", "offset", "shard_start", "n_tokens",
                    F.crc32("token_ids").alias("ids_crc32"))
            .join(shards, "shard")
            .select("doc_id", (F.col("tokens_before") + F.col("shard_start")).alias("start"),
                    "n_tokens", "ids_crc32", "shard", "offset"))
