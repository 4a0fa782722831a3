"""BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

A word starts as its bytes. Each leaf of the tree holds the rank of the merge of
one token with its right neighbour, followed by its place, so that the least key
at the root is the leftmost merge of lowest rank. A merge changes three leaves,
each in logarithmic time, and the word is done when the root holds no merge.
Words of any length are therefore encoded in n log n steps.

The vocabulary is a byte-level one in the JSON format of the tokenizers library.
Its special tokens are found in texts first, as that library does. Null texts
are empty ones. Repeated rows are encoded like any other.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm.bpe import SAFE_CUT
from fleetscope.llm.slices import SPACE, slices

NO_MERGE = (1 << 63) - 1
PLACE_BITS = 32
PLACE = (1 << PLACE_BITS) - 1

# No letter or number is assigned from here on.
LAST_LETTER = 0x40000
SURROGATES = range(0xD800, 0xE000)

# Children of a node. The least of a few keys is found faster at once than pair by pair.
FANOUT = 32

# Words of so many bytes are kept in arrays while they are merged.
LONG_WORD = 10_000

# Words up to this many characters are remembered, and so many of them.
REMEMBERED_CHARS = 40
REMEMBERED_WORDS = 200_000

# Longer texts are split into words part by part.
PART_CHARS = 1 << 20


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for U+0100 and onwards.
    """
    hidden = iter(range(256, 512))
    return [chr(next(hidden) if b < 33 or 127 <= b <= 160 or b == 173 else b) for b in range(256)]


def character_class(characters: Iterable[int]) -> str:
    """Code points in ascending order as ranges of a regular expression's character class."""
    points = np.fromiter(characters, np.int64)
    starts = points[np.diff(points, prepend=-2) > 1]
    ends = points[np.diff(points, append=LAST_LETTER + 1) > 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends, strict=True))


def word_pattern(tokenizer: str) -> str:
    """The expression that cuts a text into words as the tokenizer's own splitter does.

    Which characters are letters or numbers depends on the version of Unicode a
    library was built with, so its splitter is asked: a letter joins the ``a``
    before it, a number the ``1`` behind it.
    """
    from tokenizers import Tokenizer

    splitter = Tokenizer.from_str(tokenizer).pre_tokenizer
    letters: list[int] = []
    numbers: list[int] = []
    for start in range(0, LAST_LETTER, 4096):
        points = [c for c in range(start, start + 4096) if c not in SURROGATES]
        borders = {span[0] for _, span in splitter.pre_tokenize_str("".join(f"a{chr(c)}1!" for c in points))}
        letters += (c for i, c in enumerate(points) if 4 * i + 1 not in borders)
        numbers += (c for i, c in enumerate(points) if 4 * i + 2 not in borders and c != ord(" "))
    letter, number = character_class(letters), character_class(numbers)
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
            f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def merge_word(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply ``merges`` (pair to rank and merged id) to ``ids``, the leftmost of lowest rank first."""
    n = len(ids)
    rank = merges.get
    keys = (merge[0] << PLACE_BITS | i if merge else NO_MERGE for i, merge in enumerate(map(rank, zip(ids, ids[1:]))))
    if n < LONG_WORD:
        keys = list(keys)
        ids, left, right = list(ids), list(range(-1, n - 1)), list(range(1, n + 1))
    else:
        # Arrays take a fifth of the memory.
        keys = array("q", keys)
        ids, left, right = array("i", ids), array("i", range(-1, n - 1)), array("i", range(1, n + 1))
    keys.append(NO_MERGE)
    # Node k of a level is the least of the nodes from k * FANOUT on in the level below.
    levels, top = [], keys
    while len(top) > FANOUT:
        below, top = top, [min(top[i:i + FANOUT]) for i in range(0, len(top), FANOUT)]
        levels.append((below, top))
    while (least := min(top)) != NO_MERGE:
        place = least & PLACE
        gone = right[place]
        token = rank((ids[place], ids[gone]))[1]
        ids[place], ids[gone] = token, -1
        before, after = left[place], right[gone]
        right[place] = after
        keys[gone] = keys[place] = NO_MERGE
        if after < n:
            left[after] = place
            if merge := rank((token, ids[after])):
                keys[place] = merge[0] << PLACE_BITS | place
        if before >= 0:
            merge = rank((ids[before], token))
            keys[before] = merge[0] << PLACE_BITS | before if merge else NO_MERGE
        if levels:
            for node in (gone, place, max(before, 0)):
                for below, above in levels:
                    node //= FANOUT
                    key = min(below[node * FANOUT:(node + 1) * FANOUT])
                    if above[node] == key:
                        break
                    above[node] = key
    return [i for i in ids if i >= 0]


class PairTreeTokenizer:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokenizer: str, pattern: str):
        parts = json.loads(tokenizer)
        model, vocabulary = parts["model"], parts["model"]["vocab"]
        names = byte_names()
        values = {ord(name): byte for byte, name in enumerate(names)}
        self.bytes_of = {i: bytes(map(values.__getitem__, map(ord, token))) for token, i in vocabulary.items()}
        self.byte_ids = [vocabulary[name] for name in names]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {}
        for token in parts["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"special token {token['content']!r} takes in its surroundings, which is not supported")
            self.special[token["content"]] = token["id"]
            self.bytes_of[token["id"]] = token["content"].encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        self.words = re.compile(pattern)
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> bytes:
        """Packed ids of ``words``; each distinct one is merged once."""
        if len(self.young) > REMEMBERED_WORDS:
            # Only words that are still in use move on.
            self.young, self.old = {}, self.young
        new = set(words).difference(self.young)
        for word in new:
            self.young[word] = self.old.get(word) or array("i", merge_word(
                list(map(self.byte_ids.__getitem__, word.encode())), self.merges)).tobytes()
        packed = b"".join(map(self.young.__getitem__, words))
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.young[word]
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text."""
        packed = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
                continue
            start = 0
            while start < len(part):
                cut = SAFE_CUT.search(part, start + PART_CHARS)
                end = cut.end() if cut else len(part)
                packed.append(self.encode_words(self.words.findall(part, start, end)))
                start = end
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(tokenizer: str, pattern: str) -> PairTreeTokenizer:
    return PairTreeTokenizer(tokenizer, pattern)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and share it; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    return spark.sparkContext.broadcast((tokenizer, word_pattern(tokenizer)))


def encode_and_decode(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` for each row of ``docs``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(*tokenizer.value)
        for part in slices(batches, "text"):
            ids = [own.encode(text or "") for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"],
                "token_ids": pa.array(ids, pa.list_(pa.int32())),
                "decoded": pa.array([own.decode(i.tolist()) for i in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")
