"""Removal of passages that repeat earlier text.

A passage is a run of whole words of at least ``LEAST_BYTES``. Every word that
stands in a passage found at an earlier place of the corpus, by document id and
position, is deleted, whichever documents hold the earlier copies.

1. Every ``PRINT_WORDS`` neighbouring words have a hash. Of any ``WINDOW``
   neighbouring hashes the least is a fingerprint, so two texts that share
   ``PRINT_WORDS + WINDOW - 1`` words in a row always share a fingerprint.
2. Only around fingerprints that stand in several places, the shortest passages
   from each word on and up to each word are hashed.
3. Of equal passages all but the first are deleted; overlapping ones add up to
   the whole repeated text, to the word.

A text that equals an earlier one as a whole is deleted without the second step,
as each of its passages stands in the earlier one.

The first copy of a passage always stays, be the later ones in other documents
or in the same one. Null and empty texts stay as they are. Rows that repeat an id
are taken for the same document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.hashing import Stretches

PRINT_WORDS = 8
WINDOW = 24
# About 25 words.
LEAST_BYTES = 150
DOCUMENTS_AT_ONCE = 256
# Stands for the whole text where else the place of a word stands.
WHOLE = -1

SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends."""
    spaces = np.ones(len(data) + 2, bool)
    SPACES.take(data, out=spaces[1:-1], mode="clip")
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    return edges[::2], edges[1::2]


def sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``choose``, a minimum or maximum, over each ``size`` neighbouring values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def fingerprints(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's fingerprints and of the whole text, and the word at which each starts."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = words(data)
    if not len(starts) or ends[-1] - starts[0] < LEAST_BYTES - 1:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    stretches = Stretches(data)
    whole = stretches(starts[:1], ends[-1:]).view(np.int64)
    if len(starts) < PRINT_WORDS:
        return whole, np.array([WHOLE], np.int32)
    hashes = stretches(starts[:len(starts) - PRINT_WORDS + 1], ends[PRINT_WORDS - 1:]).view(np.int64)
    size = min(WINDOW, len(hashes))
    least = np.full(len(hashes) + size - 1, np.iinfo(np.int64).min)
    least[size - 1:len(hashes)] = sliding(np.minimum, hashes, size)
    chosen = np.flatnonzero(hashes == sliding(np.maximum, least, size))
    return np.append(hashes[chosen], whole), np.append(chosen, WHOLE).astype(np.int32)


def passage_ends(starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The last word of the shortest passage from each word on; the number of words where there is none.

    White space after a word counts as one byte of it.
    """
    return np.searchsorted(ends, starts[first] + (LEAST_BYTES - 1))


def passage_starts(starts: np.ndarray, ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The first word of the shortest passage up to each word, or -1."""
    return np.searchsorted(starts, ends[last] - (LEAST_BYTES - 1), "right") - 1


def covered(n: int, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stand in any of the given ranges."""
    change = np.bincount(first, minlength=n + 1) - np.bincount(after, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def passages_near(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the passages that may be repeated, given the repeated fingerprints' places.

    A place is twice the first word, or twice the last one and 1 for the shortest passage up to it.
    A whole copy of an earlier text has none, only a row that says so.
    """
    if WHOLE in places:
        return np.zeros(1, np.int64), np.array([WHOLE], np.int32)
    data = np.frombuffer(text, np.uint8)
    starts, ends = words(data)
    n = len(starts)
    near = covered(n, np.maximum(places - WINDOW + 1, 0), np.minimum(places + PRINT_WORDS + WINDOW - 1, n))
    some = np.flatnonzero(near)
    last, first = passage_ends(starts, ends, some), passage_starts(starts, ends, some)
    # Most passages are the shortest both from their first word on and up to their last.
    more = first >= 0
    more[more] = passage_ends(starts, ends, first[more]) != some[more]
    places = np.append(2 * some, 2 * some[more] + 1)
    first, last = np.append(some, first[more]), np.append(last, some[more])
    far = np.append(0, np.cumsum(~near))
    whole = last < n
    whole[whole] = far[last[whole] + 1] == far[first[whole]]
    return Stretches(data)(starts[first[whole]], ends[last[whole]]).view(np.int64), places[whole].astype(np.int32)


def hash_table(docs: DataFrame, hashed: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``doc_id, hash, place`` from rows of ``doc_id``, binary ``text`` and what else ``hashed`` takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["text"].is_valid())
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                lists = [x.to_numpy(zero_copy_only=False) for x in part.columns[1:]]
                hashes, places = zip(*map(hashed, *lists))
                rows = np.repeat(np.arange(len(places)), [len(x) for x in places])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows)), pa.array(np.concatenate(hashes)),
                     pa.array(np.concatenate(places))], ["doc_id", "hash", "place"])

    return docs.mapInArrow(run, "doc_id long, hash long, place int")


def places_by_document(rows: DataFrame) -> DataFrame:
    """``found_id, places`` from rows of ``doc_id, place``."""
    return (rows.select(F.col("doc_id").alias("found_id"), "place").repartition("found_id")
            .groupBy("found_id").agg(F.collect_list("place").alias("places")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``found_id, places``: places of the passages of each document that stand earlier too, or ``WHOLE``."""
    # Rows with the same id and place have the same rank, so none of them counts as a copy of the other.
    order = Window.partitionBy("hash").orderBy("doc_id", "place")
    whole = F.col("place") == WHOLE
    prints = hash_table(docs.select("doc_id", F.col("text").cast("binary").alias("text")), fingerprints)
    copies = F.count("*").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    near = places_by_document(prints.withColumns({"rank": F.rank().over(order), "copies": copies}).filter(
        F.when(whole, F.col("rank") > 1).otherwise(F.col("copies") > 1)))
    # An outer join, as for the deletion, so that Spark can shuffle the texts once for both.
    marked = docs.join(near, docs["doc_id"] == near["found_id"], "left").select(
        docs["doc_id"], F.when(near["places"].isNotNull(), docs["text"].cast("binary")).alias("text"), near["places"])
    # Whole copies only pass through, so they are spread over all tasks.
    passages = hash_table(marked, passages_near).withColumn(
        "hash", F.when(whole, F.xxhash64("doc_id")).otherwise(F.col("hash")))
    return places_by_document(passages.withColumn("rank", F.rank().over(order)).filter(whole | (F.col("rank") > 1)))


def without_passages(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    """Texts without the passages at the given places, and the number of bytes removed."""
    kept, removed = [], []
    for text, first in zip(texts, places, strict=True):
        if first is None or text is None:
            kept.append(None)
            removed.append(0)
            continue
        starts, ends = words(np.frombuffer(text, np.uint8))
        if WHOLE in first:
            gone = np.ones(len(starts), bool)
        else:
            # Rows that repeat an id may differ in length.
            at = first[first < 2 * len(starts)]
            begun, ended = at[at % 2 == 0] // 2, at[at % 2 == 1] // 2
            gone = covered(
                len(starts), np.append(begun, np.maximum(passage_starts(starts, ends, ended), 0)),
                np.append(np.minimum(passage_ends(starts, ends, begun) + 1, len(starts)), ended + 1))
        change = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        edges = np.append(starts, len(text))[change].tolist()
        short = b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)]))
        kept.append(short.decode())
        removed.append(len(text) - len(short))
    return pd.DataFrame({"text": kept, "removed": removed})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``document``, the row of ``docs`` with later copies of passages deleted, and ``removed`` bytes."""
    found = repeated_passages(docs)
    text = F.when(found["places"].isNotNull(), docs["text"].cast("binary"))
    joined = docs.join(found, docs["doc_id"] == found["found_id"], "left").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        F.pandas_udf(without_passages, "text string, removed long")(text, found["places"]).alias("cut"))
    return joined.select(
        F.col("document").withField("text", F.coalesce("cut.text", "document.text")).alias("document"),
        F.col("cut.removed").alias("removed"))


def deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Each document's text without passages that repeat earlier ones."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "document.doc_id", "document.text", F.col("removed").alias("removed_bytes"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with shortened texts; those of which nothing is left are dropped."""
    left = remove_repeats(docs)
    return left.filter("removed = 0 or trim(document.text) != ''").select("document.*")
