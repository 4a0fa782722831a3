"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the multiset of its five-word shingles, each weighted by how rare
it is. Weighted Jaccard similarity is the weight that two documents share
divided by the weight of both together; from 0.8 on they count as copies.

1. Document frequencies of all shingles are counted in a sketch of fixed size.
2. Improved consistent weighted sampling draws samples that two documents share
   with a probability equal to their similarity; bands of samples put likely
   copies into common buckets.
3. In each bucket, all members are compared with a central one. Those that this
   leaves unconnected are compared with the others, first by their samples.
4. Connected documents form a class, named by its smallest id.

Equal texts are one text throughout. Words are separated by white space and
compared without regard to the case of A to Z. Shorter texts than five words
are a single shingle. Texts without words, null ones included, are copies of
nothing. Documents are told apart by ``doc_id``; rows that repeat an id share a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import components
from fleetscope.llm.hashing import Stretches
from fleetscope.llm.storage import land, rows_per_batch

SHINGLE_WORDS = 5
SIMILAR = 0.8

# 24 bands of 7 samples miss a pair of similarity 0.8 once in 285 times, one of 0.85
# once in 10,000 times.
BANDS = 24
BAND_SAMPLES = 7

# Share of equal samples from which two documents are compared exactly. A pair of
# similarity 0.8 falls below it once in 1,500 times.
LIKELY = 0.7
BLOCK = 256
# Pairs of blocks that a worker holds; each block has the shingles of its documents.
BLOCKS_AT_ONCE = 16
ID_SLOTS = 1 << 20

# Document frequencies: two rows of counters, indexed by either half of a shingle's id.
COUNTERS = 1 << 16
# A shingle in up to this share of all documents has full weight. Large groups of
# near copies stay below, so that the words of a group do not count as boilerplate.
COMMON_SHARE = 0.25

# Random triples from which samples are drawn, and steps of log weight they are kept for.
VARIATES = 1 << 16
WEIGHT_STEPS = 8
# Step of a shingle that is rare and stands once in its document, as most do.
USUAL_STEP = round(math.log(math.log1p(1 / COMMON_SHARE)) * WEIGHT_STEPS)
SEED = 20
ELEMENTS_AT_ONCE = 1024


def normalize(text: bytes | None) -> bytes:
    """Words in lower case, each followed by one space."""
    words = (text or b"").lower().split()
    return b" ".join(words) + b" " if words else b""


def shingles(words: bytes) -> np.ndarray:
    """Sorted 32-bit ids of all shingles of a normalized text, repeats included.
    """
    if not words:
        return np.empty(0, np.uint32)
    data = np.frombuffer(words, np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(ends) - SHINGLE_WORDS + 1)
    return np.sort((Stretches(data)(starts[:n], ends[-n:]) >> np.uint64(32)).astype(np.uint32))


def counters(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ids >> np.uint32(16), (ids & np.uint32(0xFFFF)) + np.uint32(COUNTERS)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Counts of documents per counter, with the number of documents at the end.

    The table has a fixed number of rows, whatever the size of the corpus. Its
    counts exceed the true ones by a share of all documents that is equal at any
    size: the mean number of shingles in a document by the number of counters.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * COUNTERS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                ids = np.unique(shingles(normalize(text.as_py())))
                for index in counters(ids):
                    counts += np.bincount(index, minlength=len(counts))
                counts[-1] += len(ids) > 0
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["counter", "n"])

    rows = (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "counter long, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(2 * COUNTERS + 1, np.int64)
    table[rows["counter"]] = rows["n"]
    return table


def rarity(ids: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Inverse document frequency of shingles, smoothed and even up to the common share."""
    first, second = counters(ids)
    share = np.minimum(frequencies[first], frequencies[second]) / max(1, frequencies[-1])
    return np.log1p(1 / np.clip(share, COMMON_SHARE, 1))


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    """An odd multiplier per sample, which hashes shingle ids to the random triples."""
    random = np.random.default_rng(SEED)
    return random.integers(1 << 31, dtype=np.uint32, size=(BANDS * BAND_SAMPLES, 1)) * np.uint32(2) + np.uint32(1)


def _values(r: np.ndarray, c: np.ndarray, beta: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampling value of an element of this weight for each triple, and its quantized weight."""
    level = np.floor(step / WEIGHT_STEPS / r + beta)
    return (np.log(c) - r * (level - beta + 1)).astype(np.float32), level.astype(np.int64)


@lru_cache(maxsize=1)
def _triples() -> tuple[np.ndarray, ...]:
    """The random triples, in ascending order of their value for the usual weight.

    Among elements of that weight, the least hash then also has the least value.
    """
    random = np.random.default_rng(SEED + 1)
    triples = random.gamma(2, 1, VARIATES), random.gamma(2, 1, VARIATES), random.random(VARIATES)
    order = np.argsort(_values(*triples, USUAL_STEP)[0], kind="stable")
    return tuple(x[order] for x in triples)


@lru_cache(maxsize=256)
def _draws(step: int) -> tuple[np.ndarray, np.ndarray]:
    return _values(*_triples(), step)


def samples(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One hash per sample; equal in two documents as often as their similarity says."""
    multipliers = _multipliers()
    rows = np.arange(len(multipliers))
    lowest = np.full(len(rows), np.inf, np.float32)
    chosen = np.zeros(len(rows), np.uint64)
    steps = np.rint(np.log(weights) * WEIGHT_STEPS).astype(int)
    for step in np.unique(steps):
        values, levels = _draws(int(step))
        alike = elements[steps == step]
        for start in range(0, len(alike), ELEMENTS_AT_ONCE):
            part = alike[start:start + ELEMENTS_AT_ONCE]
            hashes = multipliers * part
            best = (hashes if step == USUAL_STEP else values[hashes >> np.uint32(16)]).argmin(1)
            index = hashes[rows, best] >> np.uint32(16)
            value = values[index]
            lower = value < lowest
            lowest[lower] = value[lower]
            found = part[best].astype(np.uint64) << np.uint64(32) | (
                levels[index].astype(np.uint64) & np.uint64(0xFFFFFFFF))
            chosen[lower] = found[lower]
    return chosen


def band_keys(chosen: np.ndarray) -> np.ndarray:
    """A 64-bit bucket key for each band of samples."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    for column in chosen.reshape(BANDS, BAND_SAMPLES).T:
        keys = (keys ^ column) * np.uint64(0xE7037ED1A0B428DB)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def sketch(chosen: np.ndarray) -> bytes:
    """One byte of each sample; the share of equal bytes estimates the similarity of two documents."""
    return ((chosen * np.uint64(0xE7037ED1A0B428DB)) >> np.uint64(56)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, frequencies: Broadcast) -> DataFrame:
    """``doc_id, text_key, bands, sketch`` of each document with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands, sketches = [], [], []
            for text in batch["text"]:
                words = normalize(text.as_py())
                keys.append(blake2b(words, digest_size=16).digest() if words else None)
                if words:
                    elements, counts = np.unique(shingles(words), return_counts=True)
                    chosen = samples(elements, counts * rarity(elements, frequencies.value))
                    bands.append(band_keys(chosen))
                    sketches.append(sketch(chosen))
                else:
                    bands.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())], ["doc_id", "text_key", "bands", "sketch"])

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(sign, "doc_id long, text_key binary, bands array<long>, sketch binary")
            .filter("text_key is not null"))


def shingle_table(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the sorted shingle ids of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [shingles(normalize(text.as_py())).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "shingles"])

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(cut, "doc_id long, shingles binary"))


def similarity(a: np.ndarray, b: np.ndarray, frequencies: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted shingle multisets."""
    ids = np.concatenate((a, b))
    elements, place = np.unique(ids, return_inverse=True)
    first = np.bincount(place[:len(a)], minlength=len(elements))
    second = np.bincount(place[len(a):], minlength=len(elements))
    weights = rarity(elements, frequencies)
    return float((np.minimum(first, second) * weights).sum() / (np.maximum(first, second) * weights).sum())


def verify(pairs: DataFrame, table: DataFrame, frequencies: Broadcast) -> DataFrame:
    """``a, b, similarity`` for rows of ``a, b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda column: (np.frombuffer(x.as_py(), np.uint32) for x in batch[column])
            found = [similarity(x, y, frequencies.value)
                     for x, y in zip(read("shingles_a"), read("shingles_b"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(found, pa.float64())], ["a", "b", "similarity"])

    side = lambda name: table.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long, similarity double"))


def similar_pairs(spark: SparkSession, pairs: DataFrame, table: DataFrame, frequencies: Broadcast) -> DataFrame:
    """Those rows of ``a, b`` whose documents are similar."""
    return land(spark, verify(pairs, table, frequencies).filter(F.col("similarity") >= SIMILAR).select("a", "b"),
                "similar-documents")


def roughly_in(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``doc_id`` stands in ``wanted``, and a few others.

    Ids are compared by a hash of ``ID_SLOTS`` values, few enough to broadcast. That
    saves shuffling what is known of all other documents for an exact join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")
    return df.select("*", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi").drop("slot")


def ordered(first: str, second: str) -> list[Column]:
    return [F.greatest(first, second).alias("a"), F.least(first, second).alias("b")]


def blocks(members: DataFrame, signed: DataFrame, table: DataFrame) -> DataFrame:
    """Members of buckets with several components, in blocks of about ``BLOCK`` documents.

    A component that fills blocks of its own has its id in ``whole``. The hash
    of a document chooses its block, so no task gathers a large bucket.
    """
    counts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    split = F.col("n") >= BLOCK
    several = counts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("components"), F.sum(F.when(~split, F.col("n"))).alias("rest")).filter("components > 1")
    sizes = counts.join(several, "bucket").select(
        "bucket", "component", F.when(split, F.col("component")).alias("whole"),
        F.ceil(F.when(split, F.col("n")).otherwise(F.col("rest")) / BLOCK).alias("parts"))
    wanted = members.join(sizes, ["bucket", "component"])
    known = roughly_in(signed.select("doc_id", "bands", "sketch"), wanted).dropDuplicates(["doc_id"])
    return (wanted.join(known, "doc_id").join(roughly_in(table, wanted), "doc_id")
            .groupBy("bucket", "whole", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("doc_id", "component", "bands", "sketch", "shingles")).alias("members"))
            .withColumn("block", F.xxhash64("whole", "part")))


class Block:
    """Members of one bucket, as arrays."""

    def __init__(self, members: pa.ListScalar):
        values = members.values
        self.ids = values.field("doc_id").to_numpy()
        self.components = values.field("component").to_numpy()
        self.bands = values.field("bands").flatten().to_numpy().reshape(-1, BANDS)
        self.sketches = np.frombuffer(b"".join(values.field("sketch").to_pylist()), np.uint8).reshape(-1, BANDS * BAND_SAMPLES)
        self.shingles = values.field("shingles")

    def read(self, i: int) -> np.ndarray:
        return np.frombuffer(self.shingles[i].as_py(), np.uint32)


def likely_pairs(bucket: int, mine: Block, theirs: Block) -> Iterator[tuple[int, int]]:
    """Places of members whose sketches say that they may be similar, the most alike first.

    Documents that share several buckets meet in that of their first common band.
    """
    step = max(1, BLOCK * BLOCK // len(theirs.ids))
    for start in range(0, len(mine.ids), step):
        rows = slice(start, start + step)
        agree = np.count_nonzero(mine.sketches[rows, None] == theirs.sketches, axis=2)
        x, y = np.nonzero((agree >= LIKELY * mine.sketches.shape[1])
                          & (mine.components[rows, None] != theirs.components))
        common = mine.bands[rows][x] == theirs.bands[y]
        here = mine.bands[rows][x, common.argmax(1)] == bucket
        x, y = x[here], y[here]
        for k in np.argsort(-agree[x, y], kind="stable"):
            yield start + int(x[k]), int(y[k])


def new_links(blocks: DataFrame, frequencies: Broadcast) -> DataFrame:
    """``a, b``: similar documents that connect components of a bucket.

    Blocks are compared two at a time. Once a link has joined two components, no
    other pair between them is looked at, so there are fewer links than members.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, members, others in zip(batch["bucket"].to_pylist(), batch["members"], batch["others"], strict=True):
                mine, theirs = Block(members), Block(others)
                joined: dict[int, int] = {}

                def root(component: int) -> int:
                    while component in joined:
                        component = joined[component]
                    return component

                links = []
                for x, y in likely_pairs(bucket, mine, theirs):
                    a, b = root(int(mine.components[x])), root(int(theirs.components[y]))
                    if a != b and similarity(mine.read(x), theirs.read(y), frequencies.value) >= SIMILAR:
                        joined[max(a, b)] = min(a, b)
                        links.append((mine.ids[x], theirs.ids[y]))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    others = blocks.select("bucket", F.col("whole").alias("other_whole"), F.col("block").alias("other_block"),
                           F.col("members").alias("others"))
    met = blocks.join(others, "bucket").filter(
        "block <= other_block and (whole is null or other_whole is null or whole != other_whole)")
    return met.select("bucket", "members", "others").mapInArrow(compare, "a long, b long")


def connect(spark: SparkSession, members: DataFrame, signed: DataFrame, table: DataFrame,
            frequencies: Broadcast) -> DataFrame:
    """``id, component`` of all documents that are similar to another one in their buckets.

    ``members`` holds ``bucket, doc_id, size``, the last being the bucket's. First
    all members of a bucket are compared with one of them, which connects most
    of a large group of copies. The one in the largest buckets is chosen: it
    stands nearest to the middle of its group. What is still in different
    components is then compared by sketch, and exactly where the sketches agree.
    """
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    pivots = members.join(reach, "doc_id").groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("reach", "doc_id")).alias("pivot"))
    others = land(spark, members.join(pivots, "bucket").filter("doc_id != pivot"), "bucket-pivots")
    links = similar_pairs(spark, others.select(*ordered("doc_id", "pivot")).distinct(), table, frequencies)
    linked = components(spark, links)
    named = others.filter("size > 2").join(linked, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = land(spark, blocks(named, signed, table), "bucket-blocks")
    with rows_per_batch(spark, BLOCKS_AT_ONCE):
        more = land(spark, new_links(apart, frequencies), "bucket-links")
    if more.isEmpty():
        return linked
    return components(spark, more.union(linked.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``."""
    frequencies = spark.sparkContext.broadcast(document_frequencies(docs))
    signed = land(spark, signatures(docs, frequencies), "document-signatures")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("text_id"))
    single = signed.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
    members = single.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = land(spark, members.join(shared, "bucket"), "document-buckets")
    table = land(spark, roughly_in(shingle_table(docs), members).join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]), "document-shingles")
    linked = connect(spark, members, signed, table, frequencies)
    classes = (texts.join(linked, F.col("text_id") == F.col("id"), "left")
               .select("text_key", F.coalesce("component", "text_id").alias("class_id")))
    known = (signed.select("doc_id", "text_key").join(classes, "text_key")
             .groupBy("doc_id").agg(F.min("class_id").alias("class_id")))
    return (docs.select("doc_id").join(known, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose class is named by another document."""
    copies = near_duplicate_classes(spark, docs.select("doc_id", "text")).filter("doc_id != class_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
