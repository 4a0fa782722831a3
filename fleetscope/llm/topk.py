"""Exact top-k inner-product search over vectors bucketed by length.

An inner product is bounded by the product of both lengths, and a vector can
only reach a score if its direction is close enough to the query's. Candidates
are therefore range-partitioned by length into buckets of bounded size. For
each query and bucket, the best scores known so far give a cosine threshold
that holds within the bucket:

* above 1, no vector of the bucket can qualify and it is skipped;
* when it is high, the query's heaviest coordinates bound those of any match,
  and only vectors inside these bounds are kept (coordinate pruning);
* when it is low, only the vectors long enough to qualify are kept (length pruning).

What is left is verified by its true inner product, so results are exact.

Vectors are integer arrays. Null vectors and vectors with a null component take
no part; vectors of different dimension are not compared. Ties go to the
smaller id. Ids are expected to be unique; a repeated id counts as another row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import land

BUCKET_ROWS = 2048
QUERY_ROWS = 512
# Local cosine thresholds from here on are pruned by coordinates.
COORDINATE_COSINE = 0.5
# Coordinates of each query that are checked, heaviest first.
FOCUS = 3
SLACK = 1e-9

BLOCK_SCHEMA = (
    "dim int, block long, longest double, needed double, ids binary, vectors binary, thresholds binary")
HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def length_buckets(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``vec_id, vector, threshold`` into blocks of at most ``rows`` vectors of similar length.

    ``longest`` is the length of a block's longest vector, and ``needed`` the
    shortest length with which a partner can reach any threshold of the block.
    Equal lengths are told apart by id, so a common vector is spread as well.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            ids = batch["vec_id"].to_numpy()
            names = batch["row"].to_numpy()
            thresholds = batch["threshold"].to_numpy()
            flat = batch["vector"].flatten().to_numpy()
            ends = np.cumsum(dims)
            start = 0
            while start < len(ids):
                same = start + int(np.argmax(np.append(dims[start:], -1) != dims[start]))
                stop = min(start + rows, same)
                part = flat[ends[start] - dims[start]:ends[stop - 1]].astype("<i8")
                norms = np.sqrt((part.reshape(stop - start, dims[start]).astype(float) ** 2).sum(1))
                goals = thresholds[start:stop]
                needed = np.where(goals > 0, goals / np.maximum(norms, 1e-300), 0.0)
                yield pa.RecordBatch.from_pydict({
                    "dim": pa.array([dims[start]], pa.int32()),
                    "block": [int(names[start])],
                    "longest": [float(norms.max())],
                    "needed": [float(needed.min()) * (1 - SLACK)],
                    "ids": pa.array([ids[start:stop].astype("<i8").tobytes()], pa.binary()),
                    "vectors": pa.array([part.tobytes()], pa.binary()),
                    "thresholds": pa.array([goals.astype("<f8").tobytes()], pa.binary())})
                start = stop

    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return (vectors.select("vec_id", "vector", "threshold", F.size("vector").alias("dim"), norm.alias("norm"))
            .repartitionByRange("dim", F.desc("norm"), "vec_id")
            .sortWithinPartitions("dim", F.desc("norm"), "vec_id")
            .withColumn("row", F.monotonically_increasing_id())
            .mapInArrow(pack, BLOCK_SCHEMA))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


class Bucket:
    """Candidates of similar length, searched with per-query thresholds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Products of integers are exact in floating point up to 2**53.
        self.exact = vectors.astype(float)
        self.norms = np.sqrt((self.exact ** 2).sum(1))
        self.order = np.argsort(-self.norms, kind="stable")
        self.units = self.exact / np.maximum(self.norms, 1e-300)[:, None]
        self.by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, coordinate: int, low: float, high: float) -> np.ndarray:
        if coordinate not in self.by_coordinate:
            order = np.argsort(self.units[:, coordinate])
            self.by_coordinate[coordinate] = order, self.units[order, coordinate]
        order, values = self.by_coordinate[coordinate]
        return order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]

    def candidates(self, query: np.ndarray, norm: float, threshold: float) -> np.ndarray:
        """Positions of all vectors that may score ``threshold`` or more."""
        if not norm or threshold <= 0:
            return np.arange(len(self.ids))
        longest = self.norms[self.order[0]]
        cosine = threshold / (norm * longest) - SLACK if longest else np.inf
        if cosine > 1:
            return np.empty(0, int)
        if cosine < COORDINATE_COSINE:
            return self.order[:np.searchsorted(-self.norms[self.order], -threshold / norm * (1 - SLACK), "right")]
        unit = query / norm
        kept = None
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            centre = unit[f] * cosine
            spread = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - unit[f] ** 2))) + SLACK
            # Beyond these angles the cap holds the pole of the coordinate.
            low = -1.0 if -unit[f] >= cosine else centre - spread
            high = 1.0 if unit[f] >= cosine else centre + spread
            if kept is None:
                kept = self.within(int(f), low - SLACK, high + SLACK)
            else:
                values = self.units[kept, f]
                kept = kept[(values >= low - SLACK) & (values <= high + SLACK)]
        return kept

    def search(self, query_id: int, query: np.ndarray, threshold: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        values = query.astype(float)
        norm = float(np.sqrt((values ** 2).sum()))
        found = self.candidates(values, norm, threshold)
        found = found[self.ids[found] != query_id]
        if norm * self.norms.max(initial=0) < 2 ** 53:
            scores = (self.exact[found] @ values).astype(np.int64)
        else:
            scores = self.vectors[found] @ query
        top = best(self.ids[found], scores, k)
        return self.ids[found][top], scores[top]


def search_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each candidate block for each query of the block it is paired with."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim = batch["dim"][row].as_py()
                read = lambda name, kind="<i8": np.frombuffer(batch[name][row].as_py(), kind)
                bucket = Bucket(read("ids"), read("vectors").reshape(-1, dim))
                queries, thresholds = read("query_vectors").reshape(-1, dim), read("thresholds", "<f8")
                hits = []
                for query_id, query, threshold in zip(read("query_ids"), queries, thresholds, strict=True):
                    ids, scores = bucket.search(query_id, query, threshold, k)
                    hits.append((np.full(len(ids), query_id), ids, scores))
                columns = [np.concatenate(c) for c in zip(*hits, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(search, HIT_SCHEMA)


def top_rows(hits: DataFrame, k: int) -> DataFrame:
    """Rank hits per query; ``rank`` runs from 1 to ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def pair_blocks(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Query blocks beside the candidate blocks that are long enough to matter to them."""
    wanted = queries.select("dim", F.col("block").alias("query_block"), "needed")
    names = (candidates.select("dim", "block", "longest").join(wanted, "dim")
             .filter("longest >= needed").select("block", "query_block"))
    return (names
            .join(queries.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
                                 F.col("vectors").alias("query_vectors"), "thresholds"), "query_block")
            .join(candidates.select("block", "dim", "ids", "vectors"), "block"))


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scoring rows of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id`` and ``vector`` (array of long); a query never finds its
    own id. Every query first meets the block of the longest candidates, whose
    ``k``-th best score is the threshold for all others.
    """
    nothing = F.lit(float("-inf"))
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    vectors, queries = vectors.filter(usable), queries.filter(usable)
    candidates = land(spark, length_buckets(vectors.withColumn("threshold", nothing), BUCKET_ROWS), "vector-blocks")
    first = candidates.join(
        candidates.groupBy("dim").agg(F.max_by("block", "longest").alias("block")), ["dim", "block"], "left_semi")
    start = length_buckets(queries.withColumn("threshold", nothing), QUERY_ROWS)
    reached = (top_rows(search_blocks(pair_blocks(land(spark, start, "query-blocks"), first), k), k)
               .filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("threshold")))
    aimed = (queries.join(reached, "vec_id", "left")
             .withColumn("threshold", F.coalesce("threshold", nothing)))
    blocks = land(spark, length_buckets(aimed, QUERY_ROWS), "aimed-query-blocks")
    return top_rows(search_blocks(pair_blocks(blocks, candidates), k), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, embeddings: DataFrame, every: int, k: int, scale: int) -> DataFrame:
    """Quantize embeddings and search all of them with each row whose id is divisible by ``every``."""
    vectors = embeddings.select("vec_id", quantize(F.col("embedding"), scale).alias("vector"))
    return top_k(spark, vectors, vectors.filter(F.col("vec_id") % every == 0), k)
