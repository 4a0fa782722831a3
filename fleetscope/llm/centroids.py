"""Centroid clustering with the components of the vectors dealt out over shards.

Vectors are cut into blocks of columns, and each centroid into slices to match. A
round has three steps:

* each block computes its part of the squared distances to all centroids from
  its own slice of them;
* the parts of a vector are added up, and the nearest centroid is chosen;
* that choice goes back to the blocks, which compute the new slices.

No task needs whole vectors, so their dimension is not bounded by its memory.
All arithmetic is in integers, so results do not depend on how the work is cut.

A null id, a null vector, one of another dimension and one with a null component
take no part. Repeated rows count as vectors of their own. With fewer vectors
than clusters there are as many clusters as vectors; without any, no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.storage import land
from fleetscope.llm.topk import quantize

# Components in one block, and vectors that it holds.
BLOCK_COLUMNS = 32
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 64

BLOCK_SCHEMA = "chunk long, block int, columns binary, ids binary"
ASSIGNED_SCHEMA = "vec_id long, cluster int, distance long"


class Clusters(NamedTuple):
    """``assigned``: vec_id, cluster, distance. ``centroids``: cluster, centroid."""

    assigned: DataFrame
    centroids: DataFrame


def column_blocks(vectors: DataFrame, dim: int) -> DataFrame:
    """Pack ``vec_id, vector`` into blocks of columns; the first block of a chunk also holds the ids."""
    # Beyond this, squared distances leave 64 bits.
    largest = int((2 ** 62 / dim) ** 0.5) // 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                matrix = part["vector"].flatten().to_numpy().reshape(-1, dim)
                if max(-matrix.min(), matrix.max()) > largest:
                    raise ValueError(f"a component is beyond {largest}: distances do not fit 64 bits")
                cuts = range(0, dim, BLOCK_COLUMNS)
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([part["row"][0].as_py()] * len(cuts), pa.int64()),
                    "block": pa.array(range(len(cuts)), pa.int32()),
                    "columns": pa.array([matrix[:, c:c + BLOCK_COLUMNS].astype("<i4").tobytes() for c in cuts], pa.binary()),
                    "ids": pa.array([None if c else part["vec_id"].to_numpy().astype("<i8").tobytes() for c in cuts], pa.binary())})

    return (vectors.select("vec_id", "vector").withColumn("row", F.monotonically_increasing_id())
            .mapInArrow(pack, BLOCK_SCHEMA))


def narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in half the bytes where they fit."""
    return values.astype(np.int32) if values.max(initial=0) < 2 ** 31 else values


def part_of_distances(columns: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, over one block's columns, of each vector to each centroid."""
    highest = max(np.abs(columns).max(initial=0), np.abs(centroids).max(initial=0))
    # Floating point is exact up to 2**53, and much faster.
    kind = float if 4 * columns.shape[1] * int(highest) ** 2 < 2 ** 53 else np.int64
    x, c = columns.astype(kind), centroids.astype(kind)
    return narrow(((x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * (x @ c.T)).astype(np.int64))


def sums_by_cluster(columns: np.ndarray, clusters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each cluster in a block, the number of its vectors followed by the sum of each column."""
    order = np.argsort(clusters, kind="stable")
    found, starts, counts = np.unique(clusters[order], return_index=True, return_counts=True)
    sums = np.add.reduceat(columns[order].astype(np.int64), starts)
    for cluster, count, total in zip(found.tolist(), counts.tolist(), sums, strict=True):
        # Python's integers hold the sum of any number of vectors.
        yield cluster, np.array([count, *total.tolist()], object)


def nearest(blocks: RDD, centroids: np.ndarray, tasks: int) -> RDD:
    """For each chunk, the number of the nearest centroid of each vector and the distance to it."""
    slices = [centroids[:, c:c + BLOCK_COLUMNS] for c in range(0, centroids.shape[1], BLOCK_COLUMNS)]
    return (blocks.map(lambda b: (b[0][1], part_of_distances(b[1], slices[b[0][0]])))
            .reduceByKey(lambda a, b: narrow(np.add(a, b, dtype=np.int64)), tasks)
            # Of equal distances, argmin takes the first.
            .mapValues(lambda d: (d.argmin(1).astype(np.int32), d.min(1).astype(np.int64))))


def move(blocks: RDD, centroids: np.ndarray, tasks: int) -> np.ndarray:
    """One round: the rounded-down mean of each centroid's vectors; one without vectors stays."""
    n_blocks = -(-centroids.shape[1] // BLOCK_COLUMNS)
    # Dealt out like the blocks, so that only the choices are shuffled for the join.
    choices = (nearest(blocks, centroids, tasks)
               .flatMap(lambda n: [((block, n[0]), n[1][0]) for block in range(n_blocks)])
               .partitionBy(tasks))
    means = (blocks.join(choices, tasks)
             .flatMap(lambda b: [((b[0][0], k), s) for k, s in sums_by_cluster(*b[1])])
             .reduceByKey(np.add, tasks)
             .mapValues(lambda s: (s[1:] // s[0]).astype(np.int64)))
    moved = centroids.copy()
    for (block, cluster), mean in means.collect():
        moved[cluster, block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS] = mean
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, dim: int, start: np.ndarray, rounds: int) -> Clusters:
    """Move the centroids ``start`` for so many rounds, then assign each vector once more.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of ``dim`` integers. Only
    the centroids pass through the driver.
    """
    table = land(spark, column_blocks(vectors, dim), "column-blocks")
    tasks = max(spark.sparkContext.defaultParallelism, table.count() // BLOCKS_PER_TASK)
    blocks = (table.select("block", "chunk", "columns").rdd
              .map(lambda r: ((r[0], r[1]), np.frombuffer(r[2], "<i4").reshape(
                  -1, min(BLOCK_COLUMNS, dim - r[0] * BLOCK_COLUMNS))))
              .partitionBy(tasks))
    centroids = start
    for _ in range(rounds if len(start) else 0):
        centroids = move(blocks, centroids, tasks)
    return Clusters(
        assigned_vectors(spark, table, nearest(blocks, centroids, tasks) if len(start) else None),
        spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>"))


def assigned_vectors(spark: SparkSession, table: DataFrame, choices: RDD | None) -> DataFrame:
    """Write each vector's cluster and distance beside its id."""
    if choices is None:
        return spark.createDataFrame([], ASSIGNED_SCHEMA)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, distances in zip(*(batch[c].to_pylist() for c in ("ids", "clusters", "distances")), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [np.frombuffer(ids, "<i8"), np.frombuffer(clusters, "<i4"), np.frombuffer(distances, "<i8")],
                    ["vec_id", "cluster", "distance"])

    packed = choices.map(lambda n: (n[0], n[1][0].tobytes(), n[1][1].tobytes()))
    found = spark.createDataFrame(packed, "chunk long, clusters binary, distances binary")
    assigned = table.filter("block = 0").select("chunk", "ids").join(found, "chunk").mapInArrow(unpack, ASSIGNED_SCHEMA)
    return land(spark, assigned, "clustered-vectors")


def start_vectors(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` vectors in the order of a hash of their ids; repeated ids come in the order of their components."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(k).collect()], np.int64)


def cluster_embeddings(spark: SparkSession, embeddings: DataFrame, dim: int, k: int, rounds: int,
                       seed: int, scale: int) -> DataFrame:
    """Cluster of each embedding of ``dim`` components, with sums of distances and its centroid's checksum."""
    vectors = (embeddings.select("vec_id", quantize(F.col("embedding"), scale).alias("vector"))
               .filter(f"vec_id is not null and size(vector) = {dim}"))
    assigned, centroids = cluster_vectors(spark, vectors, dim, start_vectors(vectors, k, seed), rounds)
    # One row for each cluster.
    sums = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(cluster, distance, sum(sums.values())) for cluster, distance in sums.items()]
    totals = (spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long")
              .join(centroids, "cluster")
              .select("cluster", "cluster_inertia", "inertia",
                      F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")))
    return (assigned.join(F.broadcast(totals), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
