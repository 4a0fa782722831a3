"""Ordered scans over keys that may be very hot.

Running counts per provider and state machines per vehicle are prefix scans in
a key's own order. A plain ``Window.partitionBy(key)`` puts each key in one
task, and one provider or one chatty tracker can hold a large share of all
rows. The helpers here split each hot key into chunks that are contiguous in
the scan order, scan every chunk on its own, and then carry state across chunk
borders from a small per-chunk summary. Keys that are not hot stay in a single
chunk, so for them the plan is the usual window.

Hot keys are found with one aggregate over the key. A key is hot when it holds
more than ``max(target_rows, total / max_hot_keys)`` rows, so there can be at
most ``max_hot_keys`` of them, and only that bounded table (with each key's
approximate quantiles of the order column) is broadcast. Chunk borders follow
those quantiles, so a burst of rows in a short stretch of a hot key is still
spread over several chunks.

Replays (rows repeating a ``seq``) are equal in every column, so chunking
cannot split them. For keys with more rows than a chunk should have, a second
aggregate estimates the replays; when a key could hold more replayed rows than a chunk should, replays are removed
first by ``dropDuplicates(["seq"])``, which combines copies map-side before its
shuffle on ``seq``. Otherwise they are dropped later inside each chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.operators.valid import drop_adjacent_replays

# Rows a chunk of a hot key should hold; a chunk is scanned by one task.
DEFAULT_TARGET_ROWS = 4_000_000
# Upper bound on the number of hot keys, hence on the broadcast table.
MAX_HOT_KEYS = 10_000
# Quantile boundaries per hot key, and the accuracy of their estimate.
QUANTILES = 64
QUANTILE_ACCURACY = 10_000
# Upper bound on the chunks of a scan over the whole table; their summary is
# small enough for one task and one broadcast.
MAX_GLOBAL_CHUNKS = 100_000
TARGET_ROWS_CONF = "fleetscope.chunk.targetRows"
# Replay detection: relative error of the distinct-seq estimate, and the share
# of a key's rows that must look replayed before it counts (above the error).
REPLAY_RSD = 0.02
REPLAY_SHARE = 0.05

CHUNK = "chunk"


@dataclass
class Chunked:
    """A DataFrame with a ``chunk`` column, and whether any key was split.

    If so, ``chunks`` lists the chunks of the split keys, and ``large`` holds only their rows.
    A scan over the whole table has no keys; ``count`` is the number of its chunks.
    """

    df: DataFrame
    split: bool
    chunks: DataFrame | None = None
    large: DataFrame | None = None
    count: int = 1


def target_rows_for(df: DataFrame, target_rows: int | None = None, default: int = DEFAULT_TARGET_ROWS) -> int:
    if target_rows:
        return int(target_rows)
    return int(df.sparkSession.conf.get(TARGET_ROWS_CONF, str(default)))


def plan_chunks(df: DataFrame, keys: list[str], order_col: str,
                target_rows: int | None = None, max_hot_keys: int = MAX_HOT_KEYS) -> Chunked:
    """Add a ``chunk`` column that splits hot keys into ranges of ``order_col``.

    Chunks are numbered from 0 in increasing order of ``order_col``, so rows
    with equal order values share a chunk and the scan order within a key is
    (chunk, order). Keys must not be null.
    """
    target = target_rows_for(df, target_rows)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order_col).alias("_lo"),
        F.max(order_col).alias("_hi"),
    )
    # The keys with more rows than a chunk are few. They come with the totals, as each pass reads all of the input.
    over = F.when(F.col("_n") > target, F.struct(*stats.columns))
    total, largest, found = stats.agg(F.sum("_n"), F.max("_n"), F.collect_list(over)).first()
    total = int(total or 0)
    large = df.sparkSession.createDataFrame(found, StructType(stats.schema.fields))
    if found and _most_replays(df, keys, large) > target:
        df = df.dropDuplicates(["seq"])
    threshold = max(target, -(-total // max_hot_keys))
    if not largest or largest <= threshold:
        return Chunked(df.withColumn(CHUNK, F.lit(0).cast("long")), False)
    # Each hot key holds more than total / max_hot_keys rows, so there are at
    # most max_hot_keys rows here, each with QUANTILES - 1 boundaries: a proven
    # bound for the broadcast.
    hot = large.filter(F.col("_n") > F.lit(threshold)).select(*keys, "_lo", "_hi", "_n")
    grid = [i / QUANTILES for i in range(1, QUANTILES)]
    bounds = (df.join(F.broadcast(hot.select(*keys)), on=keys, how="left_semi")
              .groupBy(*keys).agg(F.percentile_approx(order_col, grid, QUANTILE_ACCURACY).alias("_b")))
    per_bucket = F.ceil(F.col("_n") / F.lit(target * QUANTILES)).cast("long")
    hot = hot.join(bounds, on=keys).select(*keys, "_lo", "_hi", "_b", per_bucket.alias("_s"))
    # Taken once here, or every later use of the chunks would read the input again to find them.
    hot = df.sparkSession.createDataFrame(hot.collect(), hot.schema)
    every, large = [
        df.join(F.broadcast(hot), on=keys, how=how).withColumn("_k", _bucket_of(F.col(order_col))).withColumn(
            CHUNK, _chunk_of(F.col(order_col))).drop("_k", "_lo", "_hi", "_b", "_s") for how in ("left", "inner")]
    numbers = F.sequence(F.lit(0).cast("long"), F.col("_s") * QUANTILES - 1)
    return Chunked(every, True, hot.select(*keys, F.explode(numbers).alias(CHUNK)), large)


def _most_replays(df: DataFrame, keys: list[str], large: DataFrame) -> int:
    """The most replayed rows that one of the ``large`` keys seems to hold.

    The estimate takes some kilobytes for each key, so it is not made for the many small ones.
    Each large key has more rows than a chunk, so they are few enough to broadcast.
    """
    counted = df.join(F.broadcast(large.select(*keys)), on=keys, how="left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.approx_count_distinct("seq", REPLAY_RSD).alias("_nd"))
    replays = F.col("_n") - F.col("_nd")
    return counted.agg(F.max(F.when(replays > F.col("_n") * REPLAY_SHARE, replays))).first()[0] or 0


def _bucket_of(order: Column) -> Column:
    """Quantile bucket of a row of a hot key: how many of the boundaries in ``_b`` are at or below its value."""
    return F.size(F.filter(F.col("_b"), lambda b: b <= order)).cast("long")


def _chunk_of(order: Column) -> Column:
    """Chunk of a row of a hot key: its quantile bucket, then a uniform part of that bucket.

    ``_b`` holds the key's sorted quantile boundaries and ``_k`` the row's bucket,
    so a burst of rows in a short span still spreads over several buckets. Each
    bucket is cut into ``_s`` equal ranges, so chunk numbers grow with the order
    value. The bucket is a column of its own because it is used many times here.
    """
    bucket = F.col("_k")
    last = F.lit(QUANTILES - 1)
    low = F.when(bucket == 0, F.col("_lo")).otherwise(F.element_at(F.col("_b"), bucket.cast("int")))
    high = F.when(bucket == last, F.col("_hi")).otherwise(
        F.element_at(F.col("_b"), (bucket + 1).cast("int")) - 1)
    width = (high - low + F.lit(1)).cast("double") / F.col("_s")
    part = F.least(F.col("_s") - 1, F.floor((order - low) / width)).cast("long")
    return (F.when(F.col("_b").isNull(), F.lit(0).cast("long"))
            .otherwise(bucket * F.col("_s") + part))


def chunk_window(keys: list[str], order_cols: list[str]):
    return Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)


def across_chunks(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(CHUNK)


def before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def upto(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ordered_position(df: DataFrame, keys: list[str], order_col: str, out: str = "position",
                     target_rows: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in (order_col, seq) order.

    Replays (equal ``seq``) are dropped first. Keys must not be null.
    """
    chunked = plan_chunks(df, keys, order_col, target_rows)
    wc = chunk_window(keys, [order_col, "seq"])
    local = drop_adjacent_replays(chunked.df, wc).withColumn("_rn", F.row_number().over(wc))
    if not chunked.split:
        return local.withColumn(out, F.col("_rn").cast("long")).drop("_rn", CHUNK)
    sizes = local.groupBy(*keys, CHUNK).agg(F.max("_rn").alias("_cn"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_cn").over(before(across_chunks(keys))), F.lit(0))
    ).drop("_cn")
    return (local.join(offsets, on=[*keys, CHUNK])
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off", CHUNK))


def plan_global_chunks(df: DataFrame, order_col: str, target_rows: int | None = None,
                       max_chunks: int = MAX_GLOBAL_CHUNKS) -> Chunked:
    """Split a scan over the whole table (no key) into ranges of ``order_col``.

    Used for prefix scans in arrival order across all rows, such as the
    running maximum event time behind a watermark. Borders follow approximate
    quantiles of ``order_col`` (a few numbers, taken into the plan as
    literals), each quantile range cut uniformly; the number of chunks is
    bounded by ``max_chunks``, so their summary is small enough for one task.
    """
    target = target_rows_for(df, target_rows)
    total, lo, hi, distinct = df.agg(F.count(F.lit(1)), F.min(order_col), F.max(order_col),
                                     F.approx_count_distinct("seq", REPLAY_RSD)).first()
    total = int(total or 0)
    replays = total - int(distinct or 0)
    if replays > max(target, total * REPLAY_SHARE):
        df = df.dropDuplicates(["seq"])
    n_chunks = min(max_chunks, max(1, -(-total // target)))
    if n_chunks <= 1 or lo is None or hi == lo:
        return Chunked(df.withColumn(CHUNK, F.lit(0).cast("long")), False)
    buckets = min(n_chunks, QUANTILES)
    grid = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, grid, QUANTILE_ACCURACY)).first()[0]
    per_bucket = -(-n_chunks // buckets)
    # All rows have the same few borders, so plain comparisons do what _bucket_of does with an array for each key.
    bucket = sum((F.when(F.col(order_col) >= b, 1).otherwise(0) for b in bounds), F.lit(0).cast("long"))
    if per_bucket == 1:
        return Chunked(df.withColumn(CHUNK, bucket), True, count=buckets)
    placed = (df.withColumn("_lo", F.lit(lo)).withColumn("_hi", F.lit(hi))
              .withColumn("_b", F.array(*[F.lit(b) for b in bounds]))
              .withColumn("_s", F.lit(per_bucket).cast("long")))
    return Chunked(placed.withColumn("_k", bucket).withColumn(CHUNK, _chunk_of(F.col(order_col))).drop(
        "_k", "_lo", "_hi", "_b", "_s"), True, count=per_bucket * buckets)
