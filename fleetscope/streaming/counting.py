"""Streaming counts without a watermark: every event counts once, however late it is.

Replays are told by a record of all counted ``seq`` values, which takes one bit for
each. A batch drops what it has seen, counts the rest with the scans of the batch
operators, and adds the totals that earlier batches left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.operators.chunks import ordered_position
from fleetscope.operators.valid import is_valid, valid_events
from fleetscope.streaming.batches import BATCH_COLUMN, KeyedTable, latest_per_key, read_batches, write_batch
from fleetscope.streaming.jobs import FEED_PATTERN, WINDOW_KEYS, foreach_batch

COUNT_SCHEMA = "seq long, kind string, provider string, running_count long"
RENTALS_FEED_SCHEMA = "provider string, rentals long, window_start string, window_end string"


def bit_at(bits: Column, position: Column) -> Column:
    """A bit of a bitmap built by ``bitmap_construct_agg``; null if there is no bitmap."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)).cast("int") % 2


class SeenSeqs:
    """The ``seq`` values of earlier batches, as bitmaps of neighbouring values."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/seen", "block long, bits binary", ["block"])

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """One row for each ``seq`` that no earlier batch held."""
        known = self.table.read(before=batch_id)
        return (rows.dropDuplicates(["seq"]).join(known, F.bitmap_bucket_number("seq") == known["block"], "left")
                .filter(F.coalesce(bit_at(F.col("bits"), F.bitmap_bit_position("seq")), F.lit(0)) == 0)
                .select(*rows.columns))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        added = rows.groupBy(F.bitmap_bucket_number("seq").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"))
        self.table.merge(added, batch_id, lambda both: both.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits")))


def count_batches(spark: SparkSession, state_dir: str,
                  deliver: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A function for each batch of events that calls ``deliver`` with its running counts.

    Within a batch, events are counted in ``seq`` order. Those without a provider are left out.
    """
    seen = SeenSeqs(spark, state_dir)
    totals = KeyedTable(spark, f"{state_dir}/totals", "kind string, provider string, total long", ["kind", "provider"])
    kind = (F.when(F.col("event_type") == schemas.TRIP_START, "rentals")
            .when(F.col("event_type") == schemas.TRIP_END, "returns"))

    def count(batch: DataFrame, batch_id: int) -> None:
        events = valid_events(batch).select("seq", kind.alias("kind"), "provider").dropna()
        fresh = seen.unseen(events, batch_id).persist()
        counted = ordered_position(fresh, ["kind", "provider"], "seq").join(
            totals.read(before=batch_id), ["kind", "provider"], "left")
        rows = counted.select("seq", "kind", "provider", (
            F.col("position") + F.coalesce("total", F.lit(0))).alias("running_count")).persist()
        deliver(rows, batch_id)
        totals.write(rows.groupBy("kind", "provider").agg(F.max("running_count").alias("total")), batch_id)
        seen.write(fresh, batch_id)
        rows.unpersist()
        fresh.unpersist()

    return count


def running_counts(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running rental and return counts per provider, one row per event.

    Writes ``rentals``, ``returns`` and ``dead_letter`` (rows without time or type) under ``out_dir``.
    """

    def deliver(rows: DataFrame, batch_id: int) -> None:
        for name in ("rentals", "returns"):
            write_batch(rows.filter(F.col("kind") == name), f"{out_dir}/{name}", batch_id)

    count = count_batches(events.sparkSession, f"{out_dir}/state", deliver)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(~is_valid()), f"{out_dir}/dead_letter", batch_id)
        count(batch, batch_id)

    return foreach_batch(events, run, checkpoint, "append", trigger)


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    both = [read_batches(spark, f"{out_dir}/{name}", COUNT_SCHEMA) for name in ("rentals", "returns")]
    return both[0].unionByName(both[1]).drop(BATCH_COLUMN)


def rentals_feed(events: DataFrame, out_dir: str, checkpoint: str, size: str = "5 minutes",
                 trigger: dict | None = None) -> StreamingQuery:
    """Push changes of the rentals table to ``<out_dir>/changes``, with formatted window bounds.

    A late rental changes its window's row once more.
    """
    spark, state = events.sparkSession, f"{out_dir}/state"
    seen = SeenSeqs(spark, state)
    windows = KeyedTable(spark, f"{state}/windows", "provider string, window_start timestamp, window_end timestamp, "
                         "rentals long", WINDOW_KEYS)

    def push(batch: DataFrame, batch_id: int) -> None:
        rentals = valid_events(batch).filter((F.col("event_type") == schemas.TRIP_START) & F.col("provider").isNotNull())
        fresh = seen.unseen(rentals.select("seq", "provider", "event_time"), batch_id).persist()
        added = (fresh.groupBy("provider", F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("rentals"))
                 .select("provider", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rentals"))
        windows.merge(added, batch_id, lambda both: both.groupBy(*WINDOW_KEYS, "window_end").agg(
            F.sum("rentals").alias("rentals")))
        write_batch(windows.changed(batch_id).select(
            "provider", "rentals", *[F.date_format(c, FEED_PATTERN).alias(c) for c in ("window_start", "window_end")]),
            f"{out_dir}/changes", batch_id)
        seen.write(fresh, batch_id)
        fresh.unpersist()

    return foreach_batch(events, push, checkpoint, "append", trigger)


def read_rentals_feed(spark: SparkSession, out_dir: str, limit: int = 11) -> DataFrame:
    """The first ``limit`` rows of the rentals table as pushed so far, by window and provider."""
    table = latest_per_key(read_batches(spark, f"{out_dir}/changes", RENTALS_FEED_SCHEMA), ["provider", "window_start"])
    return table.orderBy("window_start", "provider").limit(limit)
