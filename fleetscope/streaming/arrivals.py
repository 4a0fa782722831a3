"""Streaming jobs in arrival order, without a watermark that drops events.

The stream arrives in ``seq`` order. What an event means depends on all events
before it, so each batch starts from a small state that the earlier ones left:
the highest ``seq`` and event time so far, and one row per vehicle. Within a batch
the ordered scans of the batch operators do the work, which split keys that hold
a large share of the rows. Where the stream is cut therefore changes nothing.

A row whose ``seq`` is not above those of earlier batches is a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.operators.quality import with_prior_max_time
from fleetscope.operators.sequence import ARRIVAL_ORDER
from fleetscope.operators.valid import is_valid, valid_events
from fleetscope.streaming.batches import KeyedTable, read_batches, write_batch
from fleetscope.streaming.jobs import WINDOW_KEYS, foreach_batch
from fleetscope.streaming.open_trips import OpenTrips, trip_changes, write_trip_updates


class Marks:
    """The highest ``seq`` and event time of the valid events that earlier batches held."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/marks", "name string, seq long, t_ms long", ["name"])

    def before(self, batch_id: int) -> tuple[int | None, int | None]:
        row = self.table.read(before=batch_id).first()
        return (row["seq"], row["t_ms"]) if row else (None, None)

    def write(self, fresh: DataFrame, batch_id: int) -> None:
        seq, t_ms = self.before(batch_id)
        self.table.write(fresh.agg(
            F.greatest(F.max("seq"), F.lit(seq).cast("long")).alias("seq"),
            F.greatest(F.max(F.unix_millis("event_time")), F.lit(t_ms).cast("long")).alias("t_ms"))
            .select(F.lit("all events").alias("name"), "seq", "t_ms"), batch_id)


def not_seen(batch: DataFrame, seq: int | None) -> DataFrame:
    """Valid events of a batch beyond the highest ``seq`` of earlier ones."""
    fresh = valid_events(batch)
    return fresh if seq is None else fresh.filter(F.col("seq") > seq)


# ---------------------------------------------------------------- late events

LATE_EVENT_SCHEMA = ("seq long, vehicle_id string, provider string, event_time timestamp, "
                     "event_type string, lateness_ms long")
LATENESS_SCHEMA = ("provider string, window_start timestamp, window_end timestamp, on_time long, late long, "
                   "max_lateness_ms long")


def lateness_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/hours", LATENESS_SCHEMA, WINDOW_KEYS)


def split_late_events(events: DataFrame, out_dir: str, checkpoint: str,
                      delay_ms: int = schemas.WATERMARK_DELAY_MS, trigger: dict | None = None) -> StreamingQuery:
    """Write late events to ``<out_dir>/late``, and count late and punctual ones per provider and hour.

    An event is late if it is more than ``delay_ms`` older than the latest event
    that arrived before it, whatever its provider.
    """
    spark = events.sparkSession
    marks, hours = Marks(spark, out_dir), lateness_table(spark, out_dir)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        seq, t_ms = marks.before(batch_id)
        fresh = not_seen(batch, seq).select(*LATE_COLUMNS[:-1]).persist()
        latest = F.greatest("prior_max_ms", F.lit(t_ms).cast("long"))
        rows = with_prior_max_time(fresh).withColumn(
            "lateness_ms", F.greatest(F.coalesce(latest - delay_ms - F.col("t_ms"), F.lit(0)), F.lit(0)))
        write_batch(rows.filter("lateness_ms > 0").select(*LATE_COLUMNS), f"{out_dir}/late", batch_id)
        is_late = (F.col("lateness_ms") > 0).cast("long")
        added = (rows.filter("provider is not null").groupBy("provider", F.window("event_time", "1 hour").alias("w"))
                 .agg(F.sum(1 - is_late).alias("on_time"), F.sum(is_late).alias("late"),
                      F.max("lateness_ms").alias("max_lateness_ms"))
                 .select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))).persist()
        hours.merge(added, batch_id, lambda both: both.groupBy(*WINDOW_KEYS, "window_end").agg(
            F.sum("on_time").alias("on_time"), F.sum("late").alias("late"),
            F.max("max_lateness_ms").alias("max_lateness_ms")))
        marks.write(fresh, batch_id)
        added.unpersist()
        fresh.unpersist()

    return foreach_batch(events, deliver, checkpoint, "append", trigger)


LATE_COLUMNS = [field.split()[0] for field in LATE_EVENT_SCHEMA.split(", ")]


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/late", LATE_EVENT_SCHEMA).select(*LATE_COLUMNS)


# ---------------------------------------------------------------- trips

def trips_as_they_arrive(events: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """The trip changelog in arrival order: every event takes effect, however late it is.

    Writes ``updates``, ``errors`` (starts and ends out of sequence) and
    ``dead_letter`` (rows without time or type) under ``out_dir``. A vehicle's open
    trip is carried to the next batch as the events it consists of; that batch
    replays them before its own and writes only what is new.
    """
    spark = events.sparkSession
    marks, open_trips = Marks(spark, out_dir), OpenTrips(spark, out_dir)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        seq, _ = marks.before(batch_id)
        write_batch(batch.filter(~is_valid()), f"{out_dir}/dead_letter", batch_id)
        fresh = not_seen(batch, seq)
        parts = open_trips.continued(fresh, ARRIVAL_ORDER, batch_id)
        updates, errors = trip_changes(parts)
        is_new = F.col("seq") > (-1 << 63 if seq is None else seq)
        write_trip_updates(updates.filter(is_new), out_dir, batch_id)
        write_batch(errors.filter(is_new), f"{out_dir}/errors", batch_id)
        open_trips.write(parts, batch_id)
        marks.write(fresh, batch_id)

    return foreach_batch(events, deliver, checkpoint, "append", trigger)
