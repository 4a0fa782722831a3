"""The trips that vehicles are on, carried from one batch of a stream to the next.

An open trip is kept as the events it consists of. A later batch takes them up
before its own events, so the scans of the batch operators do all of the work,
and they split a vehicle that holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators.sequence import ORDER, sequenced_parts
from fleetscope.operators.trips import trip_errors_from, trip_updates_from
from fleetscope.streaming.batches import BATCH_COLUMN, KeyedTable, read_batches, write_batch

TRIP_UPDATE_SCHEMA = (
    "seq long, record_time timestamp, vehicle_id string, trip_no long, "
    "start_point struct<time:timestamp,location:struct<latitude:double,longitude:double>>, "
    "end_point struct<time:timestamp,location:struct<latitude:double,longitude:double>>, "
    "ongoing boolean, waypoints array<struct<time:timestamp,location:struct<latitude:double,longitude:double>>>")
TRIP_ERROR_SCHEMA = "seq long, vehicle_id string, event_time timestamp, error_code string, message string"

# ``open_events`` are the start and waypoints of the trip a vehicle is on.
VEHICLE_SCHEMA = (
    "vehicle_id string, trips long, open_events array<struct<seq:long,event_time:timestamp,"
    "location:struct<latitude:double,longitude:double>,event_type:string>>")
EVENT = ["seq", "event_time", "location", "event_type"]
SEQUENCED = ["vehicle_id", *EVENT, ORDER, "trip_no", "accepted", "error_code", "state"]


class OpenTrips:
    """One row per vehicle: how many trips it has opened, and the events of the one that is open."""

    def __init__(self, spark: SparkSession, root: str):
        self.vehicles = KeyedTable(spark, f"{root}/vehicles", VEHICLE_SCHEMA, ["vehicle_id"])
        self.cached: list[DataFrame] = []

    def continued(self, fresh: DataFrame, order: str, batch_id: int) -> list[DataFrame]:
        """``sequenced_parts`` of new events, with those of the trips that they go on with.

        They are cached until ``write``. Apart, the vehicles that are not split stay
        partitioned, and neither their trips nor what they leave open needs a shuffle.
        """
        fresh = fresh.select("vehicle_id", *EVENT)
        known = self.vehicles.read(before=batch_id).join(
            fresh.select("vehicle_id").distinct(), "vehicle_id", "left_semi").persist()
        carried = known.select("vehicle_id", F.inline("open_events"))
        # The open trip is counted again when its start is taken up.
        earlier = known.select("vehicle_id", (F.col("trips") - (F.size("open_events") > 0).cast("long")).alias("earlier"))
        parts = [part.join(earlier, "vehicle_id", "left")
                 .withColumn("trip_no", F.col("trip_no") + F.coalesce("earlier", F.lit(0))).select(SEQUENCED).persist()
                 for part in sequenced_parts(carried.unionByName(fresh), order)]
        self.cached = [known, *parts]
        return parts

    def write(self, parts: list[DataFrame], batch_id: int) -> None:
        """Keep what the rows of ``continued`` leave open."""
        # Vehicles that are split are few; a join by vehicle would bring each of them back into one task.
        left = [_left_open(part, F.broadcast if split else lambda few: few) for split, part in enumerate(parts)]
        self.vehicles.write(reduce(DataFrame.unionByName, left), batch_id)
        for df in self.cached:
            df.unpersist()


def _left_open(rows: DataFrame, hint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A row of ``VEHICLE_SCHEMA`` for each vehicle in ``rows``."""
    last = rows.groupBy("vehicle_id").agg(
        F.max("trip_no").alias("trips"), F.max_by("state", F.struct(ORDER, "seq")).alias("state"))
    on_trip = last.filter(F.col("state") == schemas.ON_TRIP).select("vehicle_id", "trips")
    # No trip is later than the last one. With an equality, the rows would be shuffled by trip.
    open_events = (rows.filter("accepted").join(hint(on_trip), "vehicle_id").filter("trip_no >= trips")
                   .groupBy("vehicle_id").agg(F.collect_list(F.struct(*EVENT)).alias("open_events")))
    return last.join(open_events, "vehicle_id", "left").select(
        "vehicle_id", "trips", F.coalesce("open_events", F.array()).alias("open_events"))


def trip_changes(parts: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The trip updates and the errors of what ``OpenTrips.continued`` returns."""
    updates, errors = ([derive(part) for part in parts] for derive in (trip_updates_from, trip_errors_from))
    return reduce(DataFrame.unionByName, updates), reduce(DataFrame.unionByName, errors)


def write_trip_updates(updates: DataFrame, out_dir: str, batch_id: int) -> None:
    """Times and places hardly repeat but in the next rows of a trip, so dictionaries take time and save no space."""
    write_batch(updates, f"{out_dir}/updates", batch_id, **{"parquet.enable.dictionary": "false"})


def read_trip_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/updates", TRIP_UPDATE_SCHEMA).drop(BATCH_COLUMN)


def read_trip_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/errors", TRIP_ERROR_SCHEMA).drop(BATCH_COLUMN)
