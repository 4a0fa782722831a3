"""A live table of how many vehicles of each provider are on a trip, available or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.operators.valid import is_control, is_valid
from fleetscope.streaming.batches import KeyedTable, batch_folder, finished_batches, write_batch
from fleetscope.streaming.jobs import AVAILABLE_NOW, foreach_batch

VEHICLE_SCHEMA = "vehicle_id string, event_type string, provider string, last_event_time timestamp"
STATUS_SCHEMA = "provider string, on_trip long, available long, unknown long, last_event_time timestamp"


def latest_by_vehicle(events: DataFrame) -> DataFrame:
    """Each vehicle's latest start or end, latest named provider and latest event time.

    Latest means by event time, then ``seq``. All three are maxima, so neither
    replays nor the order of arrival matter, and a vehicle with most of the rows is
    combined where they are read.
    """
    latest = lambda column, wanted: F.max(F.when(wanted, F.struct("event_time", "seq", column)))[column]
    return events.filter(is_valid()).groupBy("vehicle_id").agg(
        latest("event_type", is_control()).alias("event_type"),
        latest("provider", F.col("provider").isNotNull()).alias("provider"),
        F.max("event_time").alias("last_event_time"))


def status_of(vehicles: DataFrame) -> DataFrame:
    """One row per provider over its vehicles; vehicles without a provider are left out."""
    is_last = lambda event_type: F.count_if(F.col("event_type") == event_type)
    return vehicles.filter("provider is not null").groupBy("provider").agg(
        is_last(schemas.TRIP_START).alias("on_trip"), is_last(schemas.TRIP_END).alias("available"),
        F.count_if(F.col("event_type").isNull()).alias("unknown"), F.max("last_event_time").alias("last_event_time"))


def maintain_fleet_status(spark: SparkSession, events: DataFrame, name: str, table_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the table ``name`` at the state of the last finished batch while the stream runs.

    A batch stores the vehicles it changed and then counts all vehicles anew, so
    one that changes its state or provider leaves its old place. After a stop, a
    query with the same folders goes on from its checkpoint.
    """
    vehicles = KeyedTable(spark, f"{table_dir}/vehicles", VEHICLE_SCHEMA, ["vehicle_id"])
    status = f"{table_dir}/status"

    def show() -> None:
        finished = finished_batches(spark, status)
        rows = (spark.read.schema(STATUS_SCHEMA).parquet(batch_folder(status, finished[-1])) if finished
                else spark.createDataFrame([], STATUS_SCHEMA))
        rows.createOrReplaceTempView(name)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        vehicles.write(batch, batch_id)
        write_batch(status_of(vehicles.read(before=batch_id + 1)), status, batch_id)
        show()

    show()
    query = foreach_batch(latest_by_vehicle(events), deliver, checkpoint, "update", trigger)
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        query.awaitTermination()
    return query
