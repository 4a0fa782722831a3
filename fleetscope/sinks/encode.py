"""JSON encodings of events and results, and the topic records that carry them.

Every encoder returns columns ``topic``, ``record_key`` (null: records are
unkeyed) and ``value`` (JSON text) next to the row's own key columns. Nulls are
written as JSON null rather than omitted, times as epoch milliseconds, and
text as given (non-ASCII letters kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.time import epoch_ms

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json(struct: Column) -> Column:
    return F.to_json(struct, JSON_OPTIONS)


def topic_name(label: str) -> str:
    """Results are published to the topic named by their label in lower case."""
    return label.lower()


def location_json(col: str = "location") -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(
        F.col(f"{col}.latitude").alias("latitude"), F.col(f"{col}.longitude").alias("longitude")))


def _records(df: DataFrame, keys: list[str], label: str, value: Column) -> DataFrame:
    return df.select(*keys, F.lit(topic_name(label)).alias("topic"),
                     F.lit(None).cast("string").alias("record_key"), value.alias("value"))


def event_value() -> Column:
    """An event as JSON: id, eventTime, provider, location, type, newState, in this order."""
    return to_json(F.struct(
        F.col("vehicle_id").alias("id"),
        epoch_ms("event_time").alias("eventTime"),
        F.col("provider").alias("provider"),
        location_json().alias("location"),
        F.col("event_type").alias("type"),
        F.col("new_state").alias("newState"),
    ))


def event_records(events: DataFrame) -> DataFrame:
    """Events as records of the events topic. Columns: seq, topic, record_key, value."""
    return _records(events, ["seq"], "Events", event_value())


def count_records(counts: DataFrame, label: str) -> DataFrame:
    """Running counts as (provider, count) pairs, ``{"f0": provider, "f1": count}``.

    Input columns: seq, provider, running_count. Output: seq, topic, record_key, value.
    """
    value = to_json(F.struct(F.col("provider").alias("f0"), F.col("running_count").alias("f1")))
    return _records(counts, ["seq"], label, value)


def point_json(col: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(
        epoch_ms(F.col(f"{col}.time")).alias("date"),
        F.when(F.col(f"{col}.location").isNotNull(), F.struct(
            F.col(f"{col}.location.latitude").alias("latitude"),
            F.col(f"{col}.location.longitude").alias("longitude"))).alias("location")))


def trip_records(updates: DataFrame) -> DataFrame:
    """Trip changelog rows in the f0/f1 envelope: key is the vehicle id, f1 the trip.

    The trip carries vehicleId, start, end and waypoints; each point is
    ``{"date": epoch ms, "location": {...}}``.
    Input: the trip changelog. Output: seq, topic, record_key, value.
    """
    waypoints = F.transform("waypoints", lambda p: F.struct(
        epoch_ms(p["time"]).alias("date"),
        F.when(p["location"].isNotNull(), F.struct(
            p["location"]["latitude"].alias("latitude"),
            p["location"]["longitude"].alias("longitude"))).alias("location")))
    trip = F.struct(F.col("vehicle_id").alias("vehicleId"), point_json("start_point").alias("start"),
                    point_json("end_point").alias("end"), waypoints.alias("waypoints"))
    value = to_json(F.struct(F.col("vehicle_id").alias("f0"), trip.alias("f1")))
    return _records(updates, ["seq"], "Trips", value)


def parking_value() -> Column:
    """A parking changelog row as a published parking record (f0 key, f1 slice).

    Resolution is written in decimal seconds, times in epoch milliseconds.
    """
    resolution_s = (F.col("resolution_ms").cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,9)")
    slice_ = F.struct(
        F.col("vehicle_id").alias("id"),
        F.col("provider").alias("provider"),
        location_json().alias("location"),
        epoch_ms("start_time").alias("start"),
        epoch_ms("end_time").alias("end"),
        resolution_s.alias("resolution"),
        epoch_ms("scheduled_end").alias("scheduledEnd"),
        F.col("duration_ms").alias("parkingDurationMillis"),
        F.col("availability").alias("availability"),
    )
    return to_json(F.struct(F.col("vehicle_id").alias("f0"), slice_.alias("f1")))


def parking_records(updates: DataFrame, resolution_ms: int | None = None) -> DataFrame:
    """Parking changelog rows as records of the parkings topic.

    Output: opened_by_seq, slice_no, row_kind, topic, record_key, value.
    """
    from fleetscope.schemas import PARKING_RESOLUTION_MS
    if "resolution_ms" not in updates.columns:
        updates = updates.withColumn(
            "resolution_ms", F.lit(resolution_ms or PARKING_RESOLUTION_MS).cast("long"))
    return _records(updates, ["opened_by_seq", "slice_no", "row_kind"], "Parkings", parking_value())


def instant_seconds(col: str) -> Column:
    """A time as decimal epoch seconds with nanosecond digits."""
    return (epoch_ms(col).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,9)")


def availability_records(availability: DataFrame) -> DataFrame:
    """Hourly availability as records of the availability topic.

    The value holds provider, totalAvailabilityMilliseconds,
    totalAvailabilityRatio, startOfWindow and endOfWindow (decimal seconds).
    Output: provider, window_start, topic, record_key, value.
    """
    value = to_json(F.struct(
        F.col("provider").alias("provider"),
        F.col("parked_ms").alias("totalAvailabilityMilliseconds"),
        F.col("availability").alias("totalAvailabilityRatio"),
        instant_seconds("window_start").alias("startOfWindow"),
        instant_seconds("window_end").alias("endOfWindow"),
    ))
    return _records(availability, ["provider", "window_start"], "Availability", value)
