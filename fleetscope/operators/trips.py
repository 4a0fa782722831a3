"""Trips, waypoints, the trip changelog and sequence errors, from the state machine.

All of them read ``sequenced_events``; a job that needs several of them should
compute that once (and persist or write it) and pass it to the ``*_from``
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators.chunks import ordered_position
from fleetscope.operators.sequence import ORDER, TIME_ORDER, sequenced_events, sequenced_parts
from fleetscope.operators.valid import is_type


def point(time_col: str = "event_time", location_col: str = "location"):
    """A tracking point: (time, location)."""
    return F.struct(F.col(time_col).alias("time"), F.col(location_col).alias("location"))


def _accepted(seq: DataFrame) -> DataFrame:
    return seq.filter(F.col("accepted"))


def trips_from(seq: DataFrame) -> DataFrame:
    """One row per opened trip with its final shape.

    Columns: vehicle_id, trip_no, start_point, end_point, ongoing, waypoints.
    Waypoints are sorted by the scan order, and the sort key is dropped.
    """
    acc = _accepted(seq)
    opening = is_type(schemas.TRIP_START)
    closing = is_type(schemas.TRIP_END)
    waypoint = is_type(schemas.LOCATED)
    ordered_point = F.struct(F.col(ORDER).alias("o"), F.col("seq").alias("s"),
                             point().alias("p"))
    grouped = acc.groupBy("vehicle_id", "trip_no").agg(
        F.max_by(point(), F.when(opening, F.col("seq"))).alias("start_point"),
        F.max_by(point(), F.when(closing, F.col("seq"))).alias("end_point"),
        F.max(closing.cast("int")).alias("_closed"),
        F.collect_list(F.when(waypoint, ordered_point)).alias("_wp"),
    )
    return grouped.select(
        "vehicle_id", "trip_no", "start_point", "end_point",
        (F.col("_closed") == 0).alias("ongoing"),
        F.transform(F.array_sort("_wp"), lambda x: x["p"]).alias("waypoints"),
    )


def trip_updates_from(seq: DataFrame) -> DataFrame:
    """The trip as it stands after every accepted event (a changelog).

    Columns: seq, record_time, vehicle_id, trip_no, start_point, end_point,
    ongoing, waypoints. The output grows with the square of a trip's waypoint
    count, as a full-state changelog does.
    """
    acc = _accepted(seq)
    w = Window.partitionBy("vehicle_id", "trip_no").orderBy(ORDER, "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    opening = is_type(schemas.TRIP_START)
    closing = is_type(schemas.TRIP_END)
    waypoint = is_type(schemas.LOCATED)
    return (acc
            .withColumn("start_point", F.first(F.when(opening, point()), ignorenulls=True).over(w))
            .withColumn("waypoints", F.collect_list(F.when(waypoint, point())).over(w))
            .select("seq", F.col("event_time").alias("record_time"), "vehicle_id", "trip_no",
                    "start_point",
                    F.when(closing, point()).alias("end_point"),
                    (~closing).alias("ongoing"),
                    "waypoints"))


def trip_waypoints_from(seq: DataFrame, target_rows: int | None = None) -> DataFrame:
    """One row per waypoint, numbered from 1 within its trip.

    Columns: vehicle_id, trip_no, waypoint_no, seq, time, location.
    """
    wp = _accepted(seq).filter(is_type(schemas.LOCATED)).select(
        "vehicle_id", "trip_no", "seq", ORDER, "event_time", "location")
    numbered = ordered_position(wp, ["vehicle_id", "trip_no"], ORDER, out="waypoint_no",
                                target_rows=target_rows)
    return numbered.select("vehicle_id", "trip_no", "waypoint_no", "seq",
                           F.col("event_time").alias("time"), "location")


def trip_errors_from(seq: DataFrame) -> DataFrame:
    """Events rejected by the trip logic. Columns: seq, vehicle_id, event_time, error_code, message."""
    message = (F.when(F.col("error_code") == schemas.DUPLICATE_START,
                      F.lit(schemas.DUPLICATE_START_MESSAGE))
               .otherwise(F.lit(schemas.ORPHAN_END_MESSAGE)))
    return seq.filter(F.col("error_code").isNotNull()).select(
        "seq", "vehicle_id", "event_time", "error_code", message.alias("message"))


def vehicle_states_from(seq: DataFrame) -> DataFrame:
    """Each valid event with the state it implies. Columns: seq, vehicle_id, event_time, event_type, state."""
    return seq.select("seq", "vehicle_id", "event_time", "event_type", "state")


def current_vehicle_states_from(seq: DataFrame) -> DataFrame:
    """The latest event of every vehicle, with its implied state and position.

    Columns: vehicle_id, last_seq, last_event_time, state, location.
    """
    latest = F.max_by(F.struct("seq", "event_time", "state", "location"),
                      F.struct(F.col(ORDER), F.col("seq")))
    return (seq.groupBy("vehicle_id").agg(latest.alias("_last"))
            .select("vehicle_id", F.col("_last.seq").alias("last_seq"),
                    F.col("_last.event_time").alias("last_event_time"),
                    F.col("_last.state").alias("state"), F.col("_last.location").alias("location")))


def new_state_mismatches_from(seq: DataFrame) -> DataFrame:
    """Events whose reported new state disagrees with the implied one.

    Columns: seq, vehicle_id, event_time, event_type, new_state, implied_state.
    """
    return seq.filter(F.col("new_state").isNotNull() & (F.col("new_state") != F.col("state"))).select(
        "seq", "vehicle_id", "event_time", "event_type", "new_state",
        F.col("state").alias("implied_state"))


def trips(events: DataFrame, order: str = TIME_ORDER) -> DataFrame:
    return trips_from(sequenced_events(events, order))


def trip_updates(events: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [trip_updates_from(part) for part in sequenced_parts(events)])


def trip_waypoints(events: DataFrame) -> DataFrame:
    return trip_waypoints_from(sequenced_events(events))


def trip_errors(events: DataFrame) -> DataFrame:
    return trip_errors_from(sequenced_events(events))


def vehicle_states(events: DataFrame) -> DataFrame:
    return vehicle_states_from(sequenced_events(events))


def current_vehicle_states(events: DataFrame) -> DataFrame:
    return current_vehicle_states_from(sequenced_events(events))


def new_state_mismatches(events: DataFrame) -> DataFrame:
    return new_state_mismatches_from(sequenced_events(events))
