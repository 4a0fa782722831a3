"""Distance driven on each finished trip along its waypoints.

The route runs through the start, the waypoints and the end of a trip, without
those that have no full location. A leg that no vehicle can have driven is a
jump of the tracker: it is counted and adds no distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.chunks import CHUNK, across_chunks, before, chunk_window, plan_chunks
from fleetscope.operators.sequence import ORDER, sequenced_events
from fleetscope.operators.valid import is_type
from fleetscope.schemas import HOUR_MS, TRIP_END, TRIP_START

EARTH_RADIUS_KM = 6371.0
MAX_KM_PER_HOUR = 200.0
TRIP = ["vehicle_id", "trip_no"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places, in degrees, on a sphere as large as the earth (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def trip_distances_from(seq: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Duration, distance and jumps of each finished trip, from ``sequenced_events``.

    A trip with very many waypoints is measured in chunks, each of which starts
    from the last place of those before it. Columns: vehicle_id, trip_no,
    duration_ms, distance_km, jumps.
    """
    located = F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull()
    route = seq.filter("accepted").select(
        *TRIP, "seq", ORDER, "event_type", "t_ms",
        F.when(located, F.struct("t_ms", "location.latitude", "location.longitude")).alias("place"))
    chunked = plan_chunks(route, TRIP, ORDER, target_rows)
    within = chunk_window(TRIP, [ORDER, "seq"])
    linked = chunked.df.withColumn("previous", F.last("place", ignorenulls=True).over(before(within)))
    if chunked.split:
        last = chunked.df.groupBy(*TRIP, CHUNK).agg(
            F.max_by("place", F.when(F.col("place").isNotNull(), F.struct(ORDER, "seq"))).alias("last"))
        carried = last.select(
            *TRIP, CHUNK, F.last("last", ignorenulls=True).over(before(across_chunks(TRIP))).alias("carried"))
        linked = linked.join(carried, [*TRIP, CHUNK]).withColumn("previous", F.coalesce("previous", "carried"))

    a, b = F.col("previous"), F.col("place")
    ms = b["t_ms"] - a["t_ms"]
    moved = (a["latitude"] != b["latitude"]) | (a["longitude"] != b["longitude"])
    legs = linked.withColumn(
        "km", great_circle_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])).withColumn(
        "jump", (F.col("km") * HOUR_MS > ms * MAX_KM_PER_HOUR) | ((ms == 0) & moved))
    started = F.max(F.when(is_type(TRIP_START), F.col("t_ms")))
    ended = F.max(F.when(is_type(TRIP_END), F.col("t_ms")))
    return (legs.groupBy(*TRIP).agg(
        (ended - started).alias("duration_ms"),
        F.coalesce(F.sum(F.when(~F.col("jump"), F.col("km"))), F.lit(0.0)).alias("distance_km"),
        F.count(F.when(F.col("jump"), 1)).alias("jumps"))
        .filter("duration_ms is not null"))


def trip_distances(events: DataFrame) -> DataFrame:
    return trip_distances_from(sequenced_events(events))
