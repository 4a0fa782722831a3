"""Fleet reports that combine counts, the trip state machine and parking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators.parking import latest_event_ms, parking_starts
from fleetscope.operators.sequence import sequenced_events
from fleetscope.operators.valid import is_type


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def provider_daily_summary_from(seq: DataFrame) -> DataFrame:
    """Per provider and UTC day: events, rentals, returns, trips opened and sequence errors.

    Errors are counted on the day of the offending event. Rows without a
    provider are left out (they still take part in their vehicle's sequence).
    Columns: provider, day, events, rentals, returns, trips_opened,
    duplicate_starts, orphan_ends.
    """
    daily = (seq.filter(F.col("provider").isNotNull())
             .groupBy("provider", F.to_date("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("events"),
                  _count_if(is_type(schemas.TRIP_START)).alias("rentals"),
                  _count_if(is_type(schemas.TRIP_END)).alias("returns"),
                  _count_if(F.col("error_code") == schemas.DUPLICATE_START).alias("duplicate_starts"),
                  _count_if(F.col("error_code") == schemas.ORPHAN_END).alias("orphan_ends")))
    return daily.select("provider", "day", "events", "rentals", "returns",
                        (F.col("rentals") - F.col("duplicate_starts")).alias("trips_opened"),
                        "duplicate_starts", "orphan_ends")


def provider_daily_summary(events: DataFrame) -> DataFrame:
    return provider_daily_summary_from(sequenced_events(events))


def vehicle_activity_summary(events: DataFrame, horizon_ms: int | None = None) -> DataFrame:
    """Per vehicle totals: events, trips opened and finished, waypoints, errors, parked time.

    Parked time sums every parking that a TRIP_START ends, and every parking
    still running at the horizon (default: latest valid event); a parking
    replaced by a second TRIP_END adds nothing.
    Columns: vehicle_id, events, trips_opened, trips_finished, waypoints,
    errors, parked_ms.
    """
    seq = sequenced_events(events)
    accepted = F.col("accepted")
    activity = seq.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(accepted & is_type(schemas.TRIP_START)).alias("trips_opened"),
        _count_if(accepted & is_type(schemas.TRIP_END)).alias("trips_finished"),
        _count_if(accepted & is_type(schemas.LOCATED)).alias("waypoints"),
        _count_if(F.col("error_code").isNotNull()).alias("errors"))
    horizon = horizon_ms if horizon_ms is not None else latest_event_ms(events)
    starts = parking_starts(events, horizon_ms)
    span = (F.when(F.col("next_type") == schemas.TRIP_START, F.col("e_ms") - F.col("s_ms"))
            .when(F.col("next_type").isNull(), F.lit(horizon) - F.col("s_ms"))
            .otherwise(F.lit(0)))
    parked = starts.groupBy("vehicle_id").agg(F.sum(span).cast("long").alias("parked_ms"))
    return (activity.join(parked, on="vehicle_id", how="left")
            .select("vehicle_id", "events", "trips_opened", "trips_finished", "waypoints",
                    "errors", F.coalesce("parked_ms", F.lit(0).cast("long")).alias("parked_ms")))


def trip_statistics_from(seq: DataFrame) -> DataFrame:
    """Finished trips per provider and UTC day of their start, with duration figures.

    The provider is that of the opening start. Columns: provider, day,
    finished_trips, total_duration_ms, min_duration_ms, max_duration_ms,
    mean_duration_ms, waypoints.
    """
    acc = seq.filter(F.col("accepted"))
    per_trip = acc.groupBy("vehicle_id", "trip_no").agg(
        F.max_by(F.struct("t_ms", "provider"), F.when(is_type(schemas.TRIP_START), F.col("seq")))
        .alias("_start"),
        F.max(F.when(is_type(schemas.TRIP_END), F.col("t_ms"))).alias("_end_ms"),
        _count_if(is_type(schemas.LOCATED)).alias("_waypoints"))
    finished = per_trip.filter(F.col("_end_ms").isNotNull() & F.col("_start.provider").isNotNull())
    duration = F.col("_end_ms") - F.col("_start.t_ms")
    return (finished
            .groupBy(F.col("_start.provider").alias("provider"),
                     F.to_date(F.timestamp_millis(F.col("_start.t_ms"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("finished_trips"),
                 F.sum(duration).cast("long").alias("total_duration_ms"),
                 F.min(duration).alias("min_duration_ms"),
                 F.max(duration).alias("max_duration_ms"),
                 F.avg(duration).alias("mean_duration_ms"),
                 F.sum("_waypoints").cast("long").alias("waypoints")))


def trip_statistics(events: DataFrame) -> DataFrame:
    return trip_statistics_from(sequenced_events(events))


def vehicle_silences(events: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Per vehicle, the longest time between two consecutive valid events.

    A long silence points at a lost or broken tracker. Consecutive means in
    (event_time, seq) order; the gap is found per chunk of the vehicle and
    across chunk borders from each chunk's first and last time, so a chatty
    tracker is not scanned by one task. Ties keep the earliest gap.
    Columns: vehicle_id, events, longest_gap_ms, gap_start, gap_end.
    """
    from fleetscope.functions.time import epoch_ms, from_epoch_ms
    from fleetscope.operators.chunks import (CHUNK, across_chunks, chunk_window, plan_chunks)
    from fleetscope.operators.valid import drop_adjacent_replays, valid_events
    rows = valid_events(events).select("seq", "vehicle_id", epoch_ms("event_time").alias("t_ms"))
    chunked = plan_chunks(rows, ["vehicle_id"], "t_ms", target_rows)
    wc = chunk_window(["vehicle_id"], ["t_ms", "seq"])
    local = (drop_adjacent_replays(chunked.df, wc)
             .withColumn("_prev_t", F.lag("t_ms").over(wc)))
    gaps = local.filter(F.col("_prev_t").isNotNull()).select(
        "vehicle_id", F.col("_prev_t").alias("_from"), F.col("t_ms").alias("_to"))
    counts = local.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("events"))
    if chunked.split:
        bounds = local.groupBy("vehicle_id", CHUNK).agg(F.min("t_ms").alias("_first"),
                                                         F.max("t_ms").alias("_last"))
        border = bounds.withColumn("_prev_last", F.lag("_last").over(across_chunks(["vehicle_id"])))
        gaps = gaps.unionByName(border.filter(F.col("_prev_last").isNotNull()).select(
            "vehicle_id", F.col("_prev_last").alias("_from"), F.col("_first").alias("_to")))
    longest = gaps.groupBy("vehicle_id").agg(
        F.max_by(F.struct("_from", "_to"),
                 F.struct((F.col("_to") - F.col("_from")).alias("g"), (-F.col("_from")).alias("e")))
        .alias("_gap"))
    return (counts.join(longest, on="vehicle_id", how="left")
            .select("vehicle_id", "events",
                    F.coalesce(F.col("_gap._to") - F.col("_gap._from"), F.lit(0).cast("long"))
                    .alias("longest_gap_ms"),
                    from_epoch_ms(F.col("_gap._from")).alias("gap_start"),
                    from_epoch_ms(F.col("_gap._to")).alias("gap_end")))


# Size of a location cell for parking hot spots, in degrees (about 100 m north-south).
CELL_DEGREES = 0.001


def parking_hotspots_from(slices: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Parked time per provider and location cell, from parking slices.

    A cell is the floor of latitude and longitude to ``cell_degrees``; parkings
    without a full location are left out. Columns: provider, cell_latitude,
    cell_longitude, parkings (distinct opening ends), parked_ms (closed slices).
    """
    located = slices.filter(F.col("provider").isNotNull() & F.col("location.latitude").isNotNull()
                            & F.col("location.longitude").isNotNull())
    scale = round(1 / cell_degrees)
    cell = lambda c: (F.floor(F.col(c) * F.lit(scale)) / F.lit(scale)).alias(f"cell_{c.split('.')[-1]}")
    # Slices of one parking share its location, so counting slice 0 counts parkings.
    return (located.groupBy("provider", cell("location.latitude"), cell("location.longitude"))
            .agg(_count_if(F.col("slice_no") == 0).alias("parkings"),
                 F.sum("duration_ms").cast("long").alias("parked_ms")))


def parking_hotspots(events: DataFrame) -> DataFrame:
    from fleetscope.operators.parking import parking_slices
    return parking_hotspots_from(parking_slices(events))


def active_vehicles_per_hour(events: DataFrame) -> DataFrame:
    """Vehicles with at least one valid event, and their events, per provider and epoch hour.

    Columns: provider, window_start, window_end, vehicles, events.
    """
    from fleetscope.functions.time import epoch_ms, from_epoch_ms, grid_index
    from fleetscope.operators.valid import distinct_seq, valid_events
    rows = distinct_seq(valid_events(events).filter(F.col("provider").isNotNull())
                        .select("seq", "provider", "vehicle_id", "event_time"))
    hour = grid_index(epoch_ms("event_time"), schemas.HOUR_MS).alias("_h")
    # Count per (provider, hour, vehicle) first: a map-side-combined step, so a
    # chatty vehicle adds one row per partition, not one per event.
    per_vehicle = rows.groupBy("provider", hour, "vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_vehicle.groupBy("provider", "_h")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.sum("_n").cast("long").alias("events"))
            .select("provider", from_epoch_ms(F.col("_h") * schemas.HOUR_MS).alias("window_start"),
                    from_epoch_ms((F.col("_h") + 1) * schemas.HOUR_MS).alias("window_end"),
                    "vehicles", "events"))
