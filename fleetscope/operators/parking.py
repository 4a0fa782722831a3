"""Parking time cut into grid slices, its changelog and hourly fleet availability.

A TRIP_END parks the vehicle (with that event's provider and location) until
its next TRIP_START or TRIP_END, else until the horizon H. Parked time is cut at
every epoch-aligned boundary of the resolution R (10 minutes by default):

- every slice but the last closes at its grid boundary;
- the last closes at the next event if that is a TRIP_START, is *superseded*
  (replaced without closing) if it is another TRIP_END, and stays *open* if
  there is no next event;
- an event exactly on a boundary makes no zero-length slice, because slices
  run up to ``e - 1`` ms.

LOCATED events play no part, so they are filtered out before any shuffle. The
next start-or-end is found per vehicle chunk (see ``chunks``), so a vehicle with
a huge share of all events does not sit in a single task; slices are then made
by a narrow ``explode`` of a bounded ``sequence``.

The changelog holds an ``open`` row when a slice opens (at its start, length 0)
and a ``closed`` row when it closes (at its end, with its length). Hourly
availability sums the changelog per provider and epoch hour of the row time,
so a slice ending exactly on the hour counts in the later hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import check_resolution, epoch_ms, from_epoch_ms, grid_index
from fleetscope.operators.chunks import CHUNK, across_chunks, chunk_window, plan_chunks
from fleetscope.operators.valid import drop_adjacent_replays, is_control, is_type, valid_events

R_DEFAULT = schemas.PARKING_RESOLUTION_MS

OPEN_ROW = "open"
CLOSED_ROW = "closed"


def latest_event_ms(events: DataFrame) -> int | None:
    """Latest valid event time in epoch ms: the default horizon."""
    return valid_events(events).agg(F.max(epoch_ms("event_time"))).first()[0]


def spans_between_controls(events: DataFrame, horizon_ms: int | None = None,
                           target_rows: int | None = None) -> DataFrame:
    """Every TRIP_START and TRIP_END with the time and type of the vehicle's next one.

    Events after ``horizon_ms`` are ignored. Columns: seq, vehicle_id, provider,
    location, event_type, s_ms, e_ms, next_type (the last two null if there is
    no next event).
    """
    ctl = valid_events(events).filter(is_control()).select(
        "seq", "vehicle_id", "provider", "location", "event_type",
        epoch_ms("event_time").alias("t_ms"))
    if horizon_ms is not None:
        ctl = ctl.filter(F.col("t_ms") <= F.lit(horizon_ms))
    chunked = plan_chunks(ctl, ["vehicle_id"], "t_ms", target_rows)
    wc = chunk_window(["vehicle_id"], ["t_ms", "seq"])
    linked = (drop_adjacent_replays(chunked.df, wc)
              .withColumn("_next_t", F.lead("t_ms").over(wc))
              .withColumn("_next_type", F.lead("event_type").over(wc)))
    if chunked.split:
        first = linked.groupBy("vehicle_id", CHUNK).agg(
            F.min_by(F.struct("t_ms", "event_type"), F.struct("t_ms", "seq")).alias("_first"))
        follow = first.withColumn("_follow", F.lead("_first").over(across_chunks(["vehicle_id"])))
        linked = (linked.join(follow.select("vehicle_id", CHUNK, "_follow"), on=["vehicle_id", CHUNK])
                  .withColumn("_next_type", F.when(F.col("_next_t").isNull(), F.col("_follow.event_type"))
                              .otherwise(F.col("_next_type")))
                  .withColumn("_next_t", F.coalesce("_next_t", F.col("_follow.t_ms"))))
    return linked.select(
        "seq", "vehicle_id", "provider", "location", "event_type", F.col("t_ms").alias("s_ms"),
        F.col("_next_t").alias("e_ms"), F.col("_next_type").alias("next_type"))


def parking_starts(events: DataFrame, horizon_ms: int | None = None,
                   target_rows: int | None = None) -> DataFrame:
    """Every TRIP_END with the time and type of the vehicle's next start or end.

    Columns: those of ``spans_between_controls`` without event_type.
    """
    return spans_between_controls(events, horizon_ms, target_rows).filter(is_type(schemas.TRIP_END)).drop("event_type")


def slices_from_starts(starts: DataFrame, horizon_ms: int, resolution_ms: int = R_DEFAULT,
                       since_ms: int | None = None) -> DataFrame:
    """Cut every parking into grid slices; one row per slice.

    With ``since_ms``, slices that ended by then are left out; no parking may have ended by then.
    Columns: opened_by_seq, slice_no, vehicle_id, provider, location,
    start_time, end_time, scheduled_end, resolution_ms, duration_ms,
    availability, status.
    """
    check_resolution(resolution_ms)
    r = F.lit(resolution_ms)
    s, e = F.col("s_ms"), F.col("e_ms")
    first_cell = grid_index(s, resolution_ms)
    last_cell = grid_index(F.coalesce(e - 1, F.lit(horizon_ms)), resolution_ms)
    n = F.greatest(F.lit(0).cast("long"), last_cell - first_cell)
    first = F.lit(0).cast("long")
    if since_ms is not None:
        first = F.greatest(first, grid_index(F.lit(since_ms).cast("long"), resolution_ms) - first_cell)
    exploded = starts.select(
        "*", n.alias("_n"), first_cell.alias("_c0"), F.explode(F.sequence(first, n)).alias("slice_no"))
    start_ms = F.greatest(s, (F.col("_c0") + F.col("slice_no")) * r)
    is_last = F.col("slice_no") == F.col("_n")
    followed_by_start = F.col("next_type") == F.lit(schemas.TRIP_START)
    followed_by_end = F.col("next_type") == F.lit(schemas.TRIP_END)
    with_start = exploded.withColumn("_start", start_ms).withColumn(
        "_sched", (grid_index(F.col("_start"), resolution_ms) + 1) * r)
    end_ms = F.when(~is_last, F.col("_sched")).when(followed_by_start, e)
    status = (F.when(~is_last | followed_by_start, F.lit(schemas.CLOSED))
              .when(followed_by_end, F.lit(schemas.SUPERSEDED))
              .otherwise(F.lit(schemas.OPEN)))
    duration = F.coalesce(end_ms - F.col("_start"), F.lit(0).cast("long"))
    return with_start.select(
        F.col("seq").alias("opened_by_seq"), "slice_no", "vehicle_id", "provider", "location",
        from_epoch_ms("_start").alias("start_time"),
        from_epoch_ms(end_ms).alias("end_time"),
        from_epoch_ms("_sched").alias("scheduled_end"),
        r.cast("long").alias("resolution_ms"),
        duration.alias("duration_ms"),
        (duration / r).alias("availability"),
        status.alias("status"),
    )


def parking_slices(events: DataFrame, resolution_ms: int = R_DEFAULT,
                   horizon_ms: int | None = None, target_rows: int | None = None) -> DataFrame:
    """Final parking slices of every vehicle up to the horizon (default: latest event)."""
    horizon = horizon_ms if horizon_ms is not None else latest_event_ms(events)
    return slices_from_starts(parking_starts(events, horizon_ms, target_rows), horizon or 0, resolution_ms)


def updates_from_slices(slices: DataFrame) -> DataFrame:
    """The parking changelog: an open row per slice, a closed row per closed slice.

    Columns: opened_by_seq, slice_no, row_kind, record_time, vehicle_id,
    provider, location, start_time, end_time, scheduled_end, duration_ms,
    availability.
    """
    resolution = F.col("resolution_ms")
    opened = F.struct(F.lit(OPEN_ROW).alias("row_kind"), F.col("start_time").alias("record_time"),
                      F.lit(None).cast("timestamp").alias("end_time"),
                      F.lit(0).cast("long").alias("duration_ms"))
    closed = F.when(F.col("status") == schemas.CLOSED, F.struct(
        F.lit(CLOSED_ROW).alias("row_kind"), F.col("end_time").alias("record_time"),
        F.col("end_time").alias("end_time"), F.col("duration_ms").alias("duration_ms")))
    rows = slices.select(
        "opened_by_seq", "slice_no", "vehicle_id", "provider", "location", "start_time",
        "scheduled_end", resolution.alias("_r"),
        F.explode(F.array_compact(F.array(opened, closed))).alias("_u"))
    return rows.select(
        "opened_by_seq", "slice_no", F.col("_u.row_kind").alias("row_kind"),
        F.col("_u.record_time").alias("record_time"), "vehicle_id", "provider", "location",
        "start_time", F.col("_u.end_time").alias("end_time"), "scheduled_end",
        F.col("_u.duration_ms").alias("duration_ms"),
        (F.col("_u.duration_ms") / F.col("_r")).alias("availability"))


def parking_updates(events: DataFrame, resolution_ms: int = R_DEFAULT,
                    horizon_ms: int | None = None) -> DataFrame:
    return updates_from_slices(parking_slices(events, resolution_ms, horizon_ms))


def availability_from_notes(notes: DataFrame, time_col: str, amount_col: str,
                            window_ms: int = schemas.HOUR_MS) -> DataFrame:
    """Sum ``amount_col`` per provider and epoch-aligned window of ``time_col``.

    Null providers are left out. Columns: provider, window_start, window_end,
    parked_ms, availability (parked_ms over the window length, uncapped).
    A batch groups on the window's index (a long); a stream groups on
    ``window()`` so that the watermark can finalise and evict each window.
    """
    notes = notes.filter(F.col("provider").isNotNull())
    if notes.isStreaming:
        grouped = (notes.groupBy("provider", F.window(time_col, f"{window_ms // 1000} seconds").alias("w"))
                   .agg(F.sum(amount_col).cast("long").alias("parked_ms")))
        bounds = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    else:
        index = grid_index(epoch_ms(time_col), window_ms)
        grouped = (notes.groupBy("provider", index.alias("_w"))
                   .agg(F.sum(amount_col).cast("long").alias("parked_ms")))
        bounds = [from_epoch_ms(F.col("_w") * window_ms).alias("window_start"),
                  from_epoch_ms((F.col("_w") + 1) * window_ms).alias("window_end")]
    return grouped.select("provider", *bounds, "parked_ms",
                          (F.col("parked_ms").cast("double") / F.lit(float(window_ms))).alias("availability"))


def hourly_availability_from_slices(slices: DataFrame) -> DataFrame:
    """Availability credited by changelog time (opening at start, closing at end)."""
    notes = slices.select(
        "provider",
        F.explode(F.array_compact(F.array(
            F.struct(F.col("start_time").alias("t"), F.lit(0).cast("long").alias("ms")),
            F.when(F.col("status") == schemas.CLOSED,
                   F.struct(F.col("end_time").alias("t"), F.col("duration_ms").alias("ms")))))
        ).alias("_n"))
    return availability_from_notes(notes.select("provider", "_n.t", "_n.ms"), "t", "ms")


def hourly_availability_by_slice_start_from_slices(slices: DataFrame) -> DataFrame:
    """Availability credited to the hour in which each slice starts (true overlap)."""
    return availability_from_notes(slices, "start_time", "duration_ms")


def hourly_availability(events: DataFrame, resolution_ms: int = R_DEFAULT,
                        horizon_ms: int | None = None) -> DataFrame:
    return hourly_availability_from_slices(parking_slices(events, resolution_ms, horizon_ms))


def hourly_availability_by_slice_start(events: DataFrame, resolution_ms: int = R_DEFAULT,
                                       horizon_ms: int | None = None) -> DataFrame:
    return hourly_availability_by_slice_start_from_slices(
        parking_slices(events, resolution_ms, horizon_ms))
