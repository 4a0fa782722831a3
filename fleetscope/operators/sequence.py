"""The per-vehicle state machine behind trips, sequence errors and vehicle states.

Events of one vehicle id (whatever the provider) are taken in (event_time, seq)
order, or in seq order for arrival-order processing. Only starts and ends move
the state:

- a vehicle is *in a trip* when its latest earlier start or end is a start;
- a start while not in a trip opens trip number n+1; a start in a trip is a
  ``DUPLICATE_START`` error and the open trip stays;
- an end in a trip closes it; an end with no trip is an ``ORPHAN_END`` error;
- LOCATED in a trip adds a waypoint and is ignored otherwise.

Every quantity above is a prefix scan: the last start-or-end before a row and
the running number of accepted starts. Both are computed per chunk of a vehicle
(see ``chunks``) and corrected with the state carried in from earlier chunks,
so a vehicle with a huge share of all events is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import epoch_ms
from fleetscope.operators.chunks import (CHUNK, across_chunks, before, chunk_window,
                                         plan_chunks, target_rows_for, upto)
from fleetscope.operators.valid import drop_adjacent_replays, is_control, is_type, valid_events

TIME_ORDER = "time"
ARRIVAL_ORDER = "arrival"
ORDER = "_o"
# A task sorts whole events here, so a vehicle is split from fewer rows on than in scans of a few columns.
VEHICLE_ROWS = 1_000_000


def _order_column(order: str) -> Column:
    if order == TIME_ORDER:
        return epoch_ms("event_time")
    if order == ARRIVAL_ORDER:
        return F.col("seq")
    raise ValueError(f"order must be 'time' or 'arrival', got {order!r}")


def sequenced_events(events: DataFrame, order: str = TIME_ORDER,
                     target_rows: int | None = None) -> DataFrame:
    """Valid events, one per seq, annotated with the trip state machine.

    Added columns:
      t_ms        event time in epoch milliseconds
      prev_ctl    type of the vehicle's latest earlier start or end (null if none)
      in_trip     whether the vehicle was in a trip before this event
      trip_no     number of trips the vehicle has opened up to this event
      accepted    true for an opening start, a waypoint and a closing end
      error_code  DUPLICATE_START, ORPHAN_END or null
      state       vehicle state after the event: ON_TRIP, AVAILABLE or UNKNOWN
    """
    return reduce(DataFrame.unionByName, sequenced_parts(events, order, target_rows))


def sequenced_parts(events: DataFrame, order: str = TIME_ORDER,
                    target_rows: int | None = None) -> list[DataFrame]:
    """``sequenced_events`` in parts that have no vehicle in common.

    Vehicles that are split into chunks are a part of their own. The others stay
    partitioned by vehicle, so a window over their trips needs no further shuffle.
    """
    rows = valid_events(events).withColumn(ORDER, _order_column(order))
    chunked = plan_chunks(rows, ["vehicle_id"], ORDER, target_rows_for(rows, target_rows, VEHICLE_ROWS))
    if not chunked.split:
        return [_sequenced(chunked.df)]
    large = F.broadcast(chunked.chunks.filter(F.col(CHUNK) == 0).select("vehicle_id"))
    others = chunked.df.join(large, "vehicle_id", "left_anti").withColumn(CHUNK, F.lit(0).cast("long"))
    return [_sequenced(others), _sequenced(chunked.large, _carried(chunked.large, chunked.chunks))]


def _carried(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """What each chunk takes over from the vehicle's earlier ones; only starts and ends are read for it.

    Columns: vehicle_id, chunk, _carry (type of the last start or end before the chunk),
    _first_ctl (type of the first one in it), _off (trips opened before it).
    """
    start_lit = F.lit(schemas.TRIP_START)
    previous = F.lag("event_type").over(chunk_window(["vehicle_id"], [ORDER, "seq"]))
    opens = is_type(schemas.TRIP_START) & (previous.isNull() | (previous != start_lit))
    position = F.struct(F.col(ORDER), F.col("seq"))
    controls = (rows.filter(is_control()).select("vehicle_id", CHUNK, ORDER, "seq", "event_type")
                .withColumn("_opens", opens.cast("long"))
                .groupBy("vehicle_id", CHUNK).agg(
                    F.max_by("event_type", position).alias("_last_ctl"),
                    F.min_by("event_type", position).alias("_first_ctl"),
                    F.sum("_opens").alias("_nacc")))
    ws = across_chunks(["vehicle_id"])
    overcount = ((F.col("_first_ctl") == start_lit) & (F.col("_carry") == start_lit)).cast("long")
    return (chunks.join(controls, ["vehicle_id", CHUNK], "left")
            .withColumn("_carry", F.last("_last_ctl", ignorenulls=True).over(before(ws)))
            .withColumn("_adj", F.coalesce("_nacc", F.lit(0)) - F.coalesce(overcount, F.lit(0)))
            .withColumn("_off", F.coalesce(F.sum("_adj").over(before(ws)), F.lit(0)))
            .select("vehicle_id", CHUNK, "_carry", "_first_ctl", "_off"))


def _sequenced(rows: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Scan every chunk of ``rows`` and correct it with the state ``carried`` into it."""
    wc = chunk_window(["vehicle_id"], [ORDER, "seq"])
    start_lit = F.lit(schemas.TRIP_START)
    ctl_type = F.when(is_control(), F.col("event_type"))
    start = is_type(schemas.TRIP_START)

    local = (drop_adjacent_replays(rows, wc)
             .withColumn("_lprev", F.last(ctl_type, ignorenulls=True).over(before(wc))))
    locally_opens = start & (F.col("_lprev").isNull() | (F.col("_lprev") != start_lit))
    local = (local
             .withColumn("_lacc", F.sum(locally_opens.cast("long")).over(upto(wc)))
             .withColumn("_seen_ctl", F.max(is_control().cast("int")).over(upto(wc))))

    if carried is not None:
        local = local.join(carried, on=["vehicle_id", CHUNK])
    else:
        local = (local.withColumn("_carry", F.lit(None).cast("string"))
                 .withColumn("_first_ctl", F.lit(None).cast("string"))
                 .withColumn("_off", F.lit(0).cast("long")))

    prev_ctl = F.coalesce(F.col("_lprev"), F.col("_carry"))
    in_trip = F.coalesce(prev_ctl == start_lit, F.lit(False))
    correction = F.when((F.col("_carry") == start_lit) & (F.col("_first_ctl") == start_lit)
                        & (F.col("_seen_ctl") == 1), F.lit(1)).otherwise(F.lit(0))
    end = is_type(schemas.TRIP_END)
    located = is_type(schemas.LOCATED)
    out = (local
           .withColumn("t_ms", epoch_ms("event_time"))
           .withColumn("prev_ctl", prev_ctl)
           .withColumn("in_trip", in_trip)
           .withColumn("trip_no", (F.col("_off") + F.col("_lacc") - correction).cast("long")))
    in_trip_col = F.col("in_trip")
    error_code = (F.when(start & in_trip_col, F.lit(schemas.DUPLICATE_START))
                  .when(end & ~in_trip_col, F.lit(schemas.ORPHAN_END)))
    accepted = (start & ~in_trip_col) | (end & in_trip_col) | (located & in_trip_col)
    state_ctl = F.when(is_control(), F.col("event_type")).otherwise(F.col("prev_ctl"))
    state = (F.when(state_ctl == start_lit, F.lit(schemas.ON_TRIP))
             .when(state_ctl == F.lit(schemas.TRIP_END), F.lit(schemas.AVAILABLE))
             .otherwise(F.lit(schemas.UNKNOWN)))
    return (out.withColumn("error_code", error_code)
            .withColumn("accepted", F.coalesce(accepted, F.lit(False)))
            .withColumn("state", state)
            .drop("_lprev", "_lacc", "_seen_ctl", "_carry", "_first_ctl", "_off", CHUNK))
