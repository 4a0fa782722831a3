"""Rentals and returns: running counts per provider and counts per tumbling window.

A rental is any TRIP_START and a return any TRIP_END, whether or not the trip
logic accepts it; a redelivered event under a new ``seq`` counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import epoch_ms
from fleetscope.operators.chunks import ordered_position
from fleetscope.operators.valid import distinct_seq, is_type, valid_events

KIND_BY_TYPE = {schemas.TRIP_START: "rentals", schemas.TRIP_END: "returns"}
TIME_ORDER = "time"
ARRIVAL_ORDER = "arrival"


def _counted(events: DataFrame, event_type: str) -> DataFrame:
    return (valid_events(events)
            .filter(is_type(event_type) & F.col("provider").isNotNull())
            .select("seq", "provider", "event_time"))


def running_counts(events: DataFrame, event_type: str, order: str = TIME_ORDER,
                   target_rows: int | None = None) -> DataFrame:
    """One row per counted event with its 1-based running count per provider.

    ``order="time"`` counts in (event_time, seq) order; ``order="arrival"``
    counts in ``seq`` order, as a job that counts records as they arrive.
    Columns: seq, provider, record_time, running_count.
    """
    rows = _counted(events, event_type)
    if order == TIME_ORDER:
        rows = rows.withColumn("_o", epoch_ms("event_time"))
    elif order == ARRIVAL_ORDER:
        rows = rows.withColumn("_o", F.col("seq"))
    else:
        raise ValueError(f"order must be 'time' or 'arrival', got {order!r}")
    counted = ordered_position(rows, ["provider"], "_o", out="running_count", target_rows=target_rows)
    return counted.select("seq", "provider", F.col("event_time").alias("record_time"), "running_count")


def running_counts_by_kind(events: DataFrame, order: str = ARRIVAL_ORDER,
                           target_rows: int | None = None) -> DataFrame:
    """Rentals and returns counted separately, one row per counted event.

    Columns: seq, kind, provider, running_count.
    """
    kind = F.when(is_type(schemas.TRIP_START), F.lit("rentals")).when(
        is_type(schemas.TRIP_END), F.lit("returns"))
    rows = (valid_events(events)
            .filter(F.col("event_type").isin(*KIND_BY_TYPE) & F.col("provider").isNotNull())
            .select("seq", kind.alias("kind"), "provider", "event_time"))
    order_col = F.col("seq") if order == ARRIVAL_ORDER else epoch_ms("event_time")
    rows = rows.withColumn("_o", order_col)
    counted = ordered_position(rows, ["kind", "provider"], "_o", out="running_count",
                               target_rows=target_rows)
    return counted.select("seq", "kind", "provider", "running_count")


def windowed_counts(events: DataFrame, event_type: str, count_col: str,
                    size: str = "5 minutes") -> DataFrame:
    """Counted events per provider and epoch-aligned tumbling window of ``size``.

    Replays are removed by a shuffle on ``seq`` over three narrow columns; the
    count itself is aggregated map-side before the shuffle on (provider, window).
    Columns: provider, window_start, window_end, <count_col>.
    """
    rows = distinct_seq(_counted(events, event_type))
    return (rows.groupBy("provider", F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .select("provider", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), count_col))


def rentals_by_window(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    return windowed_counts(events, schemas.TRIP_START, "rentals", size)


def returns_by_window(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    return windowed_counts(events, schemas.TRIP_END, "returns", size)


def counts_by_kind_and_window(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Rentals and returns per provider and window in one long table.

    Columns: kind, provider, window_start, window_end, n.
    """
    rentals = rentals_by_window(events, size).select(
        F.lit("rentals").alias("kind"), "provider", "window_start", "window_end",
        F.col("rentals").alias("n"))
    returns = returns_by_window(events, size).select(
        F.lit("returns").alias("kind"), "provider", "window_start", "window_end",
        F.col("returns").alias("n"))
    return rentals.unionByName(returns)
