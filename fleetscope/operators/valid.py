"""Which landed rows count as events.

A landed row may be a replay of an earlier landing batch (same ``seq``, equal in
every column). A row is a valid event when it has an event time and an event
type; every event job works on valid events, one per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas


def is_valid() -> Column:
    return F.col("event_time").isNotNull() & F.col("event_type").isNotNull()


def valid_events(events: DataFrame) -> DataFrame:
    """Rows with an event time and an event type (replays not yet removed)."""
    return events.filter(is_valid())


def distinct_seq(events: DataFrame) -> DataFrame:
    """One row per ``seq``. Replayed rows are whole copies, so any one of them will do.

    This is a shuffle on ``seq``, which spreads evenly whatever the skew of
    vehicles or providers. Jobs that already partition by a column of the row
    drop replays inside that partition instead (see ``drop_adjacent_replays``).
    """
    return events.dropDuplicates(["seq"])


def drop_adjacent_replays(df: DataFrame, window) -> DataFrame:
    """Drop replays within a window whose ordering ends in ``seq``.

    Replays are equal in every column, so they sort next to each other in any
    partition keyed by their own columns; removing a row whose predecessor has
    the same ``seq`` needs no extra shuffle.
    """
    prev = F.lag("seq").over(window)
    return (df.withColumn("_prev_seq", prev)
            .filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
            .drop("_prev_seq"))


def is_type(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def is_control() -> Column:
    """Starts and ends drive the trip and parking state; LOCATED does not."""
    return F.col("event_type").isin(schemas.TRIP_START, schemas.TRIP_END)
