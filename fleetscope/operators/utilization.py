"""How much of its time a fleet spends on trips rather than parked.

A vehicle is on a trip from each TRIP_START and parked from each TRIP_END, until
its next start or end, or else until the latest event of the fleet. Each span is
divided among the hours that it overlaps.

A span is not cut into hours. It adds its milliseconds to the hours in which it
begins and ends, and marks where the whole hours between them begin and end.
Once these notes are summed per provider and hour, a running sum of the marks
tells how many vehicles filled each hour. So a vehicle parked for a year costs
three rows, not one for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import from_epoch_ms, grid_index
from fleetscope.operators.chunks import upto
from fleetscope.operators.parking import latest_event_ms, spans_between_controls

HOUR = schemas.HOUR_MS


def fleet_utilization(events: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Time on trips and parked per provider and hour, and the share on trips.

    A span counts for the provider of the event that begins it; those without a
    provider are left out. Columns: provider, window_start, on_trip_ms,
    parked_ms, utilization.
    """
    spans = spans_between_controls(events, target_rows=target_rows).filter("provider is not null").select(
        "provider", (F.col("event_type") == schemas.TRIP_START).alias("on_trip"), "s_ms",
        F.coalesce("e_ms", F.lit(latest_event_ms(events)).cast("long")).alias("e_ms"))
    begins, ends = grid_index(F.col("s_ms"), HOUR), grid_index(F.col("e_ms"), HOUR)

    def note(hour, ms, whole):
        return F.struct(hour.alias("hour"), ms.cast("long").alias("ms"), F.lit(whole).cast("long").alias("whole"))

    notes = spans.select("provider", "on_trip", F.inline(
        F.when(begins == ends, F.array(note(begins, F.col("e_ms") - F.col("s_ms"), 0)))
        .otherwise(F.array(note(begins, (begins + 1) * HOUR - F.col("s_ms"), 0),
                           note(begins + 1, F.lit(0), 1),
                           note(ends, F.col("e_ms") - ends * HOUR, -1)))))
    of = lambda column, on_trip: F.sum(F.when(F.col("on_trip") == on_trip, F.col(column)).otherwise(0))
    hours = notes.groupBy("provider", "hour").agg(
        of("ms", True).alias("trip_ms"), of("whole", True).alias("trip_marks"),
        of("ms", False).alias("parked_part"), of("whole", False).alias("parked_marks"))

    order = Window.partitionBy("provider").orderBy("hour")
    counted = hours.select(
        "provider", "hour", "trip_ms", "parked_part", F.lead("hour").over(order).alias("next_hour"),
        (F.sum("trip_marks").over(upto(order)) * HOUR).alias("trip_whole"),
        (F.sum("parked_marks").over(upto(order)) * HOUR).alias("parked_whole"))
    # Hours without a note of their own are filled by the same vehicles as the one before.
    filled = F.col("next_hour").isNotNull() & (F.col("trip_whole") + F.col("parked_whole") > 0)
    last = F.when(filled, F.col("next_hour") - 1).otherwise(F.col("hour"))
    each = counted.select("*", F.explode(F.sequence("hour", last)).alias("at"))
    here = F.col("at") == F.col("hour")
    on_trip_ms = F.col("trip_whole") + F.when(here, F.col("trip_ms")).otherwise(0)
    parked_ms = F.col("parked_whole") + F.when(here, F.col("parked_part")).otherwise(0)
    return (each.select("provider", from_epoch_ms(F.col("at") * HOUR).alias("window_start"),
                        on_trip_ms.alias("on_trip_ms"), parked_ms.alias("parked_ms"))
            .filter("on_trip_ms + parked_ms > 0")
            .withColumn("utilization", F.col("on_trip_ms") / (F.col("on_trip_ms") + F.col("parked_ms"))))
