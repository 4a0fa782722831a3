"""Whole parking stays from published parking slices.

The parking topic carries a stay in pieces, cut at every boundary of the grid.
A slice continues the vehicle's slice before it if it starts at the first
boundary after that one's start, and that one's end is unknown or on the
boundary. A stay is a longest chain of such slices.

Slices are chained within each day of a vehicle first. Only the first and the
last chain of a day can go on in another one, so at most two rows for each day
of a vehicle meet in one task, however many slices it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import epoch_ms, from_epoch_ms, grid_index, next_grid_boundary
from fleetscope.operators.chunks import upto
from fleetscope.schemas import DAY_MS, PARKING_RESOLUTION_MS


def _continues(start: Column, last_start: Column, last_end: Column, resolution_ms: int) -> Column:
    """Whether a slice goes on where the one before it stopped; false without one before it."""
    boundary = next_grid_boundary(last_start, resolution_ms)
    return F.coalesce((start == boundary) & (last_end.isNull() | (last_end == boundary)), F.lit(False))


def parking_stays(parkings: DataFrame, resolution_ms: int = PARKING_RESOLUTION_MS, day_ms: int = DAY_MS) -> DataFrame:
    """One row per stay from decoded parking records, in any order and with any copies.

    All records with the same vehicle and start are one slice that ends at the
    latest end any of them has. Records without a vehicle or a start are left
    out. Columns: vehicle_id, start_time, end_time (null if unknown), provider
    (one that the records name), slices, parked_ms (null without an end).
    """
    slices = (parkings.filter("vehicle_id is not null and start_time is not null")
              .groupBy("vehicle_id", epoch_ms("start_time").alias("s"))
              .agg(F.max(epoch_ms("end_time")).alias("e"), F.min("provider").alias("provider"))
              .withColumn("day", grid_index(F.col("s"), day_ms)))

    within = Window.partitionBy("vehicle_id", "day").orderBy("s")
    goes_on = _continues(F.col("s"), F.lag("s").over(within), F.lag("e").over(within), resolution_ms)
    first = F.row_number().over(within) == 1
    # The first chain of a day has no start of its own yet: the day before may hold it.
    chains = (slices.withColumn("own_start", F.when(~first & ~goes_on, F.col("s")))
              .withColumn("own_start", F.last("own_start", ignorenulls=True).over(upto(within)))
              .groupBy("vehicle_id", "day", "own_start")
              .agg(F.min("s").alias("start"), F.max("s").alias("last_start"), F.max_by("e", "s").alias("end"),
                   F.min("provider").alias("provider"), F.count(F.lit(1)).alias("slices")))

    latest = F.max("start").over(Window.partitionBy("vehicle_id", "day"))
    inside = F.col("own_start").isNotNull() & (F.col("start") != latest)
    placed = chains.withColumn("alone", F.when(inside, F.col("start")))
    across = Window.partitionBy("vehicle_id", "alone").orderBy("start")
    joins = F.col("own_start").isNull() & _continues(
        F.col("start"), F.lag("last_start").over(across), F.lag("end").over(across), resolution_ms)
    stays = (placed.withColumn("stay", F.when(~joins, F.col("start")))
             .withColumn("stay", F.last("stay", ignorenulls=True).over(upto(across)))
             .groupBy("vehicle_id", "alone", "stay")
             .agg(F.max_by("end", "start").alias("end"), F.min("provider").alias("provider"),
                  F.sum("slices").alias("slices")))
    return stays.select(
        "vehicle_id", from_epoch_ms("stay").alias("start_time"), from_epoch_ms("end").alias("end_time"), "provider",
        "slices", (F.col("end") - F.col("stay")).alias("parked_ms"))
