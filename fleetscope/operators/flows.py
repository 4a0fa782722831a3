"""Where finished trips lead, and how many vehicles stand parked at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import from_epoch_ms, grid_index
from fleetscope.operators.chunks import before, upto
from fleetscope.operators.parking import latest_event_ms, parking_starts
from fleetscope.operators.sequence import sequenced_events
from fleetscope.operators.valid import is_control, is_type

CELLS_PER_DEGREE = 100
DAY = schemas.DAY_MS


def trip_flows(events: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Finished trips from each 0.01-degree cell to each other one, or back to the same.

    Trips without a full position at either end are left out. Columns: from_lat,
    from_lon, to_lat, to_lon (cell numbers), trips, vehicles, mean_duration_ms.
    """
    # Waypoints have no part in this, so they are gone before the shuffle.
    steps = sequenced_events(events.filter(is_control()), target_rows=target_rows).filter("accepted")
    cell = lambda name: F.floor(F.col(f"location.{name}") * CELLS_PER_DEGREE)
    place = F.struct("t_ms", cell("latitude").alias("lat"), cell("longitude").alias("lon"))
    side = lambda kind: F.max_by(place, F.when(is_type(kind), F.col("seq")))
    trips = steps.groupBy("vehicle_id", "trip_no").agg(
        side(schemas.TRIP_START).alias("a"), side(schemas.TRIP_END).alias("b")).dropna(subset=["b"])
    cells = ["from_lat", "from_lon", "to_lat", "to_lon"]
    placed = trips.select(
        "vehicle_id", (F.col("b.t_ms") - F.col("a.t_ms")).alias("ms"),
        *[F.col(c).alias(name) for c, name in zip(("a.lat", "a.lon", "b.lat", "b.lon"), cells, strict=True)])
    # Summed per vehicle first, so that no task gathers the vehicles of a busy pair of cells.
    each = placed.dropna(subset=cells).groupBy(*cells, "vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("ms").alias("ms"))
    return each.groupBy(*cells).agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("vehicles"),
        (F.sum("ms") / F.sum("trips")).alias("mean_duration_ms"))


def peak_parked_vehicles(events: DataFrame, target_rows: int | None = None) -> DataFrame:
    """The most vehicles that each provider had parked at one moment of each UTC day.

    A vehicle is parked from a TRIP_END until its next start or end, or else until
    the latest event. Arrivals and departures are added up within each day, and a
    day goes on from the level that those before it left, so the rows of a large
    provider spread over as many tasks as there are days. Columns: provider, day,
    peak, peak_from (the first moment of the day with that number).
    """
    spans = parking_starts(events, target_rows=target_rows).filter("provider is not null").withColumn(
        "e_ms", F.coalesce("e_ms", F.lit(latest_event_ms(events)).cast("long"))).filter("e_ms > s_ms")

    def change(t_ms, by: int):
        return F.struct(t_ms.alias("t_ms"), F.lit(by).cast("long").alias("by"))

    midnight = lambda name: grid_index(F.col(name), DAY) * DAY
    changes = (spans.select("provider", F.inline(F.array(
        change(F.col("s_ms"), 1), change(F.col("e_ms"), -1), change(midnight("s_ms"), 0), change(midnight("e_ms"), 0))))
        .groupBy("provider", "t_ms").agg(F.sum("by").alias("by")).withColumn("day", grid_index(F.col("t_ms"), DAY)))
    level = F.sum("by").over(upto(Window.partitionBy("provider", "day").orderBy("t_ms")))
    days = changes.withColumn("level", level).groupBy("provider", "day").agg(
        F.sum("by").alias("net"), F.max("level").alias("most"),
        F.max_by("t_ms", F.struct("level", -F.col("t_ms"))).alias("from_ms"))
    order = Window.partitionBy("provider").orderBy("day")
    linked = (days.withColumn("earlier", F.coalesce(F.sum("net").over(before(order)), F.lit(0)))
              .withColumn("next_day", F.lead("day").over(order)))
    busy = linked.select("provider", "day", (F.col("earlier") + F.col("most")).alias("peak"), "from_ms")
    # Between days with a change, the same vehicles stay parked.
    quiet = linked.filter("next_day > day + 1").select(
        "provider", F.explode(F.sequence(F.col("day") + 1, F.col("next_day") - 1)).alias("day"),
        (F.col("earlier") + F.col("net")).alias("peak")).withColumn("from_ms", F.col("day") * DAY)
    return busy.unionByName(quiet).filter("peak > 0").select(
        "provider", F.to_date(from_epoch_ms(F.col("day") * DAY)).alias("day"), "peak",
        from_epoch_ms("from_ms").alias("peak_from"))
