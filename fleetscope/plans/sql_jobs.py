"""The SQL face of the engine: named relations, maintained tables and change feeds.

Events and published parking records are exposed as SQL relations with the
stream's own field names (``events_stream``, ``parking_stream``). Aggregates
over them are plain Spark SQL (in ``plans/sql``) and are kept as named tables
that a run drops and re-creates. Each run writes its tables to a new folder
under the checkpoint root, so a re-run never reads or deletes an older one.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import epoch_ms
from fleetscope.operators.valid import distinct_seq
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.decode import decode_parkings

EVENTS_VIEW = "events_stream"
PARKING_VIEW = "parking_stream"


def sql_text(name: str) -> str:
    """The Spark SQL statement stored as ``plans/sql/<name>.sql``."""
    return resources.files("fleetscope.plans").joinpath("sql", f"{name}.sql").read_text()


def events_relation(events: DataFrame) -> DataFrame:
    """Events with the stream's field names, one row per seq, every row kept.

    Columns: seq, id, eventTime (epoch ms), provider, location, type, newState.
    """
    return distinct_seq(events).select(
        "seq", F.col("vehicle_id").alias("id"), epoch_ms("event_time").alias("eventTime"),
        "provider", "location", F.col("event_type").alias("type"),
        F.col("new_state").alias("newState"))


def register_events(events: DataFrame, name: str = EVENTS_VIEW) -> DataFrame:
    """Register the events relation as a temporary view and return it."""
    relation = events_relation(events)
    relation.createOrReplaceTempView(name)
    return relation


def register_parkings(messages: DataFrame, name: str = PARKING_VIEW) -> DataFrame:
    """Register decoded parking records as a temporary view and return them."""
    relation = decode_parkings(messages)
    relation.createOrReplaceTempView(name)
    return relation


def drop_relation(spark: SparkSession, name: str) -> None:
    """Drop the named table or view, whichever exists."""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_table(spark: SparkSession, name: str, query: str, location: str) -> DataFrame:
    """Drop ``name`` if it exists and re-create it from ``query`` at ``location``."""
    drop_relation(spark, name)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}' AS {query}")
    return spark.table(name)


def rentals_returns_job(spark: SparkSession, events: DataFrame,
                        run_dir: str | None = None) -> DataFrame:
    """Run the rentals-and-returns script: relation, then two maintained tables.

    Returns both tables in one long form: kind, provider, window_start,
    window_end, n.
    """
    use_utc(spark)
    run_dir = run_dir or scratch_path(spark, "rentals-returns")
    register_events(events)
    rentals = replace_table(spark, "rentals_by_provider", sql_text("rentals_by_provider"),
                            f"{run_dir}/rentals_by_provider")
    returns = replace_table(spark, "returns_by_provider", sql_text("returns_by_provider"),
                            f"{run_dir}/returns_by_provider")
    return (rentals.select(F.lit("rentals").alias("kind"), "provider", "window_start", "window_end",
                           F.col("rentals").alias("n"))
            .unionByName(returns.select(F.lit("returns").alias("kind"), "provider", "window_start",
                                        "window_end", F.col("returns").alias("n"))))


def rentals_feed(spark: SparkSession, events: DataFrame, limit: int = 11) -> DataFrame:
    """The rentals table read as a feed: formatted bounds, in window order, first ``limit`` rows."""
    use_utc(spark)
    register_events(events)
    spark.sql(sql_text("rentals_by_provider")).createOrReplaceTempView("rentals_by_provider")
    query = sql_text("rentals_feed")
    if limit != 11:
        query = query.replace("LIMIT 11", f"LIMIT {int(limit)}")
    return spark.sql(query)


def parking_availability_job(spark: SparkSession, messages: DataFrame,
                             run_dir: str | None = None) -> DataFrame:
    """Run the parking script: nested records as a relation, then the hourly table.

    Columns: provider, window_start, window_end, parked_ms, availability.
    """
    use_utc(spark)
    run_dir = run_dir or scratch_path(spark, "parking-availability")
    register_parkings(messages)
    return replace_table(spark, "hourly_availability", sql_text("hourly_availability"),
                         f"{run_dir}/hourly_availability")


def availability_feed(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Hourly availability from published parking records, with formatted bounds.

    Columns: provider, availability, window_start, window_end (text).
    """
    use_utc(spark)
    register_parkings(messages)
    spark.sql(sql_text("hourly_availability")).createOrReplaceTempView("hourly_availability")
    return spark.sql(sql_text("availability_feed"))
