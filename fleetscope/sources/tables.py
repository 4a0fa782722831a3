"""Readers for the landed fleet tables.

Each reader takes the folder that holds the tables and returns a DataFrame with
the fixed column set, so that Catalyst can prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schemas
from fleetscope.session import use_utc

VEHICLE_EVENTS = "vehicle_events"
EVENT_MESSAGES = "event_messages"
PARKING_MESSAGES = "parking_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def vehicle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded vehicle events, one row per received record (replays included)."""
    return read_table(spark, data_dir, VEHICLE_EVENTS).select(*schemas.EVENT_COLUMNS)


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the event topic."""
    return read_table(spark, data_dir, EVENT_MESSAGES).select(
        *[f.name for f in schemas.TOPIC_MESSAGE.fields])


def parking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the published parking topic."""
    return read_table(spark, data_dir, PARKING_MESSAGES).select(
        *[f.name for f in schemas.TOPIC_MESSAGE.fields])
