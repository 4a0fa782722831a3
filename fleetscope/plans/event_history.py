"""A clean history of vehicle events, kept up to date from the raw event topic.

Topics hold the same event more than once: producers publish again after a
failure, under a new offset. The history has one row per event, named by the
first record that held it.

Records are kept beside it, so a portion may come in any order, overlap with
others or be run again: each record is known by its place in the topic and
counts once. An update rewrites only the days that its events fall on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.plans.tables import DayTable
from fleetscope.session import scratch_path, use_utc
from fleetscope.sources.decode import event_records

RECORD = ["topic_partition", "record_offset"]
# Records that agree in all of these hold the same event.
EVENT = ["vehicle_id", "event_time", "provider", "location", "event_type", "new_state"]


def distinct_events(records: DataFrame) -> DataFrame:
    """One row per event: its first record, when that came, and how many further ones there are."""
    first = F.min(F.struct("record_time", *RECORD))
    return (records.groupBy("day", *EVENT).agg(first.alias("first"), (F.count("*") - 1).alias("copies"))
            .select(*[F.col(f"first.{c}").alias(c) for c in RECORD], *EVENT,
                    F.col("first.record_time").alias("first_received"), "copies", "day"))


def update_history(spark: SparkSession, messages: DataFrame, table_dir: str) -> DataFrame:
    """Add a portion of topic records to the history in ``table_dir`` and return all of it.

    Rejected records go to a quarantine table beside it, by the day they were received.
    """
    use_utc(spark)
    portion = scratch_path(spark, "decoded-portion")
    event_records(messages).write.parquet(portion)
    decoded = spark.read.parquet(portion)
    accepted = decoded.filter("reason is null").select(
        *RECORD, "record_time", *EVENT, F.to_date("event_time").alias("day"))
    rejected = decoded.filter("reason is not null").select(
        *RECORD, "record_time", "reason", "payload", F.to_date("record_time").alias("day"))
    DayTable(spark, f"{table_dir}/quarantine", rejected.schema).add(rejected, RECORD)
    records = DayTable(spark, f"{table_dir}/records", accepted.schema)
    touched = distinct_events(records.read(records.add(accepted, RECORD)))
    events = DayTable(spark, f"{table_dir}/events", touched.schema)
    events.replace(touched)
    return events.read().drop("day")
