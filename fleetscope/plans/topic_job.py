"""The whole processing job run from the raw event topic.

Each record is read and decoded once. Accepted events feed the outputs of the
processing job; rejected records go to a quarantine output with the reason. The
events are not published again, since they came from their topic.

Topic records have no single sequence: they are ordered by (partition, offset),
which is packed into the ``seq`` that the operators use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.plans.processing_job import deliver_outputs, land_once
from fleetscope.session import use_utc
from fleetscope.sinks.outputs import TableSink
from fleetscope.sources.decode import event_records

# Room for 17 trillion offsets in each of 500,000 partitions.
OFFSET_BITS = 44

QUARANTINE = "quarantine"
# The time by which each output's records belong to a day.
DAY_OF = {"rentals": "record_time", "returns": "record_time", "trips": "record_time", "errors": "event_time",
          "parkings": "record_time", "availability": "window_start", QUARANTINE: "record_time"}


def record_seq():
    """One ascending number for (topic_partition, record_offset)."""
    return F.shiftleft(F.col("topic_partition").cast("long"), OFFSET_BITS) + F.col("record_offset")


def run_topic_job(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Write each output to its own folder under ``root``/out and count its records per day.

    A run that was stopped goes on where it was when it is called with the same
    ``root``. Columns: output, day, records.
    """
    use_utc(spark)
    decoded = land_once(spark, event_records(messages).select(
        record_seq().alias("seq"), "topic_partition", "record_offset", "record_time", "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        *[c for c in schemas.EVENT_COLUMNS if c != "seq"]), f"{root}/work/decoded")
    sinks = {label: TableSink(f"{root}/out/{label}") for label in DAY_OF}
    quarantine = sinks.pop(QUARANTINE)
    if not quarantine.done():
        quarantine.write(decoded.filter("reason is not null").select(
            "topic_partition", "record_offset", "record_time", "reason", "payload"))
    events = decoded.filter("reason is null").select(*schemas.EVENT_COLUMNS)
    deliver_outputs(spark, events, sinks, f"{root}/work", events_from_topic=True)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{root}/out/{label}").groupBy(F.to_date(time).alias("day"))
        .agg(F.count("*").alias("records")).select(F.lit(label).alias("output"), "day", "records")
        for label, time in DAY_OF.items()])
