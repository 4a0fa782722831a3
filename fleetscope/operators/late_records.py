"""Topic records that arrive too late for the window they belong to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.chunks import before

# Offsets scanned by one task; the summary has one row for each such range.
RANGE_OFFSETS = 1_000_000
HOUR_US = 3_600_000_000


def on_time_records(records: DataFrame, latest_before: datetime | None = None, grace_hours: int = 24,
                    range_offsets: int = RANGE_OFFSETS) -> DataFrame:
    """Records that arrive at most ``grace_hours`` after the end of their hour.

    Arrival order is (topic_partition, record_offset). The clock is the largest
    record time that arrived before a record, ``latest_before`` being that of
    all earlier batches. It is taken per range of offsets and carried across
    ranges. Records without a time belong to no hour and are left out.
    """
    placed = records.withColumns({
        "_part": F.coalesce("topic_partition", F.lit(-1)),
        "_range": F.coalesce(F.floor(F.col("record_offset") / range_offsets), F.lit(-1)),
        "_us": F.unix_micros("record_time")})
    largest = placed.groupBy("_part", "_range").agg(F.max("_us").alias("_largest"))
    carried = largest.withColumn(
        "_carried", F.max("_largest").over(before(Window.orderBy("_part", "_range")))).drop("_largest")
    in_range = before(Window.partitionBy("_part", "_range").orderBy("record_offset"))
    clock = F.greatest(F.max("_us").over(in_range), "_carried", F.unix_micros(F.lit(latest_before).cast("timestamp")))
    hour_end = (F.floor(F.col("_us") / HOUR_US) + 1) * HOUR_US
    return (placed.join(carried, ["_part", "_range"]).withColumn("_clock", clock)
            .filter(F.col("_us").isNotNull()
                    & (F.col("_clock").isNull() | (F.col("_clock") - hour_end <= grace_hours * HOUR_US)))
            .select(*records.columns))
