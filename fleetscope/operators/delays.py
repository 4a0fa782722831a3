"""How long events take to reach the topic.

Percentiles are exact and no task gathers a group: records are first counted per
delay in milliseconds, then ranked within short ranges of delays, each of which
knows how many records have smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import epoch_ms, from_epoch_ms, grid_index
from fleetscope.operators.chunks import before, upto
from fleetscope.sources.decode import event_records

LATE_MS = 30_000
# Width of a range of delays; at most this many counts are ranked together.
RANGE_MS = 4096


def delay_counts(messages: DataFrame) -> DataFrame:
    """Accepted event records per provider, hour of the event and delay.

    Republished copies count. A record without a record time has no delay.
    Columns: provider, hour, delay_ms, records.
    """
    return (event_records(messages).filter("reason is null")
            .groupBy("provider", grid_index(epoch_ms("event_time"), schemas.HOUR_MS).alias("hour"),
                     (epoch_ms("record_time") - epoch_ms("event_time")).alias("delay_ms"))
            .agg(F.count(F.lit(1)).alias("records")))


def delays_per_hour(counts: DataFrame, late_ms: int = LATE_MS, range_ms: int = RANGE_MS) -> DataFrame:
    """Records, late ones and delay percentiles per provider and hour, from ``delay_counts``.

    ``median_ms`` and ``p95_ms`` are the smallest delays that at least 50 and 95
    percent of the records do not exceed. Records without a delay only count as
    records. Pass a table that has been written, as it is read twice. Columns:
    provider, window_start, records, late, median_ms, p95_ms, max_ms.
    """
    # Structs are equal if all their fields are, so that null providers match as well.
    placed = counts.select(
        F.struct("provider", "hour").alias("group"), F.floor(F.col("delay_ms") / range_ms).alias("range"),
        "delay_ms", "records")
    group = Window.partitionBy("group")
    ranges = placed.filter("delay_ms is not null").groupBy("group", "range").agg(F.sum("records").alias("n")).select(
        "group", "range", F.coalesce(F.sum("n").over(before(group.orderBy("range"))), F.lit(0)).alias("smaller"),
        F.sum("n").over(group).alias("total"))
    within = Window.partitionBy("group", "range").orderBy("delay_ms")
    ranked = placed.join(ranges, ["group", "range"], "left").withColumn(
        "reached", F.col("smaller") + F.sum("records").over(upto(within)))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("delay_ms")))

    return (ranked.groupBy("group").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("delay_ms") > late_ms, F.col("records")).otherwise(0)).alias("late"),
        percentile(50).alias("median_ms"), percentile(95).alias("p95_ms"), F.max("delay_ms").alias("max_ms"))
        .select("group.provider", from_epoch_ms(F.col("group.hour") * schemas.HOUR_MS).alias("window_start"),
                "records", "late", "median_ms", "p95_ms", "max_ms"))
