"""Data-quality reports over landed vehicle events.

These look at the dirt the event stream carries: replayed landing batches,
redelivered events, vehicle ids shared by providers, missing fields and events
that arrive behind the event-time watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import epoch_ms, from_epoch_ms
from fleetscope.operators.chunks import CHUNK, before, plan_global_chunks, target_rows_for
from fleetscope.operators.valid import distinct_seq, drop_adjacent_replays, valid_events

PAYLOAD = ["vehicle_id", "event_time", "provider", "location", "event_type", "new_state"]
# A task sorts whole events here, so a range of seq holds fewer rows than in scans of a few columns.
RANGE_ROWS = 1_000_000


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Events delivered more than once under different ``seq`` values.

    Two rows are one event when all six payload columns agree (nulls equal).
    Columns: first_seq, the six payload columns, copies (deliveries minus one).
    """
    return (distinct_seq(events).groupBy(*PAYLOAD)
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
            .select("first_seq", *PAYLOAD, (F.col("_n") - 1).alias("copies")))


def provider_id_conflicts(events: DataFrame) -> DataFrame:
    """Vehicle ids used by two or more providers, which the vehicle-keyed jobs merge.

    Columns: vehicle_id, providers (sorted distinct), events (distinct seq of the
    id, rows without provider included).
    """
    per_vehicle = distinct_seq(events.select("seq", "vehicle_id", "provider")).groupBy(
        "vehicle_id").agg(
        F.array_sort(F.collect_set("provider")).alias("providers"),
        F.count(F.lit(1)).alias("events"))
    return per_vehicle.filter(F.size("providers") >= 2).select("vehicle_id", "providers", "events")


def _missing_location() -> Column:
    return (F.col("location").isNull() | F.col("location.latitude").isNull()
            | F.col("location.longitude").isNull())


def event_quality_summary(events: DataFrame) -> DataFrame:
    """Per provider (null provider as its own row): received rows, replays and gaps.

    Columns: provider, rows, replayed, distinct_seq, null_time, null_type,
    null_location, null_state, invalid.
    """
    flags = {
        "null_time": F.col("event_time").isNull(),
        "null_type": F.col("event_type").isNull(),
        "null_location": _missing_location(),
        "null_state": F.col("new_state").isNull(),
        "invalid": F.col("event_time").isNull() | F.col("event_type").isNull(),
    }
    # Replays are equal in every column, so one row per (provider, seq) carries
    # the flags; the shuffle on (provider, seq) is spread by seq.
    per_seq = events.groupBy("provider", "seq").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in flags.items()])
    return per_seq.groupBy("provider").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("replayed"),
        F.count(F.lit(1)).alias("distinct_seq"),
        *[F.sum(name).cast("long").alias(name) for name in flags])


def with_prior_max_time(events: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Valid events, one per seq, with the largest event time among valid events of smaller seq.

    Arrival order is seq order over the whole table; the running maximum is
    computed per seq range and carried across ranges from a per-range summary.
    Each range has a task of its own, so what a task sorts does not grow with the input.
    Adds ``t_ms`` and ``prior_max_ms`` (null for the first event).
    """
    rows = valid_events(events).withColumn("t_ms", epoch_ms("event_time"))
    chunked = plan_global_chunks(rows, "seq", target_rows_for(rows, target_rows, RANGE_ROWS))
    ranges = chunked.df.withColumn(CHUNK, F.col(CHUNK).cast("int"))
    wc = Window.partitionBy(CHUNK).orderBy("seq")
    local = (drop_adjacent_replays(ranges.repartitionById(chunked.count, CHUNK), wc)
             .withColumn("_lmax", F.max("t_ms").over(before(wc))))
    if not chunked.split:
        return local.withColumn("prior_max_ms", F.col("_lmax")).drop("_lmax", CHUNK)
    # At most MAX_GLOBAL_CHUNKS chunk rows: small enough for one ordered window. Replays do not change a maximum.
    summary = ranges.groupBy(CHUNK).agg(F.max("t_ms").alias("_cmax"))
    carry = summary.withColumn(
        "_carry", F.max("_cmax").over(before(Window.orderBy(CHUNK)))).drop("_cmax")
    return (local.join(F.broadcast(carry), on=CHUNK)
            .withColumn("prior_max_ms", F.greatest("_lmax", "_carry"))
            .drop("_lmax", "_carry", CHUNK))


def late_events(events: DataFrame, delay_ms: int = schemas.WATERMARK_DELAY_MS,
                target_rows: int | None = None) -> DataFrame:
    """Valid events that arrive behind the event-time watermark.

    The watermark seen by an event is the largest event time among valid events
    with smaller seq, minus the delay. Columns: seq, vehicle_id, provider,
    event_time, watermark, lateness_ms.
    """
    rows = with_prior_max_time(events, target_rows)
    watermark_ms = F.col("prior_max_ms") - F.lit(delay_ms)
    return (rows.withColumn("_wm", watermark_ms)
            .filter(F.col("t_ms") < F.col("_wm"))
            .select("seq", "vehicle_id", "provider", "event_time",
                    from_epoch_ms("_wm").alias("watermark"),
                    (F.col("_wm") - F.col("t_ms")).alias("lateness_ms")))
