"""Streaming forms of the fleet jobs.

Every function takes a streaming DataFrame and folders for its outputs and
checkpoint, starts the queries, and returns them. With the default
``availableNow`` trigger a query consumes what is there and stops, so the
same code serves a catch-up run and, with a ``processingTime`` trigger, a
long-running service. Outputs written from ``foreachBatch`` go to one folder
per batch id, overwritten on a retry, so every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetscope import schemas
from fleetscope.operators.late_records import on_time_records
from fleetscope.operators.parking import availability_from_notes
from fleetscope.operators.quality import with_prior_max_time
from fleetscope.operators.valid import is_valid
from fleetscope.sources.decode import decode_parkings, event_records
from fleetscope.streaming.batches import BATCH_COLUMN, KeyedTable, latest_per_key, read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}
STATE_PARTITIONS_CONF = "fleetscope.streaming.statePartitions"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start(writer, spark: SparkSession, trigger: dict | None) -> StreamingQuery:
    """Start a streaming query with as many state partitions as the cluster has cores.

    A query fixes its shuffle (and state store) partition count in its
    checkpoint when it first starts. Each partition opens a state store per
    micro-batch, so the count follows the cluster's parallelism
    (``fleetscope.streaming.statePartitions`` overrides it) rather than the
    session's batch setting; the session setting is restored afterwards.
    """
    wanted = spark.conf.get(STATE_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        return _trigger(writer, trigger).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``fn(batch, batch_id)`` called for every micro-batch.

    ``fn`` must consume the whole batch (stateful upstream operators commit
    their state only then) and should write idempotently by batch id.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return start(writer.foreachBatch(fn), df.sparkSession, trigger)


# ---------------------------------------------------------------- counts


WINDOW_COUNT_SCHEMA = "provider string, window_start timestamp, window_end timestamp, {col} long"
WINDOW_KEYS = ["provider", "window_start"]


def window_counts(events: DataFrame, event_type: str, count_col: str, table_dir: str,
                  checkpoint: str, size: str = "5 minutes", grace_hours: int = 24,
                  trigger: dict | None = None, after_batch: Callable[[], None] | None = None,
                  due: str = "window_end") -> StreamingQuery:
    """Counts per provider and tumbling window, updated as rows arrive.

    A row is not counted if it comes more than ``grace_hours`` after ``due`` (the
    end of its window, or its own ``event_time``), by the latest event time that
    arrived before it. That holds row by row, however the input is cut into
    batches. Each batch writes the rows it changed to a table under ``table_dir``;
    ``read_window_counts`` gives the current ones.
    """
    spark = events.sparkSession
    table = window_count_table(spark, table_dir, count_col)
    clock = KeyedTable(spark, f"{table_dir}/clock", "name string, latest_ms long", ["name"])
    # Replays need telling apart only as long as their row may still count.
    distinct = (events.filter(is_valid()).select("seq", "event_time", "provider", "event_type")
                .withWatermark("event_time", f"{grace_hours + 1} hours").dropDuplicatesWithinWatermark(["seq"]))
    grace_ms = grace_hours * schemas.HOUR_MS

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        earlier = clock.read(before=batch_id).agg(F.max("latest_ms")).first()[0]
        latest = F.greatest("prior_max_ms", F.lit(earlier).cast("long"))
        late = latest - F.unix_millis(due) > grace_ms
        added = (with_prior_max_time(batch)
                 .filter((F.col("event_type") == event_type) & F.col("provider").isNotNull())
                 .select("*", F.window("event_time", size).alias("w"))
                 .select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
                 .filter(~F.coalesce(late, F.lit(False)))
                 .groupBy(*WINDOW_KEYS, "window_end").agg(F.count("*").alias(count_col)))
        table.merge(added, batch_id, lambda rows: rows.groupBy(*WINDOW_KEYS, "window_end").agg(
            F.sum(count_col).alias(count_col)))
        clock.write(batch.agg(F.greatest(F.max(F.unix_millis("event_time")), F.lit(earlier)).alias("latest_ms"))
                    .select(F.lit("latest").alias("name"), "latest_ms"), batch_id)
        batch.unpersist()
        if after_batch:
            after_batch()

    return foreach_batch(distinct, deliver, checkpoint, "append", trigger)


def window_count_table(spark: SparkSession, table_dir: str, count_col: str) -> KeyedTable:
    return KeyedTable(spark, f"{table_dir}/counts", WINDOW_COUNT_SCHEMA.format(col=count_col), WINDOW_KEYS)


def read_window_counts(spark: SparkSession, table_dir: str, count_col: str) -> DataFrame:
    return window_count_table(spark, table_dir, count_col).read()


def materialize_window_counts(spark: SparkSession, events: DataFrame, name: str, event_type: str,
                              count_col: str, table_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Maintain a named table of windowed counts: drop it, re-create it, keep it current.

    The name is a view over ``table_dir`` that exposes only the latest row per
    (provider, window), and follows every batch. Rows more than 24 hours behind the latest
    event time are left out. A redeploy passes a new ``table_dir`` and checkpoint, so the
    table starts again from the stream.
    """
    from fleetscope.plans.sql_jobs import drop_relation

    def show() -> None:
        read_window_counts(spark, table_dir, count_col).createOrReplaceTempView(name)

    drop_relation(spark, name)
    show()
    query = window_counts(events, event_type, count_col, table_dir, checkpoint, trigger=trigger, after_batch=show,
                          due="event_time")
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- topic ingestion and SQL

LANDED_SCHEMA = ("topic_partition int, record_offset long, vehicle_id string, event_time timestamp, "
                 "provider string, location struct<latitude:double,longitude:double>, "
                 "event_type string, new_state string")
QUARANTINE_SCHEMA = "topic_partition int, record_offset long, reason string, payload string"


def ingest_events(messages: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Decode event records as they arrive: accepted rows to ``<out_dir>/landed``,
    rejected ones with their reason to ``<out_dir>/quarantine``."""
    decoded = event_records(messages)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(F.col("reason").isNull()).select(
            *[f.name for f in StructType.fromDDL(LANDED_SCHEMA).fields]),
            f"{out_dir}/landed", batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()).select(
            "topic_partition", "record_offset", "reason", "payload"),
            f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return foreach_batch(decoded, deliver, checkpoint, "append", trigger)


HOURLY_SCHEMA = ("provider string, window_start timestamp, window_end timestamp, parked_ms long, "
                 "availability double")


def sql_hourly_availability(spark: SparkSession, messages: DataFrame, name: str, table_dir: str,
                            checkpoint: str, grace_hours: int = 24,
                            trigger: dict | None = None) -> StreamingQuery:
    """Maintain a named hourly availability table over a stream of parking records.

    Each micro-batch becomes the SQL relation ``parking_stream`` and goes through
    the same SQL as the batch script; its sums are added to the latest row of
    their (provider, hour). Records that arrive more than ``grace_hours`` after
    the end of their hour are left out, however the input is cut into batches.
    The named view shows the latest row per key and follows every batch.
    """
    from fleetscope.plans.sql_jobs import PARKING_VIEW, drop_relation, sql_text
    totals = KeyedTable(spark, f"{table_dir}/totals", HOURLY_SCHEMA, WINDOW_KEYS)
    clock = KeyedTable(spark, f"{table_dir}/clock", "name string, latest timestamp", ["name"])

    def show() -> None:
        totals.read().createOrReplaceTempView(name)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest = clock.read(before=batch_id).agg(F.max("latest")).first()[0]
        decode_parkings(on_time_records(batch, latest, grace_hours)).createOrReplaceTempView(PARKING_VIEW)
        totals.merge(session.sql(sql_text("hourly_availability")), batch_id, lambda rows: (
            rows.groupBy(*WINDOW_KEYS, "window_end").agg(F.sum("parked_ms").alias("parked_ms"))
            .withColumn("availability", F.col("parked_ms") / schemas.HOUR_MS)))
        clock.write(batch.agg(F.greatest(F.max("record_time"), F.lit(latest).cast("timestamp")).alias("latest"))
                    .select(F.lit("latest").alias("name"), "latest"), batch_id)
        show()

    drop_relation(spark, name)
    show()
    query = foreach_batch(messages, deliver, checkpoint, "append", trigger)
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        query.awaitTermination()
    return query


def await_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


# ---------------------------------------------------------------- change feeds

FEED_PATTERN = "yyyy-MM-dd HH:mm:ss"
AVAILABILITY_FEED_SCHEMA = ("provider string, availability double, window_start string, "
                            "window_end string")


def availability_feed(messages: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Push updated hourly availability rows, with formatted bounds, as parking records arrive.

    There is no watermark: state is one row per provider and hour, and late records count.
    """
    from fleetscope.operators.parking import availability_from_notes
    records = decode_parkings(messages).withColumn(
        "duration_ms", F.coalesce("duration_ms", F.lit(0).cast("long")))
    hourly = availability_from_notes(records, "record_time", "duration_ms")
    pushed = hourly.select("provider", "availability",
                           F.date_format("window_start", FEED_PATTERN).alias("window_start"),
                           F.date_format("window_end", FEED_PATTERN).alias("window_end"))
    return foreach_batch(pushed, lambda batch, batch_id: write_batch(batch, out_dir, batch_id),
                         checkpoint, "update", trigger)


def read_availability_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest pushed value per (provider, hour)."""
    return latest_per_key(read_batches(spark, out_dir, AVAILABILITY_FEED_SCHEMA),
                          ["provider", "window_start"])
