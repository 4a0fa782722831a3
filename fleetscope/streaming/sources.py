"""Streaming readers: a landed table folder or a Kafka topic, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope import schemas
from fleetscope.session import use_utc


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The path to stream a table from: its folder, or a one-file pattern for a single file.

    The file source watches folders; a table stored as one file is read through
    a pattern that matches exactly that file.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return path if _is_dir(spark, path) else f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def vehicle_event_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Landed vehicle events as a stream, with the fixed event schema."""
    return read_stream(spark, stream_path(spark, data_dir, "vehicle_events"),
                       schemas.VEHICLE_EVENT, **options)


def event_message_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Raw records of the event topic, landed as a table, read as a stream."""
    return read_stream(spark, stream_path(spark, data_dir, "event_messages"),
                       schemas.TOPIC_MESSAGE, **options)


def parking_message_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Raw records of the published parking topic, landed as a table, read as a stream."""
    return read_stream(spark, stream_path(spark, data_dir, "parking_messages"),
                       schemas.TOPIC_MESSAGE, **options)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       group_id: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the landed-record columns.

    Columns: record_offset, topic_partition, record_time, record_key, payload.
    Needs the Spark Kafka connector on the classpath.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        F.col("offset").alias("record_offset"), F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("record_time"), F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"))
