"""Where a job's outputs go: topic records to Kafka or JSON-lines files, tables, or nowhere.

A sink takes a DataFrame of records (``topic``, ``record_key``, ``value``) or
of plain rows and writes it from the executors. The same sink objects serve
batch DataFrames (``write``) and streaming ones (``start``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetscope.sinks.text import LINE_FILES


class Sink:
    """Base class: write a batch DataFrame, or start a streaming query.

    ``renders`` tells a job what a sink takes: ``records`` (topic records with
    a JSON ``value``), ``lines`` (labelled text in a ``line`` column) or
    ``rows`` (the result rows as they are).
    """

    renders = "records"

    def write(self, df: DataFrame) -> None:
        raise NotImplementedError

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Deliver one micro-batch of a stream; a retry of the same batch replaces it."""
        raise NotImplementedError

    def start(self, df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        raise NotImplementedError

    def done(self) -> bool:
        """Whether a previous run already delivered this output completely."""
        return False


def _writer(df: DataFrame, trigger: dict | None, checkpoint: str):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


def _has_success_marker(df_path: str) -> bool:
    # A thread that submits jobs beside others has no active session of its own, so the running one is taken.
    spark = SparkSession.builder.getOrCreate()
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{df_path}/_SUCCESS")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(path)


@dataclass
class DiscardSink(Sink):
    """An unset output: rows are computed lazily and never produced."""

    def write(self, df: DataFrame) -> None:
        return None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        return None

    def start(self, df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _writer(df, trigger, checkpoint).format("noop").start()

    def done(self) -> bool:
        return True


@dataclass
class JsonLinesTopicSink(Sink):
    """Topic records as gzipped JSON-lines files, one folder per topic, one line per record.

    Used where there is no broker; the file commit protocol makes every write
    exactly once. ``path`` is the topic's folder.
    """

    path: str

    def write(self, df: DataFrame) -> None:
        df.select("value").write.mode("overwrite").options(**LINE_FILES).text(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.select("value").write.mode("overwrite").options(**LINE_FILES).text(f"{self.path}/batch_id={batch_id}")

    def start(self, df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _writer(df.select("value"), trigger, checkpoint).format("text").options(**LINE_FILES).option(
            "path", self.path).outputMode("append").start()

    def done(self) -> bool:
        return _has_success_marker(self.path)


@dataclass
class KafkaTopicSink(Sink):
    """Topic records published to Kafka, unkeyed, at least once.

    Needs the Spark Kafka connector on the classpath. ``topic`` overrides the
    record's own topic column when given.
    """

    bootstrap_servers: str
    topic: str | None = None

    def _records(self, df: DataFrame) -> DataFrame:
        cols = ["record_key AS key", "value"] + ([] if self.topic else ["topic"])
        return df.selectExpr(*cols)

    def _options(self, writer):
        writer = writer.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        return writer.option("topic", self.topic) if self.topic else writer

    def write(self, df: DataFrame) -> None:
        self._options(self._records(df).write).save()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.write(df)

    def start(self, df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return self._options(_writer(self._records(df), trigger, checkpoint)).start()


@dataclass
class LabelledTextSink(Sink):
    """Labelled text lines (``<Label> => <text>``) as gzipped text files, for places without a broker."""

    path: str
    renders = "lines"

    def write(self, df: DataFrame) -> None:
        df.select("line").write.mode("overwrite").options(**LINE_FILES).text(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.select("line").write.mode("overwrite").options(**LINE_FILES).text(f"{self.path}/batch_id={batch_id}")

    def start(self, df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _writer(df.select("line"), trigger, checkpoint).format("text").options(**LINE_FILES).option(
            "path", self.path).outputMode("append").start()

    def done(self) -> bool:
        return _has_success_marker(self.path)


@dataclass
class TableSink(Sink):
    """Rows written as a table (Parquet by default) at ``path``."""

    path: str
    fmt: str = "parquet"
    renders = "rows"

    def write(self, df: DataFrame) -> None:
        df.write.mode("overwrite").format(self.fmt).save(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={batch_id}")

    def start(self, df: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _writer(df, trigger, checkpoint).format(self.fmt).option(
            "path", self.path).outputMode("append").start()

    def done(self) -> bool:
        return _has_success_marker(self.path)
