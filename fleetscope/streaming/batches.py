"""What a stream's batches have written: appended rows, and tables with one current row per key.

Each batch has a folder of its own under its id, and a retry overwrites it, so
every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"

# After so many batches a keyed table is written out whole.
COMPACT_EVERY = 20


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, **options: str) -> None:
    """Write one micro-batch's rows to their own folder; a retry overwrites it."""
    df.write.mode("overwrite").options(**options).parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All rows written by ``write_batch`` under ``root``, with their batch id."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType(list(schema.fields) + [StructType.fromDDL(f"{BATCH_COLUMN} long").fields[0]])
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key: the current value of an updated table."""
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*[c for c in rows.columns if c != BATCH_COLUMN])


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches that are completely written under ``root``, in ascending order."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(path(f"{root}/{BATCH_COLUMN}=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


class KeyedTable:
    """The latest row for each key over all batches of a stream.

    A batch writes only the rows it changed. Every so often the whole table is
    written too, and reading starts from there, so neither the cost of a batch
    nor that of a read grows with the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str],
                 compact_every: int | None = None):
        self.spark, self.keys, self.compact_every = spark, keys, compact_every or COMPACT_EVERY
        self.changes, self.whole = f"{root}/changes", f"{root}/whole"
        self.schema = StructType.fromDDL(f"{schema}, {BATCH_COLUMN} long")

    def _read(self, root: str, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", root)
                .parquet(*[batch_folder(root, b) for b in batches]))

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that stood before batch ``before``."""
        in_time = lambda root: [b for b in finished_batches(self.spark, root) if before is None or b < before]
        whole = in_time(self.whole)[-1:]
        changes = [b for b in in_time(self.changes) if not whole or b > whole[0]]
        return latest_per_key(self._read(self.whole, whole).unionByName(self._read(self.changes, changes)), self.keys)

    def changed(self, batch_id: int) -> DataFrame:
        """The rows that a batch wrote."""
        return self._read(self.changes, [batch_id]).drop(BATCH_COLUMN)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``rows``."""
        write_batch(rows, self.changes, batch_id)
        if batch_id % self.compact_every == self.compact_every - 1:
            write_batch(self.read(before=batch_id + 1), self.whole, batch_id)

    def merge(self, added: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Combine ``added`` with the rows that its keys have so far. Null keys are kept apart from none."""
        columns = [c for c in self.schema.names if c != BATCH_COLUMN]
        added = added.select(*[c for c in columns if c in added.columns])
        known = self.read(before=batch_id).alias("known")
        same = F.lit(True)
        for key in self.keys:
            same = same & F.col(f"known.{key}").eqNullSafe(F.col(f"changed.{key}"))
        known = known.join(added.select(*self.keys).distinct().alias("changed"), same, "left_semi")
        self.write(combine(known.select(*added.columns).unionByName(added)).select(*columns), batch_id)


class LastBatch:
    """Rows that each batch of a stream leaves for the next one."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark, self.root, self.schema = spark, root, schema

    def read(self, before: int) -> DataFrame:
        done = [b for b in finished_batches(self.spark, self.root) if b < before]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(batch_folder(self.root, done[-1]))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.root, batch_id)
