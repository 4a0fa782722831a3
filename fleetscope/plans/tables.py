"""Keyed tables kept as immutable versions, for upserting job results.

Without a transactional table format, an upsert writes a whole new version:
the rows of the previous version whose key is not in the update, plus the
update. Versions are folders ``v=<n>`` under the table folder; readers take the
highest complete one (the one with Spark's ``_SUCCESS`` marker). A write that
dies half-way leaves an incomplete folder that readers ignore and the next
upsert skips past, so upserts are safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

# The folder that Spark gives to rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[2:]), bool(done)))
    return sorted(found)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest complete version of the table, or None when there is none."""
    complete = [v for v, done in _versions(spark, table_dir) if done]
    if not complete:
        return None
    return spark.read.parquet(f"{table_dir}/v={complete[-1]}")


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Write a new version holding ``updates`` plus the untouched rows of the previous one.

    Returns the new version as a DataFrame.
    """
    versions = _versions(spark, table_dir)
    current = read_latest(spark, table_dir)
    merged = updates if current is None else current.select(*updates.columns).join(
        updates.select(*keys), on=keys, how="left_anti").unionByName(updates)
    version = (versions[-1][0] + 1) if versions else 0
    path = f"{table_dir}/v={version}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class DayTable:
    """A table stored by day, in which an update writes only the days it touches.

    Each update is a folder ``v=<n>`` with a subfolder for each of its days; a day is
    read from the highest complete version that has it. ``schema`` includes a ``day``.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: StructType):
        self.spark, self.table_dir, self.schema = spark, table_dir, schema

    def _folders(self) -> dict[str, str]:
        fs, _ = _fs(self.spark, self.table_dir)
        found = {}
        for version, done in _versions(self.spark, self.table_dir):
            if done:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.table_dir}/v={version}")
                days = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
                found |= {day.removeprefix("day="): f"{self.table_dir}/v={version}/{day}" for day in days}
        return found

    def read(self, days: list[str] | None = None) -> DataFrame:
        """The rows of ``days``, or of all."""
        folders = [path for day, path in self._folders().items() if days is None or day in days]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(StructType([*self.schema.fields, StructField("v", LongType())]))
                .option("basePath", self.table_dir).parquet(*folders).select(*self.schema.names))

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the new contents of their days."""
        versions = _versions(self.spark, self.table_dir)
        path = f"{self.table_dir}/v={versions[-1][0] + 1 if versions else 0}"
        rows.select(*self.schema.names).hint("rebalance", "day").write.partitionBy("day").parquet(path)

    def add(self, rows: DataFrame, keys: list[str]) -> list[str]:
        """Add the rows whose ``keys`` their days do not hold yet; returns these days."""
        days = [str(r["day"] or NO_DAY) for r in rows.select("day").distinct().collect()]
        self.replace(self.read(days).unionByName(rows).dropDuplicates(keys))
        return days
