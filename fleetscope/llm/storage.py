"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import scratch_path


def land(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used where a result feeds several later steps: it is computed once, its
    lineage ends here, and it survives the loss of any executor.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, n: int) -> Iterator[None]:
    """Hand Python workers at most ``n`` rows at a time, for jobs run inside that have very large rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(n))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
