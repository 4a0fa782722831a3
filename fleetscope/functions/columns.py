"""Column helpers that shape how Catalyst evaluates expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, before any later filter.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the predicate, so an expensive column (such as a parsed
    JSON payload) referenced by a filter and by the output gets computed again
    for each reference. Passing the row through a one-element ``inline`` keeps
    later filters above this point; the cost is one narrow generator per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input that has fewer partitions than the cluster has cores.

    A small table stored as one file scans as one partition, which leaves all
    but one core idle during CPU-heavy work such as JSON parsing. A large table
    already has more splits than cores and is returned unchanged, so no
    shuffle is added where the data is big.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
