"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.storage import land


def star(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least id among them.

    ``edges`` holds ``node, neighbour``. The least neighbour is an aggregate and
    joined back, so a node with very many neighbours is never gathered in one place.
    """
    least = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return (edges.join(least, "node").select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .filter("a != b").distinct())


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``); a component is named by its least id.

    Alternates two steps: each node links its larger neighbours to its least
    one, then its smaller neighbours and itself. Both keep components whole and
    shorten paths, so the number of rounds grows with the logarithm of the
    longest path. It ends when the edges are stars around the least ids.
    """
    edges = land(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a != b").distinct(), "component-links")
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("neighbour")))
        least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        larger = (both.filter("neighbour > node").join(least, "node")
                  .select(F.col("neighbour").alias("a"), F.col("least").alias("b")).distinct())
        edges = land(spark, star(larger.select(F.col("a").alias("node"), F.col("b").alias("neighbour"))),
                     "component-links")
        # In a star each id has one link to a smaller one, or is itself linked to.
        roles = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        loose = roles.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1")
        if loose.count() == 0:
            break
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
