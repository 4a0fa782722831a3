"""Curriculum of a training run: sources mixed by weights that change over time.

Each source has a schedule, the relative rate at which its words are read
during training (time runs from 0 to 1). The integral of the schedule, scaled to
the source's target, is its cumulative demand. A source's documents stand in a
fixed pseudo-random order and are repeated from the start when used up; the
place of a document in that sequence of words is inverted through the cumulative
demand and gives its training position. Ordering all documents by position
yields the mixture for every stretch of the run.

A document is taken whole, but for the one on which a source's target falls, of
which only the first words are. Targets may not exceed twice a source's size, so
no document is taken more than twice. Documents without words are never taken.
A null source is a source of its own. Ids need not be unique: equal ids share
their place in the order, told apart by size only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import land

# Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
# Share of all words that the mix holds, and how often a source may repeat.
SHARE = 1.5
REPEATS = 2

# Rates at equally spaced times, for every other source: one half of the
# sources fades in over the run, the other half fades out.
SCHEDULES = ((0.5, 1.0, 1.5), (1.5, 1.0, 0.5))

# A source's words are summed by this many pieces of its order before the pieces
# are summed among themselves, so that one large source is spread over tasks.
PIECES = 4096


def n_words(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.coalesce(
        F.size(F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``source, source_size, target, place`` from one row of ``source, source_size`` per source.

    Every source gets a part of ``share`` times all words by weight, up to
    ``repeats`` times its own; what it cannot take goes to the others by weight.
    So each target is the lesser of that bound and ``level * weight``. Sources
    reach their bounds in the order of bound by weight, and the level follows
    from the sums over those that have reached it.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy("fill", "place")
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("bound").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    return (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("bound", F.col("source_size") * float(repeats))
        .withColumn("fill", F.col("bound") / F.col("weight"))
        .withColumn("level", level)
        # The first source in this order that its level does not fill sets the level of all;
        # those after it would give lower ones.
        .withColumn("level", F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", "place",
                F.least("bound", F.coalesce(F.col("level") * F.col("weight"), "bound")).alias("target")))


def position(part: Column, place: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The time by which a source has been asked for ``part`` (0 to 1) of its target.

    Rates change linearly between their times, so demand is quadratic within
    each span and is inverted there.
    """
    def inverse(rates: Sequence[float]) -> Column:
        step = 1 / (len(rates) - 1)
        total = sum((a + b) / 2 * step for a, b in zip(rates, rates[1:]))
        wanted, before, time = part * total, 0.0, F.lit(1.0)
        spans = []
        for i, (a, b) in enumerate(zip(rates, rates[1:])):
            slope, area = (b - a) / step, (a + b) / 2 * step
            rest = F.greatest(wanted - before, F.lit(0.0))
            # Root of a*t + slope/2*t^2 = rest in the form that also holds for slope 0.
            spans.append((before + area, i * step + 2 * rest / (
                a + F.sqrt(F.greatest(a * a + 2 * slope * rest, F.lit(0.0))))))
            before += area
        for end, value in reversed(spans):
            time = F.when(wanted <= end, value).otherwise(time)
        return F.least(time, F.lit(1.0))

    chosen = inverse(schedules[-1])
    for i, rates in enumerate(schedules[:-1]):
        chosen = F.when(place % len(schedules) == i, inverse(rates)).otherwise(chosen)
    return chosen


def schedule(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             repeats: int = REPEATS, schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """Training entries for rows of ``row, doc_id, source, size``, each to be read by ``position``.

    Every row comes back once for each time it is taken, with ``words`` taken
    then, or once with ``words`` 0 if it never is.
    """
    order = F.xxhash64("doc_id", "size")
    piece = F.pmod(F.shiftrightunsigned(order, 40), F.lit(PIECES))
    docs = docs.withColumn("order", order).withColumn("piece", piece)
    pieces = docs.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    targets = source_targets(
        pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source", "piece").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    starts = (pieces.withColumn("piece_start", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "target_source"),
                    F.col("source").eqNullSafe(F.col("target_source")))
              .select(F.col("source").alias("piece_source"), F.col("piece").alias("piece_no"),
                      "piece_start", "source_size", "target", "place"))
    placed = (docs.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("piece_source")) & (F.col("piece") == F.col("piece_no")))
              .withColumn("start", F.col("start") + F.col("piece_start")))
    goal = F.round("target").cast("long")
    begin = F.col("start") + F.col("turn") * F.col("source_size")
    return (
        placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("words", F.greatest(F.least(F.col("size"), goal - begin), F.lit(0)))
        .filter("turn = 0 or words > 0")
        .withColumn("position", F.when(
            F.col("words") > 0, position(begin / F.col("target"), F.col("place"), schedules)))
        .select("row", "doc_id", "source", "size", "source_size", "target", "turn", "words", "position"))


def measured(docs: DataFrame, row: Column) -> DataFrame:
    """Source and number of words of each document; ``row`` tells rows apart."""
    return docs.select(row.alias("row"), "doc_id", "source", n_words(F.col("text")).alias("size"))


def mixed_words(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, in the order of first use."""
    sizes = land(spark, measured(docs, F.monotonically_increasing_id()), "document-sizes")
    return (schedule(sizes).groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
        F.sum("words").alias("taken"), F.min("position").alias("first_position"))
        .drop("row").orderBy(F.asc_nulls_last("first_position"), "doc_id"))


def training_order(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, repeated as often as the mix takes them.

    The document on which a source's target falls is taken whole if the mix wants
    half of it or more, else not at all, whichever is nearer to the target.
    """
    document = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    rows = land(spark, docs.select(F.monotonically_increasing_id().alias("row"), document), "mixed-documents")
    entries = (schedule(measured(
        rows.select("row", "document.doc_id", "document.source", "document.text"), F.col("row"))).filter("words > 0 and 2 * words >= size")
               .select("row", "position"))
    return rows.join(entries, "row").orderBy("position", "row").select("document.*")
