"""Quality rules over whole texts, compiled into one projection.

A table of thresholds is turned into a single Spark expression over measures of
the text; no user function runs. Words are runs of characters other than space,
tab, newline, vertical tab, form feed and carriage return. A null text has no
words, and a row is judged by itself, so repeated rows get equal verdicts.

Measures (all counted over the whole text):

    n_words         words
    word_chars      code points in words
    n_symbols       characters of ``#*$%&|<>``
    n_dup_lines     lines with a word that equal an earlier line
    n_repeat_words  words inside five-word windows found twice or more
    n_lines         lines with a word
    n_stop_words    words that are frequent function words of a covered language
    n_loud_words    words of several letters without a lower-case one
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import evaluate_once

SPACE = r" \t\n\x0B\f\r"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "by", "for", "with", "on", "as", "are", "was", "this",
    "der", "die", "das", "und", "von", "zu", "den", "des", "ist", "mit", "für", "ein", "eine", "nicht",
    "le", "la", "les", "et", "des", "un", "une", "du", "dans", "pour", "que", "est", "par", "sur", "au",
    "el", "los", "las", "y", "del", "en", "por", "con", "para", "una", "se", "de", "al", "lo", "su",
)


class Rule(NamedTuple):
    """A text fails if ``part`` is below ``low`` or above ``high`` times ``whole``."""

    part: str
    whole: str | None
    low: float | None
    high: float | None


# Texts that fail these are rejected whatever the other rules say.
BASE_RULES = (
    Rule("n_words", None, 10, None),
    Rule("n_repeat_words", "n_words", None, 0.20),
)

RULES = (
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", None, 0.10),
    Rule("n_dup_lines", "n_lines", None, 0.40),
    Rule("n_stop_words", "n_words", 0.02, None),
    Rule("n_loud_words", "n_words", None, 0.50),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words covered by windows of five words that occur twice or more.

    Windows are compared by a 64-bit hash. Sorting hashes with their positions
    puts equal windows side by side, and the positions of repeated windows tell
    which words they cover.
    """
    def covered(positions: Column) -> Column:
        # A window adds five words, or those up to the next window if that is nearer.
        return F.aggregate(
            positions, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])

    def from_sorted(windows: Column) -> Column:
        again = lambda x, i: (
            (i > 0) & (F.get(windows, i - 1)["hash"] == x["hash"])
            | F.coalesce(F.get(windows, i + 1)["hash"] == x["hash"], F.lit(False)))
        return let(F.sort_array(F.transform(F.filter(windows, again), lambda x: x["place"])), covered)

    def from_hashes(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), from_sorted))

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, let(hashes, from_hashes)).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """All measures of a text as one struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    count = lambda words, test: F.size(F.filter(words, test)).cast("long")
    loud = lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w)
    return let(words_of(text), lambda words: let(lines, lambda line: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(line).cast("long").alias("n_lines"),
        count(words, lambda w: F.lower(w).isin(*STOP_WORDS)).alias("n_stop_words"),
        count(words, loud).alias("n_loud_words"))))


def fails(rules: tuple[Rule, ...]) -> Column:
    """Whether any rule of the table rejects the measured text."""
    failed = F.lit(False)
    for rule in rules:
        whole = F.col(rule.whole) if rule.whole else F.lit(1)
        # Hundredths keep the comparison within whole numbers.
        if rule.low is not None:
            failed |= 100 * F.col(rule.part) < round(100 * rule.low) * whole
        if rule.high is not None:
            failed |= 100 * F.col(rule.part) > round(100 * rule.high) * whole
    return failed


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as struct ``document``, its measures, ``base_failed`` and ``kept``."""
    measured = evaluate_once(docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), measures(docs["text"]).alias("measures")))
    return (measured.select("document", "measures.*")
            .withColumn("base_failed", fails(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & ~fails(rules)))


def verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document."""
    return judge(docs.select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words", "n_loud_words")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule."""
    return judge(docs).filter("kept").select("document.*")
