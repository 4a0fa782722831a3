"""Secret scan that weighs each finding by who else holds the same value.

Patterns find candidate credentials in every text. A value is then judged by
its spread over the corpus: counted by hash over distinct repositories and
owners, a value copied by several owners is an example from some manual, and so
is one that a single owner has copied into many repositories. One that stays in
few repositories of a single owner looks live.

Findings of named kinds are always reported. Values of kind ``opaque``, long
random-looking strings that no named pattern covers, are too common to report
each, so only those that look live are.

Spans count code points, end exclusive. A null text has no findings. A row
without repository or owner counts as one unnamed repository or owner.
Documents with the same id are separate rows with findings of their own.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.storage import land

# Kind, pattern, group that holds the value, least length of the value.
KINDS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # A run of hexadecimal digits is matched whole, so the least length may stand in the pattern.
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Bits per character from which a string looks random; words stay below.
RANDOM_BITS = 3.5
# Owners, or repositories, from which on a value counts as a widely copied example.
COMMON_OWNERS = 3
COMMON_REPOSITORIES = 10

FINDINGS = "array<struct<start: int, kind_order: int, kind: string, end: int, value: binary>>"


def looks_random(value: str) -> bool:
    """Whether a string mixes letters and digits with little repetition."""
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= RANDOM_BITS


def find(text: str | None) -> list[tuple]:
    """Findings of one text by start and kind; values only as hashes."""
    text = text or ""
    found = []
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        for match in pattern.finditer(text):
            value = match.group(group)
            if len(value) >= least:
                found.append((match.start(), order, kind, match.end(), value))
    starts, ends = sorted(row[0] for row in found), sorted(row[3] for row in found)
    for match in OPAQUE.finditer(text):
        start, end = match.span()
        # Nothing overlaps if all findings that start before the end also end before the start.
        if bisect_left(starts, end) == bisect_right(ends, start) and looks_random(match.group()):
            found.append((start, len(KINDS), "opaque", end, match.group()))
    return [(*row[:4], sha256(row[4].encode()).digest()) for row in sorted(found)]


def find_all(texts: pd.Series) -> pd.Series:
    return pd.Series([find(text) for text in texts], dtype=object)


def spans(findings: Column | str) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def ownership(findings: DataFrame) -> DataFrame:
    """Distinct repositories and owners per value, from rows of ``value, repository, owner``."""
    return findings.groupBy("value").agg(
        F.count_distinct(F.struct("repository")).alias("repositories"),
        F.count_distinct(F.struct("owner")).alias("owners"))


def scan(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Findings per row of ``doc_id, text, repository, owner``.

    ``named`` holds the findings of named kinds, ``opaque`` the opaque values
    that look live, ``live`` the number of named findings that do, ``examples``
    that of widely copied ones, and ``repositories`` in how many repositories
    the most copied of the named findings stands.
    """
    common = (F.col("owners") >= COMMON_OWNERS) | (F.col("repositories") >= COMMON_REPOSITORIES)
    live = (F.col("owners") == 1) & ~common
    named = F.col("kind") != "opaque"
    scanned = land(spark, docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner",
        F.pandas_udf(find_all, FINDINGS)("text").alias("findings")), "credential-findings")
    values = scanned.select("row", "repository", "owner", F.inline("findings"))
    judged = (
        values.join(ownership(values), "value")
        .groupBy("row").agg(
            F.array_sort(F.collect_list(F.when(
                ~named & live, F.struct("start", "kind_order", "kind", "end", "value")))).alias("opaque"),
            F.count_if(named & live).alias("live"), F.count_if(named & common).alias("examples"),
            F.max(F.when(named, F.col("repositories"))).alias("repositories")))
    return scanned.join(judged, "row", "left").select(
        "doc_id", "repository", "owner",
        F.filter("findings", lambda f: f["kind"] != "opaque").alias("named"),
        F.coalesce("opaque", F.array().cast(FINDINGS)).alias("opaque"),
        F.coalesce("live", F.lit(0)).alias("live"),
        F.coalesce("examples", F.lit(0)).alias("examples"),
        F.coalesce("repositories", F.lit(0)).alias("repositories"))


def finding_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts and spans of findings per document; each document is a repository, its source the owner."""
    found = scan(spark, docs.select(
        "doc_id", "text", F.col("doc_id").alias("repository"), F.col("source").alias("owner")))

    def number(kind: str) -> Column:
        return F.size(F.filter("named", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(kind) for kind, *_ in KINDS], F.sha2(spans("named"), 256).alias("base_sha256"),
        spans(F.array_sort(F.concat("named", "opaque"))).alias("spans"),
        "live", "examples", "repositories")
