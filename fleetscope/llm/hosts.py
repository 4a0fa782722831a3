"""URL filter: rules by host and path, and trust spread over links between hosts.

A rule names a host with all its subdomains and the start of a path. Where
several rules fit, the longest decides. Pages that no rule fits are judged by
their host: personalised PageRank carries trust from hosts with allowed pages
along links, and distrust from hosts with blocked pages against them, since a
host answers for what it links to. A host is blocked if more distrust than trust
reaches it.

Hosts are linked by absolute links in their pages. A host and the domain right
above it are linked both ways, as one party runs both.

A null url, or one without ``://``, has neither host nor path; no rule fits it
and it is allowed. Repeated pages are judged each by itself and count as often
as they stand in the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.storage import land

# Everything after the first "://" up to a slash, question mark, hash or the end.
HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
LINK = r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"

DAMPING = 0.85
# Rounds go on until all scores together change by less than this. The change shrinks by the
# damping factor in every round, so that takes some 40 rounds at most.
TOLERANCE = 0.001
# Rounds after which the scores are written, compared with the last ones and read again.
ROUNDS_AT_ONCE = 4
# How much a link to the domain above counts against a link in a page.
FAMILY_WEIGHT = 1.0


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, HOST, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight`` between different hosts, from rows of ``host, html``."""
    linked = pages.filter("host != ''").select(
        F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
    linked = linked.groupBy("source", lower_ascii(F.col("target")).alias("target")).agg(
        F.count("*").cast("double").alias("weight"))
    named = pages.select("host").union(linked.select("target")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = named.select("host", above.alias("domain")).filter("domain != ''")
    weight = F.lit(FAMILY_WEIGHT).alias("weight")
    return (linked.union(family.select("host", "domain", weight)).union(family.select("domain", "host", weight))
            .filter("source != target").groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def spread(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank as ``kind, host, score``.

    ``links`` holds ``kind, source, target, weight`` and ``seeds`` holds ``kind,
    host, score``; kinds are separate graphs. A host without links passes nothing on.
    Scores are exact but for a few times ``TOLERANCE``, summed over all hosts.
    """
    out = links.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    parts = land(spark, links.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("part")), "host-links")
    start = seeds.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
    scores, change = seeds.select("kind", "host", "score"), 1.0
    while change >= TOLERANCE:
        last = scores
        for _ in range(ROUNDS_AT_ONCE):
            passed = scores.join(parts, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), (F.col("score") * F.col("part") * DAMPING).alias("score"))
            scores = passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = land(spark, scores, "host-scores")
        differences = scores.union(last.select("kind", "host", -F.col("score"))).groupBy("kind", "host").agg(
            F.abs(F.sum("score")).alias("difference"))
        change = differences.agg(F.sum("difference")).first()[0] or 0.0
    return scores


def judge_pages(spark: SparkSession, pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of each page, with its host's trust and distrust."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = named.select("page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    verdicts = judged.filter("host != '' and fit is not null").groupBy(
        F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(
        F.count("*").alias("pages"))
    totals = verdicts.groupBy("kind").agg(F.sum("pages").alias("all_pages"))
    seeds = land(spark, verdicts.join(totals, "kind").select(
        "kind", "host", (F.col("pages") / F.col("all_pages")).alias("score")), "host-seeds")
    links = land(spark, host_links(named), "page-links")
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source"), "weight"))
    sums = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    standing = spread(spark, both, seeds).groupBy(F.col("host").alias("known_host")).agg(sums("trust"), sums("distrust"))
    blocked = F.coalesce(F.col("distrust") > F.col("trust"), F.lit(False))
    return (judged.join(standing, F.col("host") == F.col("known_host"), "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    "trust", "distrust"))
