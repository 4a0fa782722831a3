"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

A page's language is judged from

* its visible text, by a naive Bayes model over byte trigrams, trained on labelled documents;
* the language that its markup declares;
* the suffix of its address (``de``, ``com``);
* the languages of other pages on its host. Hosts with few pages lean on the
  domain above them, that one on its suffix, and that one on all pages.

How far declarations, suffixes and hosts can be trusted is learned from the
pages: a first guess by text alone is summed up by grouped aggregation. A page's
own guess is taken out of its host's sums, so it is not counted twice.

Without text, markup and address, a page gets the most common language. Null
columns count as absent. Each row is judged by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.hosts import host_of
from fleetscope.llm.storage import land

# Labelled documents that train the text model, about this many for each language.
TRAINING_DOCUMENTS = 500
TRIGRAMS = 1 << 16
# Trigrams of a text overlap and depend on each other; their joint evidence is
# worth that of at most so many independent ones.
INDEPENDENT_TRIGRAMS = 40
# Pages' worth of evidence that a host's prior takes from the level above, and
# that a declaration or suffix starts with.
PRIOR_PAGES = 5.0

HIDDEN = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"


def trigrams(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case, white space as one space."""
    data = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each trigram in each of them.

    Documents are drawn by a hash of their id, at a rate per language that gives
    about ``TRAINING_DOCUMENTS``; their whole texts are used.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        raise ValueError("no labelled documents to learn languages from")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rate = F.lit(0.0)
    for language, size in sizes.items():
        rate = F.when(F.col("lang") == language, min(1.0, TRAINING_DOCUMENTS / size)).otherwise(rate)
    counts = np.ones((TRIGRAMS, len(languages)))
    for row in labelled.filter(draw < rate).select("lang", "text").toLocalIterator():
        counts[:, languages.index(row["lang"])] += np.bincount(trigrams(row["text"].encode()), minlength=TRIGRAMS)
    return languages, np.log(counts / counts.sum(0)).astype(np.float32)


def text_evidence(text: Column, model: Broadcast) -> Column:
    """Probability of each language by the text alone; even for an empty text."""

    def score(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            codes = trigrams((text or "").encode())
            total = model.value[codes].sum(0) if text and len(codes) > 1 else np.zeros(model.value.shape[1])
            total = total * min(1.0, INDEPENDENT_TRIGRAMS / max(1, len(codes)))
            likely = np.exp(total - total.max())
            found.append((likely / likely.sum()).astype(float))
        return pd.Series(found, dtype=object)

    return F.pandas_udf(score, "array<double>")(text)


def identify(spark: SparkSession, pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id, lang, probability`` for each page, with what its text and markup say alone."""
    languages, table = train(docs)
    model = spark.sparkContext.broadcast(table)
    each = range(len(languages))
    host = host_of(F.col("url"))
    declared = F.lower(F.regexp_extract("html", DECLARED, 1))
    guesses = land(spark, pages.select(
        "page_id", host.alias("host"),
        F.coalesce(declared, F.lit("")).alias("declared"),
        text_evidence(F.regexp_replace("html", HIDDEN, " "), model).alias("by_text")), "language-guesses")

    def sums(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.array(*[F.sum(F.col("by_text")[i]) for i in each]).alias("by_text"))

    def smoothed(counts: Column, prior: Column) -> Column:
        """Shares by counts, with ``PRIOR_PAGES`` more pages that follow the prior."""
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, prior, lambda n, p: (F.greatest(n, F.lit(0.0)) + PRIOR_PAGES * p) / (total + PRIOR_PAGES))

    # One row per host; domains, suffixes and the whole are summed from these.
    hosts = (sums(guesses, "host")
             .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
             .withColumn("suffix", F.substring_index("host", ".", -1)))
    domains = sums(hosts, "domain", "suffix")
    suffixes = sums(domains, "suffix")
    shares = lambda row: np.array([n or 0.0 for n in row]) + PRIOR_PAGES / len(languages)
    overall = shares(suffixes.agg(F.array(*[F.sum(F.col("by_text")[i]) for i in each])).first()[0])
    overall = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])
    suffixes = suffixes.select("suffix", smoothed(F.col("by_text"), overall).alias("suffix_prior"))
    domains = (domains.join(suffixes, "suffix")
               .select("domain", "suffix", smoothed(F.col("by_text"), F.col("suffix_prior")).alias("domain_prior")))
    hosts = (hosts.join(domains, ["domain", "suffix"])
             .select(F.col("host").alias("known_host"), F.col("by_text").alias("host_pages"), "domain_prior"))

    # How often pages in each language declare each one, or anything else. A
    # declaration agrees with its language more often than not, which is the prior.
    known = F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise(
        F.when(F.col("declared") == "", "").otherwise("other"))
    said = {row["said"]: np.array(row["by_text"])
            for row in sums(guesses.withColumn("said", known), "said").collect()}
    likelihoods = np.array([
        said.get(value, np.zeros(len(languages))) + PRIOR_PAGES * np.where(np.array(languages) == value, 1.0, 0.2)
        for value in [*languages, "other", ""]])
    likelihoods /= likelihoods.sum(0)
    declaration = F.array(*[F.lit(float(x)) for x in likelihoods[-1]])
    for value, row in zip([*languages, "other"], likelihoods, strict=False):
        declaration = F.when(F.col("said") == value, F.array(*[F.lit(float(x)) for x in row])).otherwise(declaration)

    joined = (guesses.withColumn("said", known).join(hosts, F.col("host") == F.col("known_host"), "left")
              .withColumn("host_prior", smoothed(
                  F.zip_with("host_pages", "by_text", lambda n, own: n - own), F.col("domain_prior")))
              .withColumn("declaration", declaration))
    weights = F.array(*[F.greatest(F.col("by_text")[i], F.lit(1e-12)) * F.col("host_prior")[i] * F.col("declaration")[i]
                        for i in each])
    names = F.array(*map(F.lit, languages))
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (joined.withColumn("weights", weights)
            .select("page_id", best(F.col("weights")).alias("lang"),
                    (F.array_max("weights") / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
                    best(F.col("by_text")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang")))
