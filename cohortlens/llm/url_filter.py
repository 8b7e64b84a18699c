"""URL filtering by listed rules and by association rules mined from judged URLs.

A URL is described by tokens: its scheme, domains, every part of its path, the
words in them, and every query parameter.  FP-growth finds token combinations
that occur together with a verdict.  Rules with enough support and confidence are
kept unless a shorter rule is as sure.  A rule is found by its rarest token,
so a URL is compared with few rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

ALLOW, BLOCK = "allow", "block"
# Verdict and start of host and path; a rule holds for the host's subdomains too.
LISTED = [(ALLOW, "org", "/"), (BLOCK, "example.org", "/es/"), (BLOCK, "example.org", "/en/1"), (ALLOW, "com", "/fr/"), (BLOCK, "com", "/de/")]
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.8
LABEL = "verdict="


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without "://"."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (common.ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0)), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest listed rule that fits, as a struct of ``rule`` and ``verdict``."""
    longest = sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r[1], r[2]), reverse=True)
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in longest]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Tokens that describe a URL; numbers read as 0, so that pages of one kind agree."""
    shape = lambda c: F.regexp_replace(F.lower(c), r"[0-9]+", "0")
    named = lambda name, values: F.transform(values, lambda v: F.concat(F.lit(f"{name}="), v))
    labels, parts = F.split(host, r"\."), F.transform(F.split(path, "/"), shape)
    words = F.flatten(F.transform(parts, lambda p: F.filter(F.split(p, r"[^\p{L}\p{N}]+"), lambda w: w != p)))
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    domain = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 3), ".")
    scheme = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^([A-Za-z]+)://", 1))
    tokens = F.concat(named("scheme", F.array(scheme)), named("top", F.array(F.element_at(labels, -1))), named("domain", F.array(domain)),
                      named("sub", F.array(F.get(labels, F.lit(0)))), named("part", parts), named("word", words),
                      named("query", F.transform(query, lambda q: F.substring_index(q, "=", 1))), named("value", F.transform(F.filter(query, lambda q: q.contains("=")), shape)))
    return F.array_distinct(F.filter(tokens, lambda t: ~t.endswith("=") | t.startswith("value=")))


def doubled_tokens(judged: DataFrame, min_support: float = MIN_SUPPORT) -> list[str]:
    """Frequent tokens that occur in just the URLs of another one, which stands for them.

    Mining them all would double the combinations with each.  As a token has
    a ``min_support`` share of the URLs, there are at most a URL's tokens
    over ``min_support``.
    """
    places = F.sum(F.xxhash64("tokens").cast("decimal(38,0)"))
    each = judged.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), places.alias("places"))
    frequent = each.where(F.col("n") >= min_support * judged.count())
    same = frequent.groupBy("n", "places").agg(F.min(F.struct(F.length("token"), "token")).alias("kept"), F.collect_list("token").alias("all")).where(F.size("all") > 1)
    return [r["token"] for r in same.select("kept", F.explode("all").alias("token")).where(F.col("token") != F.col("kept.token")).collect()]


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from rows of ``tokens`` and ``verdict``: tokens, verdict, confidence, support and ``key``, the rarest token.

    A rule is left out if one with some of its tokens gives the same verdict
    with at least the same confidence.
    """
    judged = common.stored(judged, "judged-tokens")
    doubled = doubled_tokens(judged, min_support)
    judged = judged.withColumn("tokens", F.array_except("tokens", F.array(*map(F.lit, doubled)).cast("array<string>")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        judged.select(F.array_append("tokens", F.concat(F.lit(LABEL), "verdict")).alias("items")))
    found = (model.associationRules.where(F.get("consequent", F.lit(0)).startswith(LABEL))
             .where(~F.exists("antecedent", lambda t: t.startswith(LABEL)))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.get("consequent", F.lit(0)), len(LABEL) + 1, 99).alias("verdict"),
                     "confidence", "support"))
    found = common.stored(found, "url-rules")
    shorter = found.select(F.col("tokens").alias("some"), F.col("verdict").alias("as"), F.col("confidence").alias("sure"))
    longer = found.withColumn("token", F.explode("tokens"))
    redundant = (longer.join(shorter.withColumn("token", F.get("some", F.lit(0))), "token")
                 .where((F.col("verdict") == F.col("as")) & (F.size("some") < F.size("tokens")) & (F.col("sure") >= F.col("confidence"))
                        & (F.size(F.array_except("some", "tokens")) == 0)).select("tokens", "verdict").distinct())
    kept = found.join(redundant, ["tokens", "verdict"], "left_anti")
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    keys = (kept.select("tokens", "verdict", F.explode("tokens").alias("token")).join(frequent, "token")
            .groupBy("tokens", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("key")))
    return kept.join(keys, ["tokens", "verdict"])


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], judged: DataFrame | None = None) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url).

    A listed rule decides if one fits.  Otherwise the surest mined rule does,
    and a URL that no rule fits is allowed.  ``judged`` (url, verdict) holds
    labelled URLs to mine; without it, the URLs that listed rules decide are
    the labels.  Null URLs and those without "://" have no tokens and are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = common.stored(parts.select("page_id", "host", "path", listed_rule(F.col("host"), F.col("path"), rules).alias("listed"),
                                      url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")), "url-tokens")
    if judged is None:
        labelled = rows.where(F.col("listed").isNotNull()).select("tokens", "listed.verdict")
    else:
        split = judged.select("url", "verdict", host.alias("host"), path.alias("path"))
        labelled = split.select(url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"), "verdict").where(F.col("verdict").isNotNull())
    mined = common.stored(mine_rules(labelled), "url-index").select(
        F.col("tokens").alias("needed"), F.col("verdict").alias("mined"), "confidence", "support", "key")
    # Equal token lists are judged once.
    kinds = rows.where(F.col("listed").isNull()).select("tokens").distinct()
    judged_kinds = (kinds.withColumn("key", F.explode("tokens")).join(common.small_side(mined), "key")
                    .where(F.size(F.array_except("needed", "tokens")) == 0).groupBy("tokens")
                    .agg(F.max_by(F.struct("mined", "needed"), F.struct("confidence", "support", "mined", "needed")).alias("best")))
    return (rows.join(common.small_side(common.stored(judged_kinds, "url-kinds")), "tokens", "left")
            .select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", F.when(F.col("listed").isNull(), F.col("best.mined")), F.lit(ALLOW)).alias("verdict"),
                    F.when(F.col("listed").isNull(), F.array_join("best.needed", " ")).alias("mined_rule")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every stored page."""
    return filter_urls(common.pages(spark, data_dir), LISTED)
