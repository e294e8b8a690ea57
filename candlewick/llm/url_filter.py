"""Allows or blocks pages by their URL.

Listed rules decide first. For every other page, FP-growth mines which
combinations of URL tokens go with bad pages, and pages are matched against
those rules through an index from token to rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text_columns import ascii_lower

#: Host and path prefix, and what becomes of the pages under them.
DEFAULT_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
_BAD = "label=bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path; both empty for null and for text without ``://``."""
    known = F.coalesce(F.instr(url, "://"), F.lit(0)) > 0
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.when(known, ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))).otherwise("")
    return host, F.when(known, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and whose path starts the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Different host labels (``h:``) and path words (``p:``), digits written as 0."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("h:"), t))
    words = F.transform(F.split(F.regexp_replace(ascii_lower(path), r"\d+", "0"), r"[^a-z0-9\x80-\x{10FFFF}]+"),
                        lambda t: F.concat(F.lit("p:"), t))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda t: F.length(t) > 2)


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_lift: float) -> DataFrame:
    """``rule_id, tokens, confidence, lift, support`` of the token combinations that go with bad pages.

    ``labelled`` needs ``tokens`` and ``bad`` (boolean).
    """
    baskets = labelled.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(_BAD)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets.where(F.size("items") > 0))
    rules = model.associationRules.where((F.col("consequent")[0] == _BAD) & (F.col("lift") >= min_lift))
    tokens = F.array_sort("antecedent")
    return rules.select(F.xxhash64(tokens).alias("rule_id"), tokens.alias("tokens"), "confidence", "lift", "support")


def url_verdicts(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                 min_support: float = 0.002, min_confidence: float = 0.5, min_lift: float = 1.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page, and the mined rule (``tokens, confidence``) behind a block.

    ``pages`` needs ``page_id, url``; ``labels`` needs ``doc_id, quality, toxic``
    and marks pages by id: bad is low quality or toxic. Other columns are
    ignored. A null or odd URL has no host, path or tokens and is allowed.
    Repeated pages are judged alike and all kept. Without labels nothing is
    mined and only ``rules`` block.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    marks = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    marks = marks.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(parts.select("page_id", "tokens").join(marks, "page_id"), min_support, min_confidence, min_lift)

    # Equal token sets share a verdict, so each is matched once.
    index = mined.select("rule_id", "confidence", "tokens", F.explode("tokens").alias("token"))
    sets = parts.select("tokens").distinct().select(F.col("tokens").alias("url_tokens"), F.explode("tokens").alias("token"))
    full = sets.join(index, "token").groupBy("url_tokens", "rule_id").agg(
        F.count("*").alias("found"), F.first("tokens").alias("rule_tokens"), F.first("confidence").alias("confidence"))
    best = full.where(F.col("found") == F.size("rule_tokens")).groupBy("url_tokens").agg(
        F.max(F.struct("confidence", "rule_tokens")).alias("mined"))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules:
        listed = F.when(F.col("rule") == rule, verdict).otherwise(listed)
    own = F.when(F.col("mined").isNotNull(), "block").otherwise("allow")
    return parts.join(best, parts["tokens"] == best["url_tokens"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(listed, own).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("mined.rule_tokens")).alias("mined_rule"),
        F.when(F.col("rule").isNull(), F.col("mined.confidence")).alias("confidence"))
