"""Keeps documents that read like trusted ones.

Words and word pairs are hashed into buckets. How much likelier a document's
buckets are under the trusted documents than under the whole corpus, per n-gram,
is its score. Buckets grow with the square root of the text: different n-grams
grow not much faster. Plain counts reject very short and very repetitive texts first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import written

_WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Up to so many trusted ids or bucket weights are sent to every task; more are joined by shuffling.
SENT_ROWS = 4_000_000


def _shift(way: str, value: Column, bits: Column) -> Column:
    return F.call_function(f"shift{way}", value, bits)


def hashed_words(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` (null as empty) and ``hashes``, a 64-bit hash of each word."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return docs.select("doc_id", text.alias("text"), F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside any three-word window that occurs twice or more in the text.

    Each window is one number: its hash, and below it its position. Sorted, equal
    windows are neighbours, and their positions tell how many words they cover.
    """
    h, bits, w, at, long = F.col("hashes"), F.col("bits"), F.col("windows"), F.col("at"), "long"
    starts = F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0)))
    keyed = F.transform(starts, lambda x, i: _shift(
        "left", F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)), bits).bitwiseOR(i.cast(long)))
    rows = rows.withColumn("bits", F.ceil(F.log2(F.size(h) + 2)).cast("int")).withColumn("windows", F.sort_array(keyed))

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(_shift("rightunsigned", x, bits) == _shift("rightunsigned", F.get(w, i), bits), F.lit(False))

    again = F.filter(w, lambda x, i: same(x, i - 1) | same(x, i + 1))
    position = F.transform(again, lambda x: x.bitwiseAND(_shift("left", F.lit(1).cast(long), bits) - 1))
    rows = rows.withColumn("at", F.sort_array(position))
    covered = F.transform(at, lambda p, i: F.least(F.lit(3).cast(long), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast(long))))
    total = F.aggregate(covered, F.lit(0).cast(long), lambda a, x: a + x)
    return rows.withColumn("n_repeat_words", total).drop("bits", "windows", "at")


def _pairs(hashes: Column) -> Column:
    return F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda x, i: F.xxhash64(F.get(hashes, i), x))


def _sent(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= SENT_ROWS else small


def bucket_count(docs: DataFrame, per_root: int = 4) -> int:
    """A power of two, 16,384 or more, of about ``per_root`` times the square root of the bytes of text."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(1 << 14, 1 << (per_root * math.isqrt(size)).bit_length())


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """``bucket, weight``: the log of how often its n-grams stand in trusted documents over how often they would by chance.

    Both counts are raised by one, so rare n-grams weigh little. ``trusted`` has different ids.
    """
    marks = _sent(trusted.select("doc_id", F.lit(1).alias("trusted")), trusted.count())
    rows = hashed_words(docs).join(marks, "doc_id", "left")
    grams = rows.select(F.explode(F.concat("hashes", _pairs(F.col("hashes")))).alias("gram"), "trusted")
    counts = written(grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket")).agg(
        F.count("*").alias("raw"), F.count("trusted").alias("target")), "quality-counts")
    raw, target = counts.agg(F.sum("raw"), F.sum("target")).first()
    by_chance = F.col("raw") * F.lit((target or 0) / (raw or 1))
    return counts.select("bucket", F.round(F.log(F.col("target") + 1.0) - F.log(by_chance + 1.0), 4).alias("weight"))


def weight_list(weights: DataFrame, buckets: int) -> Column:
    """The weights of all buckets as an array that goes into the plan; 0 where none is known."""
    every = weights.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(weights, "bucket", "left")
    row = F.struct("bucket", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"))
    listed = F.to_json(F.transform(F.array_sort(F.collect_list(row)), lambda x: x["weight"]))
    return F.from_json(F.lit(every.agg(listed).first()[0]), "array<double>")


def text_scores(docs: DataFrame, weights: DataFrame, buckets: int) -> DataFrame:
    """``text_hash, score``: the mean weight of the n-grams of each different text that has any."""
    rows = hashed_words(docs).select(F.xxhash64("text").alias("text_hash"), F.explode(F.concat("hashes", _pairs(F.col("hashes")))).alias("gram"))
    rows = rows.select("text_hash", F.pmod("gram", F.lit(buckets)).alias("bucket")).join(_sent(weights, buckets), "bucket")
    # Copies of a text add to the sum and to the count alike.
    return rows.groupBy("text_hash").agg(F.round(F.avg("weight"), 4).alias("score"))


def quality_report(docs: DataFrame, labels: DataFrame, trusted_loss: float = 0.001, sent_rows: int = SENT_ROWS) -> DataFrame:
    """Counts, base verdict, score and verdict of each document.

    ``docs`` needs ``doc_id, text``; ``labels`` needs ``doc_id, quality``, where 1
    marks trusted documents; other columns are ignored. ``base_failed`` is true
    for fewer than 50 words or when over half of the words stand in repeated
    three-word windows. Half of the trusted documents, drawn by a hash of their
    id, teach what good text looks like. The
    others, which the weights have not seen, set the level: a document is kept if
    it scores at least what all but ``trusted_loss`` of them do, or is within four
    standard deviations of their mean (a few documents show no tail). Null and
    empty texts have no words and fail; repeated rows are judged alike and all kept;
    without trusted documents only the base verdict counts. Scores are the same
    whether the weights are sent to every task or, from ``sent_rows`` on, joined.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    teaches = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 19)
    buckets = bucket_count(docs)
    weights = bucket_weights(docs, trusted.where(teaches), buckets)
    inline = weight_list(weights, buckets) if buckets <= sent_rows else None
    text, h = F.col("text"), F.col("hashes")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(_WORD))

    def total(grams: Column) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda a, x: a + F.get(inline, F.pmod(x, F.lit(buckets)).cast("int")))

    score = F.lit(None) if inline is None else F.round((total(h) + total(_pairs(h))) / F.greatest(2 * F.size(h) - 1, F.lit(1)), 4)
    rows = with_repeated_words(hashed_words(docs))
    rows = rows.select(
        "doc_id", F.size(h).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        score.alias("score"), F.xxhash64("text").alias("text_hash"))
    if inline is None:
        rows = rows.drop("score").join(text_scores(docs, weights, buckets), "text_hash", "left")
    rows = rows.withColumn("score", F.coalesce("score", F.lit(0.0)))
    rows = written(rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
                   "quality-scores")
    unseen = rows.where("not base_failed").join(trusted.where(~teaches), "doc_id")
    level = unseen.agg(F.least(F.percentile("score", F.lit(trusted_loss)), F.round(F.avg("score") - 4 * F.stddev_pop("score"), 4))).first()[0]
    good = F.col("score") >= F.lit(level if level is not None else -math.inf)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & good).alias("kept"), "score")
