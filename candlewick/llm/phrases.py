"""Finds phrases: words that stand together more often than on their own.

Frequent phrases grow word by word. A phrase can only be frequent if the one
without its last word and the one without its first word are. Those frequent
ones go to every task as a double-array trie, which numpy walks from all
positions of the text at once; only where two of them overlap is a longer
candidate, and only candidates are counted and summed over tasks. Every count
is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import written
from candlewick.llm.tries import PhraseTrie
from candlewick.llm.words import TextBlock, WordBlock, hashed_words, mixed, text_blocks

#: Bytes that end a piece of text, over which no phrase reaches, and bytes that separate words.
_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = _PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Phrases in one trie, and words looked up at once; more are dealt with in several goes.
TRIE_PHRASES = 1 << 20
_WORDS_AT_ONCE = 1 << 18


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[TextBlock, WordBlock, np.ndarray, np.ndarray, list]]:
    """Blocks of ``lang, text`` rows: their words, each word's row and hash, and the languages of the batch's rows.

    A word's hash depends on the language too, and is never 0.
    """
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.to_pylist()
        salts = np.array([w.hashes[0] if len(w.hashes) else 0 for w in (
            hashed_words(next(text_blocks(pa.array([name]))), np.zeros(256, bool)) for name in names)], np.uint64)
        lang = np.asarray(langs.indices)
        for block in text_blocks(batch.column(1)):
            words = hashed_words(block, _SEPARATORS)
            row = np.repeat(np.arange(block.first, block.last), np.diff(words.bounds))
            hashes = mixed(words.hashes + salts[lang[row]] * _ODD) | np.uint64(1)
            yield block, words, row, hashes.view(np.int64), [names[i] for i in lang[block.first : block.last].tolist()]


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``lang, text``: the words of each text as hashes, with a 0 before each piece."""
    for block, words, row, hashes, langs in _hashed(batches):
        piece = np.cumsum(_PIECE_ENDS[block.data])[words.starts] if len(row) else row
        new = np.ones(len(row), bool)
        new[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
        before = np.concatenate(([0], np.cumsum(new)))
        text = np.zeros(len(row) + before[-1], np.int64)
        text[np.arange(len(row)) + before[1:]] = hashes
        begins = (words.bounds + before[words.bounds]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(begins, text), pa.array(langs, pa.string())], ["words", "lang"])


def _spelt(wanted: np.ndarray):
    """For ``mapInArrow`` over ``lang, text``: each block's different words with one of the sorted hashes ``wanted``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, _, hashes, _ in _hashed(batches):
            found, example = np.unique(hashes, return_index=True)
            known = wanted[np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)] == found
            data = block.data.tobytes().lower()  # A-Z only: these are bytes
            ends = zip(words.starts[example[known]].tolist(), words.ends[example[known]].tolist())
            spelling = pa.array([data[s:e] for s, e in ends], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found[known]), spelling], ["w1", "word"])
    return run


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``words, lang``: how often each word occurs in each stretch of text."""
    for batch in batches:
        for words, part, begins in _stretches(batch):
            found, example, counts = np.unique(words, return_index=True, return_counts=True)
            lang = part.column(1).take(pa.array(np.searchsorted(begins, example, "right") - 1))
            yield pa.RecordBatch.from_arrays([pa.array(found), lang, pa.array(counts)], ["w1", "lang", "n"]).filter(
                pa.array(found != 0))


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.RecordBatch, np.ndarray]]:
    """Rows of a batch with about ``_WORDS_AT_ONCE`` words together: the words, the rows and where each row begins."""
    offsets = np.concatenate(([0], np.cumsum(batch.column(0).value_lengths().to_numpy(zero_copy_only=False))))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + _WORDS_AT_ONCE, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        part = batch.slice(first, last - first)
        yield part.column(0).flatten().to_numpy(zero_copy_only=False), part, offsets[first : last + 1] - offsets[first]
        first = last


def _marked(trie: PhraseTrie):
    """For ``mapInArrow`` over ``words`` and, after the first trie, ``found``: marks where a phrase of ``trie`` starts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, part, begins in _stretches(batch):
                found = trie.starts(words)
                if part.num_columns > 1:
                    found |= part.column(1).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(begins.astype(np.int32), found)], ["words", "found"])
    return run


def _candidates(size: int, trie: PhraseTrie | None):
    """For ``mapInArrow``: candidates of ``size`` words and how often they occur in each stretch of text.

    A candidate stands where phrases of ``trie``, or without it marked ones, start at two positions in a row.
    """
    names = [f"w{i + 1}" for i in range(size)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, part, _ in _stretches(batch):
                found = trie.starts(words) if trie else part.column(1).flatten().to_numpy(zero_copy_only=False)
                at = np.flatnonzero(found[:-1] & found[1:])
                key = np.zeros(len(at), np.uint64)
                for i in range(size):
                    key = mixed(key * _ODD + words[at + i].view(np.uint64))
                _, example, counts = np.unique(key, return_index=True, return_counts=True)
                at = at[example]
                yield pa.RecordBatch.from_arrays([*(pa.array(words[at + i]) for i in range(size)), pa.array(counts)], [*names, "n"])
    return run


def _trie(phrases: DataFrame, size: int, shard: int, shards: int) -> PhraseTrie:
    """One of ``shards`` parts of the phrases."""
    names = [f"w{i + 1}" for i in range(size)]
    rows = phrases.where(F.pmod(F.xxhash64(*names), F.lit(shards)) == shard).select(*names).toArrow()
    return PhraseTrie(np.column_stack([c.to_numpy() for c in rows.columns]))


def _longer(texts: DataFrame, phrases: DataFrame, size: int, least: int, trie_phrases: int) -> DataFrame:
    """Phrases of ``size`` words with ``least`` or more occurrences, from those of one word less."""
    names = [f"w{i + 1}" for i in range(size)]
    rows, shards = texts, max(1, -(-phrases.count() // trie_phrases))
    tries = (_trie(phrases, size - 1, shard, shards) for shard in range(shards))
    if shards > 1:  # several tries mark the texts in turn, so that only one is in memory at a time
        for trie in tries:
            rows = written(rows.mapInArrow(_marked(trie), "words array<long>, found array<boolean>"), "phrase-marks")
    trie = next(tries, None)
    counts = rows.mapInArrow(_candidates(size, trie), ", ".join(f"{c} long" for c in [*names, "n"]))
    return written(counts.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")



def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30,
                     trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words that occur ``least`` times or more, as ``words`` (hashes) and ``f``.

    The second table has all different words: ``w1, lang, n``. ``docs`` has ``lang, text`` without nulls.
    """
    texts = written(docs.mapInArrow(_encoded, "words array<long>, lang string"), "phrase-texts")
    counts = texts.mapInArrow(_word_counts, "w1 long, lang string, n long")
    words = written(counts.groupBy("w1").agg(F.min("lang").alias("lang"), F.sum("n").alias("n")), "phrase-words")
    level = words.where(F.col("n") >= least)
    phrases = level.select(F.array("w1").alias("words"), F.col("n").alias("f"))
    for size in range(2, longest + 1):
        level = _longer(texts.select("words"), level, size, least, trie_phrases)
        phrases = phrases.union(level.select(F.array(*[f"w{i + 1}" for i in range(size)]).alias("words"), F.col("n").alias("f")))
    return written(phrases, "phrases"), words


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """``words, a, l, r, score`` of each phrase of two words or more, scored at its weakest cut.

    ``a`` counts the phrase, ``l`` and ``r`` what stands before and after the
    cut; the score is 2,000,000 a / (l + r), rounded down, so a million means
    that the parts never occur apart. Of equally weak cuts the first counts.
    """
    a = phrases.where(F.size("words") > 1).select("words", F.col("f").alias("a"))
    cuts = a.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(phrases.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(phrases.select(F.col("words").alias("right"), F.col("f").alias("r")), "right")
    # Decimals, since the product may pass 64 bits.
    score = F.expr("2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    cuts = cuts.withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("words").agg(F.first("a").alias("a"), weakest).select("words", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases that are part of a longer one which makes up ``share`` percent or more of their occurrences."""
    long = phrases.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    parts = long.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    most = parts.groupBy(F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("f").alias("longer"))
    return phrases.join(most, "words").where(100 * F.col("longer") >= share * F.col("f")).select("words")


def _spellings(docs: DataFrame, wanted: DataFrame, each: int) -> DataFrame:
    """``w1, word`` for the hashes in ``wanted``, looked up in the texts about ``each`` at a time."""
    shards = max(1, -(-wanted.count() // each))
    found = []
    for shard in range(shards):
        hashes = wanted.where(F.pmod(F.xxhash64("w1"), F.lit(shards)) == shard).toArrow().column(0).to_numpy()
        if len(hashes):
            found.append(docs.mapInArrow(_spelt(np.sort(hashes)), "w1 long, word string"))
    empty = wanted.select("w1", F.lit("").alias("word")).limit(0)
    return reduce(DataFrame.union, found, empty).groupBy("w1").agg(F.min("word").alias("word"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, share: int = 80, top: int = 2000,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by score, then by count, then by their text.

    ``docs`` needs ``text, lang``; other columns are ignored. Null and empty
    texts have no words; rows without a language belong to ``und``; repeated rows
    count as often as they occur. Phrases are those of two to ``longest`` words with ``least`` occurrences,
    but for those that mostly stand within a longer one. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit(none)).alias(c) for c, none in (("lang", "und"), ("text", ""))))
    phrases, words = frequent_phrases(docs, longest, least, trie_phrases)
    found = scored_phrases(phrases).join(_covered(phrases, share), "words", "left_anti")
    found = found.withColumn("w1", F.get("words", F.lit(0))).join(words.select("w1", "lang"), "w1").drop("w1")
    # Words are stored as hashes. Only phrases that can be among the first, all equally good ones included, are spelt out.
    ranks = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = written(found.withColumn("rank", F.rank().over(ranks)).where(F.col("rank") <= top), "phrases")
    parts = best.select("words", F.posexplode("words").alias("at", "w1"))
    parts = parts.join(_spellings(docs, parts.select("w1").distinct(), trie_phrases), "w1")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"])
    best = best.join(parts.groupBy("words").agg(F.array_join(in_order, " ").alias("phrase")), "words")
    best = best.withColumn("rank", F.row_number().over(ranks.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
