"""Finds licence notices in documents.

Fixed phrases give base labels. Licence templates are found through their rarest
words: a document's words are looked up in an index of template positions, hits
that agree on where the template would start are counted, and a template's key
phrases must be present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import written
from candlewick.llm.text_columns import as_spaced, count_of, spaced_words, word_count

#: Phrases that label a text on their own.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, notice text and phrases that must be present, in lower-case words.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2")),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     ("permission is hereby granted",)),
    ("mit", "released under the mit license", ("mit license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ("source and binary forms",)),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license", "version 3")),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license", "version 2")),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc",)),
)
#: Template words too common in any English text to be worth looking up.
COMMON = ("a", "and", "any", "are", "by", "in", "is", "of", "or", "the", "this", "to", "use", "with", "0", "2", "3", "4", "v")


def _words_before(spaced: Column, phrase: str) -> Column:
    return word_count(F.substring_index(spaced, phrase, 1))


def licence_notices(docs: DataFrame, rare_words: int = 4, min_share: float = 0.75) -> DataFrame:
    """Licence labels of each document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``docs`` needs ``doc_id, text``; other columns are ignored. ``n_base`` counts
    the places of all base phrases, ``first_word`` and ``last_word`` are the first
    and last word (from 0) where one starts, null if none does. ``labels`` adds
    each template of which at least ``min_share`` of the ``rare_words`` rarest
    words (by document frequency in ``docs``) stand where they should, and whose
    key phrases are present; ``score`` is the largest such share, 1 for a base
    phrase, else 0. A null or empty text has no words and no labels; repeated
    rows are judged alike and all kept.
    """
    wanted = sorted({w for _, notice, _ in TEMPLATES for w in notice.split()} - set(COMMON))
    s, base = F.col("spaced"), {as_spaced(p): (label, len(p.split())) for p, label in PHRASES.items()}
    keys = sorted({as_spaced(k) for _, _, ks in TEMPLATES for k in ks})
    any_wanted = "|".join(wanted)
    spaced = docs.select("doc_id", spaced_words(F.col("text").cast("string")).alias("spaced"))
    places = F.when(s.rlike(f" (?:{any_wanted}) "), F.filter(
        F.transform(F.split(F.trim(s), "  "), lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda x: x["word"].isin(wanted)))
    first = [F.when(s.contains(p), _words_before(s, p)) for p in base]
    last = [F.when(s.contains(p), F.col("n_words") - size - word_count(F.substring_index(s, p, -1)))
            for p, (_, size) in base.items()]
    found = spaced.withColumn("n_words", word_count(s)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        sum((count_of(s, p) for p in base), F.lit(0)).cast("long").alias("n_base"),
        F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"),
        F.array_compact(F.array(*(F.when(s.contains(p), label) for p, (label, _) in base.items()))).alias("base"),
        F.array_compact(F.array(*(F.when(s.contains(k), k) for k in keys))).alias("keys"), places.alias("places"))
    found = written(found, "licence-words")

    spark = docs.sparkSession
    postings = spark.createDataFrame(
        [(t, label, w, i, [as_spaced(k) for k in ks]) for t, (label, notice, ks) in enumerate(TEMPLATES)
         for i, w in enumerate(notice.split()) if w not in COMMON],
        "template int, label string, word string, template_at int, needs array<string>")
    hits = found.select("row", "keys", F.explode("places").alias("hit")).select("row", "keys", "hit.word", "hit.at")
    seen = hits.groupBy("word").agg(F.count_distinct("row").alias("documents"))
    rank = F.row_number().over(Window.partitionBy("template").orderBy(F.coalesce("documents", F.lit(0)), "template_at"))
    rare = postings.join(seen, "word", "left").withColumn("rank", rank).where(F.col("rank") <= rare_words)
    rare = rare.withColumn("size", F.count("*").over(Window.partitionBy("template")))
    matched = (
        hits.join(F.broadcast(rare), "word")  # at most rare_words rows for each template
        .groupBy("row", "keys", "label", "needs", "size", (F.col("at") - F.col("template_at")).alias("start"))
        .agg(F.count_distinct("template_at").alias("agree"))
        .withColumn("share", F.col("agree") / F.col("size"))
        .where((F.col("share") >= min_share) & (F.size(F.array_except("needs", "keys")) == 0))
        .groupBy("row").agg(F.collect_set("label").alias("templates"), F.max("share").alias("share"))
    )
    labels = F.array_distinct(F.concat("base", F.coalesce("templates", F.array().cast("array<string>"))))
    return found.join(matched, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
