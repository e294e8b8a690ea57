"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the stored tables. ``run`` writes every stage's result to the shared
work folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.decontamination import benchmark_hits, is_contaminated
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.packing import pack_documents, packing_input
from candlewick.llm.secret_scan import redact_secrets
from candlewick.llm.storage import read_corpus, written
from candlewick.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those with one of ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not more likely toxic than not."""
    return _without(docs, toxicity_scores(docs, read_corpus(spark, data_dir, "labels")).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't give benchmark questions or answers away."""
    return _without(docs, benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark")).where(is_contaminated()))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their text replaced by a mark."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document in fixed-size training sequences."""
    return pack_documents(packing_input(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
