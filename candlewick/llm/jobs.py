"""Corpus jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import (
    decontamination,
    license_scan,
    near_duplicates as near_duplicate_join,
    packing,
    phrases,
    quality_filter,
    repeated_spans,
    secret_scan,
    source_mix,
    token_records,
    toxicity,
    url_filter,
    vector_codes,
)
from candlewick.llm.storage import new_folder, read_corpus


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.url_verdicts(read_corpus(spark, data_dir, "pages"), read_corpus(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in fixed-size training sequences."""
    return packing.pack_documents(packing.packing_input_with_near_copies(read_corpus(spark, data_dir, "documents")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_report(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_scan.secret_report(read_corpus(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of each document."""
    return license_scan.licence_notices(read_corpus(spark, data_dir, "documents"))


def token_ledger(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents into record files and account for what the files hold.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark, "token-records")
    token_records.write_token_records(read_corpus(spark, data_dir, "documents"), folder, path)
    return token_records.token_ledger(token_records.read_token_records(spark, folder))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, score and verdict of each document."""
    return quality_filter.quality_report(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.contamination_report(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_join.near_duplicates(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that repeat in the corpus are gone."""
    return repeated_spans.removal_report(read_corpus(spark, data_dir, "documents"))


def vector_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding compressed to sixteen bytes, with what that loses."""
    return vector_codes.compression_report(read_corpus(spark, data_dir, "embeddings"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_corpus(spark, data_dir, "documents"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return source_mix.mix_report(read_corpus(spark, data_dir, "documents"))
