"""Corpus jobs over a folder of tables: each applies one operator to all documents.

Every job takes the session and the folder that holds ``<table>.parquet``. Jobs that
need a tokenizer take the folder of its file, by default that of ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm import bpe, credentials, decontamination, language_model, line_dedup, mixture, near_duplicates, piece_counts, quality, repetition, token_files
from quoteflow.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or else in that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under a model learnt from the others."""
    return language_model.language_model_scores(_table(spark, tables_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line."""
    return line_dedup.dedupe_lines(_table(spark, tables_dir, "documents"))


def measure_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much, with the measures behind it."""
    return repetition.repetition_rules(_table(spark, tables_dir, "documents"))


def write_token_ids(spark: SparkSession, tables_dir: str, folder: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as coded token ids to ``folder``, and read back where each one starts."""
    folder = folder or new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), folder)
    return token_files.token_index(spark, folder)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document's text is of good quality."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def count_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many greedy word pieces each document has."""
    return piece_counts.piece_counts(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def encode_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of byte-level ids, with digests of the ids and of the text decoded from them."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return credentials.secret_digests(_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """How many words of each document a training mix takes, when the sources weigh ``weights`` in turn."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixture.mix(documents, mixture.repeated_weights(documents, list(weights)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
