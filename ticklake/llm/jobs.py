"""Corpus jobs: functions of (spark, data_dir) that read the folder's tables and return a result.

Tokenizer files come from the folder that TOKENIZER_DIR names, which every
executor must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import (decontaminate, fingerprints, language_model, near_duplicates as near, page_text, passages,
                          pieces, secret_scan, source_divergence as divergence, token_records as records, toxicity)
from ticklake.session import fresh_path
from ticklake.sources import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs agree to 80 %, to keep one of each group."""
    found = near.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, which must not be trained on."""
    return decontaminate.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and the sentences behind it."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that stand in several documents."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(documents, tokenizer_file("piece_bpe_32k.model")).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return language_model.score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprint of every document, compared with an edited form and with the next document."""
    return fingerprints.edit_fingerprints(read_table(spark, data_dir, "documents"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document in binary record files; returns their index."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = records.token_records(documents, fresh_path(spark, "token-records"), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", "at", "n_bytes")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source out."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
