"""The operators with production parameters: each job takes ``(spark, data_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import (
    benchmark_leaks,
    packing,
    personal_data,
    phrases,
    quality,
    repeated_passages,
    secret_scan,
    similar_hashes,
    term_match,
    toxicity,
    web_archive,
)
from contrail.session import read_table, run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term fingerprints of every document and of an edited copy."""
    return term_match.fingerprint_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = run_dir(spark, "web_archive")
    index = web_archive.write_archives(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archives(index, folder)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.scan_personal_data(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles and the group of those within four bits."""
    return similar_hashes.group_near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they hold."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def passages_shared_by_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty or more words that occur in several documents."""
    return repeated_passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"), least=100, top=2000)
