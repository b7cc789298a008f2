"""Turn raw documents into packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before kept.  Each result is written as Parquet and read again, so a lost
executor never costs more than the stage at work.  All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import benchmark_leaks, packing, personal_data, similar_hashes, toxicity
from contrail.llm.jobs import tokenizer_path
from contrail.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.3."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.score_column(model, F.col("text")) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within four bits: the one with the smallest id."""
    return similar_hashes.without_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew where the text has changed."""
    clean = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048: one row per piece with its place."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
