"""Cleaning a corpus for training: each stage works on what the one before kept.

``STAGES`` lists the stages in order. Each takes the session, the documents that are
left and the folder of the corpus tables, and returns documents in the same columns;
the last returns the packed sequences. ``run`` applies them all, each stage's result
being stored on shared storage before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, near_duplicates, packing, secrets, toxicity
from marketlens.llm.tables import corpus_table, new_folder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the nearest labelled examples don't call toxic."""
    return toxicity.without_toxic(docs, corpus_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_benchmark(docs, corpus_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    scanned = secrets.scan_secrets(docs, new_folder(spark, "secret-ledger"))
    clean = secrets.redact_secrets(scanned)
    length = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents' token ids, with their place in sequences of 4096."""
    return packing.pack_pieces(packing.token_pieces(docs, packing.read_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus, cleaned and packed."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
