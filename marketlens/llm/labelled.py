"""Labelled documents: which of them a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many, by a checksum of its id, is held out to measure accuracy.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the documents to learn from."""
    label = F.col(column).cast("int")
    return (labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & label.isin(0, 1))
            .groupBy("doc_id").agg(F.max(label).alias("label")))
