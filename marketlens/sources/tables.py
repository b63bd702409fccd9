"""Readers for the input tables.

Every table is addressed by name below a root folder and read with its
declared schema. The web export is one logical table over daily shards; a
shard range becomes a plain predicate on ``table_suffix`` so that Spark prunes
partitions (when the export is laid out as ``table_suffix=yyyyMMdd`` folders)
or pushes the filter into the Parquet row-group statistics (single file).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import fs
from marketlens.sources.schemas import SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: ``<name>/`` if only that exists, else
    ``<name>.parquet``. Any storage that Spark reads will do."""
    single, folder = os.path.join(root, f"{name}.parquet"), os.path.join(root, name)
    return folder if not fs.exists(spark, single) and fs.exists(spark, folder) else single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order given."""
    return [read_table(spark, root, n) for n in names]


def shard_range(start: str | None, end: str | None) -> Column:
    """Predicate for an inclusive ``table_suffix`` range (text order); open ends allowed."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("table_suffix") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("table_suffix") <= F.lit(end))
    return cond


def scan_shards(events: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep the shards whose suffix lies in ``[start, end]``."""
    if start is None and end is None:
        return events
    return events.where(shard_range(start, end))
