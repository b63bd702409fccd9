"""Reading corpus tables, and storing intermediate results on shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import shared_dir

# Rows handed to a Python worker at a time. Texts can be long, so a batch of the
# default 10,000 rows could outgrow a worker's memory.
ROWS_PER_BATCH = 256


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder on any storage that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run below the session's shared folder."""
    return f"{shared_dir(spark)}/marketlens-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read back.

    The written copy cuts the lineage, so executors lost later never repeat the
    work above it, and several readers see the same rows.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of bounded size, and let them find this library."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    workers = spark.sparkContext.environment
    paths = [p for p in workers.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        workers["PYTHONPATH"] = os.pathsep.join([*paths, home])


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
