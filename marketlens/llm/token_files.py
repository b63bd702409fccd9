"""Token ids of documents in ORC files, in the order of the documents' ids.

ORC writes numbers as runs (equal, rising or packed into as few bits as they need), in
stripes that several tasks can read at once. Least and greatest values for every few
documents and a Bloom filter on their ids let a reader that looks for some documents
skip the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlens.llm.encoding import SpacedEncoder, read_tokenizer
from marketlens.llm.tables import corpus_table, new_folder, prepare_workers

END_OF_DOCUMENT = 0
#: ``start`` counts the ids before a document in its part; parts follow each other.
FILE_SCHEMA = "part int, doc_id long, start long, n_tokens int, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
}


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> SpacedEncoder:
    return SpacedEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str,
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of all documents to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty. Each document ends with ``end_id``, so an empty one has one id. Documents
    without an id come first, and rows that share an id follow each other. The tokenizer
    must be a byte-level one.
    """
    prepare_workers(docs.sparkSession)
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(tokenizer_json), 0
        for batch in batches:
            coded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 + 1 for ids in coded)])
            flat = np.frombuffer(end.join([*coded, b""]), "<i4")
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(written + ends[:-1]),
                 pa.array(np.diff(ends), pa.int32()), ids],
                ["doc_id", "start", "n_tokens", "ids"])
            written += int(ends[-1])

    size = F.octet_length("text")  # spreads rows that share an id
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id", size).sortWithinPartitions("doc_id", size))
    coded = ordered.mapInArrow(encode, "doc_id long, start long, n_tokens int, ids array<int>")
    (coded.select(F.spark_partition_id().alias("part"), "*")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str,
                     doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files, all or those with the given ids.

    Returns ``doc_id``, ``start`` (the ids of all documents before it in the folder),
    ``n_tokens`` and ``ids``.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, so small enough for every task.
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    wanted = files if doc_ids is None else files.where(F.col("doc_id").isin(doc_ids))
    return wanted.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


@F.pandas_udf(LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """CRC-32 of the ids as little-endian 32-bit numbers."""
    return pd.Series([zlib.crc32(np.asarray(row, "<i4").tobytes()) for row in ids], dtype="int64")


def token_file_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written to token files and read back: their place and a checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), path,
                      read_tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32"))
