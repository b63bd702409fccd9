"""Small file-system operations through Spark's Hadoop client.

Using the JVM's Hadoop ``FileSystem`` keeps markers and listings working on
any storage Spark can write to (HDFS, object stores, local disk).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one that exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(source)).decode()
    finally:
        source.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; fails if it exists."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    fs, p = _fs(spark, path)
    if fs.exists(p) or not fs.rename(_fs(spark, draft)[1], p):
        raise FileExistsError(f"{path} was written by another job")
