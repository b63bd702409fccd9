"""Reports kept current while their input arrives as a stream.

The tables are followed file by file, so an export that adds shard folders is read
shard by shard. Each report's final state equals its batch computation over the whole
input, whatever the order or grouping of micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.events import event_date, session_key
from marketlens.operators import web as wops
from marketlens.plans.web import DEFAULT_END, DEFAULT_START
from marketlens.session import job_dir
from marketlens.sources import fs
from marketlens.sources.schemas import DDL
from marketlens.sources.tables import shard_range, table_path
from marketlens.streaming.incremental import run_incremental


def _file_stream(spark: SparkSession, root: str, name: str, files_per_batch: int) -> DataFrame:
    """Stream the files of a table in the order in which they were written.

    A table stored as a folder, with or without partitions, is followed as files arrive
    in it; every row of every file is read once.
    """
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(DDL[name]).option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and fs.is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _event_stream(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    """Stream the event export, whatever its shards are called."""
    return _file_stream(spark, root, "web_events", files_per_batch).withColumn(
        "event_date", event_date())


def event_count_partial(batch: DataFrame) -> DataFrame:
    """Per batch: events per day, event name and visitor."""
    return (batch.groupBy("event_date", "event_name", "user_pseudo_id")
            .agg(F.count(F.lit(1)).alias("n")))


def event_count_result(partials: DataFrame) -> DataFrame:
    """Events and distinct visitors per day and event name from stored partials."""
    return (partials.groupBy("event_date", "event_name")
            .agg(F.sum("n").cast("bigint").alias("events"),
                 F.count_distinct("user_pseudo_id").alias("users")))


def web_stream_event_counts(spark: SparkSession, root: str, files_per_batch: int = 64,
                            store: str | None = None) -> DataFrame:
    """Event and visitor counts per day and event name, maintained as export shards arrive."""
    store = store or job_dir(spark, "web_stream_event_counts", root)
    stream = _event_stream(spark, root, files_per_batch)
    out = run_incremental(spark, stream, store, "event_date", event_count_partial,
                          event_count_result)
    return out.select("event_date", "event_name", "events", "users")


def web_stream_channel_funnel(spark: SparkSession, root: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, files_per_batch: int = 64,
                              store: str | None = None) -> DataFrame:
    """The daily channel funnel, maintained as new export shards arrive; late events update their own day."""
    store = store or job_dir(spark, f"web_stream_channel_funnel-{start}-{end}", root)
    stream = (_event_stream(spark, root, files_per_batch)
              .where(shard_range(start, end) & F.col("event_name").isin(*wops.FUNNEL_STEPS)))
    dims = ["source", "medium", "campaign"]

    def partial(batch):
        flat = batch.select("event_date", F.col("traffic_source.source").alias("source"),
                            F.col("traffic_source.medium").alias("medium"),
                            F.col("traffic_source.name").alias("campaign"), "event_name",
                            session_key().alias("session_key"))
        flags = [F.max(F.when(F.col("event_name") == s, 1).otherwise(0)).alias(f"_has_{s}")
                 for s in wops.FUNNEL_STEPS]
        return flat.groupBy("event_date", *dims, "session_key").agg(*flags)

    def result(p):
        per_session = p.groupBy("event_date", *dims, "session_key").agg(
            *[F.max(f"_has_{s}").alias(f"_has_{s}") for s in wops.FUNNEL_STEPS])
        known = F.col("session_key").isNotNull()
        t = per_session.groupBy("event_date", *dims).agg(
            F.count("session_key").alias("total_user_session_id"),
            *[F.sum(F.when(known, F.col(f"_has_{s}")).otherwise(0)).alias(f"_n_{s}")
              for s in wops.FUNNEL_STEPS])
        return t.select(
            "event_date", *dims, "total_user_session_id",
            wops.visit_rate("_n_add_to_cart", "_n_session_start").alias("visit_to_cart"),
            wops.visit_rate("_n_begin_checkout", "_n_session_start").alias("visit_to_checkout"),
            wops.visit_rate("_n_purchase", "_n_session_start").alias("visit_to_purchase"))

    out = run_incremental(spark, stream, store, "event_date", partial, result)
    return out.select("event_date", *dims, "total_user_session_id", "visit_to_cart",
                      "visit_to_checkout", "visit_to_purchase")


def payment_partial(batch: DataFrame) -> DataFrame:
    """Per batch: revenue and payment rows per month, game and payer."""
    return (batch.withColumn("payment_month", F.trunc("payment_date", "month"))
            .groupBy("payment_month", "game_name", "user_id")
            .agg(F.sum("revenue_amount_usd").cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("payments")))


def payment_result(partials: DataFrame) -> DataFrame:
    """Revenue, payments and distinct payers per month and game from stored partials."""
    return partials.groupBy("payment_month", "game_name").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.sum("payments").cast("bigint").alias("payments"),
        F.count_distinct("user_id").alias("payers"))


def revenue_stream_mrr(spark: SparkSession, root: str, files_per_batch: int = 1,
                       store: str | None = None) -> DataFrame:
    """Monthly revenue, payments and payers per game, maintained as payments arrive.

    A payment arriving after later months have been reported updates its own
    month: only the months present in a batch are recomputed.
    """
    store = store or job_dir(spark, "revenue_stream_mrr", root)
    stream = _file_stream(spark, root, "games_payments", files_per_batch)
    out = run_incremental(spark, stream, store, "payment_month", payment_partial,
                          payment_result)
    return out.select("game_name", "payment_month", "revenue", "payments", "payers")
