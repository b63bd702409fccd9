"""Distinct visitors of any range of days, from one small stored summary per day and medium.

Distinct counts of days can't be added up, as visitors come back. Sketches can be merged:
each day's visitors are reduced once to a sketch of at most a few kilobytes, and the
sketches of a range give its number of visitors without another look at the events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.events import event_date
from marketlens.session import job_dir
from marketlens.sources.sinks import replace_partitions
from marketlens.sources.tables import read_table

#: Sketches of 2**14 cells have a standard error of 0.8%.
SKETCH_LOG2_CELLS = 14
SUMMARY_DDL = "medium STRING, events BIGINT, visitors BINARY, event_date DATE"


def store_visitor_summaries(events: DataFrame, store: str) -> None:
    """Write the summaries of all days in ``events``, replacing those of the same days."""
    summaries = events.groupBy(event_date().alias("event_date"), F.col("traffic_source.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("user_pseudo_id", SKETCH_LOG2_CELLS).alias("visitors"))
    replace_partitions(summaries, store, ["event_date"])


def read_visitor_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY_DDL).parquet(store)


def visitors_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Visitors and events per medium for each of ``ranges`` (``first_date``, ``last_date``)."""
    days = ranges.withColumn("event_date", F.explode(F.sequence("first_date", "last_date")))
    return (summaries.join(days, "event_date").groupBy("first_date", "last_date", "medium")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors"),
                 F.sum("events").alias("events")))


def web_visitors_any_range(spark: SparkSession, root: str, days: tuple[int, ...] = (1, 7, 28),
                           store: str | None = None) -> DataFrame:
    """Daily, weekly and four-weekly active visitors per acquisition medium, for every last day."""
    store = os.path.join(store or job_dir(spark, "visitor-summaries", root), "summaries")
    store_visitor_summaries(read_table(spark, root, "web_events"), store)
    summaries = read_visitor_summaries(spark, store)
    calendar = summaries.agg(F.min("event_date").alias("a"), F.max("event_date").alias("b")).where("a is not null")
    ranges = (calendar.select(F.explode(F.sequence("a", "b")).alias("last_date"))
              .select("last_date", F.explode(F.array(*map(F.lit, days))).alias("days"))
              .withColumn("first_date", F.date_sub("last_date", F.col("days") - 1)))
    found = visitors_in_ranges(summaries, ranges.select("first_date", "last_date").distinct())
    return found.select("last_date", (F.date_diff("last_date", "first_date") + 1).alias("days"), "medium",
                        "approx_visitors", "events")
