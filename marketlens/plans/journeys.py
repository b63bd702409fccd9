"""Reports on the ways that visitors take through the shop."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.plans.web import page_views
from marketlens.sources.tables import read_table

NO_LIMIT = 2**31 - 1


def section_journeys(views: DataFrame) -> DataFrame:
    """Per session the shop sections of its page views in order, as ``sequence`` of single items.

    A section is the first part of a page path; views that stay in one count once.
    """
    order = Window.partitionBy("user_pseudo_id", "sid").orderBy("event_timestamp", "section")
    moves = (views.withColumn("section", F.substring_index("page_path", "/", 2))
             .withColumn("before", F.lag("section").over(order))
             .where(~F.col("section").eqNullSafe(F.col("before"))))
    steps = F.sort_array(F.collect_list(F.struct("event_timestamp", "section")))
    return (moves.groupBy("user_pseudo_id", "sid").agg(steps.alias("steps"))
            .select(F.transform("steps", lambda s: F.array(s["section"])).alias("sequence")))


def web_frequent_paths(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Journeys through the shop's sections, of any length, that many sessions share.

    A session shares a path whose sections it visits in that order, with any others between.
    """
    journeys = section_journeys(page_views(read_table(spark, root, "web_events"))).cache()
    sessions = journeys.count()
    if not sessions:
        return spark.createDataFrame([], "path string, sessions bigint, share double")
    # Half a session less than needed, so that no rounding moves the border.
    least = max(1, math.ceil(Fraction(str(min_share)) * sessions))
    found = PrefixSpan(minSupport=(least - 0.5) / sessions,
                       maxPatternLength=NO_LIMIT).findFrequentSequentialPatterns(journeys)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.col("freq").alias("sessions"),
        ratio("freq", F.lit(sessions), 4).alias("share"))
