"""Reports on planned and actual ad budgets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.urls import utm_campaign
from marketlens.operators import ads as ops
from marketlens.operators.level_shifts import period_starts
from marketlens.operators.similarity import letters_and_digits, most_similar
from marketlens.sources.tables import load

SHIFTS_DDL = "channel string, campaign_ref string, shift_date date, mean_before double, mean_after double"


def ads_spend_level_shifts(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    """Dates on which a campaign's daily spend moved to a lasting new level, such as a raised budget.

    A task gets one campaign's days at a time, never more than the calendar has.
    """
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")

    def shifts(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        first = min(days["ad_date"])
        place = np.array([(d - first).days for d in days["ad_date"]])
        spend = np.zeros(place.max() + 1)
        spend[place] = days["daily_spend"]
        starts = period_starts(spend, min_days)
        means = [part.mean() for part in np.split(spend, starts[1:])]
        dates = pd.Series([first + dt.timedelta(days=s) for s in starts[1:]], dtype=object)
        return pd.DataFrame({"channel": key[0], "campaign_ref": key[1], "shift_date": dates,
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return ops.daily_spend(fb, google).groupBy("channel", "campaign_ref").applyInPandas(shifts, SHIFTS_DDL)


def ads_plan_vs_actual(spark: SparkSession, root: str, min_similarity: float = 0.35) -> DataFrame:
    """Planned against actual spend per campaign and month, although plans name campaigns by hand.

    Each name in the plan counts for the most similar campaign that any ad link names.
    """
    plan, fb, google = load(spark, root, "campaign_plan", "facebook_ads_basic_daily", "google_ads_basic_daily")
    links = ops.unify_channels(fb, google, ["ad_date", "spend", "url_parameters"])
    actual = (links.groupBy(F.trunc("ad_date", "month").alias("month"),
                            letters_and_digits(utm_campaign("url_parameters")).alias("campaign"))
              .agg(F.lit(0).cast("long").alias("plan_lines"), F.lit(0).cast("long").alias("planned_spend"),
                   F.sum("spend").alias("actual_spend")))
    typed = (plan.groupBy(F.trunc("plan_month", "month").alias("month"),
                          letters_and_digits(F.col("campaign")).alias("text"))
             .agg(F.count(F.lit(1)).alias("plan_lines"), F.sum("planned_spend").alias("planned_spend")))
    names = lambda df, column: df.select(F.col(column).alias("text")).dropna().distinct()
    matches = most_similar(names(typed, "text"), names(actual, "campaign"), min_similarity)
    planned = typed.join(matches, "text", "left").select(
        "month", F.col("match").alias("campaign"), "plan_lines", "planned_spend",
        F.lit(0).cast("long").alias("actual_spend"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return planned.unionByName(actual).groupBy("month", "campaign").agg(
        total("plan_lines"), total("planned_spend"), total("actual_spend"))
