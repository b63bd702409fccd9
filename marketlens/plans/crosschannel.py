"""Reports that set ad spend against what visitors did on the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.events import event_date, event_param, session_key
from marketlens.functions.numeric import ratio
from marketlens.functions.urls import utm_campaign
from marketlens.operators import ads as ops
from marketlens.sources.tables import load

# Web revenue is summed as decimals so results do not depend on summation order.
_AMOUNT = "decimal(20,6)"


def _web_side(events: DataFrame, keys: dict) -> DataFrame:
    is_start = F.col("event_name") == "session_start"
    is_purchase = F.col("event_name") == "purchase"
    flat = events.select(*[c.alias(n) for n, c in keys.items()], "event_name",
                         session_key().alias("_key"),
                         F.col("ecommerce.purchase_revenue").cast(_AMOUNT).alias("_rev"))
    return flat.groupBy(*keys).agg(
        F.count_distinct(F.when(is_start, F.col("_key"))).alias("sessions"),
        F.count(F.when(is_purchase, 1)).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("_rev"))).alias("revenue"))


def ads_web_daily_overview(spark: SparkSession, root: str) -> DataFrame:
    """Daily ad spend and clicks of both channels next to web sessions, purchases and revenue."""
    fb, google, events = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily",
                              "web_events")
    ad = (ops.stack_channels(fb, google).groupBy(F.col("ad_date").alias("day"))
          .agg(F.sum("spend").alias("ad_spend"), F.sum("clicks").alias("ad_clicks")))
    web = _web_side(events, {"day": event_date()})
    j = ad.join(web, "day", "full")
    return j.select("day",
                    F.coalesce("ad_spend", F.lit(0)).cast("bigint").alias("ad_spend"),
                    F.coalesce("ad_clicks", F.lit(0)).cast("bigint").alias("ad_clicks"),
                    F.coalesce("sessions", F.lit(0)).alias("web_sessions"),
                    F.coalesce("purchases", F.lit(0)).alias("purchases"),
                    F.coalesce("revenue", F.lit(0)).cast("double").alias("web_revenue"))


def ads_web_campaign_return(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ad spend per UTM campaign against sessions, purchases and revenue of visitors it acquired.

    Spend is in minor currency units, so ``roas = revenue * 100 / ad_spend``.
    """
    fb, google, events = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily",
                              "web_events")
    ad = (ops.stack_channels(fb, google)
          .select(ops.ad_month().alias("month"),
                  utm_campaign("url_parameters", True).alias("campaign"), "spend")
          .where(F.col("campaign").isNotNull())
          .groupBy("month", "campaign").agg(F.sum("spend").alias("ad_spend")))
    web = _web_side(events, {"month": F.trunc(event_date(), "month"),
                             "campaign": F.lower(F.col("traffic_source.name"))})
    web = web.where(F.col("campaign").isNotNull())
    j = ad.join(web, ["month", "campaign"], "full")
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast(_AMOUNT))
    spend = F.coalesce(F.col("ad_spend"), F.lit(0))
    roas = ratio(rev, spend, 4, scale=100, num_type="decimal(28,6)", den_type="decimal(20,0)")
    return j.select("month", "campaign", spend.cast("bigint").alias("ad_spend"),
                    F.coalesce("sessions", F.lit(0)).alias("sessions"),
                    F.coalesce("purchases", F.lit(0)).alias("purchases"),
                    rev.cast("double").alias("revenue"),
                    F.when(spend != 0, roas).alias("roas"))


def web_utm_session_match(spark: SparkSession, root: str) -> DataFrame:
    """Per day: web sessions, those carrying a campaign, and those whose campaign had ad spend that day.

    A session's campaign is the lower-cased ``campaign`` parameter of its
    earliest session_start; it matches when either ad channel has a row with
    positive spend that day whose decoded UTM campaign is the same text. The
    ad side is reduced to distinct (day, campaign) pairs before the join.
    """
    fb, google, events = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily",
                              "web_events")
    paid = (ops.stack_channels(fb, google).where(F.col("spend") > 0)
            .select(F.col("ad_date").alias("day"),
                    utm_campaign("url_parameters", True).alias("campaign"))
            .where(F.col("campaign").isNotNull()).distinct()
            .withColumn("_paid", F.lit(True)))
    is_start = F.col("event_name") == "session_start"
    starts = (events.where(is_start)
              .select(session_key().alias("_key"), "event_timestamp",
                      F.lower(event_param("campaign", "string_value")).alias("_c"))
              .where(F.col("_key").isNotNull()))
    first = F.min(F.struct("event_timestamp", F.col("_c").isNull(), "_c"))
    sessions = starts.groupBy("_key").agg(first.alias("_f")).select(
        event_date(F.col("_f.event_timestamp")).alias("day"), F.col("_f._c").alias("campaign"))
    # Counted first: most sessions of a day have no campaign and would share one join key.
    counted = sessions.groupBy("day", "campaign").agg(F.count(F.lit(1)).alias("_n"))
    j = counted.join(paid, ["day", "campaign"], "left")

    def total(condition):
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    g = j.groupBy("day").agg(
        F.sum("_n").alias("sessions"),
        total(F.col("campaign").isNotNull()).alias("sessions_with_campaign"),
        total(F.col("_paid")).alias("paid_campaign_sessions"))
    return g.withColumn("paid_share", ratio("paid_campaign_sessions", "sessions", 4))
