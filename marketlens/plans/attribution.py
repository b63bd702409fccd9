"""Channel attribution of web purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.events import event_date, event_param, event_ts, session_key
from marketlens.operators.markov import path_transitions, removal_effects
from marketlens.sources.tables import read_table

NO_CHANNEL = "(none)"
# Pairs of channels that follow each other; the matrix over them is solved on the driver.
MAX_TRANSITIONS = 1_000_000
# A square matrix of so many channels takes 200 MB, and solving it a few times that.
MAX_CHANNELS = 5_000


def session_channels(events: DataFrame) -> DataFrame:
    """One row per session key: visitor, earliest event time, channel and purchase flag.

    The channel is the ``medium`` parameter of the session's earliest
    session_start event, ``(none)`` when it has none or no start.
    """
    is_start = F.col("event_name") == "session_start"
    medium = event_param("medium", "string_value")
    flat = (events.select("user_pseudo_id", "event_timestamp", "event_name",
                          session_key().alias("session_key"),
                          F.when(is_start, F.struct(F.col("event_timestamp").alias("t"),
                                                    medium.isNull().alias("n"),
                                                    medium.alias("m"))).alias("_start"))
            .where(F.col("session_key").isNotNull()))
    return flat.groupBy("user_pseudo_id", "session_key").agg(
        F.min("event_timestamp").alias("ts"),
        F.coalesce(F.min("_start")["m"], F.lit(NO_CHANNEL)).alias("channel"),
        F.max(F.when(F.col("event_name") == "purchase", 1).otherwise(0)).alias("converted"))


def web_markov_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchase credit per session channel from a first-order Markov chain, by removal effect.

    Fails with a ValueError, before solving anything, where the channels are too many.
    """
    sessions = session_channels(read_table(spark, root, "web_events"))
    transitions = path_transitions(sessions, "user_pseudo_id", ["ts", "session_key"])
    rows = transitions.limit(MAX_TRANSITIONS + 1).collect()
    # Every channel is left at least once: for the next one, or for the end of its path.
    if len(rows) > MAX_TRANSITIONS or len({r["src"] for r in rows}) > MAX_CHANNELS + 1:
        raise ValueError("too many channels to attribute; group them first")
    counts = {(r["src"], r["dst"]): r["n"] for r in rows}
    converted = sum(n for (_, d), n in counts.items() if d == "conversion")
    effects = removal_effects(counts)
    total = sum(effects.values())
    rows = [(c, e, converted * e / total if total else 0.0) for c, e in sorted(effects.items())]
    return spark.createDataFrame(
        rows, "channel string, removal_effect double, attributed_conversions double")


def last_touch(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Each purchase with the visitor's latest touch that is not after it.

    Both have one row per ``user_pseudo_id`` and ``event_timestamp``; ``touches`` also has
    ``campaign``. Adds ``campaign`` and ``touch_at``, NULL without an earlier touch.

    Touches of the purchase's own day are found among that day's rows, and those of earlier
    days from the last touch of each day. So a visitor with very many events is spread over
    as many tasks as there are days.
    """
    touch = F.struct(F.col("event_timestamp").alias("at"), "campaign")
    rows = purchases.withColumn("is_purchase", F.lit(True)).unionByName(
        touches.select("user_pseudo_id", "event_timestamp", F.lit(False).alias("is_purchase"),
                       touch.alias("touch")), allowMissingColumns=True).withColumn("day", event_date())
    # At equal times a touch comes first.
    that_day = Window.partitionBy("user_pseudo_id", "day").orderBy("event_timestamp", "is_purchase")
    found = rows.withColumn("own", F.last("touch", ignorenulls=True).over(that_day))
    days = rows.groupBy("user_pseudo_id", "day").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_pseudo_id", "day", F.last("touch", ignorenulls=True).over(earlier).alias("carried"))
    best = F.coalesce("own", "carried")
    return (found.where("is_purchase").join(days, ["user_pseudo_id", "day"])
            .select(*purchases.columns, best["campaign"].alias("campaign"), best["at"].alias("touch_at")))


def web_purchase_last_campaign(spark: SparkSession, root: str, lookback_days: int = 30) -> DataFrame:
    """Credit each purchase to the last campaign that brought the visitor in the days before it."""
    events = read_table(spark, root, "web_events")
    by_time = ["user_pseudo_id", "event_timestamp"]
    purchases = (events.where(F.col("event_name") == "purchase").groupBy(*by_time)
                 .agg(F.max("ecommerce.purchase_revenue").alias("revenue")))
    campaign = event_param("campaign", "string_value")
    # Names in brackets, such as '(direct)' or '<Other>', stand for no campaign.
    touches = (events.where(F.col("event_name") == "session_start").select(*by_time, campaign.alias("name"))
               .where((F.col("name") != "") & ~F.col("name").startswith("(") & ~F.col("name").startswith("<"))
               .groupBy(*by_time).agg(F.min(F.lower("name")).alias("campaign")))
    recent = F.col("event_timestamp") - F.col("touch_at") <= lookback_days * 86_400_000_000
    return last_touch(purchases, touches).select(
        "user_pseudo_id", event_ts().alias("purchase_ts"), "revenue",
        F.when(recent, F.col("campaign")).alias("campaign"),
        F.when(recent, event_ts("touch_at")).alias("touch_ts"))
