"""Web-analytics reports over the daily-sharded event export.

Sessions are identified by the visitor id and the session number carried in
the ``ga_session_id`` parameter. Dates are UTC calendar dates of the event
timestamp, independent of the shard an event was exported in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.events import (
    concat_key, engaged_value, event_date, event_param, event_ts, session_id, session_key)
from marketlens.functions.numeric import ratio
from marketlens.functions.stats import pearson
from marketlens.functions.urls import landing_page, page_path
from marketlens.operators import web as wops
from marketlens.operators.ranking import top_k_per_group
from marketlens.sources.tables import read_table, scan_shards

DEFAULT_START, DEFAULT_END = "20210101", "20211231"

EXTRACT_EVENTS = ["session_start", "view_promotion", "add_to_cart", "begin_checkout",
                  "add_shipping_info", "add_payment_info", "purchase"]
SESSION_FUNNEL_EVENTS = ["session_start", "view_item", "add_to_cart", "begin_checkout",
                         "add_shipping_info", "add_payment_info", "purchase"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def web_event_extract(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Flat table of funnel events in a shard range, with session id, geography, device and channel."""
    ev = scan_shards(_events(spark, root), start, end).where(
        F.col("event_name").isin(*EXTRACT_EVENTS))
    return (ev.select(event_date().alias("event_date"), "user_pseudo_id", "event_name",
                      session_id().alias("session_id"),
                      F.col("geo.country").alias("country"),
                      F.col("device.category").alias("category"),
                      F.col("traffic_source.source").alias("source"),
                      F.col("traffic_source.medium").alias("medium"),
                      F.col("traffic_source.name").alias("campaign"))
            # The later keys only let a day with many events be sorted by several tasks.
            .orderBy("event_date", "user_pseudo_id", "event_timestamp"))


def _funnel(spark: SparkSession, root: str, start: str, end: str, dims: dict) -> DataFrame:
    ev = scan_shards(_events(spark, root), start, end).where(
        F.col("event_name").isin(*wops.FUNNEL_STEPS))
    flat = ev.select(event_date().alias("event_date"),
                     *[c.alias(n) for n, c in dims.items()],
                     "event_name", session_key().alias("session_key"))
    keys = ["event_date", *dims]
    t = wops.funnel_conversion(flat, keys)
    return t.select(*keys, "total_user_session_id",
                    wops.visit_rate("_n_add_to_cart", "_n_session_start").alias("visit_to_cart"),
                    wops.visit_rate("_n_begin_checkout", "_n_session_start")
                    .alias("visit_to_checkout"),
                    wops.visit_rate("_n_purchase", "_n_session_start").alias("visit_to_purchase"))


def web_channel_funnel(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Per day and acquisition channel: sessions and conversion from start to cart, checkout, purchase."""
    return _funnel(spark, root, start, end, {
        "source": F.col("traffic_source.source"), "medium": F.col("traffic_source.medium"),
        "campaign": F.col("traffic_source.name")}).orderBy("event_date")


def web_funnel_by_device(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Session conversion to cart, checkout and purchase per day, device category and country."""
    return _funnel(spark, root, start, end, {
        "device_category": F.col("device.category"), "country": F.col("geo.country")})


def _engagement_sessions(events: DataFrame) -> DataFrame:
    """Per session key (NULL keys form one session): engaged flag, total time, purchase flag."""
    flat = events.select(session_key().alias("session_key"), "event_name",
                         engaged_value().alias("_engaged"),
                         F.coalesce(event_param("engagement_time_msec", "int_value"),
                                    F.lit(0)).alias("_time"),
                         F.col("traffic_source.source").alias("source"),
                         F.col("event_timestamp"))
    return flat.groupBy("session_key").agg(
        F.when(F.sum("_engaged") > 0, 1).otherwise(0).alias("engaged"),
        F.sum("_time").alias("total_time"),
        F.max(F.when(F.col("event_name") == "purchase", 1).otherwise(0)).alias("purchase"),
        wops.earliest("event_timestamp", "source").alias("source"))


def web_engagement_corr(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of session engagement and of total engagement time with purchase, over all sessions."""
    s = _engagement_sessions(_events(spark, root))
    return s.agg(pearson("engaged", "purchase").alias("corr_1"),
                 pearson("total_time", "purchase").alias("corr_2"))


def web_engagement_corr_joined(spark: SparkSession, root: str) -> DataFrame:
    """The engagement correlations with the purchase flag joined in from purchase events by key."""
    ev = _events(spark, root)
    s = _engagement_sessions(ev).drop("purchase")
    buyers = (ev.where(F.col("event_name") == "purchase")
              .select(session_key().alias("session_key"))
              .where(F.col("session_key").isNotNull()).distinct()
              .withColumn("_bought", F.lit(1)))
    j = s.join(buyers, "session_key", "left").withColumn(
        "purchase", F.coalesce(F.col("_bought"), F.lit(0)))
    return j.agg(pearson("engaged", "purchase").alias("corr_1"),
                 pearson("total_time", "purchase").alias("corr_2"))


def web_engagement_corr_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Engagement-to-purchase correlations computed separately per acquisition source."""
    s = _engagement_sessions(_events(spark, root))
    return s.groupBy("source").agg(F.count(F.lit(1)).alias("sessions"),
                                   pearson("engaged", "purchase").alias("corr_1"),
                                   pearson("total_time", "purchase").alias("corr_2"))


def web_session_starts(spark: SparkSession, root: str) -> DataFrame:
    """Every session start with time, geography, device, channel, page and landing page."""
    return wops.session_starts(_events(spark, root))


def web_session_events(spark: SparkSession, root: str) -> DataFrame:
    """Funnel events of each session carrying the attributes and landing page of its session start."""
    ev = _events(spark, root)
    starts = wops.session_starts(ev).select(
        "user_session_id", "country", F.col("device_category").alias("device"),
        "device_language", "operating_system", "source", "medium", "campaign",
        "landing_page_location")
    funnel = (ev.where(F.col("event_name").isin(*SESSION_FUNNEL_EVENTS))
              .select(session_key().alias("_key"), event_date().alias("event_date"),
                      "event_name", F.col("ecommerce.purchase_revenue").alias("purchase_revenue"))
              .where(F.col("_key").isNotNull()))
    j = starts.join(funnel, starts["user_session_id"] == funnel["_key"], "left")
    return j.select("event_date", "user_session_id", "event_name", "country", "device",
                    "device_language", "operating_system", "source", "medium", "campaign",
                    "purchase_revenue", "landing_page_location")


def session_table(events: DataFrame) -> DataFrame:
    """One row per (visitor, session number) with engagement, purchase and time span."""
    flat = events.select("user_pseudo_id", session_id().alias("ga_session_id"), "event_name",
                         event_ts().alias("event_ts"),
                         F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
                         *[c.alias(n) for n, c in wops.engagement_columns().items()])
    flat = flat.where(F.col("ga_session_id").isNotNull())
    m = wops.session_engagement(flat, ["user_pseudo_id", "ga_session_id"])
    return m.select("user_pseudo_id", "ga_session_id",
                    concat_key("user_pseudo_id", "ga_session_id").alias("user_session_id"),
                    "events", F.col("engaged").cast("int").alias("engaged"),
                    F.col("total_time").cast("bigint").alias("total_time"),
                    F.col("purchased").cast("int").alias("purchased"), "revenue",
                    "first_event_ts", "last_event_ts")


def web_session_engagement(spark: SparkSession, root: str) -> DataFrame:
    """One row per web session: events, engagement, total time, purchase, revenue and time span."""
    return session_table(_events(spark, root))


def event_params_flat(events: DataFrame) -> DataFrame:
    """One typed row per event with the known parameters lifted into columns."""
    ts = event_ts()
    return events.select(
        ts.alias("event_ts"), event_date().alias("event_date"), "table_suffix",
        "user_pseudo_id", "event_name",
        event_param("ga_session_id", "int_value").alias("ga_session_id"),
        event_param("ga_session_number", "int_value").alias("ga_session_number"),
        event_param("page_location", "string_value").alias("page_location"),
        event_param("engagement_time_msec", "int_value").alias("engagement_time_msec"),
        engaged_value(default=None).alias("session_engaged"),
        event_param("source", "string_value").alias("param_source"),
        event_param("medium", "string_value").alias("param_medium"),
        event_param("campaign", "string_value").alias("param_campaign"),
        event_param("value", "float_value").alias("purchase_value"),
        event_param("currency", "string_value").alias("currency"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("device.language").alias("device_language"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"))


def web_event_params_flat(spark: SparkSession, root: str) -> DataFrame:
    """One flat, typed row per event with the known event parameters lifted into columns."""
    return event_params_flat(_events(spark, root))


def web_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active visitors, sessions, events, first-time visitors and purchases."""
    ev = _events(spark, root).select(event_date().alias("event_date"), "user_pseudo_id",
                                     "event_name", session_key().alias("session_key"))
    # Visitors and session keys are reduced apart: keys of two visitors can be the same text.
    per_user = ev.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(F.col("event_name") == "first_visit", 1).otherwise(0)).alias("_fv"),
        F.count(F.when(F.col("event_name") == "purchase", 1)).alias("purchases"))
    days = per_user.groupBy("event_date").agg(
        F.count("user_pseudo_id").alias("users"), F.sum("events").alias("events"),
        F.sum("_fv").cast("bigint").alias("new_users"), F.sum("purchases").alias("purchases"))
    return _with_sessions(days, ev, "event_date").select(
        "event_date", "users", "sessions", "events", "new_users", "purchases")


def _with_sessions(groups: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add the number of distinct session keys of each group; ``groups`` has a row per ``key``."""
    sessions = (events.select(key, "session_key").distinct().groupBy(key)
                .agg(F.count("session_key").alias("sessions")).withColumnRenamed(key, "_key"))
    return groups.join(sessions, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def web_daily_users_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per day and acquisition medium (HyperLogLog++, ~1% error)."""
    ev = _events(spark, root)
    return (ev.groupBy(event_date().alias("event_date"),
                       F.col("traffic_source.medium").alias("medium"))
            .agg(F.approx_count_distinct("user_pseudo_id", rsd).alias("approx_users"),
                 F.count(F.lit(1)).alias("events")))


def web_heavy_visitors(spark: SparkSession, root: str, min_events: int = 500) -> DataFrame:
    """Visitor-days with abnormally many events, such as crawlers, with their share of the day.

    One pass: events are folded per visitor, day, event name and session
    (partial aggregation collapses a crawler's rows before the shuffle), then
    per visitor-day. The day totals have one row per day and are broadcast.
    """
    ev = _events(spark, root).select("user_pseudo_id", event_date().alias("event_date"),
                                     "event_name", session_id().alias("session_id"))
    folded = ev.groupBy("user_pseudo_id", "event_date", "event_name", "session_id").agg(
        F.count(F.lit(1)).alias("_n"))
    per_day = F.broadcast(folded.groupBy("event_date").agg(F.sum("_n").alias("_day_events")))
    visitor_days = folded.groupBy("user_pseudo_id", "event_date").agg(
        F.sum("_n").alias("events"),
        F.count_distinct("event_name").alias("event_names"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum(F.when(F.col("event_name") == "purchase", F.col("_n")).otherwise(0))
        .alias("purchases"))
    heavy = visitor_days.where(F.col("events") >= min_events)
    return heavy.join(per_day, "event_date").select(
        "user_pseudo_id", "event_date", F.col("events").cast("bigint").alias("events"),
        "event_names", "sessions", F.col("purchases").cast("bigint").alias("purchases"),
        ratio("events", "_day_events", 4).alias("day_share"))


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30,
                        bucket_minutes: int = 60) -> DataFrame:
    """Sessions rebuilt from event times: a new session starts after more than ``gap_minutes``.

    The scan over a visitor's events is split into time buckets of
    ``bucket_minutes`` so that a visitor with a huge number of events is
    processed by many tasks: each (visitor, bucket) is ordered locally, and
    the only cross-bucket information (the previous bucket's last event time
    and the session still open at its end) comes from a per-(visitor, bucket)
    summary table, far smaller than the events.
    """
    gap = gap_minutes * 60 * 1_000_000
    day_us = bucket_minutes * 60 * 1_000_000
    ev = events.select("user_pseudo_id", F.col("event_timestamp").alias("ts"), "event_name",
                       session_id().alias("ga_session_id"),
                       F.floor(F.col("event_timestamp") / F.lit(day_us)).alias("_bucket"))
    w = Window.partitionBy("user_pseudo_id", "_bucket").orderBy("ts")
    prev = F.lag("ts").over(w)
    local = ev.select("*", (prev.isNotNull() & (F.col("ts") - prev > gap)).alias("_local_open"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn("_local_start",
                             F.max(F.when(F.col("_local_open"), F.col("ts"))).over(running))
    buckets = local.groupBy("user_pseudo_id", "_bucket").agg(
        F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts"),
        F.max(F.when(F.col("_local_open"), F.col("ts"))).alias("_last_local"))
    wb = Window.partitionBy("user_pseudo_id").orderBy("_bucket")
    prev_max = F.lag("_max_ts").over(wb)
    b1 = buckets.withColumn("_first_open",
                            prev_max.isNull() | (F.col("_min_ts") - prev_max > gap))
    b2 = b1.withColumn("_last_start", F.coalesce(
        F.col("_last_local"), F.when(F.col("_first_open"), F.col("_min_ts"))))
    carried = F.last("_last_start", ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, -1))
    b3 = b2.withColumn("_entry_start", F.when(F.col("_first_open"), F.col("_min_ts"))
                       .otherwise(carried)).select("user_pseudo_id", "_bucket", "_entry_start")
    tagged = local.join(b3, ["user_pseudo_id", "_bucket"]).withColumn(
        "_start", F.coalesce(F.col("_local_start"), F.col("_entry_start")))
    s = tagged.groupBy("user_pseudo_id", "_start").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_name") == "purchase", 1)).alias("purchases"),
        F.count_distinct("ga_session_id").alias("ga_sessions"))
    return s.select("user_pseudo_id", F.timestamp_micros("_start").alias("session_start_ts"),
                    F.timestamp_micros("_end").alias("session_end_ts"), "events", "purchases",
                    "ga_sessions",
                    F.floor((F.col("_end") - F.col("_start")) / F.lit(1_000_000))
                    .cast("bigint").alias("duration_sec"))


def web_inactivity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from event times with a 30-minute inactivity gap."""
    return inactivity_sessions(_events(spark, root), gap_minutes)


def _start_sessions(events: DataFrame) -> DataFrame:
    """Per non-NULL session key: whether it has a start, its landing page and purchase flag."""
    is_start = F.col("event_name") == "session_start"
    lp = landing_page(event_param("page_location", "string_value"))
    flat = events.select(session_key().alias("session_key"), "event_name", "event_timestamp",
                         F.when(is_start, lp).alias("_lp"), is_start.alias("_is_start"))
    flat = flat.where(F.col("session_key").isNotNull())
    first_start = F.min(F.when(F.col("_is_start"), F.struct(
        F.col("event_timestamp"), F.col("_lp").isNull(), F.col("_lp"))))
    return flat.groupBy("session_key").agg(
        F.max(F.col("_is_start").cast("int")).alias("_has_start"),
        first_start["_lp"].alias("landing_page_location"),
        F.max(F.when(F.col("event_name") == "purchase", 1).otherwise(0)).alias("_purchase"))


def web_landing_page_conversion(spark: SparkSession, root: str, start: str | None = None,
                                end: str | None = None) -> DataFrame:
    """Sessions and purchase conversion per landing page in a shard range."""
    s = _start_sessions(scan_shards(_events(spark, root), start, end))
    s = s.where(F.col("_has_start") == 1)
    g = s.groupBy("landing_page_location").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_purchase").cast("bigint")
        .alias("purchase_sessions"))
    return g.withColumn("conversion", ratio("purchase_sessions", "sessions", 2, 100))


def _landings(events: DataFrame, *extra: str) -> DataFrame:
    """Per session with a start: its landing ``page_path``, ``campaign`` and purchases.

    ``extra`` names further columns of the earliest start that decide ties and are kept.
    Purchases at one time are one purchase, so repeated rows change nothing.
    """
    is_start = F.col("event_name") == "session_start"
    flat = events.where(F.col("event_name").isin("session_start", "purchase")).select(
        "user_pseudo_id", session_id().alias("sid"), "event_name", "event_timestamp",
        page_path(event_param("page_location", "string_value")).alias("page_path"),
        F.lower(event_param("campaign", "string_value")).alias("campaign"))
    names = ["page_path", *extra]
    order = [x for n in names for x in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))]
    per = flat.where(F.col("sid").isNotNull()).groupBy("user_pseudo_id", "sid").agg(
        F.min(F.when(is_start, F.struct("event_timestamp", *order))).alias("_first"),
        F.count_distinct(F.when(~is_start, F.col("event_timestamp"))).alias("purchases"))
    return per.where(F.col("_first").isNotNull()).select(
        *(F.col(f"_first.{n}").alias(n) for n in names), "purchases")


def web_landing_page_campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Purchase conversion per landing page and session campaign: which ads lead to pages that sell."""
    g = _landings(_events(spark, root), "campaign").groupBy("page_path", "campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("purchase_sessions"))
    return g.withColumn("conversion", ratio("purchase_sessions", "sessions", 2, 100))


def web_page_path_conversion(spark: SparkSession, root: str, start: str = "20200101",
                             end: str = "20201231") -> DataFrame:
    """Sessions, purchases and conversion per landing page path, whatever its link parameters."""
    g = _landings(scan_shards(_events(spark, root), start, end)).groupBy("page_path").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("purchases").alias("purchases"),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("purchase_sessions"))
    return g.withColumn("conversion", ratio("purchase_sessions", "sessions", 2, 100))


def page_views(events: DataFrame) -> DataFrame:
    """Page views of known sessions (``user_pseudo_id``, ``sid``) with time and page path."""
    return (events.where(F.col("event_name") == "page_view")
            .select("user_pseudo_id", session_id().alias("sid"), "event_timestamp",
                    page_path(event_param("page_location", "string_value")).alias("page_path"))
            .where(F.col("sid").isNotNull() & F.col("page_path").isNotNull()))


def web_page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where visitors go next from each page, and how often they leave there.

    Successive views of one page are one visit; a visit without a next page is
    the session's last.
    """
    views = page_views(_events(spark, root))
    order = Window.partitionBy("user_pseudo_id", "sid").orderBy("event_timestamp", "page_path")
    visits = (views.withColumn("_before", F.lag("page_path").over(order))
              .where(~F.col("page_path").eqNullSafe(F.col("_before")))
              .select("page_path", F.lead("page_path").over(order).alias("next_page_path")))
    moves = visits.groupBy("page_path", "next_page_path").agg(F.count(F.lit(1)).alias("moves"))
    total = F.sum("moves").over(Window.partitionBy("page_path"))
    return moves.withColumn("_visits", total).select(
        "page_path", "next_page_path", "moves", ratio("moves", "_visits", 4).alias("share"))


def web_shard_profile(spark: SparkSession, root: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Per export shard: events, visitors, sessions, purchases and late- or early-arriving events."""
    ev = scan_shards(_events(spark, root), start, end)
    shard_day = F.to_date(F.try_to_timestamp(F.col("table_suffix"), F.lit("yyyyMMdd")))
    flat = ev.select("table_suffix", "user_pseudo_id", "event_name",
                     session_key().alias("session_key"),
                     F.date_diff(shard_day, event_date()).alias("_lag"))
    per_user = flat.groupBy("table_suffix", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_name") == "purchase", 1)).alias("purchases"),
        F.count(F.when(F.col("_lag") > 0, 1)).alias("late_events"),
        F.max(F.when(F.col("_lag") > 0, F.col("_lag"))).alias("_max_lag"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("early_events"))
    shards = per_user.groupBy("table_suffix").agg(
        F.sum("events").alias("events"), F.count("user_pseudo_id").alias("users"),
        F.sum("purchases").alias("purchases"), F.sum("late_events").alias("late_events"),
        F.coalesce(F.max("_max_lag"), F.lit(0)).cast("int").alias("max_lag_days"),
        F.sum("early_events").alias("early_events"))
    return _with_sessions(shards, flat, "table_suffix").select(
        "table_suffix", "events", "users", "sessions", "purchases", "late_events", "max_lag_days",
        "early_events")


def web_param_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each event-parameter key occurs, in which value slot, and repeated within an event.

    Entries are exploded with their position; an entry is its key's first
    in the event when no earlier entry has the same key, which lets events
    be counted per key without a row id or a second grouping.
    """
    ev = _events(spark, root).select("event_name", "event_params")
    keys = F.transform("event_params", lambda p: p["key"])
    entries = ev.select("event_name", keys.alias("_keys"),
                        F.posexplode("event_params").alias("_pos", "_e"))
    key = F.col("_e.key")
    same = F.size(F.filter("_keys", lambda k: k.eqNullSafe(key)))
    first = F.coalesce(F.array_position("_keys", key) - 1 == F.col("_pos"),
                       F.col("_pos") == F.array_position(F.transform(
                           "_keys", lambda k: k.isNull()), F.lit(True)) - 1)
    v = F.col("_e.value")
    flat = entries.select("event_name", key.alias("key"), first.alias("_first"),
                          same.alias("_same"),
                          v["string_value"].isNotNull().cast("int").alias("_s"),
                          v["int_value"].isNotNull().cast("int").alias("_i"),
                          v["float_value"].isNotNull().cast("int").alias("_f"))
    return flat.groupBy("key").agg(
        F.count(F.when(F.col("_first"), 1)).alias("events_with_key"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("_s").cast("bigint").alias("string_values"),
        F.sum("_i").cast("bigint").alias("int_values"),
        F.sum("_f").cast("bigint").alias("float_values"),
        F.count(F.when((F.col("_s") + F.col("_i") + F.col("_f")) == 0, 1)).alias("empty_entries"),
        F.count(F.when(F.col("_first") & (F.col("_same") > 1), 1)).alias("repeated_in_event"),
        F.count_distinct("event_name").alias("event_names"))


def web_user_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per visitor: activity span, sessions, events, purchases, revenue and first channel."""
    ev = _events(spark, root).select(
        "user_pseudo_id", "event_timestamp", event_date().alias("event_date"), "event_name",
        session_id().alias("session_id"), F.col("ecommerce.purchase_revenue").alias("_rev"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"))
    is_purchase = F.col("event_name") == "purchase"
    first = F.min(F.struct(F.col("event_timestamp"),
                           F.col("source").isNull(), F.col("source"),
                           F.col("medium").isNull(), F.col("medium"),
                           F.col("campaign").isNull(), F.col("campaign")))
    # Stage one folds each visitor-day-session (partial aggregation before the
    # shuffle collapses a heavy visitor's events); stage two counts the
    # distinct days and sessions on those few rows per visitor.
    per_day = ev.groupBy("user_pseudo_id", "event_date", "session_id").agg(
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(is_purchase, 1)).alias("_purchases"),
        F.sum(F.when(is_purchase, F.col("_rev"))).alias("_revenue"),
        first.alias("_fc"))
    g = per_day.groupBy("user_pseudo_id").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.count_distinct("event_date").cast("int").alias("active_days"),
        F.sum("_events").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("_purchases").alias("purchases"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.min("_fc").alias("_fc"))
    return g.select("user_pseudo_id", F.timestamp_micros("_first").alias("first_event_ts"),
                    F.timestamp_micros("_last").alias("last_event_ts"), "active_days", "events",
                    "sessions", "purchases", "revenue", F.col("_fc.source").alias("source"),
                    F.col("_fc.medium").alias("medium"), F.col("_fc.campaign").alias("campaign"))


def web_purchase_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchases, buyers, revenue and average order value per acquisition channel."""
    ev = _events(spark, root).where(F.col("event_name") == "purchase")
    # Amounts are summed as decimals so that the average is an exact quotient
    # that does not depend on the order in which doubles were added.
    amount = F.col("ecommerce.purchase_revenue").cast("decimal(20,6)")
    g = ev.groupBy(event_date().alias("event_date"),
                   F.col("traffic_source.source").alias("source"),
                   F.col("traffic_source.medium").alias("medium"),
                   F.col("traffic_source.name").alias("campaign")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_pseudo_id").alias("buyers"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("_revenue"),
        F.count("ecommerce.purchase_revenue").alias("priced_purchases"))
    return g.select("event_date", "source", "medium", "campaign", "purchases", "buyers",
                    F.col("_revenue").cast("double").alias("revenue"), "priced_purchases",
                    F.when(F.col("priced_purchases") > 0,
                           ratio("_revenue", "priced_purchases", 2, num_type="decimal(28,6)",
                                 den_type="decimal(20,0)")).alias("avg_order_value"))


def web_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and repeat buyers per acquisition medium, with the repeat-purchase rate."""
    ev = _events(spark, root).select(
        "user_pseudo_id", "event_timestamp", "event_name", session_id().alias("sid"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("ecommerce.purchase_revenue").alias("_rev"))
    is_purchase = F.col("event_name") == "purchase"
    per_user = ev.groupBy("user_pseudo_id").agg(
        wops.earliest("event_timestamp", "medium").alias("medium"),
        F.count(F.when(is_purchase, 1)).alias("_purchases"),
        F.count_distinct(F.when(is_purchase, F.col("sid"))).alias("_sessions"),
        F.max(F.when(is_purchase & F.col("sid").isNull(), 1).otherwise(0)).alias("_unkeyed"),
        F.sum(F.when(is_purchase, F.col("_rev"))).alias("_rev"))
    buyers = per_user.where(F.col("_purchases") > 0).withColumn(
        "_psessions", F.col("_sessions") + F.col("_unkeyed"))
    g = buyers.groupBy("medium").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_psessions") >= 2, 1)).alias("repeat_buyers"),
        F.sum("_rev").alias("revenue"))
    return g.select("medium", "buyers", "repeat_buyers",
                    ratio("repeat_buyers", "buyers", 4).alias("repeat_rate"), "revenue")


def _session_profile(events: DataFrame) -> DataFrame:
    """Per (visitor, session number): engagement, purchase, span, and earliest-event attributes."""
    flat = events.select(
        "user_pseudo_id", session_id().alias("ga_session_id"), "event_name", "event_timestamp",
        F.col("device.category").alias("device_category"),
        F.col("traffic_source.medium").alias("medium"),
        event_param("ga_session_number", "int_value").alias("_gsn"),
        F.col("ecommerce.purchase_revenue").alias("_rev"),
        *[c.alias(n) for n, c in wops.engagement_columns().items()])
    flat = flat.where(F.col("ga_session_id").isNotNull())
    is_purchase = F.col("event_name") == "purchase"
    return flat.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"),
        F.when(F.sum("_engaged") > 0, 1).otherwise(0).alias("engaged"),
        F.sum("_time").alias("total_time"),
        F.max(F.when(is_purchase, 1).otherwise(0)).alias("purchased"),
        F.sum(F.when(is_purchase, F.col("_rev"))).alias("revenue"),
        wops.earliest("event_timestamp", "device_category").alias("device_category"),
        wops.earliest("event_timestamp", "medium").alias("medium"),
        wops.earliest("event_timestamp", "_gsn").alias("session_number"))


def web_engagement_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily engaged-session rate and average engagement time per device category."""
    s = _session_profile(_events(spark, root))
    g = s.groupBy(event_date("_first").alias("session_date"), "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("engaged").cast("bigint").alias("engaged_sessions"),
        F.sum("total_time").alias("_time"))
    return g.select("session_date", "device_category", "sessions", "engaged_sessions",
                    ratio("engaged_sessions", "sessions", 4).alias("engagement_rate"),
                    ratio("_time", F.col("sessions") * 1000, 2).alias("avg_engagement_sec"))


def web_new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion and revenue for first against returning sessions, per device category."""
    s = _session_profile(_events(spark, root))
    n = F.col("session_number")
    vtype = (F.when(n == 1, "new").when(n > 1, "returning").otherwise("unknown"))
    g = s.groupBy(vtype.alias("visitor_type"), "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchased").cast("bigint").alias("purchase_sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return g.select("visitor_type", "device_category", "sessions", "purchase_sessions",
                    ratio("purchase_sessions", "sessions", 2, 100).alias("conversion"),
                    "revenue")


def web_session_duration_quantiles(spark: SparkSession, root: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of session duration per day and device category."""
    s = _session_profile(_events(spark, root)).withColumn(
        "_dur", (F.col("_last") - F.col("_first")).cast("double") / 1e6)
    q = F.percentile_approx("_dur", [0.5, 0.9], accuracy)
    g = s.groupBy(event_date("_first").alias("session_date"), "device_category").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return g.select("session_date", "device_category", "sessions",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def web_top_landing_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k landing pages with the most sessions in each month."""
    starts = (wops.session_starts(_events(spark, root))
              .where(F.col("user_session_id").isNotNull()
                     & F.col("landing_page_location").isNotNull())
              .withColumn("month", F.trunc(event_date(F.unix_micros("event_ts")), "month")))
    per_page = starts.groupBy("month", "landing_page_location").agg(
        F.count_distinct("user_session_id").alias("sessions"))
    per_month = starts.groupBy("month").agg(F.count_distinct("user_session_id").alias("_all"))
    top = top_k_per_group(per_page, ["month"],
                          [F.desc("sessions"), F.asc("landing_page_location")], k,
                          rank_name="rank_in_month", salt_key="landing_page_location")
    return top.join(per_month, "month").select(
        "month", F.col("rank_in_month").cast("int").alias("rank_in_month"),
        "landing_page_location", "sessions", ratio("sessions", "_all", 4).alias("share"))


def web_top_pages_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top pages by page views over the whole export.

    Counting is exact (per-page partial counts merged in one shuffle of
    distinct pages), which satisfies any stated count error; the top ``k``
    is a per-partition top-k followed by one small merge.
    """
    ev = _events(spark, root).where(F.col("event_name") == "page_view")
    pages = ev.select(event_param("page_location", "string_value").alias("page_location")) \
              .where(F.col("page_location").isNotNull())
    counts = pages.groupBy("page_location").agg(F.count(F.lit(1)).alias("approx_views"))
    return counts.orderBy(F.desc("approx_views"), F.asc("page_location")).limit(k)


ORDERED_STEPS = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]


def ordered_funnel(events: DataFrame, steps: Sequence[str] = ORDERED_STEPS) -> DataFrame:
    """Sessions reaching each step with the steps in time order (equal times count as in order).

    The earliest qualifying time of step j is the first event of that step at
    or after the time reached at step j-1; greedy earliest matching is
    optimal, so step j is reached exactly when that time exists. Events are
    dealt out by session once; every step is a window over the same sessions.
    """
    flat = (events.select(session_key().alias("session_key"), "event_name", "event_timestamp",
                          F.col("traffic_source.medium").alias("medium"))
            .where(F.col("session_key").isNotNull()))
    whole = Window.partitionBy("session_key")
    for i, step in enumerate(steps, start=1):
        fits = F.col("event_name") == step
        if i > 1:
            fits = fits & (F.col("event_timestamp") >= F.col(f"_s{i - 1}"))
        flat = flat.withColumn(f"_s{i}", F.min(F.when(fits, F.col("event_timestamp"))).over(whole))
    sessions = flat.groupBy("session_key").agg(
        wops.earliest("event_timestamp", "medium").alias("medium"),
        *[F.max(f"_s{i}").alias(f"_s{i}") for i in range(1, len(steps) + 1)])
    g = sessions.groupBy("medium").agg(
        *[F.count(f"_s{i}").alias(f"_n{i}") for i in range(1, len(steps) + 1)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(s).alias("step_name"),
                 F.col(f"_n{i}").alias("sessions_reached"),
                 (F.col(f"_n{i - 1}") if i > 1 else F.lit(None).cast("bigint")).alias("_base"))
        for i, s in enumerate(steps, start=1)]))
    out = g.select("medium", stacked.alias("s")).select("medium", "s.*")
    return out.select("medium", "step", "step_name", "sessions_reached",
                      F.when(F.col("_base") > 0, ratio("sessions_reached", "_base", 4))
                      .alias("rate_from_previous"))


def web_ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Ordered session funnel per acquisition medium: start, item view, cart, checkout, purchase."""
    return ordered_funnel(_events(spark, root))
