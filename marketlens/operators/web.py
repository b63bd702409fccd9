"""Operators over the nested web-event export.

Parameters are lifted out of ``event_params`` right after the scan, before
any shuffle, so exchanges carry flat columns instead of the whole list.
Sessions are keyed by the visitor id and the session number; a key is NULL
when the event carries no session number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.events import (
    engaged_value, event_date, event_param, event_ts, session_id, session_key)
from marketlens.functions.numeric import ratio_decimal
from marketlens.functions.urls import landing_page

FUNNEL_STEPS = ["session_start", "add_to_cart", "begin_checkout", "purchase"]


def with_session_key(events: DataFrame) -> DataFrame:
    """Add ``event_date``, ``session_id`` and ``session_key``."""
    return events.select("*", event_date().alias("event_date"),
                         session_id().alias("session_id"),
                         session_key().alias("session_key"))


def earliest(ts: str, value: str) -> Column:
    """Aggregate: ``value`` of the earliest row by ``ts``; ties go to the smallest value, NULL last."""
    return F.min(F.struct(F.col(ts), F.col(value).isNull(), F.col(value)))[value]


def funnel_conversion(events: DataFrame, dims: Sequence[str], steps: Sequence[str] = FUNNEL_STEPS,
                      base: str = "session_start") -> DataFrame:
    """Distinct sessions per group and step, and conversion from the base step.

    Two aggregations instead of several distinct counts: first one row per
    group and session with a 0/1 flag per step (partial aggregation folds a
    session's events before the shuffle), then sums per group. Events
    without a session key keep their group but count nowhere.
    """
    flags = [F.max(F.when(F.col("event_name") == s, 1).otherwise(0)).alias(f"_has_{s}")
             for s in steps]
    per_session = events.groupBy(*dims, "session_key").agg(*flags)
    known = F.col("session_key").isNotNull()
    totals = per_session.groupBy(*dims).agg(
        F.count("session_key").alias("total_user_session_id"),
        *[F.sum(F.when(known, F.col(f"_has_{s}")).otherwise(0)).alias(f"_n_{s}") for s in steps])
    return totals


def visit_rate(step_count: str, base_count: str) -> Column:
    """``round(step / base, 4) * 100`` exactly; 0 when there is no base session."""
    r = ratio_decimal(step_count, base_count, 4) * F.lit(100)
    return F.coalesce(r.cast("double"), F.lit(0.0))


def session_engagement(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per session: events, engaged flag, total engagement time, purchase flag and revenue.

    ``events`` carries the per-event ``_engaged`` and ``_time`` columns of
    ``engagement_columns``.
    """
    is_purchase = F.col("event_name") == "purchase"
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.when(F.sum("_engaged") > 0, 1).otherwise(0).alias("engaged"),
        F.sum("_time").alias("total_time"),
        F.max(F.when(is_purchase, 1).otherwise(0)).alias("purchased"),
        F.sum(F.when(is_purchase, F.col("purchase_revenue"))).alias("revenue"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))


def extract_event_params(events: DataFrame, params: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Lift named parameters into columns: ``{column: (key, slot)}``; first entry wins."""
    return events.select("*", *[event_param(k, slot).alias(c) for c, (k, slot) in params.items()])


def engagement_columns() -> dict[str, Column]:
    """Per-event engagement value and engagement time (0 when missing)."""
    return {
        "_engaged": engaged_value(),
        "_time": F.coalesce(event_param("engagement_time_msec", "int_value"), F.lit(0)),
    }


def session_starts(events: DataFrame) -> DataFrame:
    """Session-start events with geography, device, channel, page and landing page."""
    starts = events.where(F.col("event_name") == "session_start")
    page = event_param("page_location", "string_value")
    return starts.select(
        session_key().alias("user_session_id"),
        event_ts().alias("event_ts"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("device.language").alias("device_language"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        event_param("source", "string_value").alias("session_source"),
        event_param("medium", "string_value").alias("session_medium"),
        event_param("campaign", "string_value").alias("session_campaign"),
        page.alias("page_location"),
        landing_page(page).alias("landing_page_location"))
