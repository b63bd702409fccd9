"""Column expressions shared by the analyses. All are Spark built-ins composed
into expressions, so they stay inside whole-stage code generation."""

from marketlens.functions.numeric import ratio, ratio_decimal, change_ratio, half_up
from marketlens.functions.urls import lenient_url_decode, utm_campaign, landing_page
from marketlens.functions.events import (
    event_param, session_id, session_key, engaged_value, event_date, event_ts,
    concat_key)
from marketlens.functions.stats import pearson

__all__ = [
    "ratio", "ratio_decimal", "change_ratio", "half_up",
    "lenient_url_decode", "utm_campaign", "landing_page",
    "event_param", "session_id", "session_key", "engaged_value", "event_date",
    "event_ts", "concat_key", "pearson",
]
