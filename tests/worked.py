"""Tiny input tables with hand-worked expected results.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from marketlens.sources.schemas import DDL

D = dt.date

URL_CASES = [
    # (url_parameters, decoded campaign, raw campaign)
    ("utm_campaign=NaN", None, None),
    ("utm_source=g", None, None),
    (None, None, None),
    ("utm_campaign=&x=1", None, None),
    ("utm_campaign=%D0%97%D0%B8%D0%BC%D0%B0", "зима", "%d0%97%d0%b8%d0%bc%d0%b0"),
    ("utm_campaign=Sale+50%", "sale+50%", "sale+50%"),
    ("utm_campaign=a%26b", "a", "a%26b"),
    ("utm_campaign=Promo#top", "promo", "promo"),
    ("utm_campaign=PROMO&x=1", "promo", "promo"),
    ("utm_campaign=x%2520y", "x%20y", "x%2520y"),
]


def _u(i):
    return URL_CASES[i][0]


FACEBOOK = [
    (D(2022, 1, 10), "c1", "s1", 400000, 80000, 0, 800, 0, 515000, _u(7)),
    (D(2022, 1, 10), "c1", "s1", 200000, 20000, 0, 0, 0, 85000, _u(8)),
    (D(2022, 3, 5), "c2", "s2", 600000, 50000, 0, 1000, 0, 900000, _u(7)),
    (D(2022, 1, 11), "c9", "s1", 100, 1000, 0, 10, 0, 50, _u(6)),
]
GOOGLE = [
    (D(2022, 1, 10), "Alpha", "Broad", None, None, None, None, None, None, _u(4)),
    (D(2022, 1, 12), "Gamma", "Search", 100, 1000, 0, 10, 0, 150, _u(0)),
    (D(2022, 2, 12), "Gamma", "Search", 300, 2000, 0, 20, 0, 600, _u(1)),
]
CAMPAIGNS = [("c1", "Alpha"), ("c2", "Beta")]
ADSETS = [("s1", "Broad"), ("s2", "Narrow")]

_DAY = int(dt.datetime(2021, 1, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
_SITE = "https://shop.example"


def _params(sid=None, page=None, engaged=None, time=None):
    out = []
    if sid is not None:
        out.append(("ga_session_id", (None, sid, None)))
    if page is not None:
        out.append(("page_location", (_SITE + page, None, None)))
    if engaged is not None:
        out.append(("session_engaged", engaged))
    if time is not None:
        out.append(("engagement_time_msec", (None, time, None)))
    return out


def _event(i, name, user, params, revenue=None):
    return (_DAY + i * 60_000_000, name, user, params, ("UA",), ("desktop", "en", "Linux"),
            ("google", "cpc", "promo"), (revenue,), "20210105")


EVENTS = [
    _event(0, "session_start", "a", _params(1, "/store/Apparel", ("1", None, None), 100)),
    _event(1, "add_to_cart", "a", _params(1, time=200)),
    _event(2, "purchase", "a", _params(1, time=300), 30.0),
    _event(3, "session_start", "b", _params(1, "/", ("0", None, None))),
    _event(4, "session_start", "b", _params(2, "/basket.html", (None, 1, None), 50)),
    _event(5, "begin_checkout", "b", _params(2)),
    _event(6, "purchase", "c", _params(time=10), 12.0),
]

PAYMENTS = [
    (1, "g", D(2022, 9, 5), "10"), (1, "g", D(2022, 9, 20), "5"), (1, "g", D(2022, 10, 3), "20"),
    (1, "g", D(2022, 12, 10), "8"),
    (2, "g", D(2022, 9, 15), "30"), (2, "g", D(2022, 10, 15), "12"),
    (2, "g", D(2022, 11, 15), "12"),
    (3, "g", D(2022, 10, 1), "40"),
]
USERS = [(1, 30, "EN"), (2, 40, "de ")]


def write_tables(spark, root: str) -> str:
    """Write the worked tables as Parquet files below ``root``."""
    import decimal

    data = {
        "facebook_ads_basic_daily": FACEBOOK, "google_ads_basic_daily": GOOGLE,
        "facebook_campaign": CAMPAIGNS, "facebook_adset": ADSETS, "web_events": EVENTS,
        "games_payments": [(u, g, d, decimal.Decimal(a)) for u, g, d, a in PAYMENTS],
        "games_paid_users": USERS,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, DDL[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
