"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["facebook_ads_basic_daily", "facebook_campaign", "facebook_adset",
          "google_ads_basic_daily", "web_events", "games_payments", "games_paid_users"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, places: int = 6):
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    msg = [f"spark {len(a)} rows, duckdb {len(b)} rows"]
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    msg.append(f"only in spark: {only_a}")
    msg.append(f"only in duckdb: {only_b}")
    return False, "\n".join(msg)


def check_against_sql(df, sql: str, root: str, places: int = 6):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    ok, msg = rows_equal(df.collect(), expected, places)
    assert ok, msg
