import math
from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.functions.events import event_date, event_param
from marketlens.plans import revenue, web
from marketlens.sources.tables import read_table


def _rank_ok(values, got, q, tol):
    """``got`` is one of ``values`` and some position of it is within ``tol`` of ceil(q*n)."""
    v = sorted(values)
    n = len(v)
    if got not in v:
        return False
    lo = v.index(got) + 1
    hi = n - v[::-1].index(got)
    target = math.ceil(q * n)
    return lo - tol <= target <= hi + tol


def test_daily_users_approx_within_error(spark, sf001):
    got = {(r.event_date, r.medium): r for r in web.web_daily_users_approx(spark, sf001).collect()}
    ev = read_table(spark, sf001, "web_events")
    exact = ev.groupBy(event_date().alias("d"), F.col("traffic_source.medium").alias("m")).agg(
        F.count_distinct("user_pseudo_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.d, r.m)]
        assert g.events == r.n
        assert abs(g.approx_users - r.u) <= max(0.05 * r.u, 2)


def test_session_duration_quantiles_within_rank_error(spark, sf001):
    got = web.web_session_duration_quantiles(spark, sf001).collect()
    s = web._session_profile(read_table(spark, sf001, "web_events")).select(
        event_date("_first").alias("d"), "device_category",
        ((F.col("_last") - F.col("_first")).cast("double") / 1e6).alias("dur")).collect()
    groups = defaultdict(list)
    for r in s:
        groups[(r.d, r.device_category)].append(r.dur)
    for r in got:
        vals = groups[(r.session_date, r.device_category)]
        assert r.sessions == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01 * len(vals))
        assert _rank_ok(vals, r.p90, 0.9, 0.01 * len(vals))


def test_payment_quantiles_within_rank_error(spark, sf001):
    got = revenue.revenue_payment_quantiles(spark, sf001).collect()
    p = read_table(spark, sf001, "games_payments")
    x = (p.groupBy("game_name", F.trunc("payment_date", "month").alias("m"), "user_id")
         .agg(F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).alias("x")).collect())
    groups = defaultdict(list)
    for r in x:
        groups[(r.game_name, r.m)].append(r.x)
    for r in got:
        vals = groups[(r.game_name, r.payment_month)]
        assert r.payers == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals))


def test_top_pages_within_count_error(spark, sf001):
    got = web.web_top_pages_approx(spark, sf001).collect()
    ev = read_table(spark, sf001, "web_events").where(F.col("event_name") == "page_view")
    counts = {r.p: r.c for r in ev.select(event_param("page_location", "string_value").alias("p"))
              .where(F.col("p").isNotNull()).groupBy("p").agg(F.count(F.lit(1)).alias("c"))
              .collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(got) == 20 and len({r.page_location for r in got}) == 20
    for r in got:
        assert abs(r.approx_views - counts[r.page_location]) <= 0.001 * n
        assert counts[r.page_location] >= kth - 0.002 * n
    returned = {r.page_location for r in got}
    assert all(p in returned for p, c in counts.items() if c > kth + 0.002 * n)
