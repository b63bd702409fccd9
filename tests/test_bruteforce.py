"""Reports without reference SQL, checked against plain-Python recomputations."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.functions.events import session_key
from marketlens.functions.urls import utm_campaign
from marketlens.operators.markov import CHANNEL, path_transitions, removal_effects
from marketlens.plans import ads, attribution, revenue, web
from marketlens.sources.schemas import AD_MEASURES
from marketlens.sources.tables import load, read_table

STEPS = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]


def test_ordered_funnel_matches_greedy_scan(spark, sf001):
    ev = read_table(spark, sf001, "web_events").select(
        session_key().alias("k"), "event_name", "event_timestamp",
        F.col("traffic_source.medium").alias("medium")).where(F.col("k").isNotNull()).collect()
    by_session = defaultdict(list)
    for r in ev:
        by_session[r.k].append(r)
    reached = defaultdict(int)
    media = set()
    for rows in by_session.values():
        first_t = min(r.event_timestamp for r in rows)
        medium = min((r.medium is None, r.medium or "") for r in rows
                     if r.event_timestamp == first_t)
        medium = None if medium[0] else medium[1]
        media.add(medium)
        t = None
        for i, step in enumerate(STEPS, start=1):
            ts = [r.event_timestamp for r in rows if r.event_name == step
                  and (t is None or r.event_timestamp >= t)]
            if not ts:
                break
            t = min(ts)
            reached[(medium, i)] += 1
    got = web.web_ordered_funnel(spark, sf001).collect()
    assert len(got) == 5 * len(media)
    for r in got:
        assert r.sessions_reached == reached[(r.medium, r.step)]
        assert r.step_name == STEPS[r.step - 1]


def test_spend_anomalies_match_direct_computation(spark, sf001):
    got = {(r.channel, r.campaign_ref, r.ad_date): r
           for r in ads.ads_spend_anomalies(spark, sf001).collect()}
    fb, google = load(spark, sf001, "facebook_ads_basic_daily", "google_ads_basic_daily")
    from marketlens.operators.ads import daily_spend
    daily = defaultdict(dict)
    for r in daily_spend(fb, google).collect():
        daily[(r.channel, r.campaign_ref)][r.ad_date] = r.daily_spend
    expected = set()
    for key, days in daily.items():
        first = min(days)
        for t, d in days.items():
            base = [days.get(t - dt.timedelta(days=i), 0) for i in range(1, 29)
                    if t - dt.timedelta(days=i) >= first]
            if len(base) < 7:
                continue
            mean = sum(base) / len(base)
            std = (sum((b - mean) ** 2 for b in base) / len(base)) ** 0.5
            if std > 0 and abs(d - mean) > 3 * std * (1 + 1e-12):
                expected.add((*key, t))
                r = got[(*key, t)]
                assert r.baseline_days == len(base)
                assert abs(r.baseline_mean - mean) < 1e-6 and abs(r.baseline_std - std) < 1e-6
    assert set(got) == expected


def test_quality_report_matches_direct_counts(spark, sf001):
    got = {(r.channel, r.check_name): (r.bad_rows, r.total_rows)
           for r in ads.ads_quality_report(spark, sf001).collect()}
    fb, camp, adsets, google = load(spark, sf001, "facebook_ads_basic_daily",
                                    "facebook_campaign", "facebook_adset",
                                    "google_ads_basic_daily")
    camp_ids = {r[0] for r in camp.select("campaign_id").collect()}
    adset_ids = {r[0] for r in adsets.select("adset_id").collect()}
    for channel, table in (("facebook", fb), ("google", google)):
        rows = table.withColumn("_utm", utm_campaign("url_parameters")).collect()
        seen = set()
        counts = defaultdict(int)
        for r in rows:
            key = tuple(r[c] for c in table.columns)
            counts["repeated_row"] += key in seen
            seen.add(key)
            ms = [r[m] for m in AD_MEASURES]
            counts["null_measure"] += any(m is None for m in ms)
            counts["negative_measure"] += any(m is not None and m < 0 for m in ms)
            counts["all_zero"] += all(m == 0 for m in ms)
            counts["null_url"] += r.url_parameters is None
            counts["no_utm_campaign"] += r.url_parameters is not None and r._utm is None
            if channel == "facebook":
                counts["orphan_campaign"] += r.campaign_id not in camp_ids
                counts["orphan_adset"] += r.adset_id not in adset_ids
        checks = ads.QUALITY_CHECKS if channel == "facebook" else ads.QUALITY_CHECKS[:6]
        for c in checks:
            assert got[(channel, c)] == (counts[c], len(rows)), c
    assert len(got) == 14


def test_removal_effects_on_a_small_chain(spark):
    # Made-up paths: v1 A converts; v2 B does not; v3 A then B converts.
    sessions = spark.createDataFrame(
        [("v1", 1, "A", 1), ("v2", 1, "B", 0), ("v3", 1, "A", 0), ("v3", 2, "B", 1),
         ("v3", 3, "A", 0)],
        "visitor string, ts int, channel string, converted int")
    counts = {(r.src, r.dst): r.n for r in path_transitions(sessions).collect()}
    a, b = f"{CHANNEL}A", f"{CHANNEL}B"
    assert counts == {("start", a): 2, ("start", b): 1, (a, "conversion"): 1,
                      (a, b): 1, (b, "null"): 1, (b, "conversion"): 1}
    effects = removal_effects(counts)
    assert abs(effects["A"] - 0.75) < 1e-9 and abs(effects["B"] - 0.5) < 1e-9


def test_removal_effects_equal_one_chain_per_removed_channel():
    """Made-up transitions, with channels named like the chain's own states."""
    import numpy as np

    rng = np.random.default_rng(3)
    names = [f"{CHANNEL}{c}" for c in ("null", "conversion", "start", "mail", "search")]
    counts = {(a, b): int(rng.integers(1, 30)) for a in ["start", *names]
              for b in [*names, "conversion", "null"] if rng.random() < 0.8}

    def chance(removed=None):
        p = dict.fromkeys(["start", *names], 0.0)
        for _ in range(3000):
            for a in p:
                total = sum(n for (s, _), n in counts.items() if s == a)
                p[a] = 0.0 if a == removed else sum(
                    n * (1.0 if b == "conversion" else p.get(b, 0.0))
                    for (s, b), n in counts.items() if s == a) / total
        return p["start"]

    got = removal_effects(counts)
    assert set(got) == {n.removeprefix(CHANNEL) for n in names}
    for n in names:
        assert abs(got[n.removeprefix(CHANNEL)] - (1 - chance(n) / chance())) < 1e-9


def test_markov_attribution_sums_to_converted_paths(spark, sf001):
    rows = attribution.web_markov_channel_attribution(spark, sf001).collect()
    sessions = attribution.session_channels(read_table(spark, sf001, "web_events"))
    converted = (sessions.groupBy("user_pseudo_id").agg(F.max("converted").alias("c"))
                 .agg(F.sum("c")).first()[0])
    assert abs(sum(r.attributed_conversions for r in rows) - converted) < 1e-6
    assert all(0 <= r.removal_effect <= 1 for r in rows)


def test_heavy_visitors_at_a_lower_threshold(spark, sf001):
    from marketlens.plans import web_sql
    from tests.compare import check_against_sql
    sql = web_sql.WEB_HEAVY_VISITORS.replace(">= 500", ">= 20")
    df = web.web_heavy_visitors(spark, sf001, min_events=20)
    assert df.count() > 0
    check_against_sql(df, sql, sf001)


def test_inactivity_sessions_do_not_depend_on_bucket_width(spark, sf001):
    from marketlens.plans import web_sql
    from tests.compare import check_against_sql
    events = read_table(spark, sf001, "web_events")
    for minutes in (7, 1440):
        check_against_sql(web.inactivity_sessions(events, 30, bucket_minutes=minutes),
                          web_sql.WEB_INACTIVITY_SESSIONS, sf001)


def test_user_scores_match_counting(spark, sf001):
    got = {r.user_id: r for r in revenue.revenue_rfm_segments(spark, sf001).collect()}
    payments = defaultdict(list)
    for r in read_table(spark, sf001, "games_payments").where("payment_date < '2023-01-01'").collect():
        payments[r.user_id].append(r)
    values = {u: (max(r.payment_date for r in rows), len(rows), sum(r.revenue_amount_usd or 0 for r in rows))
              for u, rows in payments.items()}
    assert {u: tuple(r[1:4]) for u, r in got.items()} == values
    for i in range(3):
        for user, own in values.items():
            below = sum(v[i] < own[i] for v in values.values())
            assert got[user][4 + i] == 1 + 5 * below // len(values)
