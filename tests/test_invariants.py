"""Laws the reports must satisfy on real-sized inputs."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.plans import ads, revenue, web
from tests.compare import TABLES, rows_equal


def test_mrr_bridge_sums_to_mrr(spark, sf001):
    for r in revenue.revenue_mrr_bridge(spark, sf001).collect():
        assert r.mrr == (r.mrr_previous + r.new_mrr + r.back_mrr + r.expansion_mrr
                         + r.contraction_mrr - r.churned_mrr)


def test_previous_payers_are_active_or_churned(spark, sf001):
    ledger = revenue.revenue_user_ledger(spark, sf001).collect()
    by_month = defaultdict(lambda: defaultdict(int))
    for r in ledger:
        by_month[r.payment_month][r.status] += 1
    months = sorted(by_month)
    for prev, cur in zip(months, months[1:]):
        paid_prev = sum(by_month[prev][s] for s in ("new", "active", "back"))
        assert paid_prev == by_month[cur]["active"] + by_month[cur]["churned"]


def test_ledger_rows_unique_per_user_month(spark, sf001):
    ledger = revenue.revenue_user_ledger(spark, sf001)
    assert ledger.count() == ledger.select("user_id", "payment_month").distinct().count()


def test_ltv_and_retention_laws(spark, sf001):
    rows = revenue.revenue_ltv_by_cohort(spark, sf001).collect()
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.cohort_month, r.months_since)):
        series[r.cohort_month].append(r.ltv)
    assert all(a <= b for s in series.values() for a, b in zip(s, s[1:]))
    ret = revenue.revenue_cohort_retention(spark, sf001).where("months_since = 0").collect()
    assert ret and all(r.retention == 1.0 for r in ret)


def test_cumulative_spend_and_share_laws(spark, sf001):
    rows = ads.ads_cumulative_spend(spark, sf001).collect()
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.channel, r.campaign_ref, r.ad_date)):
        series[(r.channel, r.campaign_ref)].append(r)
    for s in series.values():
        total = 0
        for i, r in enumerate(s, start=1):
            total += r.daily_spend
            assert r.cumulative_spend == total and r.day_number == i
    for r in ads.ads_spend_share_by_channel(spark, sf001).collect():
        assert r.facebook_spend + r.google_spend == r.total_spend


def test_utm_laws(spark, sf001):
    att = ads.ads_utm_attribution(spark, sf001)
    plain = att.where(~F.coalesce(F.col("url_parameters").contains("%"), F.lit(False)))
    assert plain.where(~F.col("utm_campaign").eqNullSafe(F.col("utm_campaign_raw"))).count() == 0
    for r in ads.ads_utm_campaign_catalog(spark, sf001).collect():
        assert r.spellings == sorted(set(r.spellings))
        assert all(s.lower() == r.utm_campaign for s in r.spellings)


def test_ordered_funnel_never_increases(spark, sf001):
    rows = web.web_ordered_funnel(spark, sf001).collect()
    by_medium = defaultdict(dict)
    for r in rows:
        by_medium[r.medium][r.step] = r.sessions_reached
    for steps in by_medium.values():
        assert all(steps[i] >= steps[i + 1] for i in range(1, 5))


def test_engagement_correlations_agree_without_unkeyed_purchases(spark, sf001, tmp_path):
    root = str(tmp_path)
    ev = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    keyed = ev.where((F.col("event_name") != "purchase") | F.exists(
        "event_params", lambda p: p["key"] == "ga_session_id"))
    keyed.write.parquet(os.path.join(root, "web_events.parquet"))
    assert tuple(web.web_engagement_corr(spark, root).first()) == tuple(
        web.web_engagement_corr_joined(spark, root).first())


def test_results_do_not_depend_on_input_partitioning(spark, sf001, tmp_path):
    root = str(tmp_path)
    for t in TABLES:
        (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).repartition(7)
         .write.parquet(os.path.join(root, f"{t}.parquet")))
    for fn in (ads.ads_utm_daily_kpis, ads.ads_monthly_change_observed,
               web.web_channel_funnel, web.web_inactivity_sessions,
               revenue.revenue_user_ledger, revenue.revenue_monthly_kpis,
               revenue.revenue_top_payers):
        ok, msg = rows_equal(fn(spark, root).collect(), fn(spark, sf001).collect())
        assert ok, (fn.__name__, msg)
