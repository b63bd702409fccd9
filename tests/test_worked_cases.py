import datetime as dt

import pytest

from marketlens.functions.urls import utm_campaign
from marketlens.plans import ads, revenue, web
from tests import worked

D = dt.date


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return worked.write_tables(spark, str(tmp_path_factory.mktemp("worked")))


def test_url_cases(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in worked.URL_CASES], "u string")
    got = df.select(utm_campaign("u", True), utm_campaign("u", False)).collect()
    assert [tuple(r) for r in got] == [(d, r) for _, d, r in worked.URL_CASES]


def test_daily_kpis_drop_zero_click_rows_and_round_ties_away(spark, root):
    rows = ads.ads_daily_kpis(spark, root).collect()
    got = {r.campaign_id: (r.cpc, r.cpm, r.ctr, r.romi) for r in rows}
    assert got == {"c2": (600.0, 12000.0, 0.02, 50.0), "c9": (10.0, 100.0, 0.01, -50.0),
                   "c1": (500.0, 5000.0, 0.01, 28.8)}
    assert [r.ad_date for r in rows] == sorted((r.ad_date for r in rows), reverse=True)


def test_top_campaign_and_adset(spark, root):
    assert [tuple(r) for r in ads.ads_top_campaign(spark, root).collect()] == [("c2", 600000, 50.0)]
    assert [tuple(r) for r in ads.ads_top_adset(spark, root).collect()] == [
        ("Narrow", 600000, 50.0)]
    assert ads.ads_top_campaign(spark, root, min_spend=600000).count() == 0


def test_cross_channel_rows(spark, root):
    assert ads.ads_cross_channel_kpis(spark, root).count() == 4


def test_utm_daily(spark, root):
    rows = {(r.ad_date, r.utm_campaign): r for r in ads.ads_utm_daily_kpis(spark, root).collect()}
    assert len(rows) == 5
    promo = rows[(D(2022, 1, 10), "promo")]
    assert (promo.cpc, promo.cpm, promo.ctr, promo.romi) == (750.0, 6000.0, 0.008, 0.0)
    zima = rows[(D(2022, 1, 10), "зима")]
    assert (zima.ad_spend, zima.cpc, zima.cpm, zima.ctr, zima.romi) == (0, None, None, None, None)


def test_monthly_change_observed_and_calendar(spark, root):
    obs = {(r.ad_month, r.utm_campaign): r
           for r in ads.ads_monthly_change_observed(spark, root).collect()}
    m = obs[(D(2022, 3, 1), "promo")]
    assert (m.cpc_1month, m.cpm_1month, m.ctr_1month, m.romi_1month) == (-0.2, 1.0, 1.5, None)
    n = obs[(D(2022, 2, 1), None)]
    assert (n.cpc_1month, n.cpm_1month, n.ctr_1month, n.romi_1month) == (0.5, 0.5, 0.0, 1.0)
    assert obs[(D(2022, 1, 1), "зима")].spend is None
    cal = ads.ads_monthly_change_calendar(spark, root).collect()
    assert all(getattr(r, f"{k}_1month") is None for r in cal
               for k in ("cpc", "cpm", "ctr", "romi"))


def test_web_worked_case(spark, root):
    assert web.web_event_extract(spark, root).count() == 7
    f = web.web_channel_funnel(spark, root).collect()
    assert len(f) == 1 and f[0].total_user_session_id == 3
    assert (f[0].visit_to_cart, f[0].visit_to_checkout, f[0].visit_to_purchase) == (
        33.33, 33.33, 33.33)
    assert tuple(web.web_engagement_corr(spark, root).first()) == (0.0, 0.56)
    assert tuple(web.web_engagement_corr_joined(spark, root).first()) == (0.58, 1.0)
    rows = web.web_session_events(spark, root).collect()
    assert len(rows) == 6
    a1 = [r for r in rows if r.user_session_id == "a1"]
    assert len(a1) == 3 and {r.landing_page_location for r in a1} == {"Apparel"}
    assert all(r.landing_page_location is None for r in rows if r.user_session_id != "a1")


def test_ledger_statuses(spark, root):
    rows = revenue.revenue_user_ledger(spark, root).collect()
    got = {(r.user_id, r.payment_month.month): r.status for r in rows}
    assert got == {(1, 9): "new", (1, 10): "active", (1, 11): "churned", (1, 12): "back",
                   (2, 9): "new", (2, 10): "active", (2, 11): "active", (2, 12): "churned",
                   (3, 10): "new", (3, 11): "churned"}
    u3 = [r for r in rows if r.user_id == 3]
    assert all(r.age is None and r.language is None for r in u3)


def test_monthly_kpis(spark, root):
    rows = revenue.revenue_monthly_kpis(spark, root).collect()
    as_float = [[None if v is None else float(v) for v in list(r)[1:]] for r in rows]
    assert [r.payment_month.month for r in rows] == [9, 10, 11, 12]
    cols = rows[0].__fields__[1:]
    table = dict(zip(cols, zip(*as_float)))
    assert table["mrr_revenue"] == (45, 72, 12, 8)
    assert table["paid_users"] == (2, 3, 1, 1)
    assert table["arppu"] == (23, 24, 12, 8)
    assert table["new_users"] == (2, 1, 0, 0)
    assert table["new_mrr"] == (45, 40, None, None)
    assert table["churned_users"] == (0, 0, 2, 1)
    assert table["churned_rate"] == (None, 0.0, 0.67, 1.0)
    assert table["churned_revenue"] == (None, None, 60, 12)
    assert table["revenue_churned_rate"] == (None, None, 0.83, 1.0)
    assert table["exp_mrr"] == (None, 5, None, None)
    assert table["cont_mrr"] == (None, -18, None, None)
    assert table["lt"] == (1.0, 1.7, 2.7, 4.0)
    assert table["ltv"] == (23, 39, None, None)


def test_mrr_bridge_law(spark, root):
    rows = revenue.revenue_mrr_bridge(spark, root).collect()
    for r in rows:
        assert r.mrr == (r.mrr_previous + r.new_mrr + r.back_mrr + r.expansion_mrr
                         + r.contraction_mrr - r.churned_mrr)


def test_language_normalised(spark, root):
    langs = {r.language for r in revenue.revenue_kpis_by_language(spark, root).collect()}
    assert langs == {"EN", "DE", None}
