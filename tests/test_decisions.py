"""One check per resolved ambiguity, on small made-up rows."""

import datetime as dt
import decimal


from marketlens.functions.events import concat_key, engaged_value, event_param
from marketlens.functions.urls import landing_page, utm_campaign
from marketlens.operators import ads as ops
from marketlens.operators import web as wops
from marketlens.operators.revenue import user_ledger
from marketlens.sources.schemas import DDL

PARAMS = DDL["web_events"].split("event_params ")[1].split(", geo")[0]


def test_invalid_utf8_escape_becomes_replacement_character(spark):
    df = spark.createDataFrame([("utm_campaign=%ff%FE",), ("utm_campaign=%zz",)], "u string")
    got = [r[0] for r in df.select(utm_campaign("u")).collect()]
    assert got == ["��", "%zz"]


def test_funnel_group_without_start_gets_zero_rates(spark):
    # Made-up events: one group has a cart but no session start.
    ev = spark.createDataFrame([("d1", "k1", "add_to_cart"), ("d1", None, "purchase")],
                               "day string, session_key string, event_name string")
    t = wops.funnel_conversion(ev, ["day"])
    r = t.select("total_user_session_id",
                 wops.visit_rate("_n_add_to_cart", "_n_session_start").alias("cart")).first()
    assert (r.total_user_session_id, r.cart) == (1, 0.0)


def test_two_games_in_one_month_are_one_ledger_row(spark):
    pay = spark.createDataFrame(
        [(1, "a", dt.date(2022, 5, 2), decimal.Decimal("3.00")),
         (1, "b", dt.date(2022, 5, 9), decimal.Decimal("4.50"))], DDL["games_payments"])
    users = spark.createDataFrame([(1, 20, "EN")], DDL["games_paid_users"])
    rows = user_ledger(pay, users, dt.date(2023, 1, 1)).collect()
    assert [(r.status, r.revenue_amount_usd) for r in rows] == [
        ("new", decimal.Decimal("7.50")), ("churned", None)]


def test_romi_ties_go_to_the_smaller_key(spark):
    df = spark.createDataFrame([("b", 1000, 1500), ("a", 2000, 3000), ("c", 10, 1)],
                               "k string, spend long, value long")
    assert ops.top_by_romi(df, "k", 100).first().k == "a"


def test_repeated_parameter_takes_first_and_bad_text_is_ignored(spark):
    # Made-up parameter lists.
    df = spark.createDataFrame(
        [([("ga_session_id", (None, 7, None)), ("ga_session_id", (None, 9, None)),
           ("session_engaged", ("true", None, None))],)], f"event_params {PARAMS}")
    r = df.select(event_param("ga_session_id", "int_value").alias("sid"),
                  engaged_value().alias("v"), engaged_value(default=None).alias("raw")).first()
    assert (r.sid, r.v, r.raw) == (7, 0, None)


def test_session_key_has_no_separator(spark):
    df = spark.createDataFrame([("1", 23), ("12", 3), (None, 1), ("x", None)],
                               "u string, s long")
    assert [r[0] for r in df.select(concat_key("u", "s")).collect()] == ["123", "123", None, None]


def test_landing_page_rules(spark):
    df = spark.createDataFrame([("https://s/a/b?x=1/2",), ("https://s/a.html",), ("https://s/",),
                                (None,), ("https://s/store/Apparel",)], "p string")
    assert [r[0] for r in df.select(landing_page("p")).collect()] == [
        "2", None, None, None, "Apparel"]
