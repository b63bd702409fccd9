import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.functions.events import event_date
from marketlens.plans import web
from marketlens.sources.tables import read_table
from marketlens.streaming import jobs
from tests.compare import rows_equal


def test_event_counts_stream_equals_batch(spark, sf001, tmp_path):
    got = jobs.web_stream_event_counts(spark, sf001, store=str(tmp_path / "s"))
    ev = read_table(spark, sf001, "web_events")
    exp = ev.groupBy(event_date().alias("event_date"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users"))
    ok, msg = rows_equal(got.collect(), exp.collect())
    assert ok, msg


def test_channel_funnel_stream_equals_batch(spark, sf001, tmp_path):
    got = jobs.web_stream_channel_funnel(spark, sf001, store=str(tmp_path / "f"))
    ok, msg = rows_equal(got.collect(), web.web_channel_funnel(spark, sf001).collect())
    assert ok, msg


def test_payment_stream_equals_batch_and_rerun_does_not_double_count(spark, sf001, tmp_path):
    store = str(tmp_path / "p")
    jobs.revenue_stream_mrr(spark, sf001, store=store)
    got = jobs.revenue_stream_mrr(spark, sf001, store=store)
    p = read_table(spark, sf001, "games_payments")
    exp = p.groupBy("game_name", F.trunc("payment_date", "month").alias("payment_month")).agg(
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).alias("revenue"),
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("payers"))
    ok, msg = rows_equal(got.collect(), exp.collect())
    assert ok, msg
