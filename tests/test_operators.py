"""Operators on small made-up frames, including a key that holds most rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import ads as ops
from marketlens.operators.ranking import global_row_number, top_k_per_group

D = dt.date


def test_global_row_number_with_a_dominant_key(spark):
    rows = [(1, i) for i in range(3000)] + [(m, i) for m in range(2, 6) for i in range(50)]
    df = spark.createDataFrame(rows, "month int, user int").repartition(5)
    got = global_row_number(df, ["month", "user"], "n", num_partitions=8).collect()
    ordered = sorted((r.month, r.user) for r in got)
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    assert all(r.n == ordered.index((r.month, r.user)) + 1 for r in got[:200])


def test_global_row_number_does_not_depend_on_exchange_reuse(spark):
    df = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k")).repartition(7)
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            got = global_row_number(df, ["k"], "n").agg(
                F.count_distinct("n"), F.min("n"), F.max("n")).first()
            assert tuple(got) == (1_000_000, 1, 1_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_salted_top_k_equals_plain_ranking(spark):
    rows = [("g1", u, (u * 37) % 101) for u in range(2000)] + [("g2", u, u % 7) for u in range(30)]
    df = spark.createDataFrame(rows, "g string, u int, v int")
    order = [F.desc("v"), F.asc("u")]
    salted = top_k_per_group(df, ["g"], order, 5, salt_key="u", salt_buckets=16)
    w = Window.partitionBy("g").orderBy(*order)
    plain = df.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_previous_month_change_skips_gaps_and_null_keys(spark):
    df = spark.createDataFrame(
        [(D(2022, 1, 1), "a", 10.0), (D(2022, 2, 1), "a", 15.0), (D(2022, 4, 1), "a", 30.0),
         (D(2022, 1, 1), None, 10.0), (D(2022, 2, 1), None, 20.0)],
        "m date, k string, x double").withColumn("x", F.col("x").cast("decimal(10,1)"))
    cal = {(r.m, r.k): r.x_1month for r in
           ops.change_vs_previous_month(df, ["k"], "m", {"x": "x"}).collect()}
    obs = {(r.m, r.k): r.x_1month for r in
           ops.change_vs_previous_row(df, ["k"], "m", {"x": "x"}).collect()}
    assert cal[(D(2022, 2, 1), "a")] == 0.5 and cal[(D(2022, 4, 1), "a")] is None
    assert cal[(D(2022, 2, 1), None)] is None
    assert obs[(D(2022, 4, 1), "a")] == 1.0 and obs[(D(2022, 2, 1), None)] == 1.0


def test_ad_kpis_guard_and_exact_rounding(spark):
    df = spark.createDataFrame([("a", 2300, 0, 80, 2875), ("b", 0, 0, 0, 5)],
                               "k string, spend long, impressions long, clicks long, value long")
    got = {r.k: r for r in ops.ad_kpis(df, ["k"], {"cpc": 1, "romi": 1}, guard="positive")
           .collect()}
    assert got["a"].cpc == 28.8 and got["a"].romi == 25.0
    assert got["b"].cpc is None and got["b"].romi is None
