from marketlens.__main__ import _value, main


def test_parameter_values_are_typed():
    import datetime as dt
    assert _value("400000") == 400000
    assert _value("2023-01-01") == dt.date(2023, 1, 1)
    assert _value("20210101", "20210101") == "20210101"
    assert _value("2022-10-01", dt.date(2023, 1, 1)) == dt.date(2022, 10, 1)
    assert _value("abc") == "abc"


def test_runs_a_report_into_a_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    main(["plans.ads:ads_top_campaign", sf001, out, "--param", "min_spend=400000"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].spe > 400000


def test_shard_bounds_stay_text(spark, sf001, tmp_path):
    out = str(tmp_path / "funnel")
    main(["plans.web:web_channel_funnel", sf001, out, "--param", "start=20210105",
          "--param", "end=20210110"])
    days = {r.event_date.day for r in spark.read.parquet(out).collect()}
    # Late rows sit in shards up to three days after their event date.
    assert days and min(days) >= 2 and max(days) <= 10


def test_csv_output_has_a_header(spark, sf001, tmp_path):
    out = str(tmp_path / "share")
    main(["plans.ads:ads_spend_share_by_channel", sf001, out, "--format", "csv"])
    df = spark.read.option("header", True).csv(out)
    assert df.columns == ["ad_month", "facebook_spend", "google_spend", "total_spend",
                          "facebook_share"]
    assert df.count() > 0
