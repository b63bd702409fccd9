"""Physical-plan properties: no Python in the hot path, filters reach the scan."""

from marketlens.plans import ads, revenue, web


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_evaluation(spark, sf001):
    for df in (ads.ads_utm_daily_kpis(spark, sf001), web.web_channel_funnel(spark, sf001),
               web.web_inactivity_sessions(spark, sf001),
               revenue.revenue_user_ledger(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan


def test_shard_range_and_names_reach_the_scan(spark, sf001):
    plan = _plan(web.web_event_extract(spark, sf001))
    assert "PushedFilters" in plan and "table_suffix" in plan.split("PushedFilters")[1][:400]


def test_projection_is_pruned_at_the_scan(spark, sf001):
    plan = _plan(ads.ads_top_campaign(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "url_parameters" not in schema and "impressions" not in schema


def test_utc_dates_do_not_depend_on_session_time_zone(spark, sf001):
    from marketlens.plans import web_sql
    from tests.compare import check_against_sql
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        check_against_sql(web.web_daily_users(spark, sf001), web_sql.WEB_DAILY_USERS, sf001)
        check_against_sql(web.web_top_landing_pages(spark, sf001), web_sql.WEB_TOP_LANDING_PAGES,
                          sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ledger_has_no_unpartitioned_window_over_user_rows(spark, sf001):
    import re
    df = revenue.revenue_user_ledger(spark, sf001)
    df.collect()
    plan = _plan(df)
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    for spec in specs:
        first = spec.split(",")[0].strip()
        if " ASC " in first + " " or " DESC " in first + " ":
            # An order without partition keys: allowed only on month totals or range counts.
            assert first.startswith(("payment_month", "_range")), spec
        else:
            # Ranges of the acquisition numbering are many and of about equal size.
            assert first.startswith(("user_id", "_range")), spec


def test_small_dimensions_are_broadcast(spark, sf001):
    df = ads.ads_utm_daily_kpis(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2


def test_ledger_rows_are_never_shuffled_by_month(spark, sf001):
    df = revenue.revenue_user_ledger(spark, sf001)
    df.collect()
    plan = _plan(df)
    for line in plan.splitlines():
        if "SortMergeJoin" in line:
            assert "payment_month" not in line.split("SortMergeJoin")[1].split("]")[0], line
