"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps types stable
across files, lets the Parquet reader prune nested fields, and makes a file
with a drifted schema fail at scan time instead of deep inside a query.
"""

AD_MEASURES = ["spend", "impressions", "reach", "clicks", "leads", "value"]

_AD_MEASURES_DDL = ", ".join(f"{m} BIGINT" for m in AD_MEASURES)

EVENT_PARAMS_DDL = ("ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, "
                    "int_value: BIGINT, float_value: DOUBLE>>>")

DDL = {
    "facebook_ads_basic_daily": (
        "ad_date DATE, campaign_id STRING, adset_id STRING, "
        f"{_AD_MEASURES_DDL}, url_parameters STRING"),
    "facebook_campaign": "campaign_id STRING, campaign_name STRING",
    "facebook_adset": "adset_id STRING, adset_name STRING",
    "google_ads_basic_daily": (
        "ad_date DATE, campaign_name STRING, adset_name STRING, "
        f"{_AD_MEASURES_DDL}, url_parameters STRING"),
    "web_events": (
        "event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, "
        f"event_params {EVENT_PARAMS_DDL}, "
        "geo STRUCT<country: STRING>, "
        "device STRUCT<category: STRING, language: STRING, operating_system: STRING>, "
        "traffic_source STRUCT<source: STRING, medium: STRING, name: STRING>, "
        "ecommerce STRUCT<purchase_revenue: DOUBLE>, "
        "table_suffix STRING"),
    "games_payments": (
        "user_id BIGINT, game_name STRING, payment_date DATE, "
        "revenue_amount_usd DECIMAL(18,2)"),
    "games_paid_users": "user_id BIGINT, age INT, language STRING",
    "campaign_plan": ("plan_line_id BIGINT, plan_month DATE, campaign STRING, "
                      "planned_spend BIGINT"),
}

# Schemas as DDL strings; ``DataFrameReader.schema`` parses them in the JVM.
SCHEMAS: dict[str, str] = dict(DDL)
