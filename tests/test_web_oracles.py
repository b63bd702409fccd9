import pytest

from marketlens.plans import web, web_sql
from tests.compare import check_against_sql

CASES = [
    ("web_event_extract", web_sql.WEB_EVENT_EXTRACT),
    ("web_channel_funnel", web_sql.WEB_CHANNEL_FUNNEL),
    ("web_funnel_by_device", web_sql.WEB_FUNNEL_BY_DEVICE),
    ("web_engagement_corr", web_sql.WEB_ENGAGEMENT_CORR),
    ("web_engagement_corr_joined", web_sql.WEB_ENGAGEMENT_CORR_JOINED),
    ("web_engagement_corr_by_source", web_sql.WEB_ENGAGEMENT_CORR_BY_SOURCE),
    ("web_session_starts", web_sql.WEB_SESSION_STARTS),
    ("web_session_events", web_sql.WEB_SESSION_EVENTS),
    ("web_session_engagement", web_sql.WEB_SESSION_ENGAGEMENT),
    ("web_event_params_flat", web_sql.WEB_EVENT_PARAMS_FLAT),
    ("web_daily_users", web_sql.WEB_DAILY_USERS),
    ("web_heavy_visitors", web_sql.WEB_HEAVY_VISITORS),
    ("web_landing_page_conversion", web_sql.WEB_LANDING_PAGE_CONVERSION),
    ("web_landing_page_campaign_conversion", web_sql.WEB_LANDING_PAGE_CAMPAIGN_CONVERSION),
    ("web_page_path_conversion", web_sql.WEB_PAGE_PATH_CONVERSION),
    ("web_page_flow", web_sql.WEB_PAGE_FLOW),
    ("web_shard_profile", web_sql.WEB_SHARD_PROFILE),
    ("web_param_key_profile", web_sql.WEB_PARAM_KEY_PROFILE),
    ("web_user_summary", web_sql.WEB_USER_SUMMARY),
    ("web_purchase_revenue_daily", web_sql.WEB_PURCHASE_REVENUE_DAILY),
    ("web_repeat_buyers", web_sql.WEB_REPEAT_BUYERS),
    ("web_engagement_rate_daily", web_sql.WEB_ENGAGEMENT_RATE_DAILY),
    ("web_new_vs_returning", web_sql.WEB_NEW_VS_RETURNING),
    ("web_top_landing_pages", web_sql.WEB_TOP_LANDING_PAGES),
    ("web_inactivity_sessions", web_sql.WEB_INACTIVITY_SESSIONS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_web_report_matches_reference_sql(spark, sf001, name, sql):
    check_against_sql(getattr(web, name)(spark, sf001), sql, sf001)
