import pytest

from marketlens.plans import ads, ads_sql
from tests.compare import check_against_sql

CASES = [
    ("ads_campaign_identity", ads_sql.ADS_CAMPAIGN_IDENTITY),
    ("ads_daily_kpis", ads_sql.ADS_DAILY_KPIS),
    ("ads_top_campaign", ads_sql.ADS_TOP_CAMPAIGN),
    ("ads_cross_channel_kpis", ads_sql.ADS_CROSS_CHANNEL_KPIS),
    ("ads_top_adset", ads_sql.ADS_TOP_ADSET),
    ("ads_best_adset_in_best_campaign", ads_sql.ADS_BEST_ADSET_IN_BEST_CAMPAIGN),
    ("ads_utm_daily_kpis", ads_sql.ADS_UTM_DAILY_KPIS),
    ("ads_monthly_change_observed", ads_sql.ADS_MONTHLY_CHANGE_OBSERVED),
    ("ads_monthly_change_calendar", ads_sql.ADS_MONTHLY_CHANGE_CALENDAR),
    ("ads_channel_monthly_kpis", ads_sql.ADS_CHANNEL_MONTHLY_KPIS),
    ("ads_spend_share_by_channel", ads_sql.ADS_SPEND_SHARE_BY_CHANNEL),
    ("ads_cumulative_spend", ads_sql.ADS_CUMULATIVE_SPEND),
    ("ads_campaign_lifetime", ads_sql.ADS_CAMPAIGN_LIFETIME),
    ("ads_top_campaigns_monthly", ads_sql.ADS_TOP_CAMPAIGNS_MONTHLY),
    ("ads_utm_attribution", ads_sql.ADS_UTM_ATTRIBUTION),
    ("ads_utm_campaign_catalog", ads_sql.ADS_UTM_CAMPAIGN_CATALOG),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ads_report_matches_reference_sql(spark, sf001, name, sql):
    check_against_sql(getattr(ads, name)(spark, sf001), sql, sf001)
