import pytest

from marketlens.plans import crosschannel, crosschannel_sql
from tests.compare import check_against_sql

CASES = [
    ("ads_web_daily_overview", crosschannel_sql.ADS_WEB_DAILY_OVERVIEW),
    ("ads_web_campaign_return", crosschannel_sql.ADS_WEB_CAMPAIGN_RETURN),
    ("web_utm_session_match", crosschannel_sql.WEB_UTM_SESSION_MATCH),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_cross_channel_report_matches_reference_sql(spark, sf001, name, sql):
    check_against_sql(getattr(crosschannel, name)(spark, sf001), sql, sf001)
