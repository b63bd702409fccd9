"""DuckDB reference queries for the reports that join ad spend with web activity.

Each constant restates one report over views named like the input tables.
"""

from marketlens.plans.sqltext import event_date, exact_div, param, session_key

_WEB_SIDE = """
  SELECT {keys}, count(DISTINCT k) FILTER (WHERE event_name = 'session_start') AS sessions,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         sum(CAST(rev AS DECIMAL(20,6))) FILTER (WHERE event_name = 'purchase') AS revenue
  FROM (SELECT *, {key} AS k, ecommerce.purchase_revenue AS rev, {date} AS d FROM web_events) e
  GROUP BY ALL
"""

_ADS_STACK = """
  SELECT ad_date, spend, clicks, url_parameters FROM facebook_ads_basic_daily
  UNION ALL SELECT ad_date, spend, clicks, url_parameters FROM google_ads_basic_daily
"""

ADS_WEB_DAILY_OVERVIEW = f"""
WITH a AS (SELECT ad_date AS day, sum(spend) AS ad_spend, sum(clicks) AS ad_clicks
           FROM ({_ADS_STACK}) s GROUP BY 1),
w AS ({_WEB_SIDE.format(keys='d AS day', key=session_key(), date=event_date())})
SELECT coalesce(a.day, w.day) AS day, CAST(coalesce(ad_spend, 0) AS BIGINT) AS ad_spend,
       CAST(coalesce(ad_clicks, 0) AS BIGINT) AS ad_clicks, coalesce(sessions, 0) AS web_sessions,
       coalesce(purchases, 0) AS purchases, CAST(coalesce(revenue, 0) AS DOUBLE) AS web_revenue
FROM a FULL JOIN w ON a.day = w.day
"""

ADS_WEB_CAMPAIGN_RETURN = f"""
WITH a AS (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS month,
                  nullif(lower(nullif(regexp_extract(url_decode(url_parameters),
                         'utm_campaign=([^&#$]+)', 1), '')), 'nan') AS campaign,
                  sum(spend) AS ad_spend
           FROM ({_ADS_STACK}) s GROUP BY 1, 2),
w AS ({_WEB_SIDE.format(keys="CAST(date_trunc('month', d) AS DATE) AS month, "
                             "lower(traffic_source.name) AS campaign",
                        key=session_key(), date=event_date())})
SELECT coalesce(a.month, w.month) AS month, coalesce(a.campaign, w.campaign) AS campaign,
       CAST(coalesce(ad_spend, 0) AS BIGINT) AS ad_spend, coalesce(sessions, 0) AS sessions,
       coalesce(purchases, 0) AS purchases, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
       {exact_div('coalesce(revenue, 0) * 100 * 1000000', 'coalesce(ad_spend, 0) * 1000000', 4)}
         AS roas
FROM (SELECT * FROM a WHERE campaign IS NOT NULL) a
FULL JOIN (SELECT * FROM w WHERE campaign IS NOT NULL) w
  ON a.month = w.month AND a.campaign = w.campaign
"""

WEB_UTM_SESSION_MATCH = f"""
WITH paid AS (
  SELECT DISTINCT ad_date AS day,
         nullif(lower(nullif(regexp_extract(url_decode(url_parameters),
                'utm_campaign=([^&#$]+)', 1), '')), 'nan') AS campaign
  FROM ({_ADS_STACK}) s WHERE spend > 0),
st AS (
  SELECT {session_key()} AS k, event_timestamp AS t,
         lower({param('campaign', 'string_value')}) AS c
  FROM web_events WHERE event_name = 'session_start'),
s AS (
  SELECT {event_date("min({'t': t, 'n': c IS NULL, 'c': c}).t")} AS day,
         min({{'t': t, 'n': c IS NULL, 'c': c}}).c AS campaign
  FROM st WHERE k IS NOT NULL GROUP BY k)
SELECT s.day, count(*) AS sessions, count(s.campaign) AS sessions_with_campaign,
       count(p.campaign) AS paid_campaign_sessions,
       {exact_div('count(p.campaign)', 'count(*)', 4)} AS paid_share
FROM s LEFT JOIN (SELECT * FROM paid WHERE campaign IS NOT NULL) p
  ON s.day = p.day AND s.campaign = p.campaign
GROUP BY s.day
"""
