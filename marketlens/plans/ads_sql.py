"""DuckDB reference queries for the ad reports, used by the tests to check them.

Each constant is named after the report it restates and runs over views
named like the input tables.
"""

from marketlens.plans.sqltext import change, exact_div, utm

_KPI = {
    "cpc": lambda sp, impr, clc, val, k: exact_div(sp, clc, k),
    "cpm": lambda sp, impr, clc, val, k: exact_div(f"1000 * {sp}", impr, k),
    "ctr": lambda sp, impr, clc, val, k: exact_div(clc, impr, k),
    "romi": lambda sp, impr, clc, val, k: exact_div(f"100 * ({val} - {sp})", sp, k),
}


def _kpis(places, sp="sp", impr="impr", clc="clc", val="val", guard=None):
    guard = guard or {}
    out = []
    for kind, k in places.items():
        expr = _KPI[kind](sp, impr, clc, val, k)
        if kind in guard:
            expr = f"CASE WHEN {guard[kind]} THEN {expr} END"
        out.append(f"{expr} AS {kind}")
    return ",\n  ".join(out)


ADS_DAILY_KPIS = f"""
SELECT campaign_id, ad_date, sp, impr, clc, val,
  {_kpis({"cpc": 1, "cpm": 1, "ctr": 2, "romi": 1})}
FROM (
  SELECT campaign_id, ad_date, sum(spend)::BIGINT AS sp, sum(impressions)::BIGINT AS impr,
         sum(clicks)::BIGINT AS clc, sum(value)::BIGINT AS val
  FROM facebook_ads_basic_daily
  WHERE clicks > 0 AND spend > 0 AND impressions > 0
  GROUP BY campaign_id, ad_date) t
ORDER BY ad_date DESC
"""

ADS_TOP_CAMPAIGN = f"""
SELECT campaign_id, spe, {exact_div("100 * (val - spe)", "spe", 1)} AS romi
FROM (SELECT campaign_id, sum(spend)::BIGINT AS spe, sum(value) AS val
      FROM facebook_ads_basic_daily GROUP BY campaign_id) t
WHERE spe > 500000
ORDER BY romi DESC NULLS FIRST, campaign_id ASC
LIMIT 1
"""

_FB_CAMPAIGN_ROWS = """
  SELECT f.ad_date, c.campaign_name, f.spend, f.impressions, f.clicks, f.value
  FROM facebook_ads_basic_daily f JOIN facebook_campaign c ON f.campaign_id = c.campaign_id
  UNION ALL
  SELECT ad_date, campaign_name, spend, impressions, clicks, value FROM google_ads_basic_daily
"""

ADS_CROSS_CHANNEL_KPIS = f"""
SELECT ad_date, campaign_name, sp, impr, clc, val,
  {_kpis({"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1})}
FROM (
  SELECT ad_date, campaign_name, sum(spend)::BIGINT AS sp, sum(impressions)::BIGINT AS impr,
         sum(clicks)::BIGINT AS clc, sum(value)::BIGINT AS val
  FROM ({_FB_CAMPAIGN_ROWS}) r
  WHERE clicks > 0 AND spend > 0 AND impressions > 0
  GROUP BY ad_date, campaign_name) t
ORDER BY ad_date DESC
"""

ADS_TOP_ADSET = f"""
SELECT adset_name, spe, {exact_div("100 * (val - spe)", "spe", 1)} AS romi
FROM (
  SELECT adset_name, sum(spend)::BIGINT AS spe, sum(value) AS val FROM (
    SELECT a.adset_name, f.spend, f.value
    FROM facebook_ads_basic_daily f JOIN facebook_adset a ON f.adset_id = a.adset_id
    UNION ALL
    SELECT adset_name, spend, value FROM google_ads_basic_daily) r
  GROUP BY adset_name) t
WHERE spe > 500000
ORDER BY romi DESC NULLS FIRST, adset_name ASC
LIMIT 1
"""

_BOTH_DIM_ROWS = """
  SELECT f.ad_date, c.campaign_name, a.adset_name, f.spend, f.impressions, f.reach, f.clicks,
         f.leads, f.value, f.url_parameters
  FROM facebook_ads_basic_daily f
  JOIN facebook_adset a ON f.adset_id = a.adset_id
  JOIN facebook_campaign c ON f.campaign_id = c.campaign_id
  UNION ALL
  SELECT ad_date, campaign_name, adset_name, spend, impressions, reach, clicks, leads, value,
         url_parameters
  FROM google_ads_basic_daily
"""

ADS_BEST_ADSET_IN_BEST_CAMPAIGN = f"""
WITH r AS ({_BOTH_DIM_ROWS}),
camp AS (
  SELECT campaign_name, spend AS campaign_spend,
         {exact_div("100 * (val - spend)", "spend", 1)} AS campaign_romi
  FROM (SELECT campaign_name, sum(spend)::BIGINT AS spend, sum(value) AS val
        FROM r GROUP BY campaign_name) t
  WHERE spend > 500000
  ORDER BY campaign_romi DESC NULLS FIRST, campaign_name ASC LIMIT 1),
ads AS (
  SELECT r.adset_name, sum(r.spend)::BIGINT AS adset_spend, sum(r.value) AS val
  FROM r JOIN camp ON r.campaign_name IS NOT DISTINCT FROM camp.campaign_name
  GROUP BY r.adset_name)
SELECT camp.campaign_name, camp.campaign_spend, camp.campaign_romi, a.adset_name,
       a.adset_spend, a.adset_romi
FROM camp, (
  SELECT adset_name, adset_spend,
         {exact_div("100 * (val - adset_spend)", "adset_spend", 1)} AS adset_romi
  FROM ads ORDER BY adset_romi DESC NULLS FIRST, adset_name ASC LIMIT 1) a
"""

ADS_UTM_DAILY_KPIS = f"""
SELECT ad_date, utm_campaign, ad_spend, total_impressions, total_clicks, total_value,
  {_kpis({"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1}, "ad_spend", "total_impressions",
         "total_clicks", "total_value",
         {"cpc": "total_clicks > 0", "cpm": "total_impressions > 0",
          "ctr": "total_impressions > 0", "romi": "ad_spend > 0"})}
FROM (
  SELECT ad_date, {utm("url_parameters")} AS utm_campaign,
         sum(coalesce(spend, 0))::BIGINT AS ad_spend,
         sum(coalesce(impressions, 0))::BIGINT AS total_impressions,
         sum(coalesce(clicks, 0))::BIGINT AS total_clicks,
         sum(coalesce(value, 0))::BIGINT AS total_value
  FROM ({_BOTH_DIM_ROWS}) r
  GROUP BY 1, 2) t
"""


def _monthly_change(decode: bool, cpc_guard: str, calendar: bool) -> str:
    base = f"""
  SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month,
         {utm("url_parameters", decode)} AS utm_campaign,
         sum(spend)::BIGINT AS spend, sum(impressions)::BIGINT AS impressions,
         sum(reach)::BIGINT AS reach, sum(clicks)::BIGINT AS clicks, sum(value)::BIGINT AS value
  FROM ({_BOTH_DIM_ROWS}) r GROUP BY 1, 2"""
    kp = _kpis({"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1}, "spend", "impressions", "clicks",
               "value", {"cpc": cpc_guard, "cpm": "impressions > 0", "ctr": "impressions > 0",
                         "romi": "spend > 0"})
    places = {"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1}
    if calendar:
        prev_src = ("LEFT JOIN k p ON p.utm_campaign = c.utm_campaign "
                    "AND p.ad_month = CAST(c.ad_month - INTERVAL 1 MONTH AS DATE)")
        prev = {x: f"p.{x}" for x in places}
    else:
        prev_src = ""
        prev = {x: f"lag(c.{x}) OVER (PARTITION BY c.utm_campaign ORDER BY c.ad_month)"
                for x in places}
    cols = []
    for x, k in places.items():
        cols.append(f"c.{x}")
        cols.append(f"{change('c.' + x, prev[x], k)} AS {x}_1month")
    return f"""
WITH m AS ({base}),
k AS (SELECT *, {kp} FROM m)
SELECT c.ad_month, c.utm_campaign, c.spend, c.impressions, c.reach, c.clicks, c.value,
  {", ".join(cols)}
FROM k c {prev_src}
ORDER BY c.utm_campaign, c.ad_month
"""


ADS_MONTHLY_CHANGE_OBSERVED = _monthly_change(True, "clicks <> 0", False)
ADS_MONTHLY_CHANGE_CALENDAR = _monthly_change(False, "clicks > 0", True)

_STACK = """
  SELECT 'facebook' AS channel, campaign_id AS campaign_ref, ad_date, spend, impressions, reach,
         clicks, leads, value, url_parameters FROM facebook_ads_basic_daily
  UNION ALL
  SELECT 'google', campaign_name, ad_date, spend, impressions, reach, clicks, leads, value,
         url_parameters FROM google_ads_basic_daily
"""

ADS_CHANNEL_MONTHLY_KPIS = f"""
SELECT channel, ad_month, rows, spend, impressions, reach, clicks, leads, value,
  {_kpis({"cpc": 2, "cpm": 2, "ctr": 4, "romi": 2}, "spend", "impressions", "clicks", "value",
         {"cpc": "clicks > 0", "cpm": "impressions > 0", "ctr": "impressions > 0",
          "romi": "spend > 0"})}
FROM (
  SELECT channel, CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, count(*) AS rows,
         sum(spend)::BIGINT AS spend, sum(impressions)::BIGINT AS impressions,
         sum(reach)::BIGINT AS reach, sum(clicks)::BIGINT AS clicks,
         sum(leads)::BIGINT AS leads, sum(value)::BIGINT AS value
  FROM ({_STACK}) s GROUP BY 1, 2) t
"""

ADS_SPEND_SHARE_BY_CHANNEL = f"""
SELECT ad_month, facebook_spend, google_spend, facebook_spend + google_spend AS total_spend,
       {exact_div("facebook_spend", "facebook_spend + google_spend", 4)} AS facebook_share
FROM (
  SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month,
         coalesce(sum(spend) FILTER (WHERE channel = 'facebook'), 0)::BIGINT AS facebook_spend,
         coalesce(sum(spend) FILTER (WHERE channel = 'google'), 0)::BIGINT AS google_spend
  FROM ({_STACK}) s GROUP BY 1) t
"""

ADS_CUMULATIVE_SPEND = f"""
SELECT channel, campaign_ref, ad_date, daily_spend,
       (sum(daily_spend) OVER (PARTITION BY channel, campaign_ref ORDER BY ad_date))::BIGINT
         AS cumulative_spend,
       CAST(row_number() OVER (PARTITION BY channel, campaign_ref ORDER BY ad_date) AS INTEGER)
         AS day_number
FROM (SELECT channel, campaign_ref, ad_date, sum(coalesce(spend, 0))::BIGINT AS daily_spend
      FROM ({_STACK}) s GROUP BY 1, 2, 3) t
"""

ADS_CAMPAIGN_LIFETIME = f"""
SELECT channel, campaign_ref, first_date, last_date, active_days, spend, impressions, clicks,
       value,
       CASE WHEN clicks > 0 THEN {exact_div("spend", "clicks", 2)} END AS cpc,
       CASE WHEN spend > 0 THEN {exact_div("100 * (value - spend)", "spend", 2)} END AS romi
FROM (SELECT channel, campaign_ref, min(ad_date) AS first_date, max(ad_date) AS last_date,
             CAST(count(DISTINCT ad_date) AS INTEGER) AS active_days,
             sum(spend)::BIGINT AS spend, sum(impressions)::BIGINT AS impressions,
             sum(clicks)::BIGINT AS clicks, sum(value)::BIGINT AS value
      FROM ({_STACK}) s GROUP BY 1, 2) t
"""

ADS_TOP_CAMPAIGNS_MONTHLY = f"""
SELECT ad_month, rank_in_month, campaign_name, spend, romi FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ad_month
                 ORDER BY romi DESC NULLS FIRST, campaign_name ASC NULLS LAST) AS INTEGER)
              AS rank_in_month
  FROM (SELECT ad_month, campaign_name, spend,
               {exact_div("100 * (val - spend)", "spend", 1)} AS romi
        FROM (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, campaign_name,
                     sum(spend)::BIGINT AS spend, sum(value) AS val
              FROM ({_FB_CAMPAIGN_ROWS}) r GROUP BY 1, 2) g
        WHERE spend > 100000) s) t
WHERE rank_in_month <= 3
"""

ADS_UTM_ATTRIBUTION = f"""
SELECT channel, ad_date, campaign_ref, url_parameters,
       {utm("url_parameters", True)} AS utm_campaign,
       {utm("url_parameters", False)} AS utm_campaign_raw
FROM ({_STACK}) s
"""

ADS_UTM_CAMPAIGN_CATALOG = f"""
WITH c AS (
  SELECT channel, ad_date, spend,
         nullif(regexp_extract(url_decode(url_parameters), 'utm_campaign=([^&#$]+)', 1), '')
           AS capture
  FROM ({_STACK}) s)
SELECT lower(capture) AS utm_campaign, list_sort(list_distinct(list(capture))) AS spellings,
       CAST(count(DISTINCT channel) AS INTEGER) AS channels, min(ad_date) AS first_date,
       max(ad_date) AS last_date, count(*) AS rows, coalesce(sum(spend), 0)::BIGINT AS spend
FROM c
WHERE capture IS NOT NULL AND lower(capture) <> 'nan'
GROUP BY 1
"""

ADS_CAMPAIGN_IDENTITY = r"""
WITH RECURSIVE r AS (
  SELECT 'facebook' AS channel, campaign_id AS ref, NULL AS name, spend, 1 AS n FROM facebook_ads_basic_daily
  UNION ALL SELECT 'facebook', campaign_id, campaign_name, NULL, 0 FROM facebook_campaign
  UNION ALL SELECT 'google', campaign_name, campaign_name, spend, 1 FROM google_ads_basic_daily),
named AS (SELECT DISTINCT channel || ':' || ref AS id, lower(trim(name, E' \t\r\n')) AS name
          FROM r WHERE lower(trim(name, E' \t\r\n')) <> ''),
reach AS (SELECT id, name FROM named
          UNION SELECT reach.id, b.name FROM reach JOIN named a USING (name) JOIN named b ON a.id = b.id)
SELECT channel, ref AS campaign_ref,
       coalesce((SELECT min(name) FROM reach WHERE id = channel || ':' || ref), ref) AS campaign,
       sum(n)::BIGINT AS rows, coalesce(sum(spend), 0)::BIGINT AS spend
FROM r WHERE ref IS NOT NULL GROUP BY channel, ref
"""
