"""DuckDB reference queries for the web reports, used by the tests to check them.

Each constant restates one report over a view named ``web_events``.
"""

from marketlens.plans.sqltext import dround, event_date, exact_div, param, session_key

_ENGAGED = (f"coalesce(TRY_CAST({param('session_engaged', 'string_value')} AS BIGINT), "
            f"{param('session_engaged', 'int_value')}, "
            f"CAST(round({param('session_engaged', 'float_value')}) AS BIGINT), 0)")
_TIME = f"coalesce({param('engagement_time_msec', 'int_value')}, 0)"
_LANDING = ("CASE WHEN p IS NULL OR ends_with(p, '.html') THEN NULL "
            "ELSE nullif(regexp_extract(p, '[^/]*$', 0), '') END")


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 "
            f"THEN {dround(f'corr({x}, {y})', 2)} END")


WEB_EVENT_EXTRACT = f"""
SELECT {event_date()} AS event_date, user_pseudo_id, event_name,
       {param('ga_session_id', 'int_value')} AS session_id, geo.country AS country,
       device.category AS category, traffic_source.source AS source,
       traffic_source.medium AS medium, traffic_source.name AS campaign
FROM web_events
WHERE table_suffix BETWEEN '20210101' AND '20211231'
  AND event_name IN ('session_start', 'view_promotion', 'add_to_cart', 'begin_checkout',
                     'add_shipping_info', 'add_payment_info', 'purchase')
ORDER BY event_date
"""


def _funnel(dims: dict[str, str]) -> str:
    sel = ", ".join(f"{e} AS {n}" for n, e in dims.items())
    names = ", ".join(dims)

    def rate(step):
        return (f"coalesce({exact_div(f'{step}', 'starts', 4)} * 100, 0.0)")
    return f"""
WITH e AS (
  SELECT {event_date()} AS event_date, {sel}, event_name, {session_key()} AS k
  FROM web_events
  WHERE table_suffix BETWEEN '20210101' AND '20211231'
    AND event_name IN ('session_start', 'add_to_cart', 'begin_checkout', 'purchase')),
g AS (
  SELECT event_date, {names}, count(DISTINCT k) AS total_user_session_id,
         count(DISTINCT k) FILTER (WHERE event_name = 'session_start') AS starts,
         count(DISTINCT k) FILTER (WHERE event_name = 'add_to_cart') AS carts,
         count(DISTINCT k) FILTER (WHERE event_name = 'begin_checkout') AS checkouts,
         count(DISTINCT k) FILTER (WHERE event_name = 'purchase') AS purchases
  FROM e GROUP BY ALL)
SELECT event_date, {names}, total_user_session_id,
       {rate('carts')} AS visit_to_cart, {rate('checkouts')} AS visit_to_checkout,
       {rate('purchases')} AS visit_to_purchase
FROM g
"""


WEB_CHANNEL_FUNNEL = _funnel({"source": "traffic_source.source",
                              "medium": "traffic_source.medium",
                              "campaign": "traffic_source.name"})
WEB_FUNNEL_BY_DEVICE = _funnel({"device_category": "device.category",
                                "country": "geo.country"})

_ENGAGEMENT_SESSIONS = f"""
  SELECT {session_key()} AS k,
         CASE WHEN sum({_ENGAGED}) > 0 THEN 1 ELSE 0 END AS engaged,
         sum({_TIME}) AS total_time,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS purchase,
         min({{'t': event_timestamp, 'n': traffic_source.source IS NULL,
               'v': traffic_source.source}}).v AS source
  FROM web_events GROUP BY 1
"""

WEB_ENGAGEMENT_CORR = f"""
SELECT {_corr('engaged', 'purchase')} AS corr_1, {_corr('total_time', 'purchase')} AS corr_2
FROM ({_ENGAGEMENT_SESSIONS}) s
"""

WEB_ENGAGEMENT_CORR_JOINED = f"""
WITH s AS ({_ENGAGEMENT_SESSIONS}),
b AS (SELECT DISTINCT {session_key()} AS k FROM web_events WHERE event_name = 'purchase'),
j AS (SELECT s.engaged, s.total_time, CASE WHEN b.k IS NULL THEN 0 ELSE 1 END AS purchase
      FROM s LEFT JOIN b ON s.k = b.k)
SELECT {_corr('engaged', 'purchase')} AS corr_1, {_corr('total_time', 'purchase')} AS corr_2
FROM j
"""

WEB_ENGAGEMENT_CORR_BY_SOURCE = f"""
SELECT source, count(*) AS sessions, {_corr('engaged', 'purchase')} AS corr_1,
       {_corr('total_time', 'purchase')} AS corr_2
FROM ({_ENGAGEMENT_SESSIONS}) s GROUP BY source
"""

_STARTS = f"""
  SELECT {session_key()} AS user_session_id, make_timestamp(event_timestamp) AS event_ts,
         geo.country AS country, device.category AS device_category,
         device.language AS device_language, device.operating_system AS operating_system,
         traffic_source.source AS source, traffic_source.medium AS medium,
         traffic_source.name AS campaign,
         {param('source', 'string_value')} AS session_source,
         {param('medium', 'string_value')} AS session_medium,
         {param('campaign', 'string_value')} AS session_campaign,
         {param('page_location', 'string_value')} AS p
  FROM web_events WHERE event_name = 'session_start'
"""

WEB_SESSION_STARTS = f"""
SELECT user_session_id, event_ts, country, device_category, device_language, operating_system,
       source, medium, campaign, session_source, session_medium, session_campaign,
       p AS page_location, {_LANDING} AS landing_page_location
FROM ({_STARTS}) s
"""

WEB_SESSION_EVENTS = f"""
WITH s AS ({_STARTS}),
f AS (SELECT {session_key()} AS k, {event_date()} AS event_date, event_name,
             ecommerce.purchase_revenue AS purchase_revenue
      FROM web_events
      WHERE event_name IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout',
                           'add_shipping_info', 'add_payment_info', 'purchase'))
SELECT f.event_date, s.user_session_id, f.event_name, s.country, s.device_category AS device,
       s.device_language, s.operating_system, s.source, s.medium, s.campaign,
       f.purchase_revenue, {_LANDING.replace('p IS', 's.p IS').replace('(p,', '(s.p,')}
         AS landing_page_location
FROM s LEFT JOIN f ON s.user_session_id = f.k
"""

WEB_SESSION_ENGAGEMENT = f"""
SELECT user_pseudo_id, sid AS ga_session_id, user_pseudo_id || CAST(sid AS VARCHAR)
         AS user_session_id,
       count(*) AS events, CAST(CASE WHEN sum(v) > 0 THEN 1 ELSE 0 END AS INTEGER) AS engaged,
       CAST(sum(t) AS BIGINT) AS total_time,
       CAST(max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS purchased,
       sum(CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END) AS revenue,
       make_timestamp(min(event_timestamp)) AS first_event_ts,
       make_timestamp(max(event_timestamp)) AS last_event_ts
FROM (SELECT *, {param('ga_session_id', 'int_value')} AS sid, {_ENGAGED} AS v, {_TIME} AS t
      FROM web_events) e
WHERE sid IS NOT NULL
GROUP BY user_pseudo_id, sid
"""

WEB_EVENT_PARAMS_FLAT = f"""
SELECT make_timestamp(event_timestamp) AS event_ts, {event_date()} AS event_date, table_suffix,
       user_pseudo_id, event_name,
       {param('ga_session_id', 'int_value')} AS ga_session_id,
       {param('ga_session_number', 'int_value')} AS ga_session_number,
       {param('page_location', 'string_value')} AS page_location,
       {param('engagement_time_msec', 'int_value')} AS engagement_time_msec,
       coalesce(TRY_CAST({param('session_engaged', 'string_value')} AS BIGINT),
                {param('session_engaged', 'int_value')},
                CAST(round({param('session_engaged', 'float_value')}) AS BIGINT))
         AS session_engaged,
       {param('source', 'string_value')} AS param_source,
       {param('medium', 'string_value')} AS param_medium,
       {param('campaign', 'string_value')} AS param_campaign,
       {param('value', 'float_value')} AS purchase_value,
       {param('currency', 'string_value')} AS currency,
       geo.country AS country, device.category AS device_category,
       device.language AS device_language, device.operating_system AS operating_system,
       traffic_source.source AS source, traffic_source.medium AS medium,
       traffic_source.name AS campaign, ecommerce.purchase_revenue AS purchase_revenue
FROM web_events
"""

WEB_DAILY_USERS = f"""
SELECT {event_date()} AS event_date, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT {session_key()}) AS sessions, count(*) AS events,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit') AS new_users,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM web_events GROUP BY 1
"""

WEB_HEAVY_VISITORS = f"""
WITH e AS (SELECT user_pseudo_id, {event_date()} AS event_date, event_name,
                  {param('ga_session_id', 'int_value')} AS sid FROM web_events),
d AS (SELECT event_date, count(*) AS n FROM e GROUP BY 1)
SELECT e.user_pseudo_id, e.event_date, count(*) AS events,
       count(DISTINCT event_name) AS event_names, count(DISTINCT sid) AS sessions,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       {exact_div('count(*)', 'any_value(d.n)', 4)} AS day_share
FROM e JOIN d ON e.event_date = d.event_date
GROUP BY 1, 2 HAVING count(*) >= 500
"""

WEB_LANDING_PAGE_CONVERSION = f"""
WITH e AS (SELECT {session_key()} AS k, event_name, event_timestamp,
                  {param('page_location', 'string_value')} AS p FROM web_events),
s AS (SELECT k,
             min({{'t': event_timestamp, 'n': lp IS NULL, 'v': lp}})
               FILTER (WHERE event_name = 'session_start').v AS landing_page_location,
             count(*) FILTER (WHERE event_name = 'session_start') AS starts,
             max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS bought
      FROM (SELECT *, {_LANDING} AS lp FROM e) x
      WHERE k IS NOT NULL GROUP BY k)
SELECT landing_page_location, count(*) AS sessions, sum(bought)::BIGINT AS purchase_sessions,
       {exact_div('100 * sum(bought)', 'count(*)', 2)} AS conversion
FROM s WHERE starts > 0 GROUP BY 1
"""

_PATH = (r"regexp_replace(regexp_replace(p, '[?#].*$', '', 's'), '^[A-Za-z]+://[^/]*', '')")
_LANDINGS = f"""
e AS (SELECT user_pseudo_id AS u, {param('ga_session_id', 'int_value')} AS sid, event_name,
             event_timestamp AS t, {param('page_location', 'string_value')} AS p,
             lower({param('campaign', 'string_value')}) AS campaign, table_suffix FROM web_events),
paths AS (SELECT *, CASE WHEN p <> '' THEN coalesce(nullif({_PATH}, ''), '/') END AS page_path
          FROM e WHERE sid IS NOT NULL),
bought AS (SELECT u, sid, count(DISTINCT t) AS purchases FROM paths
           WHERE event_name = 'purchase' GROUP BY ALL)"""

WEB_LANDING_PAGE_CAMPAIGN_CONVERSION = f"""
WITH {_LANDINGS},
s AS (SELECT *, row_number() OVER (PARTITION BY u, sid ORDER BY t, page_path NULLS LAST,
                                   campaign NULLS LAST) AS n
      FROM paths WHERE event_name = 'session_start')
SELECT page_path, campaign, count(*) AS sessions, count(purchases) AS purchase_sessions,
       {exact_div('100 * count(purchases)', 'count(*)', 2)} AS conversion
FROM s LEFT JOIN bought USING (u, sid) WHERE n = 1 GROUP BY ALL
"""

WEB_PAGE_PATH_CONVERSION = f"""
WITH {_LANDINGS.replace('FROM web_events', "FROM web_events WHERE table_suffix BETWEEN '20200101' AND '20201231'")},
s AS (SELECT *, row_number() OVER (PARTITION BY u, sid ORDER BY t, page_path NULLS LAST) AS n
      FROM paths WHERE event_name = 'session_start')
SELECT page_path, count(*) AS sessions, coalesce(sum(purchases), 0)::BIGINT AS purchases,
       count(purchases) AS purchase_sessions,
       {exact_div('100 * count(purchases)', 'count(*)', 2)} AS conversion
FROM s LEFT JOIN bought USING (u, sid) WHERE n = 1 GROUP BY ALL
"""

WEB_PAGE_FLOW = f"""
WITH {_LANDINGS},
v AS (SELECT u, sid, t, page_path,
             lag(page_path) OVER (PARTITION BY u, sid ORDER BY t, page_path) AS before
      FROM paths WHERE event_name = 'page_view' AND page_path IS NOT NULL),
n AS (SELECT page_path, lead(page_path) OVER (PARTITION BY u, sid ORDER BY t, page_path)
               AS next_page_path
      FROM v WHERE page_path IS DISTINCT FROM before),
m AS (SELECT page_path, next_page_path, count(*) AS moves FROM n GROUP BY ALL)
SELECT *, {exact_div('moves', 'sum(moves) OVER (PARTITION BY page_path)', 4)} AS share FROM m
"""

WEB_SHARD_PROFILE = f"""
WITH e AS (SELECT table_suffix, user_pseudo_id, event_name, {session_key()} AS k,
                  date_diff('day', {event_date()},
                            CAST(try_strptime(table_suffix, '%Y%m%d') AS DATE)) AS lag
           FROM web_events)
SELECT table_suffix, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT k) AS sessions, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(*) FILTER (WHERE lag > 0) AS late_events,
       CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS early_events
FROM e GROUP BY 1
"""

WEB_PARAM_KEY_PROFILE = """
WITH r AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM web_events),
p AS (SELECT rid, event_name, unnest(event_params) AS e FROM r),
per AS (SELECT rid, event_name, e.key AS key, count(*) AS entries,
               count(e.value.string_value) AS s, count(e.value.int_value) AS i,
               count(e.value.float_value) AS f,
               count(*) FILTER (WHERE e.value.string_value IS NULL AND e.value.int_value IS NULL
                                AND e.value.float_value IS NULL) AS empty
        FROM p GROUP BY rid, event_name, e.key)
SELECT key, count(*) AS events_with_key, sum(entries)::BIGINT AS entries,
       sum(s)::BIGINT AS string_values, sum(i)::BIGINT AS int_values,
       sum(f)::BIGINT AS float_values, sum(empty)::BIGINT AS empty_entries,
       count(*) FILTER (WHERE entries > 1) AS repeated_in_event,
       count(DISTINCT event_name) AS event_names
FROM per GROUP BY key
"""

WEB_USER_SUMMARY = f"""
SELECT user_pseudo_id, make_timestamp(min(event_timestamp)) AS first_event_ts,
       make_timestamp(max(event_timestamp)) AS last_event_ts,
       CAST(count(DISTINCT {event_date()}) AS INTEGER) AS active_days, count(*) AS events,
       count(DISTINCT {param('ga_session_id', 'int_value')}) AS sessions,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       coalesce(sum(ecommerce.purchase_revenue) FILTER (WHERE event_name = 'purchase'), 0.0)
         AS revenue,
       min({{'t': event_timestamp, 'a': traffic_source.source IS NULL, 's': traffic_source.source,
             'b': traffic_source.medium IS NULL, 'm': traffic_source.medium,
             'c': traffic_source.name IS NULL, 'n': traffic_source.name}}).s AS source,
       min({{'t': event_timestamp, 'a': traffic_source.source IS NULL, 's': traffic_source.source,
             'b': traffic_source.medium IS NULL, 'm': traffic_source.medium,
             'c': traffic_source.name IS NULL, 'n': traffic_source.name}}).m AS medium,
       min({{'t': event_timestamp, 'a': traffic_source.source IS NULL, 's': traffic_source.source,
             'b': traffic_source.medium IS NULL, 'm': traffic_source.medium,
             'c': traffic_source.name IS NULL, 'n': traffic_source.name}}).n AS campaign
FROM web_events GROUP BY user_pseudo_id
"""

WEB_PURCHASE_REVENUE_DAILY = f"""
SELECT event_date, source, medium, campaign, purchases, buyers, CAST(revenue AS DOUBLE) AS revenue,
       priced_purchases,
       CASE WHEN priced_purchases > 0
            THEN {exact_div('revenue * 1000000', 'priced_purchases * 1000000', 2)} END
         AS avg_order_value
FROM (SELECT {event_date()} AS event_date, traffic_source.source AS source,
             traffic_source.medium AS medium, traffic_source.name AS campaign,
             count(*) AS purchases, count(DISTINCT user_pseudo_id) AS buyers,
             coalesce(sum(CAST(ecommerce.purchase_revenue AS DECIMAL(20,6))), 0) AS revenue,
             count(ecommerce.purchase_revenue) AS priced_purchases
      FROM web_events WHERE event_name = 'purchase' GROUP BY 1, 2, 3, 4) t
"""

WEB_REPEAT_BUYERS = f"""
WITH u AS (
  SELECT user_pseudo_id,
         min({{'t': event_timestamp, 'n': traffic_source.medium IS NULL,
               'v': traffic_source.medium}}).v AS medium,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         count(DISTINCT {param('ga_session_id', 'int_value')})
           FILTER (WHERE event_name = 'purchase') AS sessions,
         max(CASE WHEN event_name = 'purchase' AND {param('ga_session_id', 'int_value')} IS NULL
                  THEN 1 ELSE 0 END) AS unkeyed,
         sum(ecommerce.purchase_revenue) FILTER (WHERE event_name = 'purchase') AS revenue
  FROM web_events GROUP BY 1)
SELECT medium, count(*) AS buyers,
       count(*) FILTER (WHERE sessions + unkeyed >= 2) AS repeat_buyers,
       {exact_div("count(*) FILTER (WHERE sessions + unkeyed >= 2)", "count(*)", 4)}
         AS repeat_rate,
       sum(revenue) AS revenue
FROM u WHERE purchases > 0 GROUP BY 1
"""

_SESSION_PROFILE = f"""
  SELECT user_pseudo_id, sid, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
         CASE WHEN sum(v) > 0 THEN 1 ELSE 0 END AS engaged, sum(t) AS total_time,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS purchased,
         sum(ecommerce.purchase_revenue) FILTER (WHERE event_name = 'purchase') AS revenue,
         min({{'t': event_timestamp, 'n': device.category IS NULL, 'v': device.category}}).v
           AS device_category,
         min({{'t': event_timestamp, 'n': gsn IS NULL, 'v': gsn}}).v AS session_number
  FROM (SELECT *, {param('ga_session_id', 'int_value')} AS sid, {_ENGAGED} AS v, {_TIME} AS t,
               {param('ga_session_number', 'int_value')} AS gsn
        FROM web_events) e
  WHERE sid IS NOT NULL GROUP BY 1, 2
"""

WEB_ENGAGEMENT_RATE_DAILY = f"""
SELECT {event_date('first_ts')} AS session_date, device_category, count(*) AS sessions,
       sum(engaged)::BIGINT AS engaged_sessions,
       {exact_div('sum(engaged)', 'count(*)', 4)} AS engagement_rate,
       {exact_div('sum(total_time)', '1000 * count(*)', 2)} AS avg_engagement_sec
FROM ({_SESSION_PROFILE}) s GROUP BY 1, 2
"""

WEB_NEW_VS_RETURNING = f"""
SELECT CASE WHEN session_number = 1 THEN 'new' WHEN session_number > 1 THEN 'returning'
            ELSE 'unknown' END AS visitor_type,
       device_category, count(*) AS sessions, sum(purchased)::BIGINT AS purchase_sessions,
       {exact_div('100 * sum(purchased)', 'count(*)', 2)} AS conversion,
       coalesce(sum(revenue), 0.0) AS revenue
FROM ({_SESSION_PROFILE}) s GROUP BY 1, 2
"""

WEB_TOP_LANDING_PAGES = f"""
WITH s AS (SELECT user_session_id, CAST(date_trunc('month', event_ts) AS DATE) AS month,
                  {_LANDING} AS lp
           FROM ({_STARTS}) x),
k AS (SELECT * FROM s WHERE user_session_id IS NOT NULL AND lp IS NOT NULL),
pg AS (SELECT month, lp, count(DISTINCT user_session_id) AS sessions FROM k GROUP BY 1, 2),
mo AS (SELECT month, count(DISTINCT user_session_id) AS n FROM k GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY sessions DESC, lp ASC) AS rk
      FROM pg)
SELECT r.month, CAST(rk AS INTEGER) AS rank_in_month, lp AS landing_page_location, sessions,
       {exact_div('sessions', 'mo.n', 4)} AS share
FROM r JOIN mo ON r.month = mo.month WHERE rk <= 10
"""

WEB_INACTIVITY_SESSIONS = f"""
WITH e AS (SELECT user_pseudo_id, event_timestamp AS ts, event_name,
                  {param('ga_session_id', 'int_value')} AS sid FROM web_events),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000000
                     THEN 1 ELSE 0 END AS opens
      FROM e WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_pseudo_id ORDER BY ts, opens DESC
                                 ROWS UNBOUNDED PRECEDING) AS sn FROM f)
SELECT user_pseudo_id, make_timestamp(min(ts)) AS session_start_ts,
       make_timestamp(max(ts)) AS session_end_ts, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(DISTINCT sid) AS ga_sessions,
       CAST((max(ts) - min(ts)) // 1000000 AS BIGINT) AS duration_sec
FROM n GROUP BY user_pseudo_id, sn
"""

