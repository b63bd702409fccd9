"""DuckDB reference queries for the revenue reports, used by the tests to check them.

Money is DECIMAL(18,2); exact rounded quotients are written on cents.
"""

from marketlens.plans.sqltext import exact_div

_CUTOFF = "DATE '2023-01-01'"
_LAST_MONTH = f"CAST(date_trunc('month', {_CUTOFF} - INTERVAL 1 DAY) AS DATE)"


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


_LEDGER = f"""
  m AS (SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS pm,
               sum(revenue_amount_usd) AS rev
        FROM games_payments GROUP BY 1, 2),
  h AS (SELECT *, lag(pm) OVER w AS prev_m, lead(pm) OVER w AS next_m
        FROM m WINDOW w AS (PARTITION BY user_id ORDER BY pm)),
  l AS (SELECT user_id, pm, rev,
               CASE WHEN prev_m IS NULL THEN 'new'
                    WHEN date_diff('month', prev_m, pm) > 1 THEN 'back'
                    ELSE 'active' END AS status FROM h
        UNION ALL
        SELECT user_id, CAST(pm + INTERVAL 1 MONTH AS DATE), NULL, 'churned' FROM h
        WHERE next_m IS NULL OR date_diff('month', pm, next_m) > 1),
  f AS (SELECT * FROM l WHERE pm < {_CUTOFF}),
  x AS (SELECT f.*, lag(rev) OVER w AS prev_rev, lag(status) OVER w AS prev_status,
               row_number() OVER w AS lt
        FROM f WINDOW w AS (PARTITION BY user_id ORDER BY pm)),
  v AS (SELECT pm, sum(sum(rev)) OVER (ORDER BY pm) AS value_for_ltv FROM f GROUP BY pm),
  n AS (SELECT user_id, pm, row_number() OVER (ORDER BY pm, user_id) AS user_for_ltv
        FROM f WHERE status = 'new'),
  ledger AS (
    SELECT x.pm AS payment_month, x.user_id, u.age, x.status,
           CAST(x.rev AS DECIMAL(38,2)) AS revenue_amount_usd, u.language,
           CASE WHEN x.status = 'new' THEN x.user_id END AS new_users,
           CAST(CASE WHEN x.status = 'new' THEN x.rev END AS DECIMAL(38,2)) AS new_mrr,
           CASE WHEN x.status <> 'churned' THEN x.user_id END AS paid_users,
           CASE WHEN x.status = 'churned' THEN x.user_id END AS churned_users,
           CAST(CASE WHEN x.status = 'churned' THEN x.prev_rev END AS DECIMAL(38,2))
             AS churned_revenue,
           CASE WHEN x.prev_status IN ('new', 'active', 'back') THEN x.user_id END
             AS paid_users_previous,
           CAST(x.prev_rev AS DECIMAL(38,2)) AS total_revenue_previous,
           CAST(CASE WHEN x.status = 'active' AND x.rev - x.prev_rev > 0
                     THEN x.rev - x.prev_rev END AS DECIMAL(38,2)) AS exp_mrr,
           CAST(CASE WHEN x.status = 'active' AND x.rev - x.prev_rev < 0
                     THEN x.rev - x.prev_rev END AS DECIMAL(38,2)) AS cont_mrr,
           CAST(x.lt AS INTEGER) AS lt_month, CAST(v.value_for_ltv AS DECIMAL(38,2))
             AS value_for_ltv,
           CAST(n.user_for_ltv AS BIGINT) AS user_for_ltv
    FROM x LEFT JOIN games_paid_users u ON x.user_id = u.user_id
    JOIN v ON x.pm = v.pm
    LEFT JOIN n ON x.user_id = n.user_id AND x.pm = n.pm)
"""

REVENUE_USER_LEDGER = f"WITH {_LEDGER} SELECT * FROM ledger"

REVENUE_MONTHLY_KPIS = f"""
WITH {_LEDGER}
SELECT payment_month,
       {exact_div(_cents('sum(revenue_amount_usd)'), '100', 0)} AS mrr_revenue,
       count(DISTINCT paid_users) AS paid_users,
       {exact_div(_cents('sum(revenue_amount_usd)'), '100 * count(DISTINCT paid_users)', 0)}
         AS arppu,
       count(new_users) AS new_users,
       {exact_div(_cents('sum(new_mrr)'), '100', 0)} AS new_mrr,
       count(churned_users) AS churned_users,
       {exact_div('count(churned_users)', 'count(paid_users_previous)', 2)} AS churned_rate,
       {exact_div(_cents('sum(churned_revenue)'), '100', 0)} AS churned_revenue,
       {exact_div(_cents('sum(churned_revenue)'), _cents('sum(total_revenue_previous)'), 2)}
         AS revenue_churned_rate,
       {exact_div(_cents('sum(exp_mrr)'), '100', 0)} AS exp_mrr,
       {exact_div(_cents('sum(cont_mrr)'), '100', 0)} AS cont_mrr,
       {exact_div('sum(lt_month)', 'count(lt_month)', 1)} AS lt,
       {exact_div(_cents('max(value_for_ltv)'), '100 * max(user_for_ltv)', 0)} AS ltv
FROM ledger GROUP BY payment_month ORDER BY payment_month
"""

REVENUE_YEARLY_KPIS = f"""
WITH {_LEDGER}
SELECT CAST(year(payment_month) AS INTEGER) AS payment_year,
       {exact_div(_cents('sum(revenue_amount_usd)'), '100', 0)} AS mrr_revenue,
       count(DISTINCT paid_users) AS paid_users,
       {exact_div(_cents('sum(revenue_amount_usd)'), '100 * count(DISTINCT paid_users)', 0)}
         AS arppu,
       count(new_users) AS new_users,
       {exact_div(_cents('sum(new_mrr)'), '100', 0)} AS new_mrr,
       count(churned_users) AS churned_users,
       {exact_div('count(churned_users)', 'count(paid_users_previous)', 2)} AS churned_rate,
       {exact_div(_cents('sum(churned_revenue)'), '100', 0)} AS churned_revenue,
       {exact_div(_cents('sum(churned_revenue)'), _cents('sum(total_revenue_previous)'), 2)}
         AS revenue_churned_rate,
       {exact_div(_cents('sum(exp_mrr)'), '100', 0)} AS exp_mrr,
       {exact_div(_cents('sum(cont_mrr)'), '100', 0)} AS cont_mrr,
       {exact_div('sum(lt_month)', 'count(lt_month)', 1)} AS lt,
       {exact_div(_cents('max(value_for_ltv)'), '100 * max(user_for_ltv)', 0)} AS ltv
FROM ledger GROUP BY 1 ORDER BY 1
"""

REVENUE_USER_MONTH = """
SELECT m.user_id, m.payment_month, m.revenue, m.payments, m.games, u.age, u.language
FROM (SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
             CAST(sum(revenue_amount_usd) AS DECIMAL(38,2)) AS revenue, count(*) AS payments,
             count(DISTINCT game_name) AS games
      FROM games_payments GROUP BY 1, 2) m
LEFT JOIN games_paid_users u ON m.user_id = u.user_id
"""

_USER_MONTHS = f"""
  um AS (SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS pm,
                coalesce(sum(revenue_amount_usd), 0) AS r
         FROM games_payments WHERE payment_date < {_CUTOFF} GROUP BY 1, 2),
  mv AS (SELECT *, lag(pm) OVER w AS prev_m, lag(r) OVER w AS prev_r, lead(pm) OVER w AS next_m
         FROM um WINDOW w AS (PARTITION BY user_id ORDER BY pm))
"""

REVENUE_MRR_BRIDGE = f"""
WITH {_USER_MONTHS},
cal AS (SELECT CAST(unnest(generate_series(min(pm), {_LAST_MONTH}, INTERVAL 1 MONTH)) AS DATE)
          AS pm FROM um),
pay AS (SELECT pm, sum(r) AS mrr,
               coalesce(sum(r) FILTER (WHERE prev_m IS NULL), 0) AS new_mrr,
               coalesce(sum(r) FILTER (WHERE date_diff('month', prev_m, pm) > 1), 0) AS back_mrr,
               coalesce(sum(r - prev_r) FILTER (WHERE date_diff('month', prev_m, pm) = 1
                                                AND r - prev_r > 0), 0) AS exp_mrr,
               coalesce(sum(r - prev_r) FILTER (WHERE date_diff('month', prev_m, pm) = 1
                                                AND r - prev_r < 0), 0) AS cont_mrr
        FROM mv GROUP BY pm),
ch AS (SELECT CAST(pm + INTERVAL 1 MONTH AS DATE) AS pm, sum(r) AS churned
       FROM mv WHERE next_m IS NULL OR date_diff('month', pm, next_m) > 1 GROUP BY 1),
j AS (SELECT cal.pm, coalesce(pay.mrr, 0) AS mrr, coalesce(new_mrr, 0) AS new_mrr,
             coalesce(back_mrr, 0) AS back_mrr, coalesce(exp_mrr, 0) AS exp_mrr,
             coalesce(cont_mrr, 0) AS cont_mrr, coalesce(ch.churned, 0) AS churned
      FROM cal LEFT JOIN pay ON cal.pm = pay.pm LEFT JOIN ch ON cal.pm = ch.pm)
SELECT pm AS payment_month,
       CAST(coalesce(lag(mrr) OVER (ORDER BY pm), 0) AS DECIMAL(38,2)) AS mrr_previous,
       CAST(new_mrr AS DECIMAL(38,2)) AS new_mrr, CAST(back_mrr AS DECIMAL(38,2)) AS back_mrr,
       CAST(exp_mrr AS DECIMAL(38,2)) AS expansion_mrr,
       CAST(cont_mrr AS DECIMAL(38,2)) AS contraction_mrr,
       CAST(churned AS DECIMAL(38,2)) AS churned_mrr, CAST(mrr AS DECIMAL(38,2)) AS mrr
FROM j
"""

_COHORTS = f"""
  {_USER_MONTHS},
  fc AS (SELECT user_id, min(pm) AS cohort_month FROM um GROUP BY 1),
  sz AS (SELECT cohort_month, count(*) AS cohort_users FROM fc GROUP BY 1),
  grid AS (SELECT cohort_month, cohort_users,
                  unnest(range(0, date_diff('month', cohort_month, {_LAST_MONTH}) + 1))
                    AS months_since FROM sz),
  act AS (SELECT fc.cohort_month, date_diff('month', fc.cohort_month, um.pm) AS months_since,
                 count(*) AS paying_users, sum(um.r) AS revenue
          FROM um JOIN fc ON um.user_id = fc.user_id GROUP BY 1, 2)
"""

REVENUE_COHORT_RETENTION = f"""
WITH {_COHORTS}
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_users,
       coalesce(a.paying_users, 0) AS paying_users,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       {exact_div('coalesce(a.paying_users, 0)', 'g.cohort_users', 4)} AS retention
FROM grid g LEFT JOIN act a ON g.cohort_month = a.cohort_month
  AND g.months_since = a.months_since
"""

REVENUE_LTV_BY_COHORT = f"""
WITH {_COHORTS},
c AS (SELECT g.cohort_month, g.months_since, g.cohort_users,
             sum(coalesce(a.revenue, 0)) OVER (PARTITION BY g.cohort_month
                                               ORDER BY g.months_since) AS cum
      FROM grid g LEFT JOIN act a ON g.cohort_month = a.cohort_month
        AND g.months_since = a.months_since)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_users,
       CAST(cum AS DECIMAL(38,2)) AS cumulative_revenue,
       {exact_div(_cents('cum'), '100 * cohort_users', 2)} AS ltv
FROM c
"""

REVENUE_KPIS_BY_GAME = f"""
WITH sm AS (SELECT user_id, game_name, CAST(date_trunc('month', payment_date) AS DATE) AS pm,
                   coalesce(sum(revenue_amount_usd), 0) AS r
            FROM games_payments WHERE payment_date < {_CUTOFF} GROUP BY 1, 2, 3),
mv AS (SELECT *, lag(pm) OVER w AS prev_m, lead(pm) OVER w AS next_m
       FROM sm WINDOW w AS (PARTITION BY user_id, game_name ORDER BY pm)),
cal AS (SELECT game_name, CAST(unnest(generate_series(min(pm), {_LAST_MONTH},
                                                       INTERVAL 1 MONTH)) AS DATE) AS pm
        FROM sm GROUP BY 1),
pay AS (SELECT game_name, pm, sum(r) AS mrr, count(*) AS paid,
               count(*) FILTER (WHERE prev_m IS NULL) AS new_u,
               count(*) FILTER (WHERE date_diff('month', prev_m, pm) > 1) AS back_u
        FROM mv GROUP BY 1, 2),
ch AS (SELECT game_name, CAST(pm + INTERVAL 1 MONTH AS DATE) AS pm, count(*) AS churned,
              sum(r) AS churned_rev
       FROM mv WHERE next_m IS NULL OR date_diff('month', pm, next_m) > 1 GROUP BY 1, 2),
j AS (SELECT cal.game_name, cal.pm, coalesce(mrr, 0) AS mrr, coalesce(paid, 0) AS paid,
             coalesce(new_u, 0) AS new_u, coalesce(back_u, 0) AS back_u,
             coalesce(churned, 0) AS churned, coalesce(churned_rev, 0) AS churned_rev
      FROM cal LEFT JOIN pay ON cal.game_name = pay.game_name AND cal.pm = pay.pm
      LEFT JOIN ch ON cal.game_name = ch.game_name AND cal.pm = ch.pm)
SELECT game_name, pm AS payment_month, CAST(mrr AS DECIMAL(38,2)) AS mrr, paid AS paid_users,
       new_u AS new_users, back_u AS back_users, churned AS churned_users,
       CAST(churned_rev AS DECIMAL(38,2)) AS churned_revenue,
       {exact_div('churned', 'lag(paid) OVER (PARTITION BY game_name ORDER BY pm)', 4)}
         AS churn_rate,
       {exact_div(_cents('mrr'), '100 * paid', 2)} AS arppu
FROM j
"""

REVENUE_KPIS_BY_LANGUAGE = f"""
WITH {_USER_MONTHS},
lg AS (SELECT mv.*, upper(trim(u.language)) AS language
       FROM mv LEFT JOIN games_paid_users u ON mv.user_id = u.user_id),
pay AS (SELECT language, pm, count(*) AS paid, sum(r) AS mrr,
               count(*) FILTER (WHERE prev_m IS NULL) AS new_u FROM lg GROUP BY 1, 2),
ch AS (SELECT language, CAST(pm + INTERVAL 1 MONTH AS DATE) AS pm, count(*) AS churned
       FROM lg WHERE (next_m IS NULL OR date_diff('month', pm, next_m) > 1)
         AND pm + INTERVAL 1 MONTH < {_CUTOFF}
       GROUP BY 1, 2)
SELECT coalesce(pay.language, ch.language) AS language, coalesce(pay.pm, ch.pm) AS payment_month,
       coalesce(paid, 0) AS paid_users, CAST(coalesce(mrr, 0) AS DECIMAL(38,2)) AS mrr,
       {exact_div(_cents('coalesce(mrr, 0)'), '100 * coalesce(paid, 0)', 2)} AS arppu,
       coalesce(new_u, 0) AS new_users, coalesce(churned, 0) AS churned_users
FROM pay FULL JOIN ch ON pay.language IS NOT DISTINCT FROM ch.language AND pay.pm = ch.pm
"""

REVENUE_ARPPU_BY_COHORT_LANGUAGE = f"""
WITH {_USER_MONTHS},
pu AS (SELECT user_id, min(pm) AS cohort_month, count(*) AS months, sum(r) AS revenue
       FROM um GROUP BY 1)
SELECT cohort_month, upper(trim(u.language)) AS language, count(*) AS cohort_users,
       sum(months)::BIGINT AS paying_user_months, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {exact_div(_cents('sum(revenue)'), '100 * sum(months)', 2)} AS arppu
FROM pu LEFT JOIN games_paid_users u ON pu.user_id = u.user_id
GROUP BY 1, 2
"""

REVENUE_REACTIVATIONS = f"""
WITH {_USER_MONTHS}
SELECT pm AS payment_month, count(*) AS back_users, CAST(sum(r) AS DECIMAL(38,2)) AS back_revenue,
       {exact_div("sum(date_diff('month', prev_m, pm))", 'count(*)', 2)} AS avg_gap_months,
       CAST(max(date_diff('month', prev_m, pm)) AS INTEGER) AS max_gap_months
FROM mv WHERE date_diff('month', prev_m, pm) > 1 GROUP BY pm
"""

REVENUE_TOP_PAYERS = """
SELECT game_name, CAST(rk AS INTEGER) AS rank_in_game, user_id, total_revenue, payments,
       first_payment_date, last_payment_date
FROM (SELECT *, row_number() OVER (PARTITION BY game_name
                                   ORDER BY total_revenue DESC, user_id ASC) AS rk
      FROM (SELECT game_name, user_id,
                   CAST(coalesce(sum(revenue_amount_usd), 0) AS DECIMAL(38,2)) AS total_revenue,
                   count(*) AS payments, min(payment_date) AS first_payment_date,
                   max(payment_date) AS last_payment_date
            FROM games_payments GROUP BY 1, 2) a) r
WHERE rk <= 10
"""

REVENUE_GAME_SWITCHERS = f"""
WITH g AS (SELECT user_id, game_name, min(payment_date) AS d FROM games_payments GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, game_name) AS n FROM g),
p AS (SELECT a.game_name AS first_game, b.game_name AS second_game,
             date_diff('month', date_trunc('month', a.d), date_trunc('month', b.d)) AS months
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.n = 1 AND b.n = 2)
SELECT first_game, second_game, count(*) AS users,
       {exact_div('sum(months)', 'count(*)', 2)} AS avg_months_between,
       count(*) FILTER (WHERE months = 0) AS same_month_users
FROM p GROUP BY 1, 2
"""

REVENUE_PAYMENTS_QUALITY = f"""
WITH p AS (SELECT *, CAST(date_trunc('month', payment_date) AS DATE) AS m FROM games_payments),
mg AS (SELECT user_id, m, count(DISTINCT game_name) AS games FROM p GROUP BY 1, 2),
pt AS (SELECT
         (SELECT count(*) FROM p) AS total,
         (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, game_name,
                 payment_date, revenue_amount_usd FROM games_payments) d) FROM p)
           AS repeated_row,
         (SELECT count(*) FROM p WHERE revenue_amount_usd IS NULL) AS null_amount,
         (SELECT count(*) FROM p WHERE revenue_amount_usd <= 0) AS non_positive_amount,
         (SELECT count(*) FROM p WHERE user_id NOT IN (SELECT user_id FROM games_paid_users
                                                       WHERE user_id IS NOT NULL))
           AS unknown_user,
         (SELECT count(*) FROM p WHERE payment_date >= {_CUTOFF}) AS on_or_after_cutoff,
         (SELECT count(*) FROM p JOIN mg ON p.user_id = mg.user_id AND p.m = mg.m
          WHERE mg.games >= 2) AS several_games_in_month),
ut AS (SELECT
         (SELECT count(*) FROM games_paid_users) AS total,
         (SELECT count(*) - count(DISTINCT user_id) FROM games_paid_users) AS repeated_user_id,
         (SELECT count(*) FROM games_paid_users WHERE age IS NULL) AS null_age,
         (SELECT count(*) FROM games_paid_users WHERE language IS NULL) AS null_language,
         (SELECT count(*) FROM games_paid_users WHERE language <> upper(trim(language)))
           AS unnormalised_language,
         (SELECT count(*) FROM games_paid_users WHERE user_id NOT IN
            (SELECT user_id FROM games_payments WHERE user_id IS NOT NULL)) AS never_paid)
SELECT c.check_name, c.table_name, c.bad_rows, c.total_rows FROM (
  SELECT unnest([
    {{'check_name': 'repeated_row', 'table_name': 'games_payments', 'bad_rows': repeated_row, 'total_rows': total}},
    {{'check_name': 'null_amount', 'table_name': 'games_payments', 'bad_rows': null_amount, 'total_rows': total}},
    {{'check_name': 'non_positive_amount', 'table_name': 'games_payments', 'bad_rows': non_positive_amount, 'total_rows': total}},
    {{'check_name': 'unknown_user', 'table_name': 'games_payments', 'bad_rows': unknown_user, 'total_rows': total}},
    {{'check_name': 'on_or_after_cutoff', 'table_name': 'games_payments', 'bad_rows': on_or_after_cutoff, 'total_rows': total}},
    {{'check_name': 'several_games_in_month', 'table_name': 'games_payments', 'bad_rows': several_games_in_month, 'total_rows': total}}
  ]) AS c FROM pt
  UNION ALL
  SELECT unnest([
    {{'check_name': 'repeated_user_id', 'table_name': 'games_paid_users', 'bad_rows': repeated_user_id, 'total_rows': total}},
    {{'check_name': 'null_age', 'table_name': 'games_paid_users', 'bad_rows': null_age, 'total_rows': total}},
    {{'check_name': 'null_language', 'table_name': 'games_paid_users', 'bad_rows': null_language, 'total_rows': total}},
    {{'check_name': 'unnormalised_language', 'table_name': 'games_paid_users', 'bad_rows': unnormalised_language, 'total_rows': total}},
    {{'check_name': 'never_paid', 'table_name': 'games_paid_users', 'bad_rows': never_paid, 'total_rows': total}}
  ]) FROM ut) t
"""
