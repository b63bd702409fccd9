"""Recurring-revenue reports over the game payment log and the paid-user table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio, ratio_decimal
from marketlens.functions.text import trimmed
from marketlens.operators import revenue as rv
from marketlens.operators.ranking import global_row_number, top_k_per_group
from marketlens.sources.tables import load, read_table

CUTOFF = dt.date(2023, 1, 1)
MONEY = rv.MONEY


def revenue_user_ledger(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Per user and month: lifecycle status and the revenue movements behind MRR KPIs."""
    payments, users = load(spark, root, "games_payments", "games_paid_users")
    return rv.user_ledger(payments, users, cutoff)


def monthly_kpis(ledger: DataFrame) -> DataFrame:
    """Thirteen KPIs per month from the ledger.

    ``paid_users`` is a plain count: the ledger has one row per user and
    month, so counting distinct user ids would only add a shuffle.
    """
    return period_kpis(ledger, "payment_month", F.col("payment_month"),
                       F.count("paid_users"))


def period_kpis(ledger: DataFrame, name: str, period, paid) -> DataFrame:
    """The ledger KPIs per ``period`` (a column), with ``paid`` counting paying users."""
    d0, d1, d2 = "decimal(38,0)", "decimal(38,1)", "decimal(38,2)"
    g = ledger.groupBy(period.alias(name)).agg(
        F.sum("revenue_amount_usd").alias("_rev"),
        paid.alias("paid_users"),
        F.count("new_users").alias("new_users"),
        F.sum("new_mrr").alias("_new_mrr"),
        F.count("churned_users").alias("churned_users"),
        F.count("paid_users_previous").alias("_paid_prev"),
        F.sum("churned_revenue").alias("_churned_rev"),
        F.sum("total_revenue_previous").alias("_rev_prev"),
        F.sum("exp_mrr").alias("_exp"), F.sum("cont_mrr").alias("_cont"),
        F.sum("lt_month").alias("_lt_sum"), F.count("lt_month").alias("_lt_n"),
        F.max("value_for_ltv").alias("_value"), F.max("user_for_ltv").alias("_users"))
    return g.select(
        name,
        F.round("_rev", 0).cast(d0).alias("mrr_revenue"),
        "paid_users",
        ratio_decimal("_rev", "paid_users", 0).cast(d0).alias("arppu"),
        "new_users",
        F.round("_new_mrr", 0).cast(d0).alias("new_mrr"),
        "churned_users",
        ratio_decimal("churned_users", "_paid_prev", 2).cast(d2).alias("churned_rate"),
        F.round("_churned_rev", 0).cast(d0).alias("churned_revenue"),
        ratio_decimal("_churned_rev", "_rev_prev", 2).cast(d2).alias("revenue_churned_rate"),
        F.round("_exp", 0).cast(d0).alias("exp_mrr"),
        F.round("_cont", 0).cast(d0).alias("cont_mrr"),
        ratio_decimal("_lt_sum", "_lt_n", 1).cast(d1).alias("lt"),
        ratio_decimal("_value", "_users", 0).cast(d0).alias("ltv"),
    ).orderBy(name)


def revenue_monthly_kpis(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """MRR, paying users, ARPPU, new, churned, expansion, contraction, lifetime and LTV per month."""
    return monthly_kpis(revenue_user_ledger(spark, root, cutoff))


def revenue_yearly_kpis(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """The recurring-revenue KPIs per calendar year of the ledger.

    Revenue and movement columns sum the year's ledger rows; paying users are
    distinct users paying in any month of the year; ``lt`` is the mean
    lifetime row number and ``ltv`` the year-end cumulative revenue per
    acquired user, as in the monthly table.
    """
    ledger = revenue_user_ledger(spark, root, cutoff)
    return period_kpis(ledger, "payment_year", F.year("payment_month"),
                       F.count_distinct("paid_users"))


def revenue_arppu_by_cohort_language(spark: SparkSession, root: str,
                                      cutoff: dt.date = CUTOFF) -> DataFrame:
    """Revenue per paying user-month by first-payment cohort and normalised language.

    Payments before the cutoff are summed per user and month (all games);
    each user is folded to one row first (cohort, months paid, revenue), so
    the cohort-language grouping shuffles one row per user.
    """
    payments, users = load(spark, root, "games_payments", "games_paid_users")
    monthly = rv.user_month_revenue(payments, "user_id", cutoff, zero_null=True)
    per_user = monthly.groupBy("user_id").agg(
        F.min("payment_month").alias("cohort_month"),
        F.count(F.lit(1)).alias("_months"), F.sum("revenue").alias("_revenue"))
    lang = users.select("user_id", F.upper(trimmed("language")).alias("language"))
    g = per_user.join(lang, "user_id", "left").groupBy("cohort_month", "language").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.sum("_months").alias("paying_user_months"),
        F.sum("_revenue").cast(MONEY).alias("revenue"))
    return g.withColumn("arppu", ratio("revenue", "paying_user_months", 2))


def revenue_user_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, payment count and games per user and calendar month, with user attributes."""
    payments, users = load(spark, root, "games_payments", "games_paid_users")
    return rv.monthly_user_revenue(payments, users).select(
        "user_id", "payment_month", "revenue", "payments", "games", "age", "language")


def _calendar(monthly: DataFrame, cutoff: dt.date, keys: list[str]) -> DataFrame:
    """Every month from each key's first paying month to the last month before cutoff."""
    firsts = monthly.groupBy(*keys).agg(F.min("payment_month").alias("_first"))
    return firsts.select(*keys, F.explode(
        rv.month_calendar(F.col("_first"), rv.last_month_before(cutoff))).alias("payment_month"))


def _moves(payments: DataFrame, cutoff: dt.date, keys: list[str]) -> DataFrame:
    """Paying rows with previous paying month/revenue, and churn events in the month after."""
    monthly = rv.user_month_revenue(payments, keys, cutoff, zero_null=True)
    return rv.monthly_moves(monthly, keys)


def revenue_mrr_bridge(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Monthly MRR bridge: previous MRR + new + returning + expansion + contraction - churned = MRR."""
    payments = read_table(spark, root, "games_payments")
    moves = _moves(payments, cutoff, ["user_id"])
    gap = rv.months_between("payment_month", "prev_month")
    zero = F.lit(0).cast(MONEY)
    delta = F.col("revenue") - F.col("prev_revenue")
    paying = moves.groupBy("payment_month").agg(
        F.sum("revenue").alias("mrr"),
        F.sum(F.when(F.col("prev_month").isNull(), F.col("revenue"))).alias("new_mrr"),
        F.sum(F.when(gap > 1, F.col("revenue"))).alias("back_mrr"),
        F.sum(F.when((gap == 1) & (delta > 0), delta)).alias("expansion_mrr"),
        F.sum(F.when((gap == 1) & (delta < 0), delta)).alias("contraction_mrr"))
    lapse = F.col("next_month").isNull() | (rv.months_between("next_month", "payment_month") > 1)
    churn = (moves.where(lapse)
             .groupBy(F.add_months("payment_month", 1).alias("payment_month"))
             .agg(F.sum("revenue").alias("churned_mrr")))
    first = payments.where(F.col("payment_date") < F.lit(cutoff)).agg(
        F.min(rv.month_of()).alias("_first"))
    months = first.select(F.explode(rv.month_calendar(
        F.col("_first"), rv.last_month_before(cutoff))).alias("payment_month"))
    joined = (months.join(paying, "payment_month", "left").join(churn, "payment_month", "left"))
    cols = ["mrr", "new_mrr", "back_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    filled = joined.select("payment_month",
                           *[F.coalesce(F.col(c), zero).cast(MONEY).alias(c) for c in cols])
    w = Window.orderBy("payment_month")  # one row per month
    return (filled.withColumn("mrr_previous",
                              F.coalesce(F.lag("mrr").over(w), zero).cast(MONEY))
            .select("payment_month", "mrr_previous", "new_mrr", "back_mrr", "expansion_mrr",
                    "contraction_mrr", "churned_mrr", "mrr"))


def _cohorts(payments: DataFrame, cutoff: dt.date):
    monthly = rv.user_month_revenue(payments, "user_id", cutoff, zero_null=True)
    first = monthly.groupBy("user_id").agg(F.min("payment_month").alias("cohort_month"))
    activity = (monthly.join(first, "user_id")
                .withColumn("months_since", rv.months_between("payment_month", "cohort_month")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select("cohort_month", "cohort_users", F.explode(F.sequence(
        F.lit(0), rv.months_between(rv.last_month_before(cutoff), F.col("cohort_month"))))
        .alias("months_since"))
    return activity, grid


def revenue_cohort_retention(spark: SparkSession, root: str,
                             cutoff: dt.date = CUTOFF) -> DataFrame:
    """Paying-user retention and revenue by acquisition cohort and months since first payment."""
    payments = read_table(spark, root, "games_payments")
    activity, grid = _cohorts(payments, cutoff)
    per_cell = activity.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("paying_users"), F.sum("revenue").alias("revenue"))
    out = grid.join(per_cell, ["cohort_month", "months_since"], "left")
    return out.select(
        "cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_users",
        F.coalesce("paying_users", F.lit(0)).alias("paying_users"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        ratio(F.coalesce("paying_users", F.lit(0)), "cohort_users", 4).alias("retention"))


def revenue_ltv_by_cohort(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Cumulative revenue per acquired user by first-payment cohort and months since acquisition."""
    payments = read_table(spark, root, "games_payments")
    activity, grid = _cohorts(payments, cutoff)
    per_cell = activity.groupBy("cohort_month", "months_since").agg(
        F.sum("revenue").alias("revenue"))
    w = (Window.partitionBy("cohort_month").orderBy("months_since")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cells = grid.join(per_cell, ["cohort_month", "months_since"], "left")
    cum = F.sum(F.coalesce("revenue", F.lit(0).cast(MONEY))).over(w).cast(MONEY)
    return (cells.select("cohort_month", F.col("months_since").cast("int").alias("months_since"),
                         "cohort_users", cum.alias("cumulative_revenue"))
            .withColumn("ltv", ratio("cumulative_revenue", "cohort_users", 2)))


def revenue_kpis_by_game(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Monthly MRR KPIs per game, each (user, game) pair being its own subscriber."""
    payments = read_table(spark, root, "games_payments")
    keys = ["user_id", "game_name"]
    moves = _moves(payments, cutoff, keys)
    gap = rv.months_between("payment_month", "prev_month")
    paying = moves.groupBy("game_name", "payment_month").agg(
        F.sum("revenue").alias("mrr"), F.count(F.lit(1)).alias("paid_users"),
        F.count(F.when(F.col("prev_month").isNull(), 1)).alias("new_users"),
        F.count(F.when(gap > 1, 1)).alias("back_users"))
    lapse = F.col("next_month").isNull() | (rv.months_between("next_month", "payment_month") > 1)
    churn = (moves.where(lapse)
             .groupBy("game_name", F.add_months("payment_month", 1).alias("payment_month"))
             .agg(F.count(F.lit(1)).alias("churned_users"),
                  F.sum("revenue").alias("churned_revenue")))
    monthly = moves.select("game_name", "payment_month")
    cal = _calendar(monthly, cutoff, ["game_name"])
    j = cal.join(paying, ["game_name", "payment_month"], "left") \
           .join(churn, ["game_name", "payment_month"], "left")
    w = Window.partitionBy("game_name").orderBy("payment_month")  # one row per game-month
    zero = F.lit(0).cast(MONEY)
    out = j.select(
        "game_name", "payment_month",
        F.coalesce("mrr", zero).cast(MONEY).alias("mrr"),
        F.coalesce("paid_users", F.lit(0)).alias("paid_users"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("back_users", F.lit(0)).alias("back_users"),
        F.coalesce("churned_users", F.lit(0)).alias("churned_users"),
        F.coalesce("churned_revenue", zero).cast(MONEY).alias("churned_revenue"))
    prev_paid = F.lag("paid_users").over(w)
    return out.select(
        "*",
        F.when(prev_paid > 0, ratio("churned_users", prev_paid, 4)).alias("churn_rate"),
        F.when(F.col("paid_users") > 0, ratio("mrr", "paid_users", 2)).alias("arppu"))


def revenue_kpis_by_language(spark: SparkSession, root: str,
                             cutoff: dt.date = CUTOFF) -> DataFrame:
    """Monthly paying users, revenue, ARPPU, new and churned users per normalised user language."""
    payments, users = load(spark, root, "games_payments", "games_paid_users")
    moves = _moves(payments, cutoff, ["user_id"])
    lang = users.select("user_id", F.upper(trimmed("language")).alias("language"))
    moves = moves.join(lang, "user_id", "left")
    paying = moves.groupBy("language", "payment_month").agg(
        F.count(F.lit(1)).alias("paid_users"), F.sum("revenue").alias("mrr"),
        F.count(F.when(F.col("prev_month").isNull(), 1)).alias("new_users"))
    lapse = F.col("next_month").isNull() | (rv.months_between("next_month", "payment_month") > 1)
    churn = (moves.where(lapse)
             .withColumn("payment_month", F.add_months("payment_month", 1))
             .where(F.col("payment_month") < F.lit(cutoff))
             .groupBy("language", "payment_month")
             .agg(F.count(F.lit(1)).alias("churned_users")))
    a, b = paying.alias("a"), churn.alias("b")
    j = a.join(b, [F.col("a.language").eqNullSafe(F.col("b.language")),
                   F.col("a.payment_month") == F.col("b.payment_month")], "full")
    zero = F.lit(0).cast(MONEY)
    out = j.select(
        F.coalesce(F.col("a.language"), F.col("b.language")).alias("language"),
        F.coalesce(F.col("a.payment_month"), F.col("b.payment_month")).alias("payment_month"),
        F.coalesce("paid_users", F.lit(0)).alias("paid_users"),
        F.coalesce("mrr", zero).cast(MONEY).alias("mrr"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("churned_users", F.lit(0)).alias("churned_users"))
    return out.select("language", "payment_month", "paid_users", "mrr",
                      F.when(F.col("paid_users") > 0, ratio("mrr", "paid_users", 2)).alias("arppu"),
                      "new_users", "churned_users")


def revenue_reactivations(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Per month, users returning after a lapse: count, revenue and months away."""
    payments = read_table(spark, root, "games_payments")
    moves = _moves(payments, cutoff, ["user_id"])
    gap = rv.months_between("payment_month", "prev_month")
    back = moves.where(gap > 1).withColumn("_gap", gap)
    return back.groupBy("payment_month").agg(
        F.count(F.lit(1)).alias("back_users"),
        F.sum("revenue").cast(MONEY).alias("back_revenue"),
        ratio(F.sum("_gap"), F.count(F.lit(1)), 2).alias("avg_gap_months"),
        F.max("_gap").cast("int").alias("max_gap_months"))


def revenue_top_payers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k users with the most revenue in each game."""
    payments = read_table(spark, root, "games_payments")
    per_user = payments.groupBy("game_name", "user_id").agg(
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"))
    # Few games and many users: rank inside salted sub-groups first.
    top = top_k_per_group(per_user, ["game_name"],
                          [F.desc("total_revenue"), F.asc("user_id")], k,
                          rank_name="rank_in_game", salt_key="user_id")
    return top.select("game_name", F.col("rank_in_game").cast("int").alias("rank_in_game"),
                      "user_id", "total_revenue", "payments", "first_payment_date",
                      "last_payment_date")


def revenue_game_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Users who pay for a second game: counts per first and second game and months between."""
    payments = read_table(spark, root, "games_payments")
    firsts = payments.groupBy("user_id", "game_name").agg(
        F.min("payment_date").alias("first_date"))
    w = Window.partitionBy("user_id").orderBy("first_date", "game_name")
    ranked = firsts.withColumn("_n", F.row_number().over(w))
    first_game = ranked.where(F.col("_n") == 1).select(
        "user_id", F.col("game_name").alias("first_game"), F.col("first_date").alias("_d1"))
    second_game = ranked.where(F.col("_n") == 2).select(
        "user_id", F.col("game_name").alias("second_game"), F.col("first_date").alias("_d2"))
    pairs = first_game.join(second_game, "user_id").withColumn(
        "_months", rv.months_between(F.trunc("_d2", "month"), F.trunc("_d1", "month")))
    return pairs.groupBy("first_game", "second_game").agg(
        F.count(F.lit(1)).alias("users"),
        ratio(F.sum("_months"), F.count(F.lit(1)), 2).alias("avg_months_between"),
        F.count(F.when(F.col("_months") == 0, 1)).alias("same_month_users"))


def revenue_payment_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly revenue per paying user, per game and month.

    ``percentile_approx`` is a mergeable sketch: each task summarises its
    rows and only the sketches are shuffled. With ``accuracy`` 10000 the
    rank error is at most n/10000.
    """
    payments = read_table(spark, root, "games_payments")
    per_user = rv.user_month_revenue(payments, ["game_name", "user_id"], zero_null=True)
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy("game_name", "payment_month")
            .agg(F.count(F.lit(1)).alias("payers"), q.alias("_q"))
            .select("game_name", "payment_month", "payers",
                    *[F.col("_q")[i].cast(MONEY).alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def revenue_payments_quality(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Count rows failing each data-quality check of the payment and paid-user tables."""
    payments, users = load(spark, root, "games_payments", "games_paid_users")
    user_ids = users.select(F.col("user_id").alias("_uid")).distinct()
    month_games = (payments.groupBy("user_id", rv.month_of().alias("_m"))
                   .agg(F.count_distinct("game_name").alias("_games")))
    p = (payments.withColumn("_m", rv.month_of())
         .join(user_ids, payments["user_id"] == user_ids["_uid"], "left")
         .join(month_games, ["user_id", "_m"], "left"))
    p_groups = p.groupBy(*payments.columns, "_uid", "_games").agg(F.count(F.lit(1)).alias("_n"))
    amt = F.col("revenue_amount_usd")
    n = F.col("_n")
    pay = p_groups.agg(
        F.sum(n).alias("total"),
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(amt.isNull(), n)).alias("null_amount"),
        F.sum(F.when(amt <= 0, n)).alias("non_positive_amount"),
        F.sum(F.when(F.col("_uid").isNull(), n)).alias("unknown_user"),
        F.sum(F.when(F.col("payment_date") >= F.lit(cutoff), n)).alias("on_or_after_cutoff"),
        F.sum(F.when(F.col("_games") >= 2, n)).alias("several_games_in_month"))
    payer_ids = payments.select(F.col("user_id").alias("_pid")).distinct()
    per_id = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    u = users.join(payer_ids, users["user_id"] == payer_ids["_pid"], "left")
    lang = F.col("language")
    usr = u.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("age").isNull(), 1)).alias("null_age"),
        F.sum(F.when(lang.isNull(), 1)).alias("null_language"),
        F.sum(F.when(lang != F.upper(trimmed(lang)), 1)).alias("unnormalised_language"),
        F.sum(F.when(F.col("_pid").isNull(), 1)).alias("never_paid"))
    dup = per_id.agg(F.sum("_k").alias("total"),
                     F.sum(F.col("_k") - 1).alias("repeated_user_id"))

    def stack(df, table, names):
        arr = F.array(*[F.struct(F.lit(c).alias("check_name"),
                                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("bad_rows"))
                        for c in names])
        return df.select(F.lit(table).alias("table_name"),
                         F.coalesce("total", F.lit(0)).cast("bigint").alias("total_rows"),
                         F.explode(arr).alias("_c")) \
                 .select("_c.check_name", "table_name", "_c.bad_rows", "total_rows")

    pay_out = stack(pay, "games_payments",
                    ["repeated_row", "null_amount", "non_positive_amount", "unknown_user",
                     "on_or_after_cutoff", "several_games_in_month"])
    dup_out = stack(dup, "games_paid_users", ["repeated_user_id"])
    usr_out = stack(usr, "games_paid_users",
                    ["null_age", "null_language", "unnormalised_language", "never_paid"])
    return pay_out.unionByName(dup_out).unionByName(usr_out)


def revenue_rfm_segments(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Score every paying user from 1 to 5 by recency, frequency and amount of payments.

    A score tells in which fifth of all users a value lies; equal values score alike.
    """
    payments = read_table(spark, root, "games_payments").where(F.col("payment_date") < F.lit(cutoff))
    measures = {"recency_score": "last_payment_date", "frequency_score": "payments",
                "revenue_score": "revenue"}
    scored = payments.groupBy("user_id").agg(
        F.max("payment_date").alias("last_payment_date"), F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY).alias("revenue"))
    users = scored.count()
    for score, measure in measures.items():
        # A value's first place in the order of all users tells how many lie below it.
        places = global_row_number(scored.select(measure, "user_id"), [measure, "user_id"], "place")
        below = places.groupBy(measure).agg((F.min("place") - 1).alias("below"))
        scored = scored.join(below, measure).withColumn(
            score, (1 + F.floor(F.col("below") * 5 / F.lit(users))).cast("int")).drop("below")
    return scored.select("user_id", "last_payment_date", "payments", "revenue", *measures)
