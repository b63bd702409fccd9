"""Operators for recurring revenue from a payment log.

The unit is a user-month: a user pays in a calendar month when they have at
least one payment row dated in it. Statuses follow the user's sequence of
paying months:

* ``new``     - the user's first paying month;
* ``active``  - the previous paying month is the month before;
* ``back``    - the previous paying month is further back (a return);
* ``churned`` - a generated row in the month after a paying month that is
  not followed by another paying month.

Every per-user computation is a window partitioned by ``user_id``; the only
table-wide quantities (cumulative revenue, the running count of new users)
are computed on per-month totals or with a range-partitioned numbering, never
with an unpartitioned window over user rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_row_number

MONEY = "decimal(38,2)"
PAYING = ("new", "active", "back")


def month_of(col: str = "payment_date") -> Column:
    return F.trunc(F.col(col), "month")


def months_between(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.months_between(later, earlier).cast("int")


def last_month_before(cutoff: dt.date) -> Column:
    """First day of the last month that has days before ``cutoff``."""
    return F.trunc(F.date_sub(F.lit(cutoff), 1), "month")


def user_month_revenue(payments: DataFrame, key: str | list[str] = "user_id",
                       cutoff: dt.date | None = None, zero_null: bool = False) -> DataFrame:
    """Payments summed per ``key`` and calendar month (all games, repeats counted).

    ``revenue`` is NULL when every amount is NULL unless ``zero_null``;
    ``payments`` counts rows and ``games`` distinct game names.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = payments if cutoff is None else payments.where(F.col("payment_date") < F.lit(cutoff))
    rev = F.sum("revenue_amount_usd").cast(MONEY)
    if zero_null:
        rev = F.coalesce(rev, F.lit(0).cast(MONEY))
    return (rows.withColumn("payment_month", month_of())
            .groupBy(*keys, "payment_month")
            .agg(rev.alias("revenue"), F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("game_name").alias("games")))


def with_user_attributes(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join ``age`` and ``language``; users missing from the table keep NULLs."""
    return df.join(users.select("user_id", "age", "language"), "user_id", "left")


def lifecycle_status(monthly: DataFrame, cutoff: dt.date, key: str | list[str] = "user_id",
              carry: list[str] | None = None) -> DataFrame:
    """Paying months with their status, plus one generated churned row per lapse.

    ``monthly`` has one row per key and ``payment_month`` with ``revenue``.
    Statuses come from the full history; rows on or after ``cutoff`` are
    dropped afterwards. ``carry`` columns are copied onto churned rows.

    Each paying month emits itself and, after a lapse, its churned row with a
    row-local ``explode``, so the rows stay partitioned by the key and the
    ledger windows that follow need no further shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = carry or []
    w = Window.partitionBy(*keys).orderBy("payment_month")
    prev_month = F.lag("payment_month").over(w)
    next_month = F.lead("payment_month").over(w)
    hist = monthly.select(*keys, *carry, "payment_month", "revenue",
                          prev_month.alias("_prev_month"), next_month.alias("_next_month"))
    status = (F.when(F.col("_prev_month").isNull(), F.lit("new"))
              .when(months_between("payment_month", "_prev_month") > 1, F.lit("back"))
              .otherwise(F.lit("active")))
    lapse = F.col("_next_month").isNull() | (months_between("_next_month", "payment_month") > 1)
    paying = F.struct(F.col("payment_month").alias("m"), F.col("revenue").alias("r"),
                      status.alias("s"))
    churned = F.struct(F.add_months("payment_month", 1).alias("m"),
                       F.lit(None).cast(MONEY).alias("r"), F.lit("churned").alias("s"))
    rows = F.when(lapse, F.array(paying, churned)).otherwise(F.array(paying))
    return (hist.select(*keys, *carry, F.explode(rows).alias("_row"))
            .select(*keys, *carry, F.col("_row.m").alias("payment_month"),
                    F.col("_row.r").cast(MONEY).alias("revenue"), F.col("_row.s").alias("status"))
            .where(F.col("payment_month") < F.lit(cutoff)))


def mrr_movements(life: DataFrame, key: str = "user_id") -> DataFrame:
    """Per-row revenue movements from the user's previous ledger row.

    The previous row is the previous ledger row (churned rows included), so
    a ``back`` row has no previous revenue.
    """
    w = Window.partitionBy(key).orderBy("payment_month")
    prev_rev = F.lag("revenue").over(w)
    prev_status = F.lag("status").over(w)
    st = F.col("status")
    uid = F.col(key)
    delta = F.col("revenue") - prev_rev
    return life.select(
        "*",
        F.when(st == "new", uid).alias("new_users"),
        F.when(st == "new", F.col("revenue")).alias("new_mrr"),
        F.when(st.isin(*PAYING), uid).alias("paid_users"),
        F.when(st == "churned", uid).alias("churned_users"),
        F.when(st == "churned", prev_rev).alias("churned_revenue"),
        F.when(prev_status.isin(*PAYING), uid).alias("paid_users_previous"),
        prev_rev.alias("total_revenue_previous"),
        F.when((st == "active") & (delta > 0), delta).alias("exp_mrr"),
        F.when((st == "active") & (delta < 0), delta).alias("cont_mrr"),
        F.row_number().over(w).alias("lt_month"))


def cumulative_revenue_by_month(ledger: DataFrame) -> DataFrame:
    """All users' revenue through each month: per-month totals, then a running sum.

    The running sum runs over one row per month, so its single-partition
    window is bounded by the number of months, not by the ledger.
    """
    totals = ledger.groupBy("payment_month").agg(F.sum("revenue").alias("_month_total"))
    w = Window.orderBy("payment_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("payment_month",
                         F.sum("_month_total").over(w).cast(MONEY).alias("value_for_ltv"))


def acquisition_numbers(ledger: DataFrame, key: str = "user_id") -> DataFrame:
    """Rank of each ``new`` row among all new rows, by month then user."""
    new_rows = ledger.where(F.col("status") == "new").select(key, "payment_month")
    return global_row_number(new_rows, ["payment_month", key], "user_for_ltv")


def monthly_user_revenue(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payments summed per user and month with the user's age and language."""
    return with_user_attributes(user_month_revenue(payments), users)


def lifetime_measures(ledger: DataFrame) -> DataFrame:
    """Add ``value_for_ltv`` (all users' revenue through the month) and ``user_for_ltv``.

    The cumulative revenue is computed on one row per month, which bounds
    its size by the calendar, so it is broadcast back. Every user has at most
    one new row, so the acquisition numbers join on the user alone and the
    ledger keeps its user partitioning.
    """
    value = F.broadcast(cumulative_revenue_by_month(ledger))
    acquired = acquisition_numbers(ledger).withColumnRenamed("payment_month", "_acq_month")
    return (ledger.join(value, "payment_month", "left")
            .join(acquired, "user_id", "left")
            .withColumn("user_for_ltv", F.when(F.col("payment_month") == F.col("_acq_month"),
                                               F.col("user_for_ltv")))
            .drop("_acq_month"))


def user_ledger(payments: DataFrame, users: DataFrame, cutoff: dt.date) -> DataFrame:
    """The user-month ledger behind recurring-revenue KPIs.

    One row per user and month (paying and churned rows before ``cutoff``)
    with status, revenue movements, lifetime row number, cumulative revenue
    of all users through the month and the acquisition number of new rows.
    """
    monthly = monthly_user_revenue(payments, users)
    life = lifecycle_status(monthly, cutoff, carry=["age", "language"])
    out = lifetime_measures(mrr_movements(life))
    return out.select(
        "payment_month", "user_id", "age", "status",
        F.col("revenue").cast(MONEY).alias("revenue_amount_usd"), "language",
        "new_users", F.col("new_mrr").cast(MONEY).alias("new_mrr"), "paid_users",
        "churned_users", F.col("churned_revenue").cast(MONEY).alias("churned_revenue"),
        "paid_users_previous",
        F.col("total_revenue_previous").cast(MONEY).alias("total_revenue_previous"),
        F.col("exp_mrr").cast(MONEY).alias("exp_mrr"),
        F.col("cont_mrr").cast(MONEY).alias("cont_mrr"),
        F.col("lt_month").cast("int").alias("lt_month"), "value_for_ltv",
        F.col("user_for_ltv").cast("bigint").alias("user_for_ltv"))


def month_calendar(start: Column, end: Column, name: str = "payment_month") -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive (explode it)."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH")).alias(name)


def monthly_moves(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and paying month: previous paying month and its revenue, next paying month."""
    w = Window.partitionBy(*keys).orderBy("payment_month")
    return monthly.select(
        "*",
        F.lag("payment_month").over(w).alias("prev_month"),
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lead("payment_month").over(w).alias("next_month"))
