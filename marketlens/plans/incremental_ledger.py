"""Keep the stored user ledger current as monthly payment batches arrive.

Payments arrive one calendar month at a time, in month order. After the
batch of month M the stored ledger equals the full ledger computed over all
payments up to M with cutoff M+1. Every ledger column of a row in month M
depends only on the user's earlier rows and on payments up to M, so batch M
adds exactly the month-M rows:

* a paying row for each user paying in M (status from the user's state);
* a churned row for each user who paid in M-1 but not in M.

Per-user state (last row, last paying month, row count) and the running
totals (cumulative revenue, acquired users) are stored per batch, so a batch
reads its own payments and earlier state, never the ledger history. A batch
stores the state of the users it touches; each January's stores everyone's, so
at most a year of batches is read. Each batch overwrites only its own
partitions and then writes a commit marker: a restart resumes at the first
uncommitted month, and replaying a committed month rewrites identical rows. The
marker holds the month's number of payments, so one that arrives later is noticed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_row_number
from marketlens.operators.revenue import MONEY, PAYING, user_ledger
from marketlens.session import job_dir
from marketlens.sources import fs
from marketlens.sources.sinks import replace_partitions
from marketlens.sources.tables import load

LEDGER_COLUMNS = ["payment_month", "user_id", "age", "status", "revenue_amount_usd", "language",
                  "new_users", "new_mrr", "paid_users", "churned_users", "churned_revenue",
                  "paid_users_previous", "total_revenue_previous", "exp_mrr", "cont_mrr",
                  "lt_month", "value_for_ltv", "user_for_ltv"]
STATE_DDL = ("user_id BIGINT, last_month DATE, last_status STRING, last_revenue DECIMAL(38,2), "
             "last_paying_month DATE, lt INT")


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def _month_batches(payments: DataFrame) -> list[dt.date]:
    """Every calendar month from the first to the last payment month (empty months included)."""
    r = payments.agg(F.min("payment_date").alias("a"), F.max("payment_date").alias("b")).first()
    if r["a"] is None:
        return []
    first, last = r["a"].replace(day=1), r["b"].replace(day=1)
    months, m = [], first
    while m <= last:
        months.append(m)
        m = _add_months(m, 1)
    return months


def apply_month(spark: SparkSession, payments: DataFrame, users: DataFrame, month: dt.date,
                store: str, previous: dt.date | None, payments_in_month: int) -> None:
    """Compute and store the ledger rows, state and totals of one month, then mark it committed."""
    nxt = _add_months(month, 1)
    batch = (payments.where((F.col("payment_date") >= F.lit(month))
                            & (F.col("payment_date") < F.lit(nxt)))
             .groupBy("user_id").agg(F.sum("revenue_amount_usd").cast(MONEY).alias("rev"))
             .withColumn("_in_batch", F.lit(True)))
    if previous is None:
        state = spark.createDataFrame([], STATE_DDL)
        value_before, acquired_before = None, 0
    else:
        state = (spark.read.schema(STATE_DDL + ", batch_month DATE")
                 .parquet(os.path.join(store, "state"))
                 .where((F.col("batch_month") >= F.lit(previous.replace(month=1)))
                        & (F.col("batch_month") <= F.lit(previous)))
                 .groupBy("user_id")
                 .agg(F.max_by(F.struct("last_month", "last_status", "last_revenue",
                                        "last_paying_month", "lt"), "batch_month").alias("s"))
                 .select("user_id", "s.*"))
        # One stored row of two numbers per committed month.
        t = (spark.read.schema("value DECIMAL(38,2), acquired BIGINT, batch_month DATE")
             .parquet(os.path.join(store, "totals"))
             .where(F.col("batch_month") == F.lit(previous)).first())
        value_before, acquired_before = t["value"], t["acquired"]
    j = batch.join(state, "user_id", "full")
    in_batch = F.col("_in_batch").isNotNull()
    prev_month = F.lit(_add_months(month, -1))
    status = (F.when(in_batch & F.col("last_month").isNull(), F.lit("new"))
              .when(in_batch & (F.col("last_paying_month") == prev_month), F.lit("active"))
              .when(in_batch, F.lit("back"))
              .when(F.col("last_paying_month") == prev_month, F.lit("churned")))
    rows = (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("user_id", "status", F.col("rev"),
                    F.col("last_revenue").alias("prev_rev"),
                    F.col("last_status").alias("prev_status"),
                    (F.coalesce(F.col("lt"), F.lit(0)) + 1).cast("int").alias("lt"),
                    F.when(in_batch, F.lit(month)).otherwise(F.col("last_paying_month"))
                    .alias("paying_month"))
            .checkpoint())
    # Running totals: all users' revenue through this month and the number of
    # acquired users before it (new rows are numbered after them by user id).
    sums = rows.agg(F.sum("rev").alias("rev"),
                    F.count(F.when(F.col("status") == "new", 1)).alias("new")).first()
    if value_before is None and sums["rev"] is None:
        value = None
    else:
        value = (value_before or 0) + (sums["rev"] or 0)
    new_rows = rows.where(F.col("status") == "new").select("user_id")
    numbered = global_row_number(new_rows, ["user_id"], "_k")
    acquired = acquired_before + sums["new"]
    st = F.col("status")
    delta = F.col("rev") - F.col("prev_rev")
    ledger = (rows.join(numbered, "user_id", "left")
              .join(users.select("user_id", "age", "language"), "user_id", "left")
              .select(
                  F.lit(month).alias("payment_month"), "user_id", "age", "status",
                  F.col("rev").cast(MONEY).alias("revenue_amount_usd"), "language",
                  F.when(st == "new", F.col("user_id")).alias("new_users"),
                  F.when(st == "new", F.col("rev")).cast(MONEY).alias("new_mrr"),
                  F.when(st.isin(*PAYING), F.col("user_id")).alias("paid_users"),
                  F.when(st == "churned", F.col("user_id")).alias("churned_users"),
                  F.when(st == "churned", F.col("prev_rev")).cast(MONEY).alias("churned_revenue"),
                  F.when(F.col("prev_status").isin(*PAYING), F.col("user_id"))
                  .alias("paid_users_previous"),
                  F.col("prev_rev").cast(MONEY).alias("total_revenue_previous"),
                  F.when((st == "active") & (delta > 0), delta).cast(MONEY).alias("exp_mrr"),
                  F.when((st == "active") & (delta < 0), delta).cast(MONEY).alias("cont_mrr"),
                  F.col("lt").alias("lt_month"),
                  F.lit(value).cast(MONEY).alias("value_for_ltv"),
                  F.when(st == "new", F.lit(acquired_before) + F.col("_k")).cast("bigint")
                  .alias("user_for_ltv")))
    replace_partitions(ledger, os.path.join(store, "ledger"), ["payment_month"])
    touched = rows.select("user_id", F.lit(month).alias("last_month"),
                          F.col("status").alias("last_status"),
                          F.col("rev").alias("last_revenue"),
                          F.col("paying_month").alias("last_paying_month"), "lt")
    if month.month == 1:
        touched = touched.unionByName(state.join(rows.select("user_id"), "user_id", "left_anti"))
    replace_partitions(touched.withColumn("batch_month", F.lit(month)),
                       os.path.join(store, "state"), ["batch_month"])
    replace_partitions(
        spark.createDataFrame([(value, acquired, month)],
                              "value DECIMAL(38,2), acquired BIGINT, batch_month DATE"),
        os.path.join(store, "totals"), ["batch_month"])
    fs.write_text(spark, os.path.join(store, "committed", month.isoformat()), str(payments_in_month))


def revenue_ledger_upsert(spark: SparkSession, root: str, store: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Merge monthly payment batches into the stored ledger; restartable and idempotent.

    ``stop_after`` processes at most that many uncommitted months (a planned
    stop); calling again resumes with the next month.
    """
    store = store or job_dir(spark, "revenue_ledger_upsert", root)
    payments, users = load(spark, root, "games_payments", "games_paid_users")
    marks = os.path.join(store, "committed")
    done = {}
    if fs.list_names(spark, marks):
        done = {r.name: r.value for r in spark.read.text(marks).select(
            F.col("_metadata.file_name").alias("name"), "value").collect()}
    months = _month_batches(payments)
    # One number per calendar month.
    counts = {r[0]: r[1] for r in payments.groupBy(F.trunc("payment_date", "month")).count().collect()}
    late = [m for m in months if done.get(m.isoformat(), str(counts.get(m, 0))) != str(counts.get(m, 0))]
    if late:
        raise ValueError(f"payments of committed months have changed: {', '.join(map(str, late))}; "
                         "rebuild the ledger in a new store")
    processed = 0
    previous = None
    for month in months:
        if month.isoformat() in done:
            previous = month
            continue
        if stop_after is not None and processed >= stop_after:
            break
        apply_month(spark, payments, users, month, store, previous, counts.get(month, 0))
        processed += 1
        previous = month
    if previous is None:  # no batch has arrived or been taken in
        return user_ledger(payments.limit(0), users, dt.date.max).select(*LEDGER_COLUMNS)
    return spark.read.parquet(os.path.join(store, "ledger")).select(*LEDGER_COLUMNS)
