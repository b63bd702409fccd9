"""Correct the stored user ledger when payments of earlier months arrive late.

A late payment can turn a churned month into a paying one, a return into an unbroken run
and a user's second month into the first. It also shifts the running columns of all users:
revenue to date and acquisition numbers. Nothing before the month of the earliest late
payment changes, though. So a delivery recomputes the histories of its own users from the
stored ledger, takes over the others' rows, numbers and sums anew from that month on, and
leaves earlier months alone.

Each month of the ledger is a folder. A delivery writes new folders for the months it
changes and makes them current together with its own name, so a run that stops in between
changes nothing, and a delivery that is taken in twice counts once.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import revenue as rv
from marketlens.plans.incremental_ledger import LEDGER_COLUMNS
from marketlens.plans.revenue import CUTOFF
from marketlens.sources import snapshots
from marketlens.sources.sinks import replace_table

CHANGES_DDL = ("user_id BIGINT, payment_month DATE, status_before STRING, status_after STRING, "
               "revenue_before DECIMAL(38,2), revenue_after DECIMAL(38,2)")
LEDGER_DDL = ("payment_month DATE, user_id BIGINT, age INT, status STRING, revenue_amount_usd DECIMAL(38,2), "
              "language STRING, new_users BIGINT, new_mrr DECIMAL(38,2), paid_users BIGINT, "
              "churned_users BIGINT, churned_revenue DECIMAL(38,2), paid_users_previous BIGINT, "
              "total_revenue_previous DECIMAL(38,2), exp_mrr DECIMAL(38,2), cont_mrr DECIMAL(38,2), "
              "lt_month INT, value_for_ltv DECIMAL(38,2), user_for_ltv BIGINT")


def _write_months(spark: SparkSession, rows: DataFrame, store: str) -> dict[str, str]:
    """Store ledger rows in a new folder; returns the folder of each month in them."""
    folder = snapshots.new_folder(store, "ledger")
    # The partition column repeats the month, so that each folder holds whole rows.
    replace_table(rows.withColumn("month", F.col("payment_month").cast("string")), folder, ["month"])
    months = spark.read.schema(LEDGER_DDL + ", month STRING").parquet(folder).select("month").distinct()
    return {r.month: os.path.join(folder, f"month={r.month}") for r in months.collect()}  # one row a month


def _read_months(spark: SparkSession, folders: dict[str, str], keep=lambda month: True) -> DataFrame:
    paths = [path for month, path in sorted(folders.items()) if keep(month)]
    if not paths:
        return spark.createDataFrame([], LEDGER_DDL)
    return spark.read.schema(LEDGER_DDL).parquet(*paths)


def start_ledger(spark: SparkSession, store: str, payments: DataFrame, users: DataFrame,
                 cutoff: dt.date = CUTOFF) -> None:
    """Store the ledger of all ``payments`` so far in ``store``, replacing the one there."""
    ledger = rv.user_ledger(payments, users, cutoff)
    snapshots.commit(spark, store, {"cutoff": cutoff.isoformat(), "deliveries": {},
                                    "months": _write_months(spark, ledger, store)})


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The stored ledger as of the last delivery."""
    snapshot = snapshots.current(spark, store)
    if snapshot is None:
        raise FileNotFoundError(f"no ledger is stored in {store}")
    return _read_months(spark, snapshot["months"]).select(*LEDGER_COLUMNS)


def delivery_name(payments: DataFrame) -> str:
    """A name that equal sets of payments share: their number and a sum of checksums."""
    row = F.xxhash64(*sorted(payments.columns)).cast("decimal(38,0)")
    n, total = payments.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{n}:{total}"


def _with_late(history: DataFrame, late: DataFrame, cutoff: dt.date, users: DataFrame) -> DataFrame:
    """Ledger rows, but for the running columns, of the users in ``late``."""
    stored = (history.where(F.col("status").isin(*rv.PAYING))
              .select("user_id", "payment_month", F.col("revenue_amount_usd").alias("revenue")))
    monthly = (stored.join(late.select("user_id").distinct(), "user_id", "left_semi")
               .unionByName(late.select("user_id", "payment_month", "revenue"))
               .groupBy("user_id", "payment_month").agg(F.sum("revenue").cast(rv.MONEY).alias("revenue")))
    life = rv.lifecycle_status(rv.with_user_attributes(monthly, users), cutoff, carry=["age", "language"])
    return rv.mrr_movements(life).withColumnRenamed("revenue", "revenue_amount_usd")


def restate_ledger(spark: SparkSession, store: str, late_payments: DataFrame, users: DataFrame,
                   name: str | None = None) -> DataFrame:
    """Take late payments into the stored ledger, and return every user-month they changed.

    ``late_payments`` has the columns of the payment table; payments from the ledger's
    cutoff on are ignored. ``name`` tells deliveries apart; by default equal content means
    the same delivery. One that was taken in before changes nothing and returns what it
    changed then.

    Returned are the user-months that only one of the two ledgers has, or whose status or
    revenue differs, with both before and after.
    """
    snapshot = snapshots.current(spark, store)
    if snapshot is None:
        raise FileNotFoundError(f"no ledger is stored in {store}")
    name = name or delivery_name(late_payments)
    if name in snapshot["deliveries"]:
        return spark.read.schema(CHANGES_DDL).parquet(snapshot["deliveries"][name])
    cutoff, months = dt.date.fromisoformat(snapshot["cutoff"]), snapshot["months"]
    late = (rv.user_month_revenue(late_payments)
            .where(F.col("payment_month") < F.lit(cutoff)).checkpoint())
    first = late.agg(F.min("payment_month")).first()[0]
    changes_path = snapshots.new_folder(store, "changes")
    if first is None:  # nothing before the cutoff
        spark.createDataFrame([], CHANGES_DDL).write.parquet(changes_path)
    else:
        before = _read_months(spark, months)
        earlier = _read_months(spark, months, lambda month: month < first.isoformat())
        later = _read_months(spark, months, lambda month: month >= first.isoformat())
        own = _with_late(before, late, cutoff, users).where(F.col("payment_month") >= F.lit(first))
        others = later.join(late.select("user_id").distinct(), "user_id", "left_anti")
        per_user = [c for c in LEDGER_COLUMNS if c not in ("value_for_ltv", "user_for_ltv")]
        rows = own.select(*per_user).unionByName(others.select(*per_user))
        # What was reached before the first changed month; two numbers.
        value, acquired = earlier.agg(F.max_by("value_for_ltv", "payment_month"),
                                      F.coalesce(F.max("user_for_ltv"), F.lit(0))).first()
        running = rv.lifetime_measures(rows.withColumnRenamed("revenue_amount_usd", "revenue"))
        value_to_date = F.col("value_for_ltv") if value is None else \
            F.coalesce("value_for_ltv", F.lit(0)) + F.lit(value)
        ledger = (running.withColumnRenamed("revenue", "revenue_amount_usd")
                  .withColumn("value_for_ltv", value_to_date.cast(rv.MONEY))
                  .withColumn("user_for_ltv", F.col("user_for_ltv") + F.lit(acquired)))
        types = spark.createDataFrame([], LEDGER_DDL).schema
        written = _write_months(spark, ledger.select(*(F.col(f.name).cast(f.dataType) for f in types)), store)
        months = months | written
        after = _read_months(spark, written)
        _changed(later, after, late).write.parquet(changes_path)
    snapshots.commit(spark, store, {**snapshot, "months": months,
                                    "deliveries": {**snapshot["deliveries"], name: changes_path}})
    return spark.read.schema(CHANGES_DDL).parquet(changes_path)


def _changed(before: DataFrame, after: DataFrame, late: DataFrame) -> DataFrame:
    """User-months of the users in ``late`` whose status or revenue differs."""
    touched = late.select("user_id").distinct()

    def side(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.join(touched, "user_id", "left_semi").select(
            "user_id", "payment_month", F.col("status").alias(f"status_{name}"),
            F.col("revenue_amount_usd").alias(f"revenue_{name}"))

    same = reduce(lambda a, b: a & b, (F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
                                       for c in ("status", "revenue")))
    return (side(before, "before").join(side(after, "after"), ["user_id", "payment_month"], "full")
            .where(~same).select("user_id", "payment_month", "status_before", "status_after",
                                 "revenue_before", "revenue_after"))
