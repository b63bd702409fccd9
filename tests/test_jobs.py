import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.revenue import user_ledger
from marketlens.plans import incremental_ledger, revenue
from marketlens.sources.tables import load
from tests.compare import rows_equal


def test_ledger_upsert_restarts_and_equals_batch_ledger(spark, sf001, tmp_path):
    store = str(tmp_path / "ledger")
    incremental_ledger.revenue_ledger_upsert(spark, sf001, store=store, stop_after=4)
    rows = incremental_ledger.revenue_ledger_upsert(spark, sf001, store=store).collect()
    payments, users = load(spark, sf001, "games_payments", "games_paid_users")
    last = payments.agg(F.max("payment_date")).first()[0]
    cutoff = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    expected = user_ledger(payments, users, cutoff).collect()
    ok, msg = rows_equal(rows, expected)
    assert ok, msg
    replay = incremental_ledger.revenue_ledger_upsert(spark, sf001, store=store).collect()
    assert rows_equal(replay, expected)[0]
    # A batch outside January stores the state of the users it touches, not of all.
    state = spark.read.parquet(os.path.join(store, "state")).groupBy("batch_month").count()
    rows_of = {r.payment_month: r["count"] for r in
               spark.createDataFrame(rows).groupBy("payment_month").count().collect()}
    assert all(r["count"] == rows_of[r.batch_month] for r in state.collect() if r.batch_month.month > 1)
    # Made-up late payment for a committed month.
    late = payments.unionByName(payments.limit(1))
    root = str(tmp_path / "late")
    late.write.parquet(os.path.join(root, "games_payments.parquet"))
    users.write.parquet(os.path.join(root, "games_paid_users.parquet"))
    with pytest.raises(ValueError, match="committed months"):
        incremental_ledger.revenue_ledger_upsert(spark, root, store=store)
