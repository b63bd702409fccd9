import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import restatement as rs
from marketlens.operators.revenue import user_ledger
from marketlens.sources.schemas import DDL
from marketlens.sources.tables import load
from tests.compare import rows_equal

D = dt.date
CUTOFF = D(2023, 1, 1)


def _payments(spark, rows):
    return spark.createDataFrame([(u, "g", d, None if x is None else Decimal(x)) for u, d, x in rows],
                                 DDL["games_payments"])


def _users(spark, rows=()):
    return spark.createDataFrame(list(rows), DDL["games_paid_users"])


def _same(left, right):
    ok, message = rows_equal(left.select(*rs.LEDGER_COLUMNS).collect(),
                             right.select(*rs.LEDGER_COLUMNS).collect())
    assert ok, message


def test_worked_case(spark, tmp_path):
    """User 1 pays in March and May; an April payment arrives late. User 2 stays as is."""
    store, users = str(tmp_path), _users(spark, [(1, 30, "en")])
    on_time = [(1, D(2022, 3, 5), "10"), (1, D(2022, 5, 5), "30"), (2, D(2022, 5, 1), "7")]
    late = [(1, D(2022, 4, 30), "5")]
    rs.start_ledger(spark, store, _payments(spark, on_time), users)
    changes = rs.restate_ledger(spark, store, _payments(spark, late), users)
    assert sorted(map(tuple, changes.collect())) == [
        (1, D(2022, 4, 1), "churned", "active", None, Decimal("5.00")),
        (1, D(2022, 5, 1), "back", "active", Decimal("30.00"), Decimal("30.00"))]
    rows = {(r.user_id, r.payment_month.month): r for r in rs.read_ledger(spark, store).collect()}
    assert {k: (r.status, r.lt_month, r.value_for_ltv, r.user_for_ltv) for k, r in rows.items()} == {
        (1, 3): ("new", 1, 10, 1), (1, 4): ("active", 2, 15, None), (1, 5): ("active", 3, 52, None),
        (1, 6): ("churned", 4, 52, None), (2, 5): ("new", 1, 52, 2), (2, 6): ("churned", 2, 52, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_a_full_recomputation(spark, tmp_path, scale):
    from tests.conftest import data_dir
    payments, users = load(spark, data_dir(scale), "games_payments", "games_paid_users")
    store, late = str(tmp_path), F.dayofmonth("payment_date") > 26
    rs.start_ledger(spark, store, payments.where(~late), users)
    before = rs.read_ledger(spark, store)
    _same(before, user_ledger(payments.where(~late), users, CUTOFF))
    first = payments.where(late & (F.month("payment_date") % 2 == 0))
    second = payments.where(late & (F.month("payment_date") % 2 == 1))
    rs.restate_ledger(spark, store, first, users)
    changes = rs.restate_ledger(spark, store, second, users)
    after = rs.read_ledger(spark, store)
    _same(after, user_ledger(payments, users, CUTOFF))
    again = rs.restate_ledger(spark, store, second, users)
    assert sorted(map(str, again.collect())) == sorted(map(str, changes.collect()))
    _same(rs.read_ledger(spark, store), after)
    assert changes.join(second.select("user_id").distinct(), "user_id", "left_anti").isEmpty()


def test_a_stopped_delivery_changes_nothing(spark, tmp_path, monkeypatch):
    store, users = str(tmp_path), _users(spark)
    rs.start_ledger(spark, store, _payments(spark, [(1, D(2022, 3, 5), "10")]), users)
    before = rs.read_ledger(spark, store).collect()
    late = _payments(spark, [(1, D(2022, 4, 5), None), (3, D(2022, 3, 1), "2"), (1, D(2023, 2, 1), "9")])

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(rs.snapshots, "commit", stop)
        with pytest.raises(RuntimeError):
            rs.restate_ledger(spark, store, late, users)
    assert rs.read_ledger(spark, store).collect() == before
    assert rs.restate_ledger(spark, store, late, users).count() == 4


def test_empty_tables(spark, tmp_path):
    store, users = str(tmp_path), _users(spark)
    rs.start_ledger(spark, store, _payments(spark, []), users)
    assert rs.read_ledger(spark, store).count() == 0
    assert rs.restate_ledger(spark, store, _payments(spark, []), users).count() == 0
    rs.restate_ledger(spark, store, _payments(spark, [(1, D(2022, 3, 5), "10")]), users)
    assert rs.read_ledger(spark, store).count() == 2
