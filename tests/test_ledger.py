"""Ledger and target operators on small made-up tables."""

from datetime import datetime

import pyspark.sql.functions as F

from ledgerline import schemas
from ledgerline.operators import ledger as ops
from tests.helpers import uid

RUN = "2025-07-01 00:00:00"
T = datetime(2025, 6, 1)


def store(spark, n):
    return spark.createDataFrame([(uid(i), "a@x.example", T, None, "EUR", T) for i in range(1, n + 1)],
                                 "order_id string, customer_email string, order_date timestamp_ntz, "
                                 "amount decimal(10,2), currency string, created_at timestamp_ntz")


def ledger(spark, rows):
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_pending_states(spark):
    s = store(spark, 4)
    l = ledger(spark, [(uid(2), False, None), (uid(3), True, T), (uid(4), None, None), (uid(9), True, T)])
    got = {r.order_id: r.ledger_state for r in ops.pending_orders(s, l).collect()}
    assert got == {uid(1): "no_row", uid(2): "false"}
    w = {r.order_id: r.has_ledger_row for r in ops.orders_with_ledger(s, l).collect()}
    assert w == {uid(1): False, uid(2): True, uid(3): True, uid(4): True}


def test_upsert_marks_done_and_is_repeatable(spark):
    l = ledger(spark, [(uid(1), False, None), (uid(2), None, None), (uid(3), True, T), (uid(9), None, None)])
    done = spark.createDataFrame([(uid(1),), (uid(2),), (uid(4),), (uid(4),)], "order_id string")
    once = ops.upsert_ledger(l, done, RUN)
    twice = ops.upsert_ledger(once, done, RUN)
    got = {r.order_id: (r.processed, str(r.processed_at)) for r in once.collect()}
    assert got == {uid(1): (True, RUN), uid(2): (True, RUN), uid(4): (True, RUN),
                   uid(3): (True, str(T)), uid(9): (None, "None")}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_first_write_wins(spark):
    cols = schemas.CONVERTED
    old = spark.createDataFrame([(uid(1), "a", T, None, "EUR", None, None, T, T, T)], cols)
    new = spark.createDataFrame([(uid(1), "b", T, None, "EUR", None, None, T, T, T),
                                 (uid(2), "b", T, None, "EUR", None, None, T, T, T),
                                 (uid(2), "b", T, None, "EUR", None, None, T, T, T)], cols)
    out = {r.order_id: (r.customer_email, r.inserted_now) for r in ops.insert_if_absent(old, new).collect()}
    assert out == {uid(1): ("a", False), uid(2): ("b", True)}


def test_reconcile_and_summary(spark):
    s = store(spark, 5)
    l = ledger(spark, [(uid(1), True, T), (uid(2), True, T), (uid(3), False, None), (uid(4), None, None),
                       (uid(8), True, T)])
    tgt = spark.createDataFrame([(uid(i), "a", T, None, "EUR", None, None, T, T, T) for i in (1, 3, 5, 9)],
                                schemas.CONVERTED)
    issues = {r.order_id: r.issue for r in ops.reconcile_ledger_target(s, l, tgt).collect()}
    assert issues == {uid(2): "marked_not_in_target", uid(3): "in_target_not_marked", uid(4): "null_flag",
                      uid(5): "in_target_not_marked", uid(8): "ledger_orphan", uid(9): "target_orphan"}
    summary = {r.state: (r.n, r.pending) for r in ops.ledger_status_summary(s, l).collect()}
    assert summary == {"no_row": (1, True), "false": (1, True), "null": (1, False), "true": (2, False),
                       "orphan": (1, False)}
    assert sum(n for st, (n, _) in summary.items() if st != "orphan") == s.count()


def test_summary_lists_states_with_zero(spark):
    s = store(spark, 1)
    summary = {r.state: r.n for r in ops.ledger_status_summary(s, ledger(spark, [])).collect()}
    assert summary == {"no_row": 1, "false": 0, "null": 0, "true": 0, "orphan": 0}
    assert F is not None


def test_run_history_counts_marked_orders_and_lost_target_rows(spark):
    from decimal import Decimal
    run1, run2 = datetime(2025, 6, 1, 1), datetime(2025, 6, 1, 2)
    l = ledger(spark, [(uid(1), True, run1), (uid(2), True, datetime(2025, 6, 1, 1, 0, 3)), (uid(3), True, run2),
                       (uid(4), False, run2), (uid(5), None, None)])
    # Made-up target rows: order 2 lost its row, order 4 is held but was reset.
    t = spark.createDataFrame(
        [(uid(n), "a@x.example", T, Decimal("10.00"), "USD", Decimal(eur), Decimal("1.100000"), T, T, run1)
         for n, eur in ((1, "9.09"), (3, "1.50"), (4, "2.00"))], schemas.CONVERTED)
    out = ops.ledger_run_history(l, t)
    assert dict(out.dtypes)["run_hour"] == "timestamp_ntz"
    got = {r.run_hour: (r.n_marked, r.n_in_target, r.n_missing_from_target, r.eur_total, r.last_marked_at)
           for r in out.collect()}
    assert got == {run1: (2, 1, 1, Decimal("9.09"), datetime(2025, 6, 1, 1, 0, 3)),
                   run2: (1, 1, 0, Decimal("1.50"), run2)}
