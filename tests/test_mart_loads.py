"""Nightly loads of the purchases mart, against loads run one after another on made-up rows."""

import random
from datetime import datetime, timedelta

from ledgerline import schemas
from ledgerline.operators.mart_loads import due_rows, seen_rows
from ledgerline.plans.mart_loads import FIRST_LOAD, PurchasesMart

START = datetime(2025, 1, 1)
NIGHTS = [START + timedelta(days=n) for n in range(1, 9)]


def made_up_rows(seed):
    """Orders, transactions and verifications with exact midnights, late, early and NULL times."""
    rng = random.Random(seed)

    def when():
        return None if rng.random() < .15 else START + timedelta(hours=rng.choice([0, 6, 24, 30, 48, 71, 72, 96, 120, 150]))

    orders = [(i, 1, "paid", None, "EUR", when(), when()) for i in range(60)]
    txs = [(i, rng.randrange(62), "ok", "p", None, "EUR", when(), when()) for i in range(120)]
    return orders, txs, [(i, rng.randrange(122), "3ds", None, when()) for i in range(200)]


def nightly(orders, txs, vers):
    """Run each night's load on its own: {verification: (load, reason)}."""
    o, t = {r[0]: r for r in orders}, {r[0]: r for r in txs}
    joined = [(v[0], t[v[1]][1], [*o[t[v[1]][1]][5:], *t[v[1]][6:], v[4]]) for v in vers if v[1] in t and t[v[1]][1] in o]
    uploaded, result = {}, {key: (None, None) for key, *_ in joined}
    for night in NIGHTS:
        due = []
        for key, order, times in joined:
            updates = [x for x in (times[1], times[3], times[4]) if x]
            if all(x <= night for x in times if x) and (
                    order not in uploaded or any(x > uploaded[order] for x in updates)):
                due.append((key, order, "changed" if order in uploaded else "new"))
        for key, order, reason in due:
            assert result[key] == (None, None)
            result[key], uploaded[order] = (night, reason), night
    return result


def tables(spark, rows):
    return [spark.createDataFrame(r, s) for r, s in zip(rows, (schemas.SHOP_ORDERS, schemas.PAYMENT_TRANSACTIONS, schemas.VERIFICATIONS))]


def held(frame):
    return {r.verification_id: (r.load_ts, r.reason) for r in frame.collect()}


def test_all_nights_at_once_equal_one_after_another(spark):
    for seed in range(3):
        rows = made_up_rows(seed)
        none = spark.createDataFrame([], "order_id long, uploaded_at timestamp_ntz")
        got = held(due_rows(seen_rows(*tables(spark, rows), FIRST_LOAD), none))
        assert got == {k: v for k, v in nightly(*rows).items() if v[0]}
        assert {reason for _, reason in got.values()} == {"new", "changed"}


def test_calls_continue_from_stored_results(spark, tmp_path):
    rows = made_up_rows(2)
    source = tables(spark, rows)
    for until in (NIGHTS[0], NIGHTS[3], None):
        assert PurchasesMart(spark, str(tmp_path)).load(*source, until)
    mart = PurchasesMart(spark, str(tmp_path))
    assert not mart.load(*source)
    expected = {k: v for k, v in nightly(*rows).items() if v[0]}
    assert held(mart.uploaded_keys()) == expected
    report = {r.load_ts: (r.n_new, r.n_changed) for r in mart.report().collect()}
    assert report == {night: tuple(sum(v == (night, why) for v in expected.values()) for why in ("new", "changed"))
                      for night in {v[0] for v in expected.values()}}


def test_rows_changed_after_their_upload_are_loaded_again(spark, tmp_path):
    order, tx, check = (1, 1, "paid", None, "EUR", START, START), (1, 1, "ok", "p", None, "EUR", START, START), (1, 1, "3ds", None, START)
    mart = PurchasesMart(spark, str(tmp_path))
    assert not mart.load(*tables(spark, ([], [], [])))
    assert mart.load(*tables(spark, ([order], [tx], [check])))
    later = START + timedelta(days=3, hours=1)
    assert mart.load(*tables(spark, ([order], [tx], [(1, 1, "3ds", "pass", later)])))
    assert held(mart.uploaded_keys()) == {1: (START + timedelta(days=4), "changed")}
    assert [r.uploaded_at for r in mart.uploads().collect()] == [START + timedelta(days=4)]
