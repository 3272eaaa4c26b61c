"""The purchases-mart delta on made-up payments-store rows covering each case."""

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerline import schemas
from ledgerline.operators import mart, rates

BASE = datetime(2025, 5, 1)


def at(minutes):
    return None if minutes is None else BASE + timedelta(minutes=minutes)


# order id, order updated, transaction updated, verification updated, uploads
CASES = [
    (1, 10, 10, 10, []),            # new
    (2, 10, 10, 10, [20]),          # up to date
    (3, 30, 10, 10, [20]),          # order changed
    (5, 10, 10, 30, [20]),          # verification changed
    (8, None, 30, 10, [20]),        # a NULL does not hide a change
    (9, 20, 20, 20, [20]),          # equal is not newer
    (10, 10, 15, 10, [12, 20]),     # any older upload counts
    (11, 10, 10, 10, [None]),       # present, never stale
    (12, None, None, None, [20]),   # no comparison is true
    (13, None, None, None, []),     # new whatever the times
]


def tables(spark):
    orders, txs, vers, ups = [], [], [], []
    for oid, ou, tu, vu, uploads in CASES:
        orders.append((oid, 1001, "paid", None, "EUR", BASE, at(ou)))
        txs.append((oid * 10, oid, "ok", "p", None, "EUR", BASE, at(tu)))
        vers.append((oid * 100, oid * 10, "3ds", "pass", at(vu)))
        ups.extend((oid, at(u), 1) for u in uploads)
    # order 4: a changed transaction and its unchanged sibling
    orders.append((4, 1001, "paid", None, "EUR", BASE, at(10)))
    txs += [(40, 4, "ok", "p", None, "EUR", BASE, at(30)), (41, 4, "ok", "p", None, "EUR", BASE, at(10))]
    vers += [(400, 40, "3ds", "pass", at(10)), (410, 41, "3ds", "pass", at(10))]
    ups.append((4, at(20), 1))
    orders.append((6, 1001, "paid", None, "EUR", BASE, at(10)))                # no transaction
    orders.append((7, 1001, "paid", None, "EUR", BASE, at(10)))                # no verification
    txs.append((70, 7, "ok", "p", None, "EUR", BASE, at(10)))
    ups.append((3, at(20), 1))                                                  # exact copy of an upload
    return (spark.createDataFrame(orders, schemas.SHOP_ORDERS),
            spark.createDataFrame(txs, schemas.PAYMENT_TRANSACTIONS),
            spark.createDataFrame(vers, schemas.VERIFICATIONS),
            spark.createDataFrame(ups, schemas.PURCHASES))


def ids(df):
    return sorted(r.verification_id for r in df.select("verification_id").collect())


def test_delta_cases(spark):
    o, t, v, p = tables(spark)
    assert ids(mart.purchase_rows(o, t, v)) == sorted([x * 100 for x, *_ in CASES] + [400, 410])
    assert ids(mart.new_purchases(o, t, v, p)) == [100, 1300]
    assert ids(mart.changed_purchases(o, t, v, p)) == [300, 400, 500, 800, 1000]
    delta = mart.purchases_delta(o, t, v, p)
    assert ids(delta) == [100, 300, 400, 500, 800, 1000, 1300]
    assert len(delta.columns) == 20 and delta.columns[0] == "orders_id"


def test_new_and_changed_are_disjoint_and_make_the_delta(spark):
    o, t, v, p = tables(spark)
    new, changed = set(ids(mart.new_purchases(o, t, v, p))), set(ids(mart.changed_purchases(o, t, v, p)))
    assert not new & changed
    assert sorted(new | changed) == ids(mart.purchases_delta(o, t, v, p))


def test_large_delta_gives_the_same_rows(spark, monkeypatch):
    o, t, v, p = tables(spark)
    by_keys = sorted(map(repr, mart.purchases_delta(o, t, v, p).collect()))
    monkeypatch.setattr(mart, "BROADCAST_MAX_ROWS", 0)
    assert sorted(map(repr, mart.purchases_delta(o, t, v, p).collect())) == by_keys


def test_delta_orders_and_orphans(spark):
    o, t, v, p = tables(spark)
    per = {r.orders_id: r for r in mart.purchases_delta_orders(o, t, v, p).collect()}
    assert per[4].reason == "changed" and per[4].n_delta_rows == 1 and per[4].n_joined_rows == 2
    assert per[1].reason == "new" and per[1].first_upload is None
    assert per[10].first_upload == at(12)
    orphans = {(r.source_table, r.source_id): r.reason for r in mart.mart_orphans(o, t, v).collect()}
    assert orphans == {("shop_orders", 6): "order_without_transaction",
                       ("payment_transactions", 70): "transaction_without_verification"}


def test_merge_makes_the_next_delta_empty(spark):
    o, t, v, p = tables(spark)
    merged = mart.merge_delta_into_purchases(p, mart.purchases_delta(o, t, v, p), at(1000), 2)
    assert mart.purchases_delta(o, t, v, merged).count() == 0
    assert merged.filter("order_id = 2").count() == 1


def test_load_history_counts_first_uploads_reloads_and_copies(spark):
    # Made-up uploads: order 1 loaded on day 1 and again on day 3 (with an exact
    # copy), order 2 only on day 3 without an upload time, order 7 unknown to the store.
    shop = spark.createDataFrame([(1, 1001, "paid", None, "EUR", BASE, None),
                                  (2, 1002, "paid", None, "EUR", BASE, None)], schemas.SHOP_ORDERS)
    ups = spark.createDataFrame([(1, at(0), 1), (1, at(60), 3), (1, at(60), 3), (2, None, 3), (7, at(5), 1)],
                                schemas.PURCHASES)
    rows = {r.load_id: r.asDict() for r in mart.mart_load_history(ups, shop).collect()}
    assert rows[1] == dict(load_id=1, n_rows=2, n_orders=2, n_new_orders=2, n_reloaded_orders=0,
                           n_unknown_orders=1, n_without_upload_time=0,
                           first_uploaded_at=at(0), last_uploaded_at=at(5))
    assert rows[3] == dict(load_id=3, n_rows=3, n_orders=2, n_new_orders=1, n_reloaded_orders=1,
                           n_unknown_orders=0, n_without_upload_time=1,
                           first_uploaded_at=at(60), last_uploaded_at=at(60))


def test_removals_name_the_reason(spark):
    o, t, v, p = tables(spark)
    more = spark.createDataFrame([(6, at(1), 1), (6, at(1), 1), (6, None, 1), (7, None, 1), (99, at(5), 2)], schemas.PURCHASES)
    got = {r.order_id: tuple(r)[1:] for r in mart.purchases_to_remove(o, t, v, p.unionByName(more)).collect()}
    assert got == {6: ("no_transaction", 2, at(1)), 7: ("no_verification", 1, None), 99: ("order_missing", 1, at(5))}


def test_merchant_purchases_count_orders_once(spark):
    may, june = datetime(2025, 5, 31, 23, 59), datetime(2025, 6, 1)
    orders = [(1, 5, "paid", 10, "USD", may), (2, 5, "void", 10, "USD", june), (3, 5, "paid", None, "USD", june),
              (4, None, "paid", 10, "ZZZ", june), (5, 5, "paid", 10, "USD", june)]
    o = spark.createDataFrame([(i, m, s, None if a is None else Decimal(a), c, at_, None) for i, m, s, a, c, at_ in orders],
                              schemas.SHOP_ORDERS)
    t = spark.createDataFrame([(10 * i + k, i, "ok", "p", None, "EUR", BASE, None) for i in range(1, 6) for k in (0, 1)],
                              schemas.PAYMENT_TRANSACTIONS)
    v = spark.createDataFrame([(i, 10 * (i // 2) + i % 2, "3ds", None, None) for i in range(2, 10)], schemas.VERIFICATIONS)
    rebased = spark.createDataFrame([(BASE, 1, BASE, "USD", 2.0), (june, 2, june, "USD", 3.0)],
                                    "snapshot_ts timestamp_ntz, payload_id long, fetched_at timestamp_ntz, currency string, rate double")
    fallback = spark.createDataFrame([("EUR", 1.0, BASE)], schemas.FALLBACK_RATES)
    got = mart.merchant_purchases_eur(o, t, v, rebased, rates.fallback_rate_dimension(fallback)).collect()
    assert {(r.merchant_id, r.month.month): (r.n_orders, r.n_converted, r.eur_total) for r in got} == {
        (5, 5): (1, 1, Decimal("5.00")), (5, 6): (2, 1, Decimal("3.33")), (None, 6): (1, 0, Decimal("0.00"))}
