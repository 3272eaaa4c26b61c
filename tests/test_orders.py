"""Order rules and ingest.  The landed rows below, broken ones included, are made up for the tests."""

import pyspark.sql.functions as F
import pytest

from ledgerline import schemas
from ledgerline.operators import orders as ops
from tests.helpers import feed, sorted_rows, uid

T0 = "2025-06-01 00:00:00"


def test_each_rule_is_reported(spark):
    rows = [
        (None, "a@x.example", T0, 1, "EUR", T0),
        ("not-a-uuid", "a@x.example", T0, 1, "EUR", T0),
        (uid(3), None, T0, 1, "EUR", T0),
        (uid(4), "a" * 256, T0, 1, "EUR", T0),
        (uid(5), "a@x.example", None, 1, "EUR", T0),
        (uid(6), "a@x.example", T0, None, "EUR", T0),
        (uid(7), "a@x.example", T0, "100000000.00", "EUR", T0),
        (uid(8), "a@x.example", T0, 1, None, T0),
        (uid(9), "a@x.example", T0, 1, "EURO", T0),
        (uid(10), "a@x.example", T0, 1, " USD", T0),
        # allowed by the table rules
        (uid(11), "no-at-sign", T0, "-5.00", "eur", T0),
        (uid(12), "ü@ß.example", T0, "0.00", "ZZZ", None),
        (uid(13).upper(), "a" * 255, T0, "99999999.99", "USD", T0),
    ]
    out = {r.order_id: r.violations for r in ops.check_constraints(feed(spark, rows)).collect()}
    assert out == {
        None: ["order_id_null"], "not-a-uuid": ["order_id_malformed"], uid(3): ["email_null"],
        uid(4): ["email_too_long"], uid(5): ["order_date_null"], uid(6): ["amount_null"],
        uid(7): ["amount_overflow"], uid(8): ["currency_null"], uid(9): ["currency_too_long"],
        uid(10): ["currency_too_long"],
    }


def test_several_rules_in_rule_order(spark):
    rows = [("ord-1", None, None, None, "EURO", None)]
    (r,) = ops.check_constraints(feed(spark, rows)).collect()
    assert r.violations == ["order_id_malformed", "email_null", "order_date_null", "amount_null",
                            "currency_too_long"]


def test_ingest_keeps_one_row_per_lowercased_id(spark):
    rows = [
        (uid(1), "a@x.example", T0, 10, "EUR", "2025-06-02 00:00:00"),
        (uid(1).upper(), "a@x.example", T0, 5, "EUR", "2025-06-03 00:00:00"),   # later: loses
        (uid(2), "b@x.example", T0, 10, "EUR", None),                          # NULL created_at last
        (uid(2), "b@x.example", T0, 99, "EUR", "2025-06-05 00:00:00"),
        (uid(3), "c@x.example", T0, 30, "EUR", "2025-06-02 00:00:00"),
        (uid(3), "c@x.example", T0, 20, "EUR", "2025-06-02 00:00:00"),         # same time: smaller amount
        (uid(4), "d@x.example", T0, 1, "EUR", T0),
        (uid(4), "d@x.example", T0, 1, "EUR", T0),                             # exact repeat
        ("bad", "d@x.example", T0, 1, "EUR", T0),
    ]
    store = ops.ingest_orders(feed(spark, rows))
    got = {r.order_id: (str(r.amount), r.created_at) for r in store.collect()}
    assert set(got) == {uid(1), uid(2), uid(3), uid(4)}
    assert got[uid(1)][0] == "10.00"
    assert got[uid(2)][0] == "99.00"
    assert got[uid(3)][0] == "20.00"
    assert dict(store.dtypes)["amount"] == "decimal(10,2)"


def test_ingest_quarantine_explains_every_dropped_row(spark):
    rows = [
        (uid(1), "a@x.example", T0, 10, "EUR", "2025-06-02 00:00:00"),
        (uid(1), "a@x.example", T0, 10, "EUR", "2025-06-02 00:00:00"),
        (uid(1), "a@x.example", T0, 12, "EUR", "2025-06-03 00:00:00"),
        ("bad", "a@x.example", T0, 10, "EUR", T0),
    ]
    df = feed(spark, rows).withColumn("_row_id", F.monotonically_increasing_id())
    res = ops.ingest_with_quarantine(df)
    assert res.store.count() == 1
    reasons = sorted(r.reason for r in res.quarantine.collect())
    assert reasons == ["duplicate_key", "duplicate_row", "rule_violation"]


def test_primary_key_repeats_and_conflicts(spark):
    rows = [
        (uid(1), "a@x.example", T0, 10, "EUR", T0),
        (uid(1).upper(), "a@x.example", T0, 10, "EUR", T0),   # same row once lower-cased
        (uid(2), "a@x.example", T0, 10, "EUR", None),
        (uid(2), "a@x.example", T0, 10, "EUR", None),         # NULLs compare equal
        (uid(2), "a@x.example", T0, 11, "EUR", None),
        (uid(3), "a@x.example", T0, 10, "EUR", T0),
        (None, "a@x.example", T0, 10, "EUR", T0),
        (None, "a@x.example", T0, 10, "EUR", T0),
    ]
    got = sorted_rows(ops.check_primary_key(feed(spark, rows)))
    assert got == [(uid(1), 2, 1, False), (uid(2), 3, 2, True)]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(uid(1), "a@x.example", None, None, None)],
                                 "order_id string, customer_email string, order_date timestamp_ntz, "
                                 "amount decimal(10,2), currency string")
    (r,) = ops.apply_order_defaults(rows, F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")).collect()
    assert str(r.created_at) == "2025-07-01 00:00:00" and r.currency is None
    (l,) = ops.apply_ledger_defaults(spark.createDataFrame([(uid(1),)], "order_id string")).collect()
    assert (l.processed, l.processed_at) == (False, None)


def test_append_refuses_whole_batch(spark):
    store = ops.ingest_orders(feed(spark, [(uid(1), "a@x.example", T0, 10, "EUR", T0)]))
    batch = feed(spark, [
        (uid(1), "a@x.example", T0, 10, "EUR", T0),         # already stored
        (uid(2), "a@x.example", T0, 10, "EUR", T0),
        (uid(2).upper(), "a@x.example", T0, 11, "EUR", T0),  # repeated in batch
        (uid(3), "a@x.example", T0, 10, "EURO", T0),         # rule
        (uid(4), "a@x.example", T0, 10, "EUR", T0),          # fine on its own
    ])
    bad = {r.order_id: r.violations for r in ops.batch_violations(batch, store).collect()}
    assert bad == {uid(1): ["already_stored"], uid(2): ["duplicate_in_batch"],
                   uid(2).upper(): ["duplicate_in_batch"], uid(3): ["currency_too_long"]}


def test_rule_filter_agrees_with_violations(spark, sf0001):
    landed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{sf0001}/order_feed.parquet")
    checked = landed.select(ops.passes_rules().alias("ok"), (F.size(ops.violations(landed)) == 0).alias("none"))
    assert checked.filter(F.col("ok") != F.col("none")).count() == 0
    assert checked.filter(~F.col("ok")).count() > 0
