"""Conversions at the rates of past runs, against separate runs at each time; all rows are made up."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.operators import convert, history, rates
from ledgerline.plans import history as jobs
from ledgerline.plans.context import RunFolder
from tests.helpers import uid

T0 = datetime(2025, 1, 1)
FALLBACK_DATE = datetime(2024, 12, 1)


def at(hours):
    return None if hours is None else T0 + timedelta(hours=hours)


def body(**per_usd):
    return json.dumps({"timestamp": 1735689600, "base": "USD", "rates": per_usd})


PAYLOADS = [
    (1, 2.1, 200, body(EUR=0.5, USD=1, XAU=0.00000001)),          # BTC comes later
    (2, 8.1, 200, body(EUR=0.5, USD=1, BTC=0.25, GBP=0)),
    (3, 14.1, 500, body(EUR=0.1, USD=1)),                         # an error
    (4, 20.1, 200, body(EUR=0.8, USD=1, XAU=0.5)),                # BTC is gone again
    (5, 26.1, 200, body(USD=1)),                                  # no EUR rate
]
FALLBACK = [("EUR", 1.0), ("USD", 1.1), ("GBP", 0.8), ("ZWL", 0.0)]
CODES = ["EUR", "USD", "GBP", "BTC", "XAU", "ZWL", "ZZZ"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("history")
    landed = [0, 1.5, 2.1, 3, 8, 8.2, 19.99, 21, 30, None]
    orders = [(uid(i), "a@x.example", T0, Decimal("1000.01"), code, at(hours))
              for i, (code, hours) in enumerate((c, h) for c in CODES for h in landed)]
    # Processed at the landing time; every third order is still in the target, every seventh has another flag.
    ledger = [(o[0], None if i % 7 == 0 else True, o[5]) for i, o in enumerate(orders)]
    target = [(o[0], o[1], T0, o[3], o[4], Decimal("5.00"), Decimal("1"), FALLBACK_DATE if i % 2 else T0, o[5], o[5])
              for i, o in enumerate(orders) if i % 3 == 0]
    payloads = [(i, "latest.json", at(h), status, text) for i, h, status, text in PAYLOADS]
    for name, rows, schema in [("order_feed", orders, schemas.ORDER_FEED), ("order_ledger", ledger, schemas.LEDGER),
                               ("converted_orders", target, schemas.CONVERTED),
                               ("api_payloads", payloads, schemas.API_PAYLOADS),
                               ("fallback_rates", [(c, r, FALLBACK_DATE) for c, r in FALLBACK], schemas.FALLBACK_RATES)]:
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def run_at(spark, tables, when):
    """What one transfer at ``when`` makes of every order, by id; None without live rates."""
    read = {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in ("order_feed", "api_payloads", "fallback_rates")}
    try:
        dim = rates.run_rate_dimension(read["api_payloads"], read["fallback_rates"], when)
    except rates.MissingRates:
        return None
    return {r.order_id: r for r in convert.pending_orders_eur(read["order_feed"], dim, keep=["created_at"]).collect()}


def test_replay_equals_one_run_after_another(spark, tables):
    expected = {}
    for hour in range(0, 31):
        for oid, r in (run_at(spark, tables, at(hour)) or {}).items():
            seen = r.created_at <= at(hour) if r.created_at else hour == 30
            if seen and oid not in expected and r.reject_reason is None:
                expected[oid] = (r.amount_eur, r.exchange_rate, r.rate_date, at(hour))

    def rows(df):
        return {r.order_id: (r.amount_eur, r.exchange_rate, r.rate_date, r.transferred_at) for r in df.collect()}

    assert rows(jobs.replay_transfers(spark, tables, at(0), at(30))) == expected
    state = RunFolder(spark, "replay-in-parts")
    jobs.replay_transfers(spark, tables, at(0), at(9), untimed=False, state=state)
    jobs.replay_transfers(spark, tables, at(10), at(20), untimed=False, state=state)
    again = jobs.replay_transfers(spark, tables, at(21), at(30), state=state)
    assert rows(again) == expected and again.count() == len(expected)
    ledger = {r.order_id: (r.processed, r.processed_at) for r in spark.read.parquet(state.sub("ledger")).collect()}
    assert ledger == {oid: (True, r[3]) for oid, r in expected.items()}


def test_lost_rows_return_at_the_rates_of_their_run(spark, tables, tmp_path):
    added = str(tmp_path / "added")
    got = jobs.restore_lost_conversions(spark, tables, target_path=added).collect()
    assert {r.order_id for r in got} == {uid(i) for i in range(70) if i % 3 and i % 7}
    runs = {t: run_at(spark, tables, t) for t in {r.processed_at for r in got} if t}
    for r in got:
        run = runs.get(r.processed_at)
        if run is None:
            assert r.reject_reason == "no_snapshot" and r.amount_eur is None and r.rate_source is None
        else:
            names = ["original_amount", "amount_eur", "exchange_rate", "rate_date", "rate_source", "reject_reason"]
            assert [r[n] for n in names] == [run[r.order_id][n] for n in names]
    assert spark.read.parquet(added).count() == sum(r.reject_reason is None for r in got) > 0


def test_corrections_use_the_last_quote_before_the_transfer(spark):
    quotes = history.quote_history(spark.createDataFrame(
        [(T0, 1, at(1), "USD", 2.0), (T0, 2, at(5), "USD", 4.0), (T0, 3, at(5), "USD", 5.0), (T0, 4, at(9), "USD", 0.0),
         (T0, 4, at(90), "GBP", 1.0)],
        "snapshot_ts timestamp_ntz, payload_id long, fetched_at timestamp_ntz, currency string, rate double"))
    fallback = spark.createDataFrame([("USD", 1.1, FALLBACK_DATE), ("GBP", 1.1, FALLBACK_DATE)], schemas.FALLBACK_RATES)
    cases = [("before", "USD", FALLBACK_DATE, 0), ("first", "USD", FALLBACK_DATE, 1), ("tie", "USD", FALLBACK_DATE, 5),
             ("passed over", "USD", FALLBACK_DATE, 200), ("live", "USD", T0, 5), ("untimed", "USD", FALLBACK_DATE, None),
             ("other", "GBP", FALLBACK_DATE, 89)]
    target = spark.createDataFrame([(n, "a", T0, Decimal("10.01"), c, Decimal("9.00"), Decimal("1.1"), d, T0, at(h))
                                    for n, c, d, h in cases], schemas.CONVERTED)
    got = {r.order_id: (r.live_rate, r.quoted_at, r.restated_eur, r.correction_eur)
           for r in history.correct_fallback_conversions(target, fallback, quotes).collect()}
    none = (None,) * 4
    assert got == {"before": none, "untimed": none, "other": none,
                   "first": (2.0, at(1), Decimal("5.01"), Decimal("-3.99")),
                   "tie": (5.0, at(5), Decimal("2.00"), Decimal("-7.00")),
                   "passed over": (5.0, at(5), Decimal("2.00"), Decimal("-7.00"))}
