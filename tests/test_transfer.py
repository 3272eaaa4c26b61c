"""End-to-end transfer runs over small made-up tables."""

import json
from datetime import datetime
from decimal import Decimal

import pyspark.sql.functions as F
import pytest

from ledgerline import schemas
from ledgerline.operators import orders as order_ops
from ledgerline.operators.rates import MissingRates
from ledgerline.plans.context import RunFolder
from ledgerline.plans.transfer import run_transfer
from tests.helpers import feed, sorted_rows, uid

RUN = "2025-07-01 00:00:00"
T = datetime(2025, 6, 1)
FETCH = datetime(2025, 6, 30, 18, 0, 5)


def rate_payloads(spark, eur=0.96):
    rates = {"EUR": eur, "USD": 1, "GBP": 0.7935, "JPY": 150.45, "CHF": 0}
    body = json.dumps({"timestamp": 1751306400, "base": "USD", "rates": rates})
    return spark.createDataFrame([(1, "latest.json", FETCH, 200, body)], schemas.API_PAYLOADS)


def fallback(spark):
    d = datetime(2025, 3, 3, 5, 52, 30)
    return spark.createDataFrame([("EUR", 1.0, d), ("USD", 1.0417, d), ("UAH", 43.0954, d),
                                  ("CHF", 0.9394, d), ("BTC", 0.0, d)], schemas.FALLBACK_RATES)


# id, currency, amount, ledger flag ("none" = no row), already in target
CASES = [
    (1, "EUR", "100.00", "none", False),    # new: inserted, marked
    (2, "USD", "100.00", False, False),     # reset, not in target: inserted, marked
    (3, "GBP", "100.00", True, True),       # done: untouched
    (4, "JPY", "100.00", None, False),      # NULL flag: not pending
    (5, "UAH", "100.00", "none", True),     # crash between writes: first values kept, marked
    (6, "CHF", "100.00", False, True),      # reset by hand, in target: kept, marked
    (7, "ZZZ", "100.00", "none", False),    # unknown currency: rejected, stays pending
    (8, "BTC", "100.00", "none", False),    # zero fallback: rejected
]


@pytest.fixture()
def world(spark, tmp_path):
    store = order_ops.ingest_orders(feed(spark, [(uid(i), "a@x.example", "2025-06-01 00:00:00", amt, cur,
                                                   "2025-06-01 00:00:00") for i, cur, amt, _, _ in CASES]))
    ledger_rows = [(uid(i), flag, T if flag else None) for i, _, _, flag, _ in CASES if flag != "none"]
    ledger_path = str(tmp_path / "ledger_v0")
    spark.createDataFrame(ledger_rows, schemas.LEDGER).write.parquet(ledger_path)
    target_path = str(tmp_path / "target")
    old = [(uid(i), "old@x.example", T, Decimal(amt), cur, Decimal("1.00"), Decimal("1.000000"), T, T, T)
           for i, cur, amt, _, in_target in CASES if in_target]
    spark.createDataFrame(old, schemas.CONVERTED).write.parquet(target_path)
    return dict(store=store, ledger_path=ledger_path, target_path=target_path, tmp=tmp_path)


def transfer(spark, w, version, **kw):
    ledger = spark.read.schema(schemas.LEDGER).parquet(w["ledger_path"])
    target = spark.read.schema(schemas.CONVERTED).parquet(w["target_path"])
    new_ledger = str(w["tmp"] / f"ledger_v{version}")
    res = run_transfer(spark, store=w["store"], ledger=ledger, target=target,
                       payloads=kw.pop("payloads", rate_payloads(spark)), fallback=fallback(spark), run_ts=RUN,
                       target_path=w["target_path"], ledger_path=new_ledger,
                       work=RunFolder(spark, "t", str(w["tmp"] / f"work{version}")), **kw)
    return res, new_ledger


def test_transfer_states(spark, world):
    res, new_ledger = transfer(spark, world, 1)
    assert (res.n_pending, res.n_attempted, res.n_inserted, res.n_rejected) == (6, 4, 2, 2)
    got = {r.order_id: (r.inserted, r.customer_email, str(r.amount_eur)) for r in res.result.collect()}
    assert got == {uid(1): (True, "a@x.example", "100.00"), uid(2): (True, "a@x.example", "96.00"),
                   uid(5): (False, "old@x.example", "1.00"), uid(6): (False, "old@x.example", "1.00")}
    led = {r.order_id: (r.processed, str(r.processed_at)) for r in
           spark.read.schema(schemas.LEDGER).parquet(new_ledger).collect()}
    for i in (1, 2, 5, 6):
        assert led[uid(i)] == (True, RUN)
    assert led[uid(3)] == (True, str(T)) and led[uid(4)] == (None, "None")
    assert uid(7) not in led and uid(8) not in led
    assert {r.order_id: r.reject_reason for r in res.rejected.collect()} == {uid(7): "no_rate", uid(8): "no_rate"}
    target = spark.read.schema(schemas.CONVERTED).parquet(world["target_path"])
    assert target.count() == 5 and target.select("order_id").distinct().count() == 5
    row2 = target.filter(f"order_id = '{uid(2)}'").first()
    assert (str(row2.exchange_rate), row2.rate_date, str(row2.created_at)) == ("1.041667", FETCH, RUN)


def test_second_run_changes_nothing(spark, world):
    _, v1 = transfer(spark, world, 1)
    before = sorted(map(tuple, spark.read.schema(schemas.CONVERTED).parquet(world["target_path"]).collect()))
    world["ledger_path"] = v1
    res, v2 = transfer(spark, world, 2)
    assert res.n_attempted == 0 and res.result.count() == 0
    after = sorted(map(tuple, spark.read.schema(schemas.CONVERTED).parquet(world["target_path"]).collect()))
    assert before == after
    assert res.ledger is not None


def test_resume_after_stop_between_writes(spark, world):
    res, _ = transfer(spark, world, 1, stop_after_target=True)
    assert res.n_inserted == 2
    # Rates change before the rerun; rows already written keep their first values.
    res2, v2 = transfer(spark, world, 2, payloads=rate_payloads(spark, eur=0.5))
    assert res2.n_inserted == 0 and res2.n_attempted == 4
    target = spark.read.schema(schemas.CONVERTED).parquet(world["target_path"])
    assert target.count() == 5
    assert str(target.filter(f"order_id = '{uid(2)}'").first().amount_eur) == "96.00"
    led = {r.order_id: r.processed for r in spark.read.schema(schemas.LEDGER).parquet(v2).collect()}
    assert all(led[uid(i)] for i in (1, 2, 5, 6))


def test_missing_rates_fail_before_any_write(spark, world):
    empty = spark.createDataFrame([], schemas.API_PAYLOADS)
    before = spark.read.schema(schemas.CONVERTED).parquet(world["target_path"]).count()
    with pytest.raises(MissingRates):
        transfer(spark, world, 1, payloads=empty)
    assert spark.read.schema(schemas.CONVERTED).parquet(world["target_path"]).count() == before
    assert not (world["tmp"] / "ledger_v1").exists() and not (world["tmp"] / "work1").exists()


def test_strict_mode_refuses_before_writing(spark, world):
    from ledgerline.plans.transfer import UnconvertibleOrders
    before = spark.read.schema(schemas.CONVERTED).parquet(world["target_path"]).count()
    with pytest.raises(UnconvertibleOrders) as err:
        transfer(spark, world, 1, on_invalid="error")
    assert {r.order_id for r in err.value.rejected.collect()} == {uid(7), uid(8)}
    assert spark.read.schema(schemas.CONVERTED).parquet(world["target_path"]).count() == before
    assert not (world["tmp"] / "ledger_v1").exists()


def test_create_tables_is_repeatable_and_applies_defaults(spark, tmp_path):
    from ledgerline.sources.tables import create_tables
    spark.sql("CREATE DATABASE IF NOT EXISTS ledgerline_ddl_test")
    for _ in range(2):
        names = create_tables(spark, str(tmp_path / "wh"), database="ledgerline_ddl_test")
    spark.sql(f"INSERT INTO {names[1]} (order_id) VALUES ('{uid(1)}')")
    (row,) = spark.table(names[1]).collect()
    assert (row.processed, row.processed_at) == (False, None)
    spark.sql(f"INSERT INTO {names[0]} (order_id, customer_email, order_date, amount, currency) "
              f"VALUES ('{uid(1)}', 'a@x.example', TIMESTAMP_NTZ'2025-06-01 00:00:00', 1.00, 'EUR')")
    assert spark.table(names[0]).first().created_at is not None
    assert [f.dataType.simpleString() for f in spark.table(names[2]).schema.fields] == \
        [f.dataType.simpleString() for f in schemas.CONVERTED.fields]


def test_ledger_log_equals_rewritten_ledger(spark, world):
    from ledgerline.plans.transfer import append_ledger_log
    base = spark.read.schema(schemas.LEDGER).parquet(world["ledger_path"])
    target = spark.read.schema(schemas.CONVERTED).parquet(world["target_path"])
    log = str(world["tmp"] / "ledger_log")
    res = run_transfer(spark, store=world["store"], ledger=base, target=target, payloads=rate_payloads(spark),
                       fallback=fallback(spark), run_ts=RUN, target_path=str(world["tmp"] / "target_log"),
                       ledger_sink=append_ledger_log(log), work=RunFolder(spark, "t", str(world["tmp"] / "wl")))
    _, rewritten = transfer(spark, world, 1)
    rows = lambda df: sorted(map(tuple, df.select("order_id", "processed", "processed_at").collect()),
                             key=repr)
    assert rows(res.ledger) == rows(spark.read.schema(schemas.LEDGER).parquet(rewritten))
    # Only the run's own marks were written: the four converted orders.
    assert spark.read.schema(schemas.LEDGER).parquet(log).count() == 4


def write_tables(spark, world, payloads):
    """The made-up tables as a tables folder with a written order store."""
    folder = world["tmp"] / "tables"
    for name, df in {"order_store": world["store"], "api_payloads": payloads, "fallback_rates": fallback(spark),
                     "order_ledger": spark.read.schema(schemas.LEDGER).parquet(world["ledger_path"]),
                     "converted_orders": spark.read.schema(schemas.CONVERTED).parquet(world["target_path"])}.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_next_run_continues_from_the_last_one(spark, world):
    from ledgerline.plans.transfer import TransferState, transfer_orders
    folder, path = write_tables(spark, world, rate_payloads(spark)), str(world["tmp"] / "state")

    def run(run_ts):
        return {r.order_id: r.inserted for r in transfer_orders(spark, folder, run_ts, state_path=path).collect()}

    assert run(RUN) == {uid(1): True, uid(2): True, uid(5): False, uid(6): False}
    assert run("2025-07-01 01:00:00") == {}
    # Reset by hand, without a time: pending again, but its target row stays.
    TransferState(spark, path).reset(spark.createDataFrame([(uid(2),)], "order_id string"))
    assert run("2025-07-01 02:00:00") == {uid(2): False}
    assert run("2025-07-01 03:00:00") == {}


def test_folding_the_ledger_log_changes_nothing(spark, tmp_path):
    from ledgerline.plans.transfer import TransferState, _append_marks
    start = spark.createDataFrame([(uid(1), True, T), (uid(2), None, None), (uid(3), False, None)], schemas.LEDGER)
    state = TransferState(spark, str(tmp_path / "state"))
    assert not state.fold_ledger(start, after_runs=1)

    def mark(n, hour):
        _append_marks(spark.createDataFrame([(uid(n),)], "order_id string"), state.ledger_log, True,
                      F.lit(f"2025-07-01 0{hour}:00:00"))

    mark(2, 1)
    mark(4, 2)
    state.reset(spark.createDataFrame([(uid(4),)], "order_id string"))
    before = sorted_rows(state.ledger(start))
    assert not state.fold_ledger(start, after_runs=4)
    # A fold that was stopped has no marker of a finished write, so it is not read.
    start.limit(1).write.parquet(f"{state.ledger_bases}/batch_id=3/attempt=stopped")
    (tmp_path / "state/ledger_bases/batch_id=3/attempt=stopped/_SUCCESS").unlink()
    assert sorted_rows(state.ledger(start)) == before
    assert state.fold_ledger(start, after_runs=3) and not state.fold_ledger(start, after_runs=1)
    folded = state.ledger(start.limit(0))  # the base holds the starting ledger too
    assert sorted_rows(folded) == before
    mark(4, 5)
    after = {r.order_id: r.processed for r in state.ledger(start).collect()}
    assert after == {uid(1): True, uid(2): True, uid(3): False, uid(4): True}
