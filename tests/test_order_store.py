"""The order store kept current by ingests.  All landed rows are made up for the tests."""

import random

import pyspark.sql.functions as F
import pytest

from ledgerline.operators import orders as order_ops
from ledgerline.plans.order_store import OrderStore, ingest_daily_batches
from ledgerline.schemas import ORDER_COLUMNS
from tests.helpers import feed, sorted_rows, uid

T = "2025-06-0{} 00:00:00"


def landed_rows(n=300, seed=3):
    """Rows with repeated ids, exact copies, broken rules and NULL landing times."""
    rng = random.Random(seed)
    rows = [(uid(rng.randrange(120)) if rng.random() < .95 else "broken", rng.choice(["a@x.example", "b@x.example"]),
             T.format(1), rng.randrange(1, 4), "EUR", T.format(rng.randrange(1, 8)) if rng.random() < .9 else None)
            for _ in range(n)]
    return [(r[0].upper() if rng.random() < .1 else r[0], *r[1:]) for r in rows]


def write_batches(spark, path, batches):
    for i, rows in enumerate(batches):
        feed(spark, rows).coalesce(1).write.parquet(f"{path}/batch-{i}")
    return [f"{path}/batch-{i}" for i in range(len(batches))]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_ingests_in_any_order_equal_one_full_ingest(spark, tmp_path, order):
    rows = landed_rows()
    folders = write_batches(spark, tmp_path / "landed", [rows[i::4] for i in range(4)])
    store = OrderStore(spark, str(tmp_path / "store"), base_after=3)
    for i in order:
        assert store.ingest_files(folders[i])
        assert not store.ingest_files(folders[i])
    again = OrderStore(spark, str(tmp_path / "store"))
    assert sorted_rows(again.orders()) == sorted_rows(order_ops.ingest_orders(feed(spark, rows)))
    assert [e["is_base"] for e in again.entries] == [False, False, False, True, False]
    counts = [e for e in again.entries if not e["is_base"]]
    assert sum(e["n_read"] for e in counts) == len(rows)
    assert sum(e["n_added"] for e in counts) == again.orders().count()
    # Each landed row is either stored or left out with a reason.
    assert again.quarantine().count() + again.orders().count() == len(rows)


def test_only_new_files_of_a_folder_are_read(spark, tmp_path):
    path, store = tmp_path / "landed", OrderStore(spark, str(tmp_path / "store"))
    feed(spark, [(uid(1), "a@x.example", T.format(1), 1, "EUR", T.format(2))]).write.parquet(str(path))
    assert store.ingest_files(str(path))
    feed(spark, [(uid(2), "a@x.example", T.format(1), 1, "EUR", T.format(3)),
                 (uid(1), "b@x.example", T.format(1), 1, "EUR", T.format(1))]).coalesce(1).write.mode("append").parquet(str(path))
    assert store.ingest_files(str(path)) and not store.ingest_files(str(path))
    assert [e["n_read"] for e in store.entries] == [1, 2]
    assert sorted_rows(store.orders(), "order_id", "customer_email") == [(uid(1), "b@x.example"), (uid(2), "a@x.example")]
    assert [r["reason"] for r in store.quarantine().collect()] == ["superseded"]


def test_a_stopped_ingest_leaves_nothing_behind(spark, tmp_path, monkeypatch):
    folders = write_batches(spark, tmp_path / "landed", [landed_rows(40), landed_rows(40, seed=4)])
    store = OrderStore(spark, str(tmp_path / "store"))
    store.ingest_files(folders[0])
    before = sorted_rows(store.orders())
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(store, "_finish", stop)
        store.ingest_files(folders[1])
    store = OrderStore(spark, str(tmp_path / "store"))
    assert sorted_rows(store.orders()) == before
    assert store.ingest_files(folders[1])
    assert sorted_rows(store.orders()) == sorted_rows(order_ops.ingest_orders(feed(spark, landed_rows(40) + landed_rows(40, seed=4))))


def test_looking_up_ids_opens_only_their_parts(spark, tmp_path):
    rows = [(f"{i % 16:x}" + uid(i)[1:], "a@x.example", T.format(1), 1, "EUR", T.format(2)) for i in range(64)]
    store = OrderStore(spark, str(tmp_path / "store"), base_after=1)
    store.ingest_files(write_batches(spark, tmp_path / "landed", [rows])[0])
    ids = feed(spark, rows[:1]).filter(F.col("order_id").startswith("0")).select("order_id")
    found = store.orders(F.broadcast(ids))
    assert [r["order_id"] for r in found.collect()] == [rows[0][0]]
    assert "dynamicpruning" in found._jdf.queryExecution().toString()


def test_daily_batches(spark, tmp_path):
    rows = landed_rows()
    feed(spark, rows).coalesce(2).write.parquet(str(tmp_path / "order_feed.parquet"))
    path = str(tmp_path / "store")
    found = {r["batch_day"] and r["batch_day"].day: r for r in ingest_daily_batches(spark, str(tmp_path), path).collect()}
    seen = set()
    for day in (*range(1, 8), None):
        batch = [r for r in rows if r[5] == (day and T.format(day))]
        valid = [r[0].lower() for r in batch if r[0].lower() != "broken"]
        added = len(set(valid) - seen)
        seen.update(valid)
        assert tuple(found[day])[1:] == (len(batch), len(batch) - len(valid), added, len(valid) - added)
    store = OrderStore(spark, path)
    assert sorted_rows(store.orders()) == sorted_rows(order_ops.ingest_orders(feed(spark, rows).select(*ORDER_COLUMNS)))
    assert sorted_rows(ingest_daily_batches(spark, str(tmp_path), path)) == sorted(map(tuple, found.values()), key=lambda t: (t[0] is None, str(t[0])))
    assert len(OrderStore(spark, path).entries) == len(store.entries)


def test_an_ingest_looks_up_stored_orders_once(spark, tmp_path, monkeypatch):
    rows = [(uid(i), "a@x.example", T.format(1), 1, "EUR", T.format(2)) for i in range(20)]
    folders = write_batches(spark, tmp_path / "landed", [rows, rows])
    store, looked_up = OrderStore(spark, str(tmp_path / "store")), spark.sparkContext.accumulator(0)
    store.ingest_files(folders[0])

    def count(_):
        looked_up.add(1)
        return True

    # Spark would also apply a deterministic filter to the ids that are looked up.
    counted = F.udf(count, "boolean").asNondeterministic()

    orders = store.orders
    monkeypatch.setattr(store, "orders", lambda ids: orders(ids).where(counted("order_id")))
    store.ingest_files(folders[1])
    assert looked_up.value == len(rows)
    assert (store.entries[-1]["n_added"], store.entries[-1]["n_repeated"]) == (0, len(rows))
