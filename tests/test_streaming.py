import json
from datetime import datetime
from pathlib import Path

from ledgerline import schemas
from ledgerline.streaming import common, generate, ingest
from tests.helpers import feed, uid


def catalogue(spark):
    # A made-up catalogue response.
    body = json.dumps({"EUR": "Euro", "USD": "US Dollar", "GBP": "Pound"})
    return spark.createDataFrame([(1, "currencies.json", datetime(2025, 6, 30), 200, body)], schemas.API_PAYLOADS)


def test_generation_resumes_from_checkpoint(spark, tmp_path):
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    p = catalogue(spark)

    def once():
        common.run_once(generate.generate_stream(spark, p, store, ck, start_ts="2025-07-01 00:00:00",
                                                 rows_per_batch=200, seed=3))
    once()
    once()
    first = sorted(map(tuple, generate.read_generated(spark, store).collect()))
    once()   # a restart continues with the next batch number
    rows = generate.read_generated(spark, store).collect()
    assert len(rows) == 600 and len({r.order_id for r in rows}) == 600
    assert sorted({r.batch_id for r in rows}) == [0, 1, 2]
    assert {str(r.created_at) for r in rows if r.batch_id == 2} == {"2025-07-01 00:20:00"}
    assert sorted(t for t in map(tuple, rows) if t[-1] < 2) == first


def test_ingest_stream_skips_ids_stored_earlier(spark, tmp_path):
    t = "2025-06-01 00:00:00"
    first = feed(spark, [(uid(1), "a@x.example", t, 10, "EUR", "2025-06-02 00:00:00"),
                         (uid(2), "a@x.example", t, 10, "EUR", t)])
    src = tmp_path / "feed"
    first.write.parquet(str(src / "part1"))
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    common.run_once(ingest.ingest_stream(spark, str(src) + "/*", store, ck))
    later = feed(spark, [(uid(1).upper(), "b@x.example", t, 5, "EUR", "2025-06-01 00:00:00"),   # earlier, but late
                         (uid(3), "a@x.example", t, 10, "EUR", t), ("bad", "x", t, 1, "EUR", t)])
    later.write.parquet(str(src / "part2"))
    common.run_once(ingest.ingest_stream(spark, str(src) + "/*", store, ck))
    got = {r.order_id: r.customer_email for r in ingest.read_store(spark, store).collect()}
    assert got == {uid(1): "a@x.example", uid(2): "a@x.example", uid(3): "a@x.example"}
    q = {(r.order_id, r.reason) for r in
         spark.read.parquet(store + "_quarantine").collect()}
    assert (uid(1), "already_stored") in q
    assert ("bad", "rule_violation") in q
    common.run_once(ingest.ingest_stream(spark, str(src) + "/*", store, ck))   # nothing new: nothing changes
    assert ingest.read_store(spark, store).count() == 3


def test_transfer_stream_batches_restart_and_replay(spark, tmp_path):
    from ledgerline.streaming import transfer as stream_transfer
    # Made-up rate response and fallback table.
    body = json.dumps({"timestamp": 1751306400, "base": "USD", "rates": {"EUR": 0.8, "USD": 1}})
    payloads = spark.createDataFrame([(1, "latest.json", datetime(2025, 6, 30, 18), 200, body)],
                                     schemas.API_PAYLOADS)
    fb = spark.createDataFrame([("EUR", 1.0, datetime(2025, 3, 3))], schemas.FALLBACK_RATES)
    ledger = spark.createDataFrame([(uid(3), True, datetime(2025, 6, 1))], schemas.LEDGER)
    target = spark.createDataFrame([], schemas.CONVERTED)
    t = "2025-06-01 00:00:00"
    src = tmp_path / "feed"
    feed(spark, [(uid(1), "a@x.example", t, 10, "EUR", t), (uid(2), "a@x.example", t, 8, "USD", t),
                 (uid(3), "a@x.example", t, 8, "USD", t), (uid(4), "a@x.example", t, 8, "JPY", t)]
         ).write.parquet(str(src / "part1"))
    added = str(tmp_path / "target_added")

    def run(state_root, ck):
        state = stream_transfer.TransferStreamState(str(tmp_path / state_root))
        common.run_once(stream_transfer.transfer_stream(
            spark, str(src) + "/*", state=state, base_ledger=ledger,
            base_target=target,
            target_path=added, payloads=payloads, fallback=fb, checkpoint=str(tmp_path / ck),
            run_ts="2025-07-01 00:00:00"))
        return state

    state = run("state", "ck")
    got = {r.order_id: (str(r.amount_eur), r.inserted) for r in state.results(spark).collect()}
    assert got == {uid(1): ("10.00", True), uid(2): ("6.40", True)}   # 8 USD at 1.25 USD per EUR
    feed(spark, [(uid(1), "b@x.example", t, 99, "EUR", t), (uid(5), "a@x.example", t, 4, "EUR", t)]
         ).write.parquet(str(src / "part2"))
    state = run("state", "ck")
    got = {r.order_id: r.inserted for r in state.results(spark).collect()}
    assert got == {uid(1): True, uid(2): True, uid(5): True}      # the repeated id is not converted again
    before = sorted(map(tuple, stream_transfer.read_appended(spark, added).collect()))
    run("state", "ck")                                              # restart with nothing new
    run("state", "ck_fresh")                                        # replay every batch from scratch
    assert sorted(map(tuple, stream_transfer.read_appended(spark, added).collect())) == before
    marked = {r.order_id: r.processed for r in state.ledger(spark, ledger).collect()}
    assert marked == {uid(1): True, uid(2): True, uid(3): True, uid(5): True}
    rejected = {r.order_id for r in spark.read.parquet(state.rejected).collect()}
    assert rejected == {uid(4)}
    # Stopped after the target write: the second batch has neither marks nor output, and reports the same on replay.
    for folder in (state.ledger_log, state.output):
        for mark in Path(folder).glob("batch_id=1/attempt=*/_SUCCESS"):
            mark.unlink()
    for name in ("1", ".1.crc"):
        (tmp_path / "ck" / "commits" / name).unlink()
    run("state", "ck")
    assert {r.order_id: r.inserted for r in state.results(spark).collect()} == got
    assert sorted(map(tuple, stream_transfer.read_appended(spark, added).collect())) == before


def test_replay_ignores_rows_of_a_stopped_attempt(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = feed(spark, [(uid(1), "a@x.example", "2025-06-01 00:00:00", 10, "EUR", "2025-06-01 00:00:00")])
    common.write_batch(rows, root, 0)
    next((tmp_path / "store" / "batch_id=0").glob("attempt=*/_SUCCESS")).unlink()   # as if stopped before the commit
    assert not common.committed(spark, root, 0)
    assert common.read_batches(spark, root, rows.schema).count() == 0
    common.write_batch(rows, root, 0)
    common.write_batch(rows, root, 1)
    assert common.committed(spark, root, 0) and common.read_batches(spark, root, rows.schema).count() == 2
    assert common.read_batches(spark, root, rows.schema, before=1).count() == 1


def test_transfer_replay_after_the_ledger_was_marked(spark, tmp_path):
    from ledgerline.streaming.transfer import TransferStreamState
    state = TransferStreamState(str(tmp_path / "state"))
    base = spark.createDataFrame([], schemas.LEDGER)
    done = spark.createDataFrame([(uid(1), True, datetime(2025, 6, 1))], schemas.LEDGER)
    common.write_batch(done, state.ledger_log, 4)
    assert state.ledger(spark, base, before=4).count() == 0     # batch 4 itself finds its order pending
    assert state.ledger(spark, base, before=5).count() == 1
