"""Stream jobs run over a tables folder until the data there is processed.

Each job starts its stream with an ``availableNow`` trigger, which processes
what has landed and stops, the way a scheduler runs a recurring stream; the
same writers run continuously with a ``processingTime`` trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.context import DEFAULT_BASE, DEFAULT_RUN_TS, RunFolder, Tables
from ledgerline.sources.tables import table_path
from ledgerline.streaming import common, generate, ingest, rates, transfer


def _stream_source(spark: SparkSession, tables_dir: str, name: str):
    """(path, glob) to stream one table of a tables folder from."""
    path = table_path(tables_dir, name)
    fs, p = common.fs_and_path(spark, path)
    if fs.isDirectory(p):
        return path, None
    return tables_dir, f"{name}.parquet"


def stream_generate(spark: SparkSession, tables_dir: str, batches: int = 3, rows_per_batch: int = 1000,
                    start_ts=DEFAULT_RUN_TS, seed: int = 42, max_days_ago: int = 30) -> DataFrame:
    """Run ``batches`` generation triggers (10 minutes apart) and return the store with batch ids."""
    work = RunFolder(spark, "stream_generate")
    store = work.sub("order_store")
    ck = work.sub("checkpoint")
    payloads = Tables(spark, tables_dir).payloads
    for _ in range(batches):
        common.run_once(generate.generate_stream(spark, payloads, store, ck, start_ts=start_ts,
                                                 rows_per_batch=rows_per_batch, seed=seed,
                                                 max_days_ago=max_days_ago))
    return generate.read_generated(spark, store)


def stream_ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feed into an order store and return the store."""
    work = RunFolder(spark, "stream_ingest_orders")
    path, glob = _stream_source(spark, tables_dir, "order_feed")
    store = work.sub("order_store")
    common.run_once(ingest.ingest_stream(spark, path, store, work.sub("checkpoint"), path_glob=glob))
    return ingest.read_store(spark, store)


def stream_rate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed responses into the long rate table and return it."""
    work = RunFolder(spark, "stream_rate_snapshots")
    path, glob = _stream_source(spark, tables_dir, "api_payloads")
    out = work.sub("rates")
    common.run_once(rates.rate_snapshot_stream(spark, path, out, work.sub("checkpoint"), path_glob=glob))
    return rates.read_rates(spark, out)


def stream_transfer(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                    base: str = DEFAULT_BASE) -> DataFrame:
    """Stream the landed feed through the transfer and return the converted orders."""
    t = Tables(spark, tables_dir)
    work = RunFolder(spark, "stream_transfer")
    state = transfer.TransferStreamState(work.sub("state"))
    path, glob = _stream_source(spark, tables_dir, "order_feed")
    common.run_once(transfer.transfer_stream(
        spark, path, state=state, base_ledger=t.ledger,
        base_target=t.target, target_path=work.sub("target_added"), payloads=t.payloads, fallback=t.fallback,
        checkpoint=work.sub("checkpoint"), run_ts=run_ts, base=base, path_glob=glob))
    return state.results(spark)


