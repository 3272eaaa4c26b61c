"""Repair jobs of the EUR target: corrections, lost rows and a full replay."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.operators import history, rates
from ledgerline.plans.context import DEFAULT_BASE, DEFAULT_RUN_TS, RunFolder, Tables
from ledgerline.plans.transfer import to_target_rows
from ledgerline.session import path_exists

FIRST_RUN = "2025-01-01 00:00:00"


def _run_rates(t: Tables, work: RunFolder, base: str) -> DataFrame:
    return work.write(history.run_rate_history(t.payloads, rates.fallback_rate_dimension(t.fallback, base), base), "rates")


def correct_fallback_conversions(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Correction entries for target rows converted at a fallback rate; the target stays as it is."""
    t = Tables(spark, tables_dir)
    quotes = history.quote_history(rates.rebase_rates(rates.rate_snapshots(t.payloads), base))
    quotes = RunFolder(spark, "correct_fallback_conversions").write(quotes, "quotes")
    return history.correct_fallback_conversions(t.target, t.fallback, quotes)


def restore_lost_conversions(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS, base: str = DEFAULT_BASE,
                             target_path: str | None = None) -> DataFrame:
    """Orders marked done whose target row is lost, converted again.

    Converted ones are appended to ``target_path``, by default a folder of the
    run; the others are written to its quarantine.
    """
    t = Tables(spark, tables_dir)
    work = RunFolder(spark, "restore_lost_conversions")
    found = work.write(history.restore_lost_conversions(t.store, t.ledger, t.target, _run_rates(t, work, base)), "lost")
    restored = to_target_rows(found.where("reject_reason is null"), run_ts)
    restored.write.mode("append").parquet(target_path or work.sub("target_added"))
    work.write(found.where("reject_reason is not null"), "rejected")
    return found


def replay_transfers(spark: SparkSession, tables_dir: str, first_run=FIRST_RUN, last_run=DEFAULT_RUN_TS,
                     untimed: bool = True, state: RunFolder | None = None, base: str = DEFAULT_BASE) -> DataFrame:
    """Rebuild the EUR target and the ledger by replaying every hourly run; returns the target.

    Both are written to ``state``, the target first.  A call with the state of
    an earlier one goes on from there: give it the hours that follow, and leave
    ``untimed`` (orders without a landing time) to the last call.
    """
    t = Tables(spark, tables_dir)
    work = RunFolder(spark, "replay_transfers")
    state = state or RunFolder(spark, "replayed")

    def stored(name: str, schema) -> DataFrame | None:
        return spark.read.schema(schema).parquet(state.sub(name)) if path_exists(spark, state.sub(name)) else None

    target, store = stored("target", schemas.CONVERTED), t.store
    if target is not None:
        store = store.join(target.select("order_id"), "order_id", "left_anti")
    tried = work.write(history.replay_transfers(store, _run_rates(t, work, base), first_run, last_run, untimed), "tried")
    work.write(tried.where("reject_reason is not null").select("order_id", "amount", "currency", "reject_reason"), "rejected")
    tried.where("reject_reason is null").select(
        "order_id", "customer_email", "order_date", F.col("amount").alias("original_amount"),
        F.col("currency").alias("original_currency"), "amount_eur", "exchange_rate", "rate_date",
        F.col("run_ts").alias("created_at"), F.col("run_ts").alias("transferred_at")
    ).write.mode("append").parquet(state.sub("target"))
    # Marks follow from the target, so those that a stopped call did not write are made up for.
    target, ledger = stored("target", schemas.CONVERTED), stored("ledger", schemas.LEDGER)
    marks = target.select("order_id", F.lit(True).alias("processed"), F.col("transferred_at").alias("processed_at"))
    if ledger is not None:
        marks = work.write(marks.join(ledger.select("order_id"), "order_id", "left_anti"), "marks", schemas.LEDGER)
    marks.write.mode("append").parquet(state.sub("ledger"))
    return target
