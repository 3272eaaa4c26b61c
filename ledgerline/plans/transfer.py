"""The scheduled transfer and the queries around the ledger and target.

One transfer run:

1. resolves the run's rates (live snapshot fetched by ``run_ts``, else a
   usable fallback) and fails before writing anything if no usable live
   snapshot exists;
2. prices every pending order and stages the batch, which cuts lineage so
   both writes read the same rows;
3. appends the converted orders the target does not hold (first write
   wins; the new rows are staged before the append so the anti join never
   reads its own output);
4. writes the new ledger with every converted order marked done at
   ``run_ts``, including orders the target already held.

A stop between steps 3 and 4 leaves rows in the target that the ledger does
not mark; the next run finds them pending again, skips them in step 3 and
marks them in step 4, so nothing is duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline import schemas
from ledgerline.operators import convert, ledger as ledger_ops, rates as rate_ops, reports
from ledgerline.operators.joins import broadcast_checked
from ledgerline.operators.orders import apply_target_defaults
from ledgerline.operators.rates import _ts
from ledgerline.plans.context import DEFAULT_BASE, DEFAULT_RUN_TS, RunFolder, Tables
from ledgerline.session import join_path, path_exists
from ledgerline.sources.literal import literal_rows
from ledgerline.streaming.common import batch_dir, last_committed, read_batches, write_batch

# Runs whose marks are read beside the ledger before it is written anew.
FOLD_AFTER_RUNS = 24
# A log of ledger marks; runs are numbered from 1, and the highest number holds for an order.
LEDGER_LOG = StructType([*schemas.LEDGER.fields, StructField("run", LongType())])


def run_dimension(t: Tables, run_ts, base: str = DEFAULT_BASE) -> DataFrame:
    return rate_ops.run_rate_dimension(t.payloads, t.fallback, run_ts, base)


def priced_pending(t: Tables, run_ts, base: str = DEFAULT_BASE, keep=None) -> DataFrame:
    pend = ledger_ops.pending_orders(t.store, t.ledger)
    return convert.pending_orders_eur(pend, run_dimension(t, run_ts, base), keep=keep)


def to_target_rows(converted: DataFrame, run_ts) -> DataFrame:
    """Converted pending orders in target form, audit columns set to the run time."""
    rows = converted.select("order_id", "customer_email", "order_date", "original_amount",
                            "original_currency", "amount_eur", "exchange_rate", "rate_date")
    return apply_target_defaults(rows, _ts(run_ts)).select(*schemas.CONVERTED_COLUMNS)


class UnconvertibleOrders(Exception):
    """Raised in strict mode when some pending orders have no usable rate or overflow."""

    def __init__(self, message: str, rejected: DataFrame):
        super().__init__(message)
        self.rejected = rejected


@dataclass
class TransferResult:
    result: DataFrame          # one row per converted order: its target row and ``inserted``
    target_added: DataFrame    # rows this run appended to the target
    ledger: DataFrame          # the ledger after the run
    rejected: DataFrame        # quarantined pending orders, with reason
    n_pending: int
    n_attempted: int
    n_inserted: int
    n_rejected: int


def rewrite_ledger(ledger_path: str):
    """Ledger sink that writes the whole upserted ledger to a new folder."""
    def sink(spark: SparkSession, ledger: DataFrame, done: DataFrame, run_ts) -> DataFrame:
        ledger_ops.upsert_ledger(ledger, done, run_ts).write.mode("errorifexists").parquet(ledger_path)
        return spark.read.schema(schemas.LEDGER).parquet(ledger_path)
    return sink


def append_ledger_log(log_root: str):
    """Ledger sink that appends only the run's marks under ``log_root``.

    Each run writes its converted ids, processed TRUE at the run time, to a
    numbered folder; the ledger after the run is the starting ledger with
    the whole log applied (:func:`ledger_ops.apply_ledger_log`).  The write
    is as large as the run's batch, where :func:`rewrite_ledger` rewrites
    every ledger row on every run.
    """
    def sink(spark: SparkSession, ledger: DataFrame, done: DataFrame, run_ts) -> DataFrame:
        _append_marks(done, log_root, True, _ts(run_ts))
        return ledger_ops.apply_ledger_log(ledger, _read_log(spark, log_root), "run")
    return sink


def _read_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.schema(LEDGER_LOG).parquet(log_root)


def _append_marks(ids: DataFrame, log_root: str, processed: bool, at) -> None:
    """Write one row per order id to the next numbered folder of the log."""
    spark, last = ids.sparkSession, 0
    if path_exists(spark, log_root):
        last = _read_log(spark, log_root).agg(F.max("run")).first()[0] or 0
    (ids.select("order_id").distinct()
     .select("order_id", F.lit(processed).alias("processed"), at.cast("timestamp_ntz").alias("processed_at"))
     .write.mode("errorifexists").parquet(join_path(log_root, f"run={last + 1}")))


class TransferState:
    """What the transfers since a starting ledger and target have written, in one folder.

    Every run reads it and adds to it, so the next run continues where the
    last one ended, while the starting tables stay as they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.target_added = join_path(path, "target_added")
        self.ledger_log = join_path(path, "ledger_log")
        self.ledger_bases = join_path(path, "ledger_bases")

    def target(self, start: DataFrame) -> DataFrame:
        """The target ``start`` with the rows added since."""
        if not path_exists(self.spark, self.target_added):
            return start
        return start.unionByName(self.spark.read.schema(schemas.CONVERTED).parquet(self.target_added))

    def ledger(self, start: DataFrame) -> DataFrame:
        """The ledger ``start``, or the newest folded one, with all later marks applied."""
        if not path_exists(self.spark, self.ledger_log):
            return start
        log = _read_log(self.spark, self.ledger_log)
        if (folded := last_committed(self.spark, self.ledger_bases)) is not None:
            start = read_batches(self.spark, batch_dir(self.ledger_bases, folded), schemas.LEDGER)
            start, log = start.select(*schemas.LEDGER.fieldNames()), log.filter(F.col("run") > folded)
        return ledger_ops.apply_ledger_log(start, log, "run")

    def fold_ledger(self, start: DataFrame, after_runs: int = FOLD_AFTER_RUNS) -> bool:
        """Write the ledger as a new base once ``after_runs`` runs have marked orders since the last one.

        Later runs read the base and only the marks after it.  The base counts
        from the moment it is fully written, so a stopped fold changes nothing.
        """
        if not path_exists(self.spark, self.ledger_log):
            return False
        last = _read_log(self.spark, self.ledger_log).agg(F.max("run")).first()[0] or 0
        if last - (last_committed(self.spark, self.ledger_bases) or 0) < after_runs:
            return False
        write_batch(self.ledger(start), self.ledger_bases, last)
        return True

    def reset(self, ids: DataFrame) -> None:
        """Make orders (order_id) pending again, for the next run to mark; their target rows stay."""
        _append_marks(ids, self.ledger_log, False, F.lit(None))


def append_target(target_path: str) -> Callable[[DataFrame], DataFrame]:
    """Target sink that appends a run's new rows to a folder."""
    def sink(new_rows: DataFrame) -> DataFrame:
        new_rows.write.mode("append").parquet(target_path)
        return new_rows
    return sink


def run_transfer(spark: SparkSession, *, store: DataFrame, ledger: DataFrame, target: DataFrame,
                 payloads: DataFrame, fallback: DataFrame, run_ts, work: RunFolder,
                 target_path: str | None = None, target_sink: Callable[[DataFrame], DataFrame] | None = None,
                 ledger_path: str | None = None, ledger_sink=None,
                 base: str = DEFAULT_BASE, stop_after_target: bool = False,
                 on_invalid: str = "quarantine") -> TransferResult:
    """Run one transfer; see the module docstring for the steps.

    ``target`` is the current target and ``target_path`` the folder new rows
    are appended to (normally the folder ``target`` is read from);
    ``target_sink(new_rows)`` stores them elsewhere and returns them as stored.  The new
    ledger goes to ``ledger_path`` (never over the ledger being read), or
    through ``ledger_sink(spark, ledger, done_ids, run_ts)``, which returns
    the ledger after the run.  ``stop_after_target`` ends the run after the
    target write, as a crash between the writes would.

    ``on_invalid`` decides what happens to pending orders that cannot be
    converted: ``"quarantine"`` writes them aside and leaves them pending;
    ``"error"`` raises :class:`UnconvertibleOrders` before the target or
    ledger is touched.
    """
    if on_invalid not in ("quarantine", "error"):
        raise ValueError("on_invalid must be 'quarantine' or 'error'")
    if ledger_sink is None:
        if ledger_path is None:
            raise ValueError("give ledger_path or ledger_sink")
        ledger_sink = rewrite_ledger(ledger_path)
    if target_sink is None:
        if target_path is None:
            raise ValueError("give target_path or target_sink")
        target_sink = append_target(target_path)
    dim = rate_ops.run_rate_dimension(payloads, fallback, run_ts, base)   # may raise: nothing written yet
    pend = ledger_ops.pending_orders(store, ledger)
    priced = convert.pending_orders_eur(pend, dim, keep=["created_at"])
    # The run's counts are gathered while the batch is written, not by another job.
    seen = Observation("transfer_batch")
    batch = work.write(priced.observe(seen, F.count(F.lit(1)).alias("n"),
                                      F.sum(F.col("reject_reason").isNull().cast("long")).alias("ok")),
                       "batch")
    counts = seen.get
    n_pending, n_attempted = int(counts["n"]), int(counts["ok"] or 0)
    rejected = batch.filter(F.col("reject_reason").isNotNull()).select(
        "order_id", "original_currency", "original_amount", "reject_reason")
    if on_invalid == "error" and n_pending > n_attempted:
        raise UnconvertibleOrders(f"{n_pending - n_attempted} pending orders cannot be converted", rejected)
    if n_pending - n_attempted:
        rejected = work.write(rejected, "rejected")
    converted = batch.filter(F.col("reject_reason").isNull())
    empty_target = literal_rows(spark, schemas.CONVERTED, [])
    if n_attempted == 0:
        _report(spark, work, run_ts, n_pending, 0, 0)
        result = empty_target.withColumn("inserted", F.lit(True))
        return TransferResult(result, empty_target, ledger, rejected, n_pending, 0, 0, n_pending)

    incoming = to_target_rows(converted, run_ts)
    added = Observation("transfer_new_rows")
    new_rows = work.write(ledger_ops.rows_to_insert(target, incoming, n_incoming=n_attempted)
                          .observe(added, F.count(F.lit(1)).alias("n")), "new_rows", schemas.CONVERTED)
    n_inserted = int(added.get["n"])
    if n_inserted:
        new_rows = target_sink(new_rows)
    _report(spark, work, run_ts, n_pending, n_attempted, n_inserted)
    if stop_after_target:
        return TransferResult(empty_target.withColumn("inserted", F.lit(True)), new_rows, ledger,
                              rejected, n_pending, n_attempted, n_inserted, n_pending - n_attempted)

    new_ledger = ledger_sink(spark, ledger, converted.select("order_id"), run_ts)

    ids = broadcast_checked(converted.select("order_id"), known_rows=n_attempted)
    kept = (target.select(*schemas.CONVERTED_COLUMNS).join(ids, "order_id", "left_semi")
            .join(new_rows.select("order_id"), "order_id", "left_anti")
            .withColumn("inserted", F.lit(False)))
    result = kept.unionByName(new_rows.withColumn("inserted", F.lit(True)))
    return TransferResult(result, new_rows, new_ledger, rejected, n_pending, n_attempted,
                          n_inserted, n_pending - n_attempted)


def _report(spark: SparkSession, work: RunFolder, run_ts, n_pending: int, n_attempted: int,
            n_inserted: int) -> None:
    """Write the run's counts (one row) beside its staging tables."""
    row = [(str(run_ts), n_pending, n_attempted, n_inserted, n_pending - n_attempted)]
    work.write(literal_rows(spark, "run_ts string, n_pending bigint, n_attempted bigint, "
                                   "n_inserted bigint, n_rejected bigint", row), "report")


# ------------------------------------------------------------------ jobs

def transfer_orders(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                    base: str = DEFAULT_BASE, state_path: str | None = None) -> DataFrame:
    """The scheduled transfer over a tables folder.

    The folder's tables are inputs.  The appended target rows and ledger marks
    go to ``state_path``, where the next run with the same path finds them
    (:class:`TransferState`); without it, to a fresh run folder.
    """
    t = Tables(spark, tables_dir)
    work = RunFolder(spark, "transfer_orders")
    state = TransferState(spark, state_path or work.path)
    res = run_transfer(spark, store=t.store, ledger=state.ledger(t.ledger), target=state.target(t.target),
                       payloads=t.payloads, fallback=t.fallback, run_ts=run_ts, target_path=state.target_added,
                       ledger_sink=append_ledger_log(state.ledger_log), work=work, base=base)
    if state_path:
        state.fold_ledger(t.ledger)
    return res.result


def orders_with_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order beside its ledger state."""
    t = Tables(spark, tables_dir)
    return ledger_ops.orders_with_ledger(t.store, t.ledger)


def pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the next transfer will pick up."""
    t = Tables(spark, tables_dir)
    return ledger_ops.pending_orders(t.store, t.ledger)


def pending_orders_eur(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                       base: str = DEFAULT_BASE) -> DataFrame:
    """Every pending order with its EUR value at the run's rates, or why it cannot be converted."""
    return priced_pending(Tables(spark, tables_dir), run_ts, base)


def convert_amount(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                   base: str = DEFAULT_BASE) -> DataFrame:
    """Every stored order, pending or not, converted at the run's resolved rate."""
    t = Tables(spark, tables_dir)
    return convert.convert_amount(t.store, run_dimension(t, run_ts, base))


def rejected_orders(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                    base: str = DEFAULT_BASE) -> DataFrame:
    """The transfer's quarantine with the live and fallback rates of each currency."""
    t = Tables(spark, tables_dir)
    priced = priced_pending(t, run_ts, base)
    live = rate_ops.live_rate_table(t.payloads, run_ts, base)
    return convert.rejected_orders(priced, live, rate_ops.fallback_rate_dimension(t.fallback, base))


def backlog_by_currency(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                        base: str = DEFAULT_BASE) -> DataFrame:
    """Transfer backlog per currency."""
    return reports.backlog_by_currency(priced_pending(Tables(spark, tables_dir), run_ts, base,
                                                      keep=["created_at"]))


def pending_age_buckets(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Pending orders per currency and age, to see whether the backlog drains."""
    t = Tables(spark, tables_dir)
    return reports.pending_age_buckets(ledger_ops.pending_orders(t.store, t.ledger), run_ts)


def unconvertible_currencies(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                             base: str = DEFAULT_BASE) -> DataFrame:
    """Currencies that no rate converts at the run time, with the orders they block."""
    t = Tables(spark, tables_dir)
    flags = (ledger_ops.orders_with_ledger(t.store, t.ledger)
             .withColumn("pending", ~F.col("has_ledger_row") | (F.col("processed") == F.lit(False)))
             .withColumn("pending", F.coalesce(F.col("pending"), F.lit(False))))
    return reports.unconvertible_currencies(t.store, flags, run_dimension(t, run_ts, base), t.fallback)


def batch_counts(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                 base: str = DEFAULT_BASE) -> DataFrame:
    """The counts a transfer run at ``run_ts`` reports, computed without writing."""
    t = Tables(spark, tables_dir)
    return reports.batch_counts(priced_pending(t, run_ts, base), t.target)


def insert_if_absent(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                     base: str = DEFAULT_BASE) -> DataFrame:
    """The target after inserting the run's converted orders it does not hold."""
    t = Tables(spark, tables_dir)
    work = RunFolder(spark, "insert_if_absent")
    converted = priced_pending(t, run_ts, base).filter(F.col("reject_reason").isNull())
    incoming = work.write(to_target_rows(converted, run_ts), "incoming", schemas.CONVERTED)
    added = work.write(ledger_ops.rows_to_insert(t.target, incoming), "target_added", schemas.CONVERTED)
    counts = [(incoming.count(), added.count())]
    work.write(literal_rows(spark, "rows_attempted bigint, rows_inserted bigint", counts), "report")
    return (t.target.select(*schemas.CONVERTED_COLUMNS).withColumn("inserted_now", F.lit(False))
            .unionByName(added.withColumn("inserted_now", F.lit(True))))


def upsert_ledger(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                  base: str = DEFAULT_BASE) -> DataFrame:
    """The ledger after marking the run's converted orders done, written as a new table."""
    t = Tables(spark, tables_dir)
    work = RunFolder(spark, "upsert_ledger")
    done = work.write(priced_pending(t, run_ts, base).filter(F.col("reject_reason").isNull())
                      .select("order_id"), "done_ids")
    return work.write(ledger_ops.upsert_ledger(t.ledger, done, run_ts), "ledger", schemas.LEDGER)


def reconcile_ledger_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose ledger state and target presence disagree."""
    t = Tables(spark, tables_dir)
    return ledger_ops.reconcile_ledger_target(t.store, t.ledger, t.target)


def ledger_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and ledger rows by processing state."""
    t = Tables(spark, tables_dir)
    return ledger_ops.ledger_status_summary(t.store, t.ledger)


def ledger_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transfer run hour in the ledger: orders marked done and how many the target holds."""
    t = Tables(spark, tables_dir)
    return ledger_ops.ledger_run_history(t.ledger, t.target)


def asof_rate_conversion(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Every stored order converted at the rate in force at its order date."""
    t = Tables(spark, tables_dir)
    rebased = rate_ops.rebase_rates(rate_ops.rate_snapshots(t.payloads), base)
    return convert.asof_rate_conversion(t.store, rebased, rate_ops.fallback_rate_dimension(t.fallback, base))
