"""Continuous transfer: convert orders as they land in the feed.

Per micro-batch: the batch's rows pass the store rules and tie rule, ids an
earlier batch already took are dropped, the rest are transferred exactly as
the scheduled transfer does (target first, then the ledger) with the rates
current for the batch.  The ledger is kept as the starting ledger plus an
append-only log of orders marked done per batch, so a batch writes only its
own rows instead of rewriting the whole ledger; the ledger at any point is
the log applied to the start with an anti join and a union.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerline import schemas
from ledgerline.operators.joins import broadcast_checked
from ledgerline.operators.ledger import apply_ledger_log
from ledgerline.operators.rates import _ts
from ledgerline.plans.context import DEFAULT_BASE, RunFolder
from ledgerline.plans.transfer import run_transfer
from ledgerline.session import join_path
from ledgerline.streaming.common import batch_dir, committed, read_batches, write_batch
from ledgerline.streaming.ingest import ingest_batch, read_store, staged_in

RESULT = StructType(schemas.CONVERTED.fields + [StructField("inserted", BooleanType(), True)])


class TransferStreamState:
    """Folders of a transfer stream under one root."""

    def __init__(self, root: str):
        self.root = root
        self.seen = join_path(root, "orders_seen")
        self.ledger_log = join_path(root, "ledger_log")
        self.output = join_path(root, "output")
        self.rejected = join_path(root, "rejected")
        self.quarantine = join_path(root, "ingest_quarantine")
        self.staging = join_path(root, "staging")

    def ledger(self, spark: SparkSession, base_ledger: DataFrame, before: int | None = None,
               ids: DataFrame | None = None) -> DataFrame:
        """The starting ledger with every logged batch applied, or those numbered below ``before``.

        With ``ids`` (order_id) both are cut down to these orders before they are combined.
        """
        log = read_batches(spark, self.ledger_log, schemas.LEDGER, before).select(*[f.name for f in schemas.LEDGER.fields])
        if ids is not None:
            base_ledger, log = (df.join(ids, "order_id", "left_semi") for df in (base_ledger, log))
        return apply_ledger_log(base_ledger, log)

    def results(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.output, RESULT).select(*[f.name for f in RESULT.fields])


def transfer_stream(spark: SparkSession, feed_path: str, *, state: TransferStreamState,
                    base_ledger: DataFrame, base_target: DataFrame, target_path: str,
                    payloads: DataFrame, fallback: DataFrame, checkpoint: str, run_ts=None,
                    base: str = DEFAULT_BASE, path_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """A stream writer transferring each batch of newly landed orders.

    ``base_target`` is the starting target.  Each batch adds its new rows to a
    folder of its own under ``target_path``, so a batch that is replayed finds
    the rows it has added before and reports them as inserted again.  ``run_ts`` fixes the run time
    of every batch; when omitted each batch uses its start time (UTC).
    """
    reader = spark.readStream.schema(schemas.ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    src = reader.parquet(feed_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, state.output, batch_id):
            return
        ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        if not committed(spark, state.seen, batch_id):
            stage = staged_in(spark, join_path(state.staging, f"batch_id={batch_id}", "ingest"))
            new, quarantine = ingest_batch(spark, batch, read_store(spark, state.seen), stage)
            if not committed(spark, state.quarantine, batch_id):
                write_batch(quarantine, state.quarantine, batch_id)
            write_batch(new, state.seen, batch_id)
        orders = read_store(spark, join_path(state.seen, f"batch_id={batch_id}"))

        def log_sink(spark_, ledger, done, run_ts_):
            if not committed(spark_, state.ledger_log, batch_id):
                rows = done.distinct().select("order_id", F.lit(True).alias("processed"),
                                              _ts(run_ts_).alias("processed_at"))
                write_batch(rows, state.ledger_log, batch_id)
            return state.ledger(spark_, base_ledger)

        def target_sink(new_rows):
            if not committed(spark, target_path, batch_id):
                write_batch(new_rows, target_path, batch_id)
            return read_appended(spark, batch_dir(target_path, batch_id))

        work = RunFolder(spark, "stream_transfer", join_path(state.staging, f"batch_id={batch_id}",
                                                             datetime.now().strftime("%Y%m%d%H%M%S%f")))
        # What is pending or in the target depends on earlier batches only: a replayed batch must not read its own rows.
        ledger = state.ledger(spark, base_ledger, batch_id, broadcast_checked(orders.select("order_id")))
        res = run_transfer(spark, store=orders, ledger=ledger,
                           target=base_target.unionByName(read_appended(spark, target_path, batch_id)),
                           payloads=payloads, fallback=fallback, run_ts=ts, target_sink=target_sink,
                           work=work, ledger_sink=log_sink, base=base)
        if res.n_rejected and not committed(spark, state.rejected, batch_id):
            write_batch(res.rejected, state.rejected, batch_id)
        write_batch(res.result.select(*[f.name for f in schemas.CONVERTED.fields], "inserted"),
                    state.output, batch_id)

    return src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def read_appended(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Target rows that batches have added under ``path``, or those of batches numbered below ``before``."""
    return read_batches(spark, path, schemas.CONVERTED, before).select(*schemas.CONVERTED_COLUMNS)
