"""Load landed order files into the order store as they arrive.

Each micro-batch applies the store's rules and tie rule to its own rows;
an order id stored by an earlier batch is not stored again and the later
row is quarantined as ``already_stored``.  Earlier batches' ids are found
with a semi join of the store against the batch's (small) id set, so the
store is scanned but never shuffled.
"""

from __future__ import annotations

import uuid
from typing import Callable

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerline import schemas
from ledgerline.operators import orders as order_ops
from ledgerline.operators.joins import broadcast_checked
from ledgerline.plans.context import RunFolder
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.session import join_path
from ledgerline.streaming.common import committed, read_batches, write_batch


def staged_in(spark: SparkSession, folder: str) -> Callable[[DataFrame], DataFrame]:
    """A stage function writing a batch's winners under a fresh subfolder of ``folder``.

    Each attempt of a batch gets its own subfolder, so a replayed batch never
    reads a half-written stage of an earlier attempt.
    """
    work = RunFolder(spark, "stream_ingest", join_path(folder, uuid.uuid4().hex))
    return lambda df: work.write(df, "winners", schemas.ORDERS)


def ingest_batch(spark: SparkSession, rows: DataFrame, stored: DataFrame,
                 stage: Callable[[DataFrame], DataFrame] | None = None):
    """Store rows and quarantine of one batch, given what earlier batches stored.

    ``stage`` writes a frame to the shared folder and returns it read back
    (see :func:`staged_in`).  The batch's winners pass through it, so the tie
    rule runs once although the store rows and two quarantine reasons use it.
    """
    valid = order_ops.valid_rows(rows.select(*ORDER_COLUMNS))
    winners = order_ops.one_row_per_order(valid)
    if stage is not None:
        winners = stage(winners)
    # The batch's row count bounds its id count; counting rows is a plain scan.
    batch_ids = broadcast_checked(winners.select("order_id"), known_rows=rows.count())
    seen = stored.select("order_id").join(batch_ids, "order_id", "left_semi").distinct()
    new = winners.join(seen, "order_id", "left_anti")
    late = (winners.join(seen, "order_id", "left_semi")
            .select(*ORDER_COLUMNS, F.array().cast("array<string>").alias("violations"),
                    F.lit("already_stored").alias("reason")))
    bad = (order_ops.with_violations(rows.select(*ORDER_COLUMNS))
           .filter(F.size("violations") > 0).withColumn("reason", F.lit("rule_violation")))
    w = winners.select("order_id", F.struct(*ORDER_COLUMNS[1:]).alias("_win"))
    lost = (valid.join(w, "order_id")
            .filter(~F.struct(*ORDER_COLUMNS[1:]).eqNullSafe(F.col("_win")))
            .select(*ORDER_COLUMNS, F.array().cast("array<string>").alias("violations"),
                    F.lit("duplicate_key").alias("reason")))
    quarantine = bad.unionByName(late.withColumn("amount", F.col("amount").cast("decimal(12,2)"))) \
        .unionByName(lost.withColumn("amount", F.col("amount").cast("decimal(12,2)")))
    return new, quarantine


def ingest_stream(spark: SparkSession, feed_path: str, store_path: str, checkpoint: str, *,
                  quarantine_path: str | None = None, max_files_per_trigger: int | None = None,
                  path_glob: str | None = None) -> DataStreamWriter:
    """A stream writer loading ``feed_path`` files into ``store_path`` batch by batch."""
    quarantine_path = quarantine_path or store_path.rstrip("/") + "_quarantine"
    reader = spark.readStream.schema(schemas.ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    src = reader.parquet(feed_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, store_path, batch_id):
            return
        stored = read_store(spark, store_path)
        stage = staged_in(spark, join_path(store_path.rstrip("/") + "_staging", f"batch_id={batch_id}"))
        new, quarantine = ingest_batch(spark, batch, stored, stage)
        if not committed(spark, quarantine_path, batch_id):
            write_batch(quarantine, quarantine_path, batch_id)
        write_batch(new, store_path, batch_id)

    return src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return read_batches(spark, store_path, schemas.ORDERS).select(*ORDER_COLUMNS)

