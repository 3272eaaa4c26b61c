"""Keep the long rate table current as rate-service responses land.

Each micro-batch applies the snapshot rules to its own responses; a rate
timestamp already stored by an earlier batch adds no rows, even when the
new response was fetched earlier than the stored representative.
"""

from __future__ import annotations

import uuid

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerline import schemas
from ledgerline.operators import rates as rate_ops
from ledgerline.operators.joins import broadcast_checked
from ledgerline.plans.context import RunFolder
from ledgerline.session import join_path
from ledgerline.streaming.common import committed, read_batches, write_batch

RATE_COLUMNS = [f.name for f in schemas.RATE_SNAPSHOTS.fields]


def snapshot_batch(payloads: DataFrame, stored_ts: DataFrame, stage=None):
    """New long-table rows and quarantine of one batch of responses.

    ``stage`` (see :func:`rate_ops.rate_snapshots_with_quarantine`) lets the
    new rows, the already-stored check and the quarantine share one parse.
    """
    res = rate_ops.rate_snapshots_with_quarantine(payloads, stage)
    stored = broadcast_checked(stored_ts)
    fresh = res.rates.join(stored, "snapshot_ts", "left_anti")
    already = (res.rates.join(stored, "snapshot_ts", "left_semi")
               .select("payload_id").distinct()
               .join(payloads.select("payload_id", "fetched_at", "http_status"), "payload_id")
               .select("payload_id", "fetched_at", "http_status", F.lit("snapshot_already_stored").alias("problem")))
    return fresh.select(*RATE_COLUMNS), res.quarantine.unionByName(already)


def rate_snapshot_stream(spark: SparkSession, payloads_path: str, rates_path: str, checkpoint: str, *,
                         quarantine_path: str | None = None, max_files_per_trigger: int | None = None,
                         path_glob: str | None = None) -> DataStreamWriter:
    quarantine_path = quarantine_path or rates_path.rstrip("/") + "_quarantine"
    reader = spark.readStream.schema(schemas.API_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    src = reader.parquet(payloads_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, rates_path, batch_id):
            return
        # Stored snapshot times: one row per snapshot of feed history, small.
        stored_ts = read_rates(spark, rates_path).select("snapshot_ts").distinct()
        work = RunFolder(spark, "stream_rate_snapshots",
                         join_path(rates_path.rstrip("/") + "_staging", f"batch_id={batch_id}", uuid.uuid4().hex))
        fresh, quarantine = snapshot_batch(batch, stored_ts, stage=lambda df: work.write(df, "parsed"))
        if not committed(spark, quarantine_path, batch_id):
            write_batch(quarantine, quarantine_path, batch_id)
        write_batch(fresh, rates_path, batch_id)

    return src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def read_rates(spark: SparkSession, rates_path: str) -> DataFrame:
    return read_batches(spark, rates_path, schemas.RATE_SNAPSHOTS).select(*RATE_COLUMNS)
