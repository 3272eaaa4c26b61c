"""Append a fixed number of synthetic orders on every trigger.

The ``rate-micro-batch`` source numbers the rows of batch ``k`` from
``k * rows_per_batch`` and records progress in the checkpoint, so after a
stop the stream resumes with the next batch number; batch ``k`` is stamped
``start_ts + k * interval`` and a replayed batch rebuilds identical rows.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline import schemas
from ledgerline.operators import rates as rate_ops
from ledgerline.operators.generate import orders_from_rows
from ledgerline.streaming.common import committed, read_batches, trigger_time, write_batch

GENERATED = StructType(schemas.ORDERS.fields + [StructField("batch_id", LongType(), True)])


def generate_stream(spark: SparkSession, payloads: DataFrame, store_path: str, checkpoint: str, *,
                    start_ts, rows_per_batch: int = 1000, interval_minutes: int = 10, seed: int = 42,
                    max_days_ago: int = 30, num_partitions: int = 8) -> DataStreamWriter:
    """A stream writer that appends one generated batch per trigger to ``store_path``.

    Start it with ``trigger(processingTime=f"{interval_minutes} minutes")``
    for continuous generation, or with ``availableNow`` for one batch per
    start, as a scheduler would.
    """
    src = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", str(rows_per_batch))
           .option("numPartitions", str(num_partitions))
           .option("advanceMillisPerBatch", str(interval_minutes * 60_000))
           .load().select(F.col("value").alias("_row")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, store_path, batch_id):
            return
        ts = trigger_time(start_ts, batch_id, interval_minutes)
        # The codes come from one response body, so they are few.
        codes = [r["code"] for r in rate_ops.currency_catalogue(payloads, ts).select("code").collect()]
        rows = orders_from_rows(batch, "_row", codes, seed, rate_ops._ts(ts), max_days_ago)
        write_batch(rows, store_path, batch_id)   # batch_id is the folder's partition value

    return src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def read_generated(spark: SparkSession, store_path: str) -> DataFrame:
    return read_batches(spark, store_path, GENERATED).select(*[f.name for f in GENERATED.fields])
