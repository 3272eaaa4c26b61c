"""The order store laid out by order day.

Rows are range-partitioned on ``order_date`` before the write, so a day
with a third of all orders is split over several tasks instead of landing
in one, each task's rows are sorted by date, and every day gets its own
folder.  Readers filter on ``order_day`` as well as ``order_date``, so a
date-range read lists and opens only the matching day folders.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import ORDER_STORE_CLUSTERED

ROWS_PER_FILE = 5_000_000


def write_by_order_day(store: DataFrame, path: str, num_partitions: int | None = None) -> None:
    spark = store.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (store.withColumn("order_day", F.to_date("order_date"))
     .repartitionByRange(n, "order_date")
     .sortWithinPartitions("order_day", "order_date")
     .write.mode("errorifexists")
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("order_day")
     .parquet(path))


def read_by_order_day(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(ORDER_STORE_CLUSTERED)
            .option("basePath", path).parquet(path))


def read_order_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Orders with start <= order_date < end, reading only the day folders in range."""
    from ledgerline.operators.rates import _ts
    s, e = _ts(start), _ts(end)
    return (read_by_order_day(spark, path)
            .filter((F.col("order_day") >= F.to_date(s)) & (F.col("order_day") <= F.to_date(e)))
            .filter((F.col("order_date") >= s) & (F.col("order_date") < e)))
