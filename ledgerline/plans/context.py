"""Shared inputs of the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.operators import orders as order_ops
from ledgerline.session import join_path, new_run_dir, path_exists
from ledgerline.sources.tables import read_order_feed, read_table, table_path

# Jobs never read the clock: the run time is a parameter, so a rerun with
# the same inputs gives the same result.  The default is the end of the
# first half of 2025, the period the order data covers.
DEFAULT_RUN_TS = "2025-07-01 00:00:00"
DEFAULT_BASE = "EUR"
# Name of the materialized order store inside a tables folder.
STORE_TABLE = "order_store"


class Tables:
    """Typed access to the tables of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def feed(self) -> DataFrame:
        return read_order_feed(self.spark, self.dir)

    @cached_property
    def store(self) -> DataFrame:
        """The order store: landed rows that pass the rules, one per order id.

        When the folder holds an ``order_store`` table (as ``ingest_orders``
        writes it with ``store_path``), that table is read; otherwise the store
        is derived from the landed feed.  A deployment ingests once and lets
        every later run read the store, since deriving it deduplicates the
        whole feed with a shuffle.
        """
        if self.has_written_store:
            return self.spark.read.schema(schemas.ORDERS).parquet(table_path(self.dir, STORE_TABLE))
        return order_ops.ingest_orders(self.feed)

    @cached_property
    def has_written_store(self) -> bool:
        """Whether the folder holds a written ``order_store`` table."""
        return path_exists(self.spark, table_path(self.dir, STORE_TABLE))

    @property
    def ledger(self) -> DataFrame:
        return self.read("order_ledger")

    @property
    def target(self) -> DataFrame:
        return self.read("converted_orders")

    @property
    def payloads(self) -> DataFrame:
        return self.read("api_payloads")

    @property
    def fallback(self) -> DataFrame:
        return self.read("fallback_rates")

    @property
    def shop_orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def transactions(self) -> DataFrame:
        return self.read("payment_transactions")

    @property
    def verifications(self) -> DataFrame:
        return self.read("verifications")

    @property
    def purchases(self) -> DataFrame:
        return self.read("purchases")


class RunFolder:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = path or new_run_dir(spark, job)

    def sub(self, name: str) -> str:
        return join_path(self.path, name)

    def write(self, df: DataFrame, name: str, schema=None, partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return it read back."""
        path = self.sub(name)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if schema is None:
            return self.spark.read.parquet(path)
        # Partition columns not in the schema are appended on read; keep the schema's.
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

