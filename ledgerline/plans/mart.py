"""Jobs of the purchases data mart."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.operators import mart, rates
from ledgerline.plans.context import DEFAULT_BASE, DEFAULT_RUN_TS, RunFolder, Tables


def _tables(t: Tables):
    return t.shop_orders, t.transactions, t.verifications, t.purchases


def purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order joined to its transactions and their verifications, columns prefixed."""
    t = Tables(spark, tables_dir)
    return mart.purchase_rows(t.shop_orders, t.transactions, t.verifications)


def new_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows whose order was never uploaded to the mart."""
    t = Tables(spark, tables_dir)
    return mart.new_purchases(*_tables(t))


def changed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows changed after some upload of their order."""
    t = Tables(spark, tables_dir)
    return mart.changed_purchases(*_tables(t))


def purchases_delta(spark: SparkSession, tables_dir: str, out: RunFolder | None = None) -> DataFrame:
    """The mart delta, written to a folder for the mart load and returned read back."""
    t = Tables(spark, tables_dir)
    out = out or RunFolder(spark, "purchases_delta")
    return out.write(mart.purchases_delta(*_tables(t)), "delta")


def purchases_delta_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order of the delta: reason and sizes, for planning the reload."""
    t = Tables(spark, tables_dir)
    return mart.purchases_delta_orders(*_tables(t))


def mart_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments-store rows that the purchase join drops, with the reason."""
    t = Tables(spark, tables_dir)
    return mart.mart_orphans(t.shop_orders, t.transactions, t.verifications)


def load_purchases_delta(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_RUN_TS,
                         out: RunFolder | None = None) -> DataFrame:
    """Merge the delta into the mart with upload time ``load_ts``; returns the new mart.

    The new mart is written to the run folder (the old one is an input and
    stays as it is); its ``load_id`` is one above the largest so far.
    """
    t = Tables(spark, tables_dir)
    out = out or RunFolder(spark, "load_purchases_delta")
    delta = out.write(mart.purchases_delta(*_tables(t)), "delta")
    last = t.purchases.agg(F.max("load_id").alias("m")).collect()[0]["m"]
    merged = mart.merge_delta_into_purchases(t.purchases, delta, load_ts, (last or 0) + 1)
    return out.write(merged, "purchases", schemas.PURCHASES)


def purchases_to_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded orders that the mart must drop, since the source has no purchase rows for them."""
    return mart.purchases_to_remove(*_tables(Tables(spark, tables_dir)))


def merchant_purchases_eur(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Monthly purchases per merchant, valued at the rates in force when they were placed."""
    t = Tables(spark, tables_dir)
    return mart.merchant_purchases_eur(
        t.shop_orders, t.transactions, t.verifications, rates.rebase_rates(rates.rate_snapshots(t.payloads), base),
        rates.fallback_rate_dimension(t.fallback, base))


def payment_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that their approved payments leave unpaid, pay short or pay twice."""
    t = Tables(spark, tables_dir)
    return mart.payment_differences(t.shop_orders, t.transactions)


def mart_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load of the purchases mart: how many orders it uploaded first and how many again."""
    t = Tables(spark, tables_dir)
    return mart.mart_load_history(t.purchases, t.shop_orders)
