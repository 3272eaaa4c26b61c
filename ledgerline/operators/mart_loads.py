"""Loads of the purchases mart at every midnight, worked out for any number of nights at once.

A load sees a purchase row once all its times have passed, and each row is only
ever due at the first load that sees it: later loads either hold it or find its
order uploaded after the row's last update.  So the loads of many nights need one
pass: an order's nights are folded in order, carrying its upload time along.
"""

from __future__ import annotations

from datetime import date, datetime

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from ledgerline.operators.joins import broadcast_checked
from ledgerline.operators.rates import _ts

_NIGHTS = "array<struct<load_ts:timestamp_ntz,before:timestamp_ntz>>"


def midnight_after(ts: Column) -> Column:
    """The midnight at or after a zoneless timestamp."""
    return F.date_add(F.to_date(ts - F.expr("INTERVAL '0.000001' SECOND")), 1).cast("timestamp_ntz")


def _touched(orders: DataFrame, transactions: DataFrame, verifications: DataFrame, since: datetime):
    """The source tables without the orders that have no time after ``since``."""
    updated = F.col("updated_at") > _ts(since)
    late = updated | (F.col("created_at") > _ts(since))
    checked = verifications.where(updated).select(F.col("transaction_id").alias("id")).distinct()
    ids = (orders.where(late).select("id")
           .unionByName(transactions.where(late).select(F.col("order_id").alias("id")))
           .unionByName(transactions.join(broadcast_checked(checked), "id", "left_semi").select(F.col("order_id").alias("id")))
           .distinct())
    ids = broadcast_checked(ids)
    return (orders.join(ids, "id", "left_semi"),
            transactions.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi"), verifications)


def seen_rows(orders: DataFrame, transactions: DataFrame, verifications: DataFrame, first: date,
              since: datetime | None = None) -> DataFrame:
    """Keys of the purchase rows that loads after ``since`` see first, with that load and the row's last update.

    The loads start at midnight of the day ``first``.  A row without any time is seen by the first load.
    """
    if since is not None:
        orders, transactions, verifications = _touched(orders, transactions, verifications, since)
    o = orders.select(F.col("id").alias("orders_id"), F.col("created_at").alias("_oc"), F.col("updated_at").alias("_ou"))
    t = transactions.select(F.col("id").alias("transactions_id"), F.col("order_id").alias("orders_id"),
                            F.col("created_at").alias("_tc"), F.col("updated_at").alias("_tu"))
    v = verifications.select(F.col("id").alias("verification_id"), F.col("transaction_id").alias("transactions_id"),
                             F.col("updated_at").alias("_vu"))
    start = _ts(first)
    rows = (v.join(t, "transactions_id").join(o, "orders_id")
            .select("orders_id", "transactions_id", "verification_id", F.greatest("_ou", "_tu", "_vu").alias("last_update"),
                    F.greatest(start, midnight_after(F.greatest("_oc", "_ou", "_tc", "_tu", "_vu"))).alias("load_ts")))
    return rows if since is None else rows.where(F.col("load_ts") > _ts(since))


def due_rows(seen: DataFrame, uploads: DataFrame) -> DataFrame:
    """The rows of ``seen`` that their load uploads, with ``reason`` 'new' or 'changed'.

    ``uploads`` (order_id, uploaded_at) holds the upload time of each order
    before these loads.  An order's fold holds one entry for each night that
    sees rows of it, however many rows it has.
    """
    nights = (seen.groupBy("orders_id", "load_ts").agg(F.max("last_update").alias("latest"))
              .groupBy("orders_id").agg(F.sort_array(F.collect_list(F.struct("load_ts", "latest"))).alias("nights")))
    before = uploads.select(F.col("order_id").alias("orders_id"), "uploaded_at")

    def load(state: Column, night: Column) -> Column:
        taken = F.struct(night["load_ts"].alias("uploaded_at"),
                         F.concat(state["taken"], F.array(F.struct(night["load_ts"].alias("load_ts"),
                                                                   state["uploaded_at"].alias("before")))).alias("taken"))
        return F.when(state["uploaded_at"].isNull() | (night["latest"] > state["uploaded_at"]), taken).otherwise(state)

    start = F.struct(F.col("uploaded_at"), F.array().cast(_NIGHTS).alias("taken"))
    taken = (nights.join(before, "orders_id", "left")
             .select("orders_id", F.inline(F.aggregate("nights", start, load, lambda state: state["taken"]))))
    return (seen.join(taken, ["orders_id", "load_ts"])
            .where(F.col("before").isNull() | (F.col("last_update") > F.col("before")))
            .select("orders_id", "transactions_id", "verification_id", "load_ts",
                    F.when(F.col("before").isNull(), "new").otherwise("changed").alias("reason")))
