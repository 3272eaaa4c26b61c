"""The purchases data mart: joined purchase rows and the delta to upload.

A purchase row is one verification of one transaction of one order (inner
joins).  The mart ``purchases`` records uploads by order id, possibly
several per order.  A joined row is *new* when its order has no upload and
*changed* when any of its three update times is strictly later than some
upload of its order, which is the same as later than the order's earliest
non-NULL upload.  Reading ``purchases`` once as (order_id, first upload)
turns both tests into one left join on the order key.  Operators take the
four tables rather than pre-joined rows so they can choose the join order.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from ledgerline.operators.convert import asof_rate_conversion
from ledgerline.operators.joins import BROADCAST_MAX_ROWS, broadcast_checked
from ledgerline.schemas import SUM_MONEY
from ledgerline.session import checkpoint_root

PREFIXES = (("orders", "shop_orders"), ("transactions", "payment_transactions"),
            ("verification", "verifications"))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])


def _joined(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
            purchases: DataFrame | None = None) -> DataFrame:
    """Transaction ⋈ verification, then ⋈ order (carrying its first upload).

    Joining on the transaction key first and the order key last leaves the
    rows partitioned by order id, so per-order work after it needs no
    further shuffle, and the order's first upload travels with the (small)
    order side instead of costing another shuffle of the wide joined rows.
    """
    o = _prefixed(orders, "orders")
    if purchases is not None:
        o = o.join(first_uploads(purchases), F.col("orders_id") == F.col("_p_order_id"), "left") \
            .drop("_p_order_id")
    t = _prefixed(transactions, "transactions")
    v = _prefixed(verifications, "verification")
    tv = t.join(v, F.col("transactions_id") == F.col("verification_transaction_id"))
    return tv.join(o, F.col("transactions_order_id") == F.col("orders_id"))


def _columns(orders: DataFrame, transactions: DataFrame, verifications: DataFrame) -> list[str]:
    return ([f"orders_{c}" for c in orders.columns] + [f"transactions_{c}" for c in transactions.columns]
            + [f"verification_{c}" for c in verifications.columns])


def purchase_rows(orders: DataFrame, transactions: DataFrame, verifications: DataFrame) -> DataFrame:
    """Order ⋈ transaction ⋈ verification, every column under its table prefix."""
    return _joined(orders, transactions, verifications).select(*_columns(orders, transactions, verifications))


def first_uploads(purchases: DataFrame) -> DataFrame:
    """One row per uploaded order: its earliest non-NULL upload time (NULL if none)."""
    return (purchases.groupBy("order_id")
            .agg(F.min("uploaded_at").alias("_first_upload"))
            .select(F.col("order_id").alias("_p_order_id"), "_first_upload",
                    F.lit(True).alias("_uploaded")))


def latest_update() -> F.Column:
    """The latest of the three update times of a joined row, NULLs ignored."""
    return F.greatest("orders_updated_at", "transactions_updated_at", "verification_updated_at")


def classified_rows(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                    purchases: DataFrame) -> DataFrame:
    """Joined rows with ``_uploaded``, ``_first_upload`` and ``_delta`` ('new', 'changed' or NULL)."""
    j = _joined(orders, transactions, verifications, purchases)
    delta = (F.when(F.col("_uploaded").isNull(), F.lit("new"))
             .when(latest_update() > F.col("_first_upload"), F.lit("changed")))
    return j.withColumn("_delta", delta)


def _delta_where(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                 purchases: DataFrame, cond: F.Column) -> DataFrame:
    """Joined rows that meet ``cond``, found by keys and update times alone.

    A regular load changes few rows, so their keys are broadcast and only the
    wide rows they name are joined.  A delta too large for that, such as a
    first load, is taken from the joined wide rows.
    """
    checkpoint_root(orders.sparkSession)
    found = classified_rows(orders.select("id", "updated_at"), transactions.select("id", "order_id", "updated_at"),
                            verifications.select("id", "transaction_id", "updated_at"), purchases)
    keys = found.filter(cond).select("orders_id", "transactions_id", "verification_id").checkpoint()
    if keys.count() > BROADCAST_MAX_ROWS:
        return (classified_rows(orders, transactions, verifications, purchases).filter(cond)
                .select(*_columns(orders, transactions, verifications)))
    return rows_with_keys(orders, transactions, verifications, keys)


def rows_with_keys(orders: DataFrame, transactions: DataFrame, verifications: DataFrame, keys: DataFrame) -> DataFrame:
    """The purchase rows of ``keys`` (orders_id, transactions_id, verification_id).

    Few keys are broadcast, so that only the wide rows they name are shuffled.
    """
    n_keys = keys.count()

    def named(df: DataFrame, key: str) -> DataFrame:
        wanted = broadcast_checked(keys.select(F.col(key).alias("id")), BROADCAST_MAX_ROWS, n_keys)
        return df.join(wanted, "id", "left_semi").select(*df.columns)

    return purchase_rows(named(orders, "orders_id"), named(transactions, "transactions_id"),
                         named(verifications, "verification_id"))


def new_purchases(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                  purchases: DataFrame) -> DataFrame:
    """Joined rows whose order was never uploaded (a NULL upload time still counts as uploaded).

    Uploaded orders are left out before the joins, so only the few new ones meet their transactions.
    """
    uploaded = purchases.select(F.col("order_id").alias("id"))
    return purchase_rows(orders.join(uploaded, "id", "left_anti").select(*orders.columns), transactions, verifications)


def changed_purchases(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                      purchases: DataFrame) -> DataFrame:
    """Joined rows with an update strictly later than some upload of their order."""
    return _delta_where(orders, transactions, verifications, purchases, F.col("_delta") == "changed")


def purchases_delta(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                    purchases: DataFrame) -> DataFrame:
    """New plus changed rows; the two sets are disjoint, so nothing is de-duplicated."""
    return _delta_where(orders, transactions, verifications, purchases, F.col("_delta").isNotNull())


def purchases_delta_orders(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                           purchases: DataFrame) -> DataFrame:
    """Per order in the delta: why, how many delta and joined rows, latest update, first upload."""
    c = classified_rows(orders, transactions, verifications, purchases)
    agg = (c.groupBy("orders_id")
           .agg(F.sum(F.col("_delta").isNotNull().cast("long")).alias("n_delta_rows"),
                F.count(F.lit(1)).alias("n_joined_rows"),
                F.max(latest_update()).alias("latest_update"),
                F.min("_first_upload").alias("first_upload"),
                F.max(F.col("_uploaded").isNotNull()).alias("_up")))
    return (agg.filter(F.col("n_delta_rows") > 0)
            .select("orders_id",
                    F.when(F.col("_up"), F.lit("changed")).otherwise(F.lit("new")).alias("reason"),
                    F.col("n_delta_rows").cast("bigint"), F.col("n_joined_rows").cast("bigint"),
                    "latest_update", "first_upload"))


def mart_orphans(orders: DataFrame, transactions: DataFrame, verifications: DataFrame) -> DataFrame:
    """Source rows the purchase join drops, each once, with the reason and the unmatched parent."""
    o_ids = orders.select(F.col("id").alias("_oid"))
    t_with_order = transactions.join(o_ids, F.col("order_id") == F.col("_oid"), "left") \
        .withColumn("_has_order", F.col("_oid").isNotNull()).drop("_oid")
    v_keys = verifications.select(F.col("transaction_id").alias("_vt")).distinct()
    t_keys = transactions.select(F.col("order_id").alias("_to")).distinct()

    no_tx = (orders.join(t_keys, F.col("id") == F.col("_to"), "left_anti")
             .select(F.lit("shop_orders").alias("source_table"), F.col("id").alias("source_id"),
                     F.lit("order_without_transaction").alias("reason"), F.col("id").alias("parent_id")))
    tx_no_order = (t_with_order.filter(~F.col("_has_order"))
                   .select(F.lit("payment_transactions").alias("source_table"), F.col("id").alias("source_id"),
                           F.lit("transaction_without_order").alias("reason"), F.col("order_id").alias("parent_id")))
    tx_no_ver = (t_with_order.filter(F.col("_has_order"))
                 .join(v_keys, F.col("id") == F.col("_vt"), "left_anti")
                 .select(F.lit("payment_transactions").alias("source_table"), F.col("id").alias("source_id"),
                         F.lit("transaction_without_verification").alias("reason"),
                         F.col("order_id").alias("parent_id")))
    t_state = t_with_order.select(F.col("id").alias("_tid"), "_has_order")
    v = verifications.join(t_state, F.col("transaction_id") == F.col("_tid"), "left")
    v_orphans = (v.filter(F.col("_tid").isNull() | ~F.col("_has_order"))
                 .select(F.lit("verifications").alias("source_table"), F.col("id").alias("source_id"),
                         F.when(F.col("_tid").isNull(), F.lit("verification_without_transaction"))
                         .otherwise(F.lit("verification_of_orphan_transaction")).alias("reason"),
                         F.col("transaction_id").alias("parent_id")))
    return no_tx.unionByName(tx_no_order).unionByName(tx_no_ver).unionByName(v_orphans)


def payment_differences(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Orders whose approved payments do not add up to their amount.

    Payments are summed per order and currency before they meet the orders, so
    an order with very many payments is not gathered in one task.  Payments
    without an amount, or in another currency than the order's, cannot be
    summed; they are counted in ``n_unsummed`` and make an order appear here.
    """
    payments = (transactions.filter(F.col("status") == "approved").groupBy(F.col("order_id"), F.col("currency").alias("_paid_in"))
                .agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_n_amounts")))
    same = F.col("currency") == F.col("_paid_in")
    totals = (orders.select(F.col("id").alias("order_id"), "status", "currency", "amount").join(payments, "order_id", "left")
              .groupBy("order_id", "status", "currency", "amount")
              .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_payments"),
                   F.coalesce(F.sum(F.when(same, F.col("_n_amounts"))), F.lit(0)).alias("_n_summed"),
                   F.coalesce(F.sum(F.when(same, F.col("_sum"))), F.lit(0)).cast("decimal(22,2)").alias("paid_total")))
    return (totals.select("order_id", "status", "currency", "amount", "n_payments",
                          (F.col("n_payments") - F.col("_n_summed")).alias("n_unsummed"), "paid_total",
                          (F.col("paid_total") - F.col("amount")).cast("decimal(23,2)").alias("difference"))
            .filter((F.col("difference") != 0) | F.col("difference").isNull() | (F.col("n_unsummed") > 0)))


def verified_orders(transactions: DataFrame, verifications: DataFrame) -> DataFrame:
    """One row per order_id that a transaction names, and whether one of its transactions has a verification."""
    checked = verifications.select(F.col("transaction_id").alias("id"), F.lit(True).alias("_checked")).distinct()
    return (transactions.select("id", "order_id").join(checked, "id", "left")
            .groupBy("order_id").agg(F.count("_checked").alias("_n"))
            .select("order_id", (F.col("_n") > 0).alias("verified")))


def purchases_to_remove(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                        purchases: DataFrame) -> DataFrame:
    """Uploaded orders without purchase rows in the source, with the reason.

    The delta only adds and replaces, so these are what the mart must drop.
    Exact copies of an upload count once in ``n_uploads``.
    """
    uploads = (purchases.select("order_id", "uploaded_at", "load_id").distinct().groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("n_uploads"), F.max("uploaded_at").alias("last_upload")))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known")).distinct()
    reason = (F.when(F.col("_known").isNull(), F.lit("order_missing"))
              .when(F.col("verified").isNull(), F.lit("no_transaction"))
              .when(~F.col("verified"), F.lit("no_verification")))
    return (uploads.join(known, "order_id", "left")
            .join(verified_orders(transactions, verifications), "order_id", "left")
            .withColumn("reason", reason).where("reason is not null")
            .select("order_id", "reason", "n_uploads", "last_upload"))


def merchant_purchases_eur(orders: DataFrame, transactions: DataFrame, verifications: DataFrame,
                           rebased: DataFrame, fallback_dim: DataFrame) -> DataFrame:
    """Purchases per merchant and month of the order, and their value in EUR.

    An order counts once, however many transactions and verifications it has,
    and is valued at the rate in force when it was placed.  Orders that cannot
    be converted count in ``n_orders`` only.
    """
    bought = verified_orders(transactions, verifications).where("verified").select(F.col("order_id").alias("id"))
    placed = orders.join(bought, "id", "left_semi").select(
        F.col("id").alias("order_id"), F.col("created_at").alias("order_date"), "amount", "currency", "merchant_id")
    valued = asof_rate_conversion(placed, rebased, fallback_dim, keep=("merchant_id",))
    return (valued.groupBy("merchant_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count("amount_eur").alias("n_converted"),
                 F.coalesce(F.sum("amount_eur"), F.lit(0)).cast(SUM_MONEY).alias("eur_total")))


def merge_delta_into_purchases(purchases: DataFrame, delta: DataFrame, load_ts, load_id: int) -> DataFrame:
    """The mart after loading ``delta``: each delta order's uploads replaced by one at ``load_ts``.

    Orders outside the delta keep their upload history unchanged.  Because a
    reloaded order's earliest upload becomes ``load_ts``, the next delta
    only returns it again when something changes after this load.
    """
    from ledgerline.operators.rates import _ts
    loaded = delta.select(F.col("orders_id").alias("order_id")).distinct()
    kept = purchases.select("order_id", "uploaded_at", "load_id").join(loaded, "order_id", "left_anti")
    new = loaded.select("order_id", _ts(load_ts).alias("uploaded_at"),
                        F.lit(load_id).cast("bigint").alias("load_id"))
    return kept.unionByName(new)


def mart_load_history(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Per load of the mart: upload rows, orders, first uploads and reloads.

    An order is *new* in the load holding its smallest load id and
    *reloaded* in every later load that uploads it again (a changed order
    picked up by a later delta).  ``n_unknown_orders`` counts uploaded
    orders the payments store does not hold.  Uploads are first reduced to
    distinct (order, load) pairs with map-side combine, so exact copies and
    a busy load never travel as single rows; the per-order minimum is a
    window over those pairs, bounded by the number of loads of one order.
    """
    pairs = (purchases.groupBy("order_id", "load_id")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.count_if(F.col("uploaded_at").isNull()).alias("_untimed"),
                  F.min("uploaded_at").alias("_lo"), F.max("uploaded_at").alias("_hi")))
    by_order = Window.partitionBy("order_id")
    ranked = pairs.withColumn("_first", F.min("load_id").over(by_order))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    j = ranked.join(known, "order_id", "left")
    return (j.groupBy("load_id")
            .agg(F.sum("_rows").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_orders"),
                 F.count_if(F.col("load_id") == F.col("_first")).alias("n_new_orders"),
                 F.count_if(F.col("load_id") > F.col("_first")).alias("n_reloaded_orders"),
                 F.count_if(F.col("_known").isNull()).alias("n_unknown_orders"),
                 F.sum("_untimed").alias("n_without_upload_time"),
                 F.min("_lo").alias("first_uploaded_at"),
                 F.max("_hi").alias("last_uploaded_at")))
