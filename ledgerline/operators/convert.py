"""Convert order amounts to the base currency at a run's rates.

Every order joins the broadcast rate dimension on its exact currency text;
no trimming or case folding is applied, so 'eur' or ' USD' find no rate.
"""

from __future__ import annotations

from decimal import Decimal

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from ledgerline.functions.money import cents_to_money, divide_to_cents, fits_money, rate_as_decimal
from ledgerline.operators.joins import broadcast_checked
from ledgerline.session import checkpoint_root

NO_RATE = "no_rate"
OVERFLOW = "overflow"


def price_orders(orders: DataFrame, dim: DataFrame, amount_col: str = "amount",
                 currency_col: str = "currency") -> DataFrame:
    """Add rate, rate_date, rate_source, exchange_rate, amount_eur and reject_reason.

    ``dim`` is a rate dimension (see ``rates.rate_dimension``), already
    broadcast.  On rejection the rate columns stay on the row for reports;
    callers null them where the output requires.
    """
    d = dim.select(F.col("currency").alias("_cur"), F.col("rate").alias("rate"),
                   F.col("rate_date").alias("rate_date"), F.col("rate_source").alias("rate_source"),
                   "rate_dec", "exchange_rate")
    return price_at_rate(orders.join(d, F.col(currency_col) == F.col("_cur"), "left").drop("_cur"), amount_col)


def price_at_rate(j: DataFrame, amount_col: str) -> DataFrame:
    """Add amount_eur and reject_reason to rows that carry their rate (``rate``, ``rate_dec``)."""
    cents = divide_to_cents(F.col(amount_col), F.col("rate"), F.col("rate_dec"))
    j = j.withColumn("_cents", F.when(F.col("rate") > 0, cents))
    reason = (F.when(F.col("rate").isNull() | ~(F.col("rate") > 0), F.lit(NO_RATE))
              .when(~fits_money(F.col("_cents")), F.lit(OVERFLOW)))
    return (j.withColumn("reject_reason", reason)
            .withColumn("amount_eur", F.when(F.col("reject_reason").isNull(),
                                             cents_to_money(F.col("_cents"))))
            .drop("_cents", "rate_dec"))


def convert_amount(store: DataFrame, dim: DataFrame) -> DataFrame:
    """Every stored order at the run's resolved rate, with status ok / no_rate / overflow."""
    p = price_orders(store, dim)
    return p.select("order_id", "amount", "currency", "rate", "amount_eur",
                    F.col("exchange_rate").alias("stored_rate"),
                    F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("status"))


def pending_orders_eur(pending: DataFrame, dim: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pending orders with their EUR value, or why they cannot be converted.

    ``keep`` lists extra input columns to carry (for example created_at).
    """
    p = price_orders(pending, dim)
    ok = F.col("reject_reason").isNull()
    return p.select(
        "order_id", "customer_email", "order_date",
        F.col("amount").alias("original_amount"), F.col("currency").alias("original_currency"),
        "amount_eur",
        F.when(ok, F.col("exchange_rate")).alias("exchange_rate"),
        F.when(ok, F.col("rate_date")).alias("rate_date"),
        F.when(ok, F.col("rate_source")).alias("rate_source"),
        "reject_reason", *(keep or []))


def rejected_orders(priced: DataFrame, live: DataFrame, fallback_dim: DataFrame) -> DataFrame:
    """Rejected pending orders with the live and fallback rates seen for their currency."""
    lv = broadcast_checked(live.filter(F.col("rate") > 0)
                           .select(F.col("currency").alias("_lc"), F.col("rate").alias("live_rate")))
    fb = broadcast_checked(fallback_dim.select(F.col("currency").alias("_fc"),
                                               F.col("rate").alias("fallback_rate")))
    rej = priced.filter(F.col("reject_reason").isNotNull())
    return (rej.join(lv, F.col("original_currency") == F.col("_lc"), "left")
            .join(fb, F.col("original_currency") == F.col("_fc"), "left")
            .select("order_id", "original_currency", "original_amount", "reject_reason",
                    "live_rate", "fallback_rate"))


def asof_rate_conversion(store: DataFrame, rebased: DataFrame, fallback_dim: DataFrame,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert each order at the latest positive snapshot rate at or before its order date.

    The as-of lookup is an equi-join: each snapshot's validity interval
    [snapshot_ts, next snapshot_ts) is expanded to the calendar days it
    covers, and orders join on (currency, order day) with a range filter.
    A day holds a handful of intervals, so no order meets more than a few
    candidates, and a hot currency is spread over its days.  The interval
    after each currency's last snapshot is open, so it is matched by a
    second lookup on currency alone.  Orders with no snapshot before them
    use a usable fallback rate.  ``keep`` lists extra input columns to carry.
    """
    pos = rebased.filter(F.col("rate") > 0).select("currency", "snapshot_ts", "rate")
    w = Window.partitionBy("currency").orderBy("snapshot_ts")
    # The interval table feeds three size-checked broadcasts; checkpointing it
    # to the shared checkpoint folder parses the rate history once.
    checkpoint_root(store.sparkSession)
    iv = pos.withColumn("_to", F.lead("snapshot_ts").over(w)).checkpoint(eager=True)
    closed = (iv.filter(F.col("_to").isNotNull())
              .withColumn("_day", F.explode(F.sequence(
                  F.to_date("snapshot_ts"),
                  F.to_date(F.col("_to") - F.make_dt_interval(secs=F.lit(Decimal("0.000001")))))))
              .select(F.col("currency").alias("_c1"), F.col("_day").alias("_d1"),
                      F.col("snapshot_ts").alias("_s1"), F.col("_to").alias("_t1"),
                      F.col("rate").alias("_r1")))
    open_ = (iv.filter(F.col("_to").isNull())
             .select(F.col("currency").alias("_c2"), F.col("snapshot_ts").alias("_s2"),
                     F.col("rate").alias("_r2")))
    fb = fallback_dim.filter("usable").select(F.col("currency").alias("_c3"), F.col("rate").alias("_r3"))
    o = store.select("order_id", "order_date", "amount", "currency",
                     F.to_date("order_date").alias("_day"), *keep)
    j = (o.join(broadcast_checked(closed),
                (F.col("currency") == F.col("_c1")) & (F.col("_day") == F.col("_d1"))
                & (F.col("_s1") <= F.col("order_date")) & (F.col("order_date") < F.col("_t1")), "left")
         .join(broadcast_checked(open_),
               (F.col("currency") == F.col("_c2")) & (F.col("_s2") <= F.col("order_date")), "left")
         .join(broadcast_checked(fb), F.col("currency") == F.col("_c3"), "left"))
    live_rate = F.coalesce(F.col("_r1"), F.col("_r2"))
    snap = F.coalesce(F.col("_s1"), F.col("_s2"))
    rate = F.coalesce(live_rate, F.col("_r3"))
    j = j.select("order_id", "order_date", "amount", "currency", *keep,
                 snap.alias("_snap"), rate.alias("_rate"),
                 F.when(live_rate.isNotNull(), F.lit("live"))
                 .when(F.col("_r3").isNotNull(), F.lit("fallback")).alias("_src"))
    cents = divide_to_cents(F.col("amount"), F.col("_rate"), rate_as_decimal(F.col("_rate")))
    j = j.withColumn("_cents", F.when(F.col("_rate").isNotNull(), cents))
    reason = (F.when(F.col("_rate").isNull(), F.lit(NO_RATE))
              .when(~fits_money(F.col("_cents")), F.lit(OVERFLOW)))
    j = j.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return j.select("order_id", "order_date", F.col("amount").alias("original_amount"),
                    F.col("currency").alias("original_currency"),
                    F.when(ok, F.col("_snap")).alias("snapshot_ts"),
                    F.when(ok, F.col("_rate")).alias("rate"),
                    F.when(ok, F.col("_src")).alias("rate_source"),
                    F.when(ok, cents_to_money(F.col("_cents"))).alias("amount_eur"),
                    "reject_reason", *keep)
