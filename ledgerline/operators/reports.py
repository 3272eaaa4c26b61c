"""Reports over the EUR target and the transfer backlog.

All are grouped aggregations with map-side combine, so a hot key (the guest
checkout e-mail, the EUR currency, a busy day) is pre-aggregated in every
task before the shuffle.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from ledgerline.functions.money import amount_at_stored_rate
from ledgerline.functions.times import seconds_between
from ledgerline.operators.convert import asof_rate_conversion
from ledgerline.operators.joins import broadcast_checked
from ledgerline.schemas import SUM_MONEY

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Wait bands of the transfer, in seconds: one hourly run, one day.
HOUR_S = 3600
DAY_S = 86400
# A rate older than this at transfer time missed at least one feed update
# (the feed lands every 6 hours; one hour of slack for late landings).
STALE_RATE_S = 7 * 3600


def converted_daily_totals(target: DataFrame) -> DataFrame:
    """Per order day and currency: order count and exact totals in original currency and EUR."""
    return (target.groupBy(F.to_date("order_date").alias("order_day"), "original_currency")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("original_amount").cast(SUM_MONEY).alias("original_total"),
                 F.sum("amount_eur").cast(SUM_MONEY).alias("eur_total")))


def customer_eur_totals(target: DataFrame) -> DataFrame:
    """Per exact e-mail text: orders in the target, EUR total and order-date range."""
    return (target.groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("amount_eur").cast(SUM_MONEY).alias("eur_total"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def approx_distinct_customers_daily(target: DataFrame) -> DataFrame:
    """Per order day: exact order count and a HyperLogLog++ estimate of distinct e-mails."""
    agg = (target.groupBy(F.to_date("order_date").alias("order_day"))
           .agg(F.count(F.lit(1)).alias("n_orders"),
                F.approx_count_distinct("customer_email", DISTINCT_RSD).alias("_approx")))
    return agg.select("order_day", "n_orders",
                      F.least(F.col("_approx"), F.col("n_orders")).cast("bigint").alias("approx_customers"))


def approx_amount_eur_quantiles(target: DataFrame) -> DataFrame:
    """Per currency: exact count and sketch-based p50, p90 and p99 of EUR amounts."""
    q = F.percentile_approx("amount_eur", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = target.groupBy("original_currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("original_currency", "n",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def target_rounding_audit(target: DataFrame) -> DataFrame:
    """Target rows whose EUR amount does not follow from their stored six-decimal rate."""
    recomputed = amount_at_stored_rate(F.col("original_amount"), F.col("exchange_rate"))
    out = target.select("order_id", "original_currency", "original_amount", "exchange_rate",
                        "amount_eur", recomputed.alias("recomputed_eur"))
    return (out.filter(F.col("recomputed_eur").isNull() | (F.col("recomputed_eur") != F.col("amount_eur")))
            .withColumn("diff_eur", (F.col("amount_eur") - F.col("recomputed_eur")).cast("decimal(38,2)")))


def backlog_by_currency(priced: DataFrame) -> DataFrame:
    """Pending orders per exact currency text: convertible, blocked, EUR value and age.

    ``priced`` is the pending-orders-in-EUR frame carrying ``created_at``.
    """
    ok = F.col("reject_reason").isNull()
    return (priced.groupBy("original_currency")
            .agg(F.count(F.lit(1)).alias("n_pending"),
                 F.sum(ok.cast("long")).alias("n_convertible"),
                 F.sum((~ok).cast("long")).alias("n_rejected"),
                 F.coalesce(F.sum("amount_eur"), F.lit(0)).cast(SUM_MONEY).alias("eur_total"),
                 F.min("order_date").alias("oldest_order_date"),
                 F.min("created_at").alias("oldest_created_at"))
            .select("original_currency", F.col("n_pending").cast("bigint"),
                    F.col("n_convertible").cast("bigint"), F.col("n_rejected").cast("bigint"),
                    "eur_total", "oldest_order_date", "oldest_created_at"))


def unconvertible_currencies(store: DataFrame, pending_flags: DataFrame, dim: DataFrame,
                             fallback: DataFrame) -> DataFrame:
    """Currencies no live or fallback rate converts, with the orders they block.

    ``pending_flags`` is the store with a boolean ``pending`` column.
    """
    # ``dim`` is the run's rate dimension, marked for broadcast if its checked size allows it.
    blocked = (pending_flags.join(dim.select(F.col("currency").alias("_dc")), F.col("currency") == F.col("_dc"), "left_anti")
               .groupBy("currency")
               .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("pending").cast("long")).alias("n_pending")))
    fb = broadcast_checked(fallback.select(F.col("currency").alias("_fc")).distinct())
    return (blocked.join(fb, F.col("currency") == F.col("_fc"), "left")
            .select("currency", F.col("n_orders").cast("bigint"), F.col("n_pending").cast("bigint"),
                    F.col("_fc").isNotNull().alias("in_fallback")))


def pending_age_buckets(pending: DataFrame, run_ts) -> DataFrame:
    """Pending orders per currency text and band of age since they landed, as of ``run_ts``.

    An order that lands after ``run_ts`` is in band 'hour'; one without a
    landing time is in 'unknown'.
    """
    run, landed = F.lit(str(run_ts)).cast("timestamp_ntz"), F.col("created_at")
    band = (F.when(landed.isNull(), F.lit("unknown"))
            .when(landed > run - F.expr("INTERVAL 1 HOUR"), F.lit("hour"))
            .when(landed > run - F.expr("INTERVAL 1 DAY"), F.lit("day"))
            .when(landed > run - F.expr("INTERVAL 7 DAYS"), F.lit("week"))
            .otherwise(F.lit("older")))
    return (pending.groupBy("currency", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("n_pending"), F.min(landed).alias("oldest_created_at")))


def batch_counts(priced: DataFrame, target: DataFrame) -> DataFrame:
    """The counts a transfer reports: pending, attempted, inserted, kept and rejected."""
    ids = target.select(F.col("order_id").alias("_tid"), F.lit(True).alias("_held"))
    j = priced.select("order_id", "reject_reason").join(ids, F.col("order_id") == F.col("_tid"), "left")
    ok = F.col("reject_reason").isNull()
    agg = j.agg(F.count(F.lit(1)).alias("n_pending"),
                F.sum(ok.cast("long")).alias("n_attempted"),
                F.sum((ok & F.col("_held").isNull()).cast("long")).alias("n_inserted"))
    a, i = F.coalesce(F.col("n_attempted"), F.lit(0)), F.coalesce(F.col("n_inserted"), F.lit(0))
    return agg.select(F.col("n_pending").cast("bigint"), a.cast("bigint").alias("n_attempted"),
                      i.cast("bigint").alias("n_inserted"), (a - i).cast("bigint").alias("n_kept"),
                      (F.col("n_pending") - a).cast("bigint").alias("n_rejected"))


def transfer_latency_daily(target: DataFrame) -> DataFrame:
    """Per transfer day: how long converted orders waited between landing and transfer.

    The wait is ``transferred_at - created_at`` in seconds.  Rows missing
    either time count in ``n_orders`` only; a negative wait (transferred
    before it landed) is counted apart and left out of the bands.  All
    aggregates are partial, so a busy day is combined in every task first.
    """
    w = F.col("_wait")
    return (target.select(F.to_date("transferred_at").alias("transfer_day"),
                          seconds_between(F.col("created_at"), F.col("transferred_at")).alias("_wait"))
            .groupBy("transfer_day")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count(w).alias("n_timed"),
                 F.min(w).alias("min_wait_s"),
                 F.avg(w).alias("avg_wait_s"),
                 F.max(w).alias("max_wait_s"),
                 F.count_if(w < 0).alias("n_negative"),
                 F.count_if((w >= 0) & (w <= HOUR_S)).alias("n_within_hour"),
                 F.count_if((w > HOUR_S) & (w <= DAY_S)).alias("n_within_day"),
                 F.count_if(w > DAY_S).alias("n_over_day")))


def rate_staleness_at_transfer(target: DataFrame) -> DataFrame:
    """Per converted order: the age of the rate it used when it was transferred.

    ``rate_age_s`` is ``transferred_at - rate_date`` in seconds.  The class
    is ``unknown`` without a transfer time, ``ahead`` for a rate dated after
    the transfer, ``current`` up to :data:`STALE_RATE_S` and ``stale``
    beyond (fallback rates land here).  A projection of the target: no
    shuffle.
    """
    age = F.col("rate_age_s")
    return (target.select("order_id", "original_currency", "rate_date", "transferred_at",
                          seconds_between(F.col("rate_date"), F.col("transferred_at")).alias("rate_age_s"))
            .withColumn("age_class",
                        F.when(age.isNull(), F.lit("unknown"))
                        .when(age < 0, F.lit("ahead"))
                        .when(age <= STALE_RATE_S, F.lit("current"))
                        .otherwise(F.lit("stale"))))


def fx_differences(target: DataFrame, rebased: DataFrame, fallback_dim: DataFrame) -> DataFrame:
    """Per month and currency, the EUR booked at transfer time against the value at order time.

    Only orders with an order-time value enter the sums; a positive difference
    means that the transfer's rate brought more.
    """
    orders = target.select("order_id", "order_date", F.col("original_amount").alias("amount"),
                           F.col("original_currency").alias("currency"), F.col("amount_eur").alias("booked"))
    valued = asof_rate_conversion(orders, rebased, fallback_dim, keep=("booked",))

    def total(amount: str) -> Column:
        of_valued = F.sum(F.when(F.col("amount_eur").isNotNull(), F.col(amount)))
        return F.coalesce(of_valued, F.lit(0)).cast(SUM_MONEY)

    sums = (valued.groupBy(F.trunc("order_date", "month").alias("month"), "original_currency")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count("amount_eur").alias("n_valued"),
                 total("booked").alias("booked_eur"), total("amount_eur").alias("order_time_eur")))
    return sums.withColumn("difference_eur", (F.col("booked_eur") - F.col("order_time_eur")).cast("decimal(21,2)"))
