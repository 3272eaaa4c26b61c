"""Conversions at the rates of past runs.

A rate history has one row per currency and period: ``currency``,
``valid_from``, ``valid_to`` (exclusive; NULL while in force) and what holds in
that period.  It grows with the feed, four responses a day, not with the orders.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from ledgerline.functions.money import (
    cents_to_money, divide_to_cents, fits_money, rate_as_decimal, stored_rate,
)
from ledgerline.functions.times import next_hour
from ledgerline.operators.convert import price_at_rate
from ledgerline.operators.joins import broadcast_checked
from ledgerline.operators.rates import _ts
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.sources.payloads import number_or_null, usable_rate_payloads

NO_SNAPSHOT = "no_snapshot"


def run_rate_history(payloads: DataFrame, fallback_dim: DataFrame, base: str) -> DataFrame:
    """What a run at any time converts with: the latest usable response's positive rate, else the fallback."""
    bodies = (usable_rate_payloads(payloads)
              .select("payload_id", "fetched_at", number_or_null(F.col("rates")[base]).alias("base_rate"),
                      F.transform_values("rates", lambda _, v: number_or_null(v)).alias("rates"))
              .where("base_rate > 0"))
    live = F.transform_values(F.map_filter("rates", lambda _, v: v > 0), lambda code, v: F.struct(
        F.when(code == base, F.lit(1.0)).otherwise(v / F.col("base_rate")).alias("rate"),
        F.col("fetched_at").alias("rate_date"), F.lit("live").alias("rate_source")))
    bodies = bodies.select("payload_id", "fetched_at", live.alias("live"))
    # One row per response, without its body.
    periods = bodies.select("payload_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(
        Window.orderBy("fetched_at", "payload_id")).alias("valid_to"))
    fallback = (fallback_dim.where("usable and currency is not null").groupBy("currency")
                .agg(F.max(F.struct("rate_date", "rate")).alias("r"))
                .agg(F.map_from_entries(F.collect_list(F.struct("currency", F.struct(
                    F.col("r.rate").alias("rate"), F.col("r.rate_date").alias("rate_date"),
                    F.lit("fallback").alias("rate_source"))))).alias("fallback")))
    missing = F.map_filter("fallback", lambda code, _: ~F.map_contains_key("live", code))
    return (bodies.join(periods, "payload_id").join(F.broadcast(fallback))  # a single row
            .select("valid_from", "valid_to", F.explode(F.map_concat("live", missing)).alias("currency", "r"))
            .select("currency", "valid_from", "valid_to", "r.*", rate_as_decimal(F.col("r.rate")).alias("rate_dec"),
                    stored_rate(F.col("r.rate")).alias("exchange_rate")))


def quote_history(rebased: DataFrame) -> DataFrame:
    """The latest positive live quote of each currency at any time, even where later snapshots lack it."""
    after = Window.partitionBy("currency").orderBy("fetched_at", "payload_id")
    return rebased.where("rate > 0").select(
        "currency", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(after).alias("valid_to"),
        F.col("rate").alias("live_rate"), F.col("fetched_at").alias("quoted_at"))


def rates_at(rows: DataFrame, when: str, currency: str, history: DataFrame) -> DataFrame:
    """``rows`` with what ``history`` holds for their currency at the time in column ``when``, else NULLs.

    Periods are laid out by day, so this is a join on currency and day, not a
    scan of ranges.  Times after the last change are looked up on its day.
    """
    last = F.lit(history.agg(F.max(F.to_date("valid_from"))).collect()[0][0]).cast("date")
    held = [c for c in history.columns if c not in ("currency", "valid_from", "valid_to")]
    by_day = history.select(
        F.col("currency").alias("_currency"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *held,
        F.explode(F.sequence(F.to_date("valid_from"), F.coalesce(F.to_date("valid_to"), last))).alias("_day"))
    at = F.col(when)
    return (rows.join(broadcast_checked(by_day), (F.col(currency) == F.col("_currency"))
                      & (F.when(at.isNotNull(), F.least(F.to_date(at), last)) == F.col("_day"))
                      & (F.col("_from") <= at) & (F.col("_to").isNull() | (at < F.col("_to"))), "left")
            .select(*rows.columns, *held))


def correct_fallback_conversions(target: DataFrame, fallback: DataFrame, quotes: DataFrame) -> DataFrame:
    """Target rows converted at a fallback rate, restated at the latest live quote known at their transfer.

    ``correction_eur`` added to the stored amount gives the restated one.
    Rows without a quote or a transfer time have NULLs there.
    """
    dated = fallback.select(F.col("currency").alias("original_currency"), "rate_date").distinct()
    rows = target.join(broadcast_checked(dated), ["original_currency", "rate_date"], "left_semi").select(
        "order_id", "original_currency", "original_amount", "amount_eur", "transferred_at")
    cents = divide_to_cents(F.col("original_amount"), F.col("live_rate"))
    return (rates_at(rows, "transferred_at", "original_currency", quotes)
            .withColumn("_cents", F.when(F.col("live_rate").isNotNull(), cents))
            .withColumn("restated_eur", F.when(fits_money(F.col("_cents")), cents_to_money(F.col("_cents"))))
            .select("order_id", "original_currency", "original_amount", "amount_eur", "live_rate", "quoted_at",
                    "restated_eur", (F.col("restated_eur") - F.col("amount_eur")).cast("decimal(12,2)")
                    .alias("correction_eur")))


def restore_lost_conversions(store: DataFrame, ledger: DataFrame, target: DataFrame, history: DataFrame) -> DataFrame:
    """Orders that the ledger marks done but the target lacks, converted as the run that marked them did.

    An order without a mark time, or marked before any live rates were
    fetched, is rejected as 'no_snapshot'.
    """
    marked = (ledger.where("processed").select("order_id", "processed_at")
              .join(target.select("order_id"), "order_id", "left_anti"))
    lost = store.join(marked, "order_id").select(
        "order_id", "customer_email", "order_date", F.col("amount").alias("original_amount"),
        F.col("currency").alias("original_currency"), "processed_at")
    first = F.lit(history.agg(F.min("valid_from")).collect()[0][0]).cast("timestamp_ntz")
    priced = price_at_rate(rates_at(lost, "processed_at", "original_currency", history), "original_amount")
    priced = priced.withColumn("reject_reason", F.when(
        F.coalesce(F.col("processed_at") >= first, F.lit(False)), F.col("reject_reason")).otherwise(NO_SNAPSHOT))
    ok = F.col("reject_reason").isNull()
    return priced.select(*lost.columns, *[F.when(ok, F.col(c)).alias(c) for c in (
        "amount_eur", "exchange_rate", "rate_date", "rate_source")], "reject_reason")


def replay_transfers(store: DataFrame, history: DataFrame, first_run, last_run, untimed: bool = True) -> DataFrame:
    """The orders that hourly runs from ``first_run`` to ``last_run`` see, each as the run that converts it would.

    ``run_ts`` is that run.  Most orders are converted by the first run after
    they land.  The others are tried at the rates of every later period, and
    keep their ``reject_reason`` if none converts them.  Orders without a
    landing time are seen by the last run, if ``untimed``.
    """
    first, last = _ts(first_run), _ts(last_run)
    landed = F.coalesce("created_at", last) if untimed else F.col("created_at")
    seen = store.where(landed <= last).select(*ORDER_COLUMNS, F.greatest(next_hour(landed), first).alias("run_ts"))
    seen = seen.where(F.col("run_ts") <= last)
    tried = price_at_rate(rates_at(seen, "run_ts", "currency", history), "amount")
    later = (history.withColumnRenamed("currency", "_currency").withColumn("_run", next_hour(F.col("valid_from")))
             .where((F.col("_run") <= last) & (F.col("valid_to").isNull() | (F.col("_run") < F.col("valid_to")))))
    failed = tried.where("reject_reason is not null").select(*seen.columns)
    again = failed.join(broadcast_checked(later), (F.col("currency") == F.col("_currency"))
                        & (F.col("_run") > F.col("run_ts"))).withColumn("run_ts", F.col("_run"))
    again = price_at_rate(again, "amount").where("reject_reason is null")
    found = ["run_ts", "amount_eur", "exchange_rate", "rate_date"]
    again = again.groupBy("order_id").agg(F.min(F.struct(*found)).alias("_later"))
    out = tried.join(again, "order_id", "left")
    return out.select(*ORDER_COLUMNS, *[F.coalesce(f"_later.{c}", c).alias(c) for c in found],
                      F.when(F.col("_later").isNull(), F.col("reject_reason")).alias("reject_reason"))
