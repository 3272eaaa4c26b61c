"""Synthetic orders for load tests of the order store and the transfer."""

from __future__ import annotations

from decimal import Decimal

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.functions import synth
from ledgerline.schemas import MONEY

MIN_CENTS, MAX_CENTS = 100, 100_000   # amounts 1.00 .. 1000.00 inclusive
SECONDS_PER_DAY = 86_400


def orders_from_rows(rows: DataFrame, row_col: str, codes: list[str], seed: int,
                     run_ts: Column, max_days_ago: int) -> DataFrame:
    """Orders for each row number in ``row_col``, all derived from (seed, row).

    ``codes`` is the currency catalogue; it is sorted so that the choice does
    not depend on the order the catalogue listed them.  ``run_ts`` may be a
    column (a streaming batch's trigger time) or a literal.
    """
    if not codes:
        raise ValueError("the currency catalogue is empty")
    codes = sorted(codes)
    r = F.col(row_col)
    days = synth.uniform_int(seed, "days", r, max_days_ago + 1)
    secs = synth.uniform_int(seed, "secs", r, SECONDS_PER_DAY)
    cents = synth.uniform_int(seed, "amount", r, MAX_CENTS - MIN_CENTS + 1) + MIN_CENTS
    order_date = run_ts - F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), secs.cast("int"))
    return rows.select(
        synth.uuid4_text(seed, r).alias("order_id"),
        synth.email(seed, r).alias("customer_email"),
        order_date.cast("timestamp_ntz").alias("order_date"),
        (cents.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast(MONEY).alias("amount"),
        synth.pick(codes, synth.uniform_int(seed, "currency", r, len(codes))).alias("currency"),
        run_ts.cast("timestamp_ntz").alias("created_at"),
        *[c for c in rows.columns if c != row_col])


def generate_orders(spark: SparkSession, n_rows: int, codes: list[str], seed: int, run_ts,
                    max_days_ago: int = 30, first_row: int = 0,
                    num_partitions: int | None = None) -> DataFrame:
    """``n_rows`` synthetic orders numbered from ``first_row``.

    Orders are dated up to ``max_days_ago`` days and 86,399 seconds before
    ``run_ts`` (bounds included), cost 1.00 to 1000.00 and use a uniformly
    chosen catalogue code; ``created_at`` is ``run_ts``.  ``spark.range``
    splits the row numbers over tasks, so generation scales out.
    """
    from ledgerline.operators.rates import _ts
    if n_rows < 0 or max_days_ago < 0:
        raise ValueError("n_rows and max_days_ago must not be negative")
    rows = spark.range(first_row, first_row + n_rows, numPartitions=num_partitions)
    return orders_from_rows(rows, "id", codes, seed, _ts(run_ts), max_days_ago)
