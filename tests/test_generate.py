"""Seeded order generation: ranges, uniformity and independence from partitioning."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pyspark.sql.functions as F

from ledgerline.functions.times import seconds_between
from ledgerline.operators.generate import generate_orders

RUN = datetime(2025, 7, 1)
CODES = ["EUR", "USD", "GBP", "JPY", "CHF", "UAH", "PLN", "SEK"]
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")




def test_ranges_and_format(spark):
    df = generate_orders(spark, 20000, CODES, seed=42, run_ts=RUN, max_days_ago=30)
    rows = df.collect()
    assert len(rows) == 20000
    assert len({r.order_id for r in rows}) == 20000
    assert all(UUID4.match(r.order_id) for r in rows)
    assert all("@" in r.customer_email for r in rows)
    lo = RUN - timedelta(days=30, seconds=86399)
    assert all(lo <= r.order_date <= RUN for r in rows)
    assert all(1 <= float(r.amount) <= 1000 for r in rows)
    assert {r.currency for r in rows} <= set(CODES) and all(r.created_at == RUN for r in rows)
    assert dict(df.dtypes)["amount"] == "decimal(10,2)"


def test_uniform_draws(spark):
    n = 40000
    df = generate_orders(spark, n, CODES, seed=7, run_ts=RUN, max_days_ago=30)
    secs = seconds_between(F.col("order_date"), F.lit(RUN).cast("timestamp_ntz"))
    d = df.select(secs.cast("long").alias("s"), "currency").collect()
    days = Counter(int(r.s // 86400) for r in d)
    cur = Counter(CODES.index(r.currency) for r in d)
    assert chi2(days, 31, n) and chi2(cur, len(CODES), n)


def chi2(counts, k, n):
    # Critical values of the chi-square distribution at p = 0.001 for the degrees of freedom used.
    critical = {7: 24.322, 30: 59.703}
    exp = n / k
    stat = sum((counts.get(i, 0) - exp) ** 2 / exp for i in range(k))
    return stat < critical[k - 1]


def test_same_rows_whatever_the_partitioning(spark):
    a = generate_orders(spark, 5000, CODES, seed=42, run_ts=RUN, num_partitions=1)
    b = generate_orders(spark, 5000, CODES, seed=42, run_ts=RUN, num_partitions=13)
    c = generate_orders(spark, 5000, CODES, seed=43, run_ts=RUN)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert not set(r.order_id for r in a.collect()) & set(r.order_id for r in c.collect())


def test_zero_days_back(spark):
    rows = generate_orders(spark, 100, CODES, seed=1, run_ts=RUN, max_days_ago=0).collect()
    assert all(RUN - timedelta(seconds=86399) <= r.order_date <= RUN for r in rows)
