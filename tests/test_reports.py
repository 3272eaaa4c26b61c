"""Transfer latency and rate age reports on small made-up target rows."""

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerline import schemas
from ledgerline.operators import reports
from tests.helpers import sorted_rows, ts, uid


def target(spark, rows):
    """Target rows: (n, currency, rate_date, created_at, transferred_at); made up for the test."""
    return spark.createDataFrame(
        [(uid(n), f"c{n}@shop.example", ts("2025-06-01 00:00:00"), Decimal("10.00"), cur,
          Decimal("9.00"), Decimal("1.111111"), ts(rd),
          ts(c) if c else None, ts(t) if t else None) for n, cur, rd, c, t in rows],
        schemas.CONVERTED)


def test_latency_bands_and_missing_times(spark):
    df = target(spark, [
        (1, "USD", "2025-06-02 00:00:00", "2025-06-02 09:00:00", "2025-06-02 10:00:00"),  # exactly 1 h
        (2, "USD", "2025-06-02 00:00:00", "2025-06-02 09:59:59", "2025-06-02 10:00:00"),  # 1 s
        (3, "GBP", "2025-06-02 00:00:00", "2025-06-01 10:00:00", "2025-06-02 10:00:00"),  # exactly 1 day
        (4, "GBP", "2025-06-02 00:00:00", "2025-05-01 10:00:00", "2025-06-02 10:00:00"),  # over a day
        (5, "GBP", "2025-06-02 00:00:00", "2025-06-02 11:00:00", "2025-06-02 10:00:00"),  # negative
        (6, "GBP", "2025-06-02 00:00:00", None, "2025-06-02 10:00:00"),                   # no landing time
        (7, "GBP", "2025-06-02 00:00:00", "2025-06-02 09:00:00", None),                   # never stamped
    ])
    out = {r["transfer_day"]: r for r in reports.transfer_latency_daily(df).collect()}
    day = out[ts("2025-06-02 00:00:00").date()]
    assert (day.n_orders, day.n_timed) == (6, 5)
    assert (day.n_negative, day.n_within_hour, day.n_within_day, day.n_over_day) == (1, 2, 1, 1)
    assert day.min_wait_s == -3600.0 and day.max_wait_s == 32 * 86400.0
    assert out[None].n_orders == 1 and out[None].n_timed == 0 and out[None].min_wait_s is None
    assert sum(r.n_orders for r in out.values()) == df.count()


def test_rate_age_classes(spark):
    df = target(spark, [
        (1, "USD", "2025-06-02 06:00:00", None, "2025-06-02 13:00:00"),   # 7 h: still current
        (2, "USD", "2025-06-02 06:00:00", None, "2025-06-02 13:00:01"),   # just stale
        (3, "HRK", "2024-12-31 00:00:00", None, "2025-06-02 10:00:00"),   # fallback date
        (4, "USD", "2025-06-02 12:00:00", None, "2025-06-02 10:00:00"),   # dated after transfer
        (5, "USD", "2025-06-02 12:00:00", None, None),
    ])
    rows = sorted_rows(reports.rate_staleness_at_transfer(df), "order_id", "age_class", "rate_age_s")
    assert rows == [(uid(1), "current", 25200.0), (uid(2), "stale", 25201.0),
                    (uid(3), "stale", 13_255_200.0), (uid(4), "ahead", -7200.0),
                    (uid(5), "unknown", None)]


def test_pending_orders_fall_into_bands_by_landing_time(spark):
    run = datetime(2025, 7, 1)
    ages = {"hour": [-5, 0, 3599], "day": [3600, 86399], "week": [86400, 604799], "older": [604800], "unknown": [None]}
    rows = [("USD", None if s is None else run - timedelta(seconds=s)) for band in ages.values() for s in band]
    pending = spark.createDataFrame(rows + [("usd", run)], "currency string, created_at timestamp_ntz")
    got = {(r.currency, r.age_band): (r.n_pending, r.oldest_created_at)
           for r in reports.pending_age_buckets(pending, "2025-07-01 00:00:00").collect()}
    assert got == {("usd", "hour"): (1, run), **{
        ("USD", band): (len(s), None if s == [None] else run - timedelta(seconds=max(s))) for band, s in ages.items()}}
