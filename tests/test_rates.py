"""Rate-service responses below are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest

from ledgerline import schemas
from ledgerline.operators import rates as ops

T0 = datetime(2025, 6, 1)
EPOCH = datetime(1970, 1, 1)


def body(ts, rates, base="USD"):
    return json.dumps({"disclaimer": "test", "license": "test",
                       "timestamp": int((ts - EPOCH).total_seconds()), "base": base, "rates": rates})


def payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.API_PAYLOADS)


def sample(spark):
    good = body(T0, {"EUR": 0.8, "USD": 1, "GBP": 0.75, "CHF": 0, "XXX": None, "TXT": "1.5"})
    return payloads(spark, [
        (1, "latest.json", T0 + timedelta(seconds=20), 200, good),
        (2, "latest.json", T0 + timedelta(seconds=10), 200, good),                       # earlier repeat: represents
        (3, "latest.json", T0 + timedelta(hours=6), 200, good[:40]),                      # cut off
        (4, "latest.json", T0 + timedelta(hours=6, minutes=1), 503, '{"error": true}'),
        (5, "latest.json", T0 + timedelta(hours=12), 200, body(T0 + timedelta(hours=12), {"USD": 1, "GBP": 0.7})),
        (6, "latest.json", T0 + timedelta(hours=18), 200, body(T0 + timedelta(hours=18), {"EUR": 0.9, "GBP": 0.72})),
        (7, "currencies.json", T0, 200, json.dumps({"EUR": "Euro", "USD": "US Dollar", "ODD": 5})),
        (8, "currencies.json", T0 + timedelta(days=1), 200, json.dumps({"EUR": "Euro"})),
        (9, "currencies.json", T0 + timedelta(days=2), 200, json.dumps({"EUR": "Euro", "USD": "US Dollar"})),
    ])


def test_snapshots_keep_one_response_per_rate_time(spark):
    res = ops.rate_snapshots_with_quarantine(sample(spark))
    snaps = {(r.snapshot_ts, r.currency): (r.payload_id, r.rate_per_usd) for r in res.rates.collect()}
    assert snaps[(T0, "EUR")] == (2, 0.8)
    assert snaps[(T0, "CHF")] == (2, 0.0)
    assert snaps[(T0, "XXX")] == (2, None) and snaps[(T0, "TXT")] == (2, None)
    assert {r.payload_id: r.problem for r in res.quarantine.collect()} == {
        1: "duplicate_snapshot", 3: "unparseable", 4: "http_error"}


def test_rebase_drops_snapshots_without_base(spark):
    res = ops.rebase_with_report(ops.rate_snapshots(sample(spark)))
    got = {(r.snapshot_ts, r.currency): r.rate for r in res.rates.collect()}
    assert got[(T0, "EUR")] == 1.0 and got[(T0, "USD")] == 1 / 0.8 and got[(T0, "CHF")] == 0.0
    assert {r.snapshot_ts for r in res.dropped.collect()} == {T0 + timedelta(hours=12)}


def test_live_table_uses_latest_response_with_base(spark):
    p = sample(spark)
    live = {r.currency: (r.rate, r.payload_id) for r in ops.live_rate_table(p, T0 + timedelta(hours=13)).collect()}
    assert set(live) == {"EUR", "USD", "GBP"} and live["GBP"] == (0.75 / 0.8, 1)   # fetched last; repeats are not merged
    later = {r.currency: r.payload_id for r in ops.live_rate_table(p, "2025-06-02 00:00:00").collect()}
    assert set(later.values()) == {6}
    with pytest.raises(ops.MissingRates):
        ops.live_rate_table(p, "2025-05-01 00:00:00")


def test_fallback_and_resolved_rates(spark):
    fb = spark.createDataFrame([("EUR", 1.0, T0), ("UAH", 43.0954, T0), ("BTC", 0.0, T0), ("CHF", 0.9394, T0)],
                               schemas.FALLBACK_RATES)
    dimfb = {r.currency: r.usable for r in ops.fallback_rate_dimension(fb).collect()}
    assert dimfb == {"EUR": True, "UAH": True, "BTC": False, "CHF": True}
    live = ops.live_rate_table(sample(spark), T0 + timedelta(hours=1))
    dim = ops.rate_dimension(live, ops.fallback_rate_dimension(fb))
    orders = spark.createDataFrame([(c,) for c in ["EUR", "CHF", "UAH", "BTC", "ZZZ", "eur"]], "currency string")
    got = {r.currency: (r.rate_source, r.rate_date) for r in ops.resolve_rate(orders, dim).collect()}
    assert got["EUR"] == ("live", T0 + timedelta(seconds=20))
    assert got["CHF"] == ("fallback", T0)            # zero live rate falls back
    assert got["UAH"] == ("fallback", T0)
    assert got["BTC"] == (None, None) and got["ZZZ"] == (None, None) and got["eur"] == (None, None)
    with pytest.raises(ops.MissingRates):
        ops.fallback_rate_dimension(fb.filter("currency <> 'EUR'"))


def test_catalogue_and_changes(spark):
    p = sample(spark)
    cat = {r.code: r.name for r in ops.currency_catalogue(p, T0 + timedelta(hours=1)).collect()}
    assert cat == {"EUR": "Euro", "USD": "US Dollar", "ODD": None}
    ch = {r.code: (r.n_payloads, r.in_latest, r.gaps) for r in ops.currency_catalogue_changes(p).collect()}
    assert ch == {"EUR": (3, True, 0), "USD": (2, True, 1), "ODD": (1, False, 0)}


def test_feed_quality_and_gaps(spark):
    q = {r.payload_id: (r.status, r.duplicate_of, r.n_rates, r.n_null, r.n_zero)
         for r in ops.rate_feed_quality(sample(spark)).collect()}
    assert q[2] == ("ok", None, 6, 2, 1)
    assert q[1] == ("duplicate", 2, 6, 2, 1)
    assert q[3][0] == "broken" and q[4][0] == "error" and q[5][0] == "no_base"
    gaps = ops.rate_feed_gaps(ops.rate_snapshots(sample(spark))).collect()
    assert [(g.from_ts, g.to_ts, g.gap_hours, g.missed) for g in gaps] == [
        (T0, T0 + timedelta(hours=18), 18.0, 2)]


def test_sequence_by_month_equals_one_ordered_pass(spark):
    from datetime import datetime, timedelta

    import pyspark.sql.functions as F
    from pyspark.sql import Window

    from ledgerline.operators.rates import sequence_by_month
    start = datetime(2024, 12, 30, 23)
    # Times every 7 hours across a year and a month boundary, with a repeated time
    # (tie broken by id) and an empty month.
    times = [start + timedelta(hours=7 * i) for i in range(20)] + [datetime(2025, 3, 2, 6)] * 2
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, ts timestamp_ntz")
    got = sequence_by_month(df, "ts", "id").select("id", "seq")
    want = df.select("id", F.row_number().over(Window.orderBy("ts", "id")).cast("bigint").alias("seq"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_unusable_rate_and_catalogue_responses(spark, tmp_path):
    from datetime import datetime

    from ledgerline import schemas
    from ledgerline.plans.rates import rate_snapshots
    from ledgerline.sources.payloads import catalogue_payloads, rate_payloads
    # Deliberately broken bodies, made up for the test.
    at = datetime(2025, 6, 1)
    bodies = [("latest.json", '{"timestamp": 1, "base": "USD", "rates": {"EUR": 1, "EUR": 2}}'),
              ("latest.json", '{"timestamp": 1'), ("currencies.json", '{"EUR": "Euro"} x'), ("currencies.json", '{"EUR": "Euro"}')]
    payloads = spark.createDataFrame([(i, e, at, 200, b) for i, (e, b) in enumerate(bodies)], schemas.API_PAYLOADS)
    assert all(r.problem for r in rate_payloads(payloads).collect())
    assert [r.payload_id for r in catalogue_payloads(payloads).collect()] == [3]
    payloads.write.parquet(f"{tmp_path}/api_payloads.parquet")
    assert rate_snapshots(spark, str(tmp_path)).count() == 0


def test_text_after_the_object_and_timestamps_with_a_fraction(spark):
    good = body(T0, {"EUR": 0.8})
    at = int((T0 - EPOCH).total_seconds())
    cases = {1: good + " trailing", 2: good + good, 3: good.replace(str(at), f"{at}.0"), 4: good.replace(str(at), f"{at + 1}.5"),
             5: good.replace(str(at), f'"{at}"'), 6: good.replace(str(at), "1e300"), 7: "", 8: None, 9: good + "\n"}
    p = payloads(spark, [(i, "latest.json", T0 + timedelta(hours=i), 200, text) for i, text in cases.items()])
    res = ops.rate_snapshots_with_quarantine(p)
    assert {r.payload_id: r.snapshot_ts for r in res.rates.collect()} == {
        3: T0, 4: T0 + timedelta(seconds=1.5)}
    assert {r.payload_id: r.problem for r in res.quarantine.collect()} == {
        1: "unparseable", 2: "unparseable", 5: "no_timestamp", 6: "no_timestamp", 7: "unparseable", 8: "unparseable",
        9: "duplicate_snapshot"}
