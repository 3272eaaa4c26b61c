"""The as-of conversion against a brute-force lookup on made-up rates."""

import bisect
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from ledgerline import schemas
from ledgerline.operators import convert, rates


def test_asof_matches_brute_force(spark):
    rnd = random.Random(5)
    t0 = datetime(2025, 1, 1)
    snaps = []
    for cur in ["EUR", "USD", "GBP", "ODD"]:
        t = t0
        for _ in range(40):
            t += timedelta(hours=rnd.choice([1, 6, 6, 30, 80]))
            rate = 0.0 if rnd.random() < 0.1 else round(rnd.uniform(0.5, 2.0), 6)
            snaps.append((t, cur, 1.0 if cur == "EUR" else rate))
    rebased = spark.createDataFrame([(s, 1, s, c, r) for s, c, r in snaps],
                                    "snapshot_ts timestamp_ntz, payload_id long, fetched_at timestamp_ntz, "
                                    "currency string, rate double")
    fb = spark.createDataFrame([("EUR", 1.0, t0), ("GBP", 0.8, t0), ("ODD", 0.0, t0)], schemas.FALLBACK_RATES)
    orders = [(f"o{i}", t0 + timedelta(minutes=rnd.randint(-3000, 60 * 24 * 40)),
               Decimal(rnd.randint(-500, 100000)) / 100, rnd.choice(["EUR", "USD", "GBP", "ODD", "ZZZ"]))
              for i in range(400)]
    # exact snapshot hits
    orders += [(f"h{i}", s, Decimal("10.00"), c) for i, (s, c, _) in enumerate(snaps[:20])]
    store = spark.createDataFrame([(o, "x@y.example", d, a, c, d) for o, d, a, c in orders],
                                  "order_id string, customer_email string, order_date timestamp_ntz, "
                                  "amount decimal(10,2), currency string, created_at timestamp_ntz")
    got = {r.order_id: r for r in convert.asof_rate_conversion(
        store, rebased, rates.fallback_rate_dimension(fb)).collect()}
    by_cur = {}
    for s, c, r in sorted(snaps):
        if r > 0:
            by_cur.setdefault(c, []).append((s, r))
    fbm = {"EUR": 1.0, "GBP": 0.8}
    for oid, d, a, c in orders:
        series = by_cur.get(c, [])
        i = bisect.bisect_right([s for s, _ in series], d) - 1
        if i >= 0:
            rate, src, snap = series[i][1], "live", series[i][0]
        elif c in fbm:
            rate, src, snap = fbm[c], "fallback", None
        else:
            rate = None
        r = got[oid]
        if rate is None:
            assert r.reject_reason == "no_rate" and r.amount_eur is None
            continue
        q = (abs(a) / Decimal(repr(rate))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        q = -q if a < 0 else q
        assert (r.rate, r.rate_source, r.snapshot_ts, r.amount_eur) == (rate, src, snap, q), oid
