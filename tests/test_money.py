"""Exact conversion to cents against Python decimals."""

from decimal import ROUND_HALF_UP, Decimal, getcontext

import pyspark.sql.functions as F
import pytest
from hypothesis import given, settings, strategies as st

from ledgerline.functions.money import cents_to_money, divide_to_cents, fits_money, stored_rate

getcontext().prec = 80


def convert(spark, pairs):
    df = spark.createDataFrame([(Decimal(a), float(r)) for a, r in pairs], "amount decimal(12,2), rate double")
    c = divide_to_cents(F.col("amount"), F.col("rate"))
    out = df.select("amount", "rate", c.alias("cents"),
                    F.when(fits_money(c), cents_to_money(c)).alias("eur"),
                    stored_rate(F.col("rate")).alias("stored"))
    return out.collect()


@pytest.mark.parametrize("amount,rate,expected", [
    ("100.00", 1.0417, "96.00"),          # ordinary
    ("250.00", 0.8266, "302.44"),         # rate below 1
    ("1.01", 2.0, "0.51"),                # a tie rounds up
    ("14.53", 4.6496, "3.13"),            # exact tie; binary-float division would give 3.12
    ("1.00", 6708911.5559, "0.00"),       # tiny result is kept as zero
    ("999.99", 0.00001, "99999000.00"),   # just fits
    ("1000.00", 0.00001, None),           # overflow
    ("-14.53", 4.6496, "-3.13"),          # negative: ties away from zero
])
def test_conversion_edge_cases(spark, amount, rate, expected):
    row = convert(spark, [(amount, rate)])[0]
    assert (str(row.eur) if row.eur is not None else None) == expected


def test_stored_rate_rounds_half_up_to_six_places(spark):
    rows = convert(spark, [("1.00", 1.0000005), ("1.00", 0.1234564), ("1.00", 28.477653125)])
    assert [str(r.stored) for r in rows] == ["1.000001", "0.123456", "28.477653"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**10 + 1, 10**10 - 1),
                          st.floats(min_value=1e-6, max_value=1e6, allow_nan=False)),
                min_size=1, max_size=50))
def test_matches_exact_decimal_division(spark, pairs):
    cases = [(str(Decimal(c) / 100), r) for c, r in pairs]
    for row in convert(spark, cases):
        exact = abs(row.amount) * 100 / Decimal(repr(row.rate))
        q = exact.quantize(Decimal(1), rounding=ROUND_HALF_UP) * (-1 if row.amount < 0 else 1)
        if abs(q) < 10**13:
            assert row.cents == int(q)


def test_amount_at_a_tiny_stored_rate(spark):
    from ledgerline.functions.money import amount_at_stored_rate
    rows = [("130.00", "0.000001", "130000000.00"), ("1000000.00", "0.000001", "1000000000000.00"),
            ("-14.53", "4.649600", "-3.13"), ("14.53", "4.649600", "3.13"), ("1.00", "0.000000", None)]
    df = spark.createDataFrame([(Decimal(a), Decimal(r)) for a, r, _ in rows], "a decimal(10,2), r decimal(16,6)")
    got = [r[0] for r in df.select(amount_at_stored_rate(df["a"], df["r"])).collect()]
    assert got == [None if w is None else Decimal(w) for *_, w in rows]
