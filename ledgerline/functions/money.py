"""Exact money arithmetic on decimals.

A rate arrives as a double.  Conversion uses the rate's shortest decimal
form (Spark casts a double to decimal through that form), kept to 22
places, which holds 17 significant digits down to rates near 1e-5.  The
quotient is computed as an exact integer division in cents and rounded half
away from zero, so no intermediate decimal rounding can move a result by a
cent.
"""

from __future__ import annotations

from decimal import Decimal

import pyspark.sql.functions as F
from pyspark.sql import Column
from pyspark.sql.types import DecimalType, LongType

from ledgerline.schemas import MONEY, STORED_RATE

# Working type of a rate: 14 integer digits, 22 fractional digits.
RATE_DECIMAL = DecimalType(36, 22)
CENTS = DecimalType(14, 0)
# A stored amount must stay below 10^8 in absolute value (10^10 cents).
MAX_CENTS = 10 ** 10
# Beyond this quotient (in cents) the exact path is skipped; the value is
# an overflow whatever its digits.
GUARD_CENTS = 1e13


def rate_as_decimal(rate: Column) -> Column:
    """The rate's shortest decimal form as decimal(36,22); NULL from 10^14 up."""
    return rate.try_cast(RATE_DECIMAL)


def stored_rate(rate: Column) -> Column:
    """The rate rounded half up to six places, as the target stores it."""
    return rate.try_cast(STORED_RATE)


def divide_to_cents(amount: Column, rate: Column, rate_dec: Column | None = None) -> Column:
    """``amount / rate`` in cents, rounded half away from zero, as a long.

    ``amount`` is a decimal with two places, ``rate`` a positive double (or
    decimal) and ``rate_dec`` its decimal(36,22) form.  NULL means the
    quotient is far beyond any storable amount.  Callers handle rate <= 0.
    """
    if rate_dec is None:
        rate_dec = rate_as_decimal(rate)
    rate_f = rate.cast("double")
    cents = (F.abs(amount) * 100).cast(CENTS)
    # floor((2c + r) / 2r) = round-half-up of c / r for c >= 0, r > 0.
    numerator = (cents * 2).cast(CENTS) + rate_dec
    denominator = rate_dec + rate_dec
    exact = F.call_function("div", numerator, denominator)
    signed = F.when(amount < 0, -exact).otherwise(exact)
    approx = F.abs(amount.cast("double")) * 100 / rate_f
    return (
        F.when(rate_dec.isNull(), F.lit(0).cast(LongType()))   # rate >= 1e14: below half a cent
        .when(rate_dec == 0, F.lit(None).cast(LongType()))     # rate below 1e-22
        .when(approx < GUARD_CENTS, signed)
        .otherwise(F.lit(None).cast(LongType()))
    )


def cents_to_money(cents: Column) -> Column:
    """Cents as decimal(10,2); callers check the range first."""
    return (cents.cast(DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(MONEY)


def fits_money(cents: Column) -> Column:
    """TRUE when the amount in cents can be stored as decimal(10,2)."""
    return cents.isNotNull() & (F.abs(cents) < MAX_CENTS)


def amount_at_stored_rate(amount: Column, rate: Column) -> Column:
    """``amount`` divided by a six-decimal rate, rounded half away from zero, as decimal(38,2).

    Whole numbers throughout, so a tiny rate gives its large amount exactly.
    NULL where the rate is 0.
    """
    cents = F.abs(amount * 100).cast(LongType())
    millionths = (rate * 1_000_000).cast(LongType())
    exact = F.call_function("div", cents * 2_000_000 + millionths, millionths * 2)
    signed = F.when(amount < 0, -exact).otherwise(exact).cast(DecimalType(20, 0))
    return F.when(rate != 0, (signed * F.lit(Decimal("0.01"))).cast(DecimalType(38, 2)))
