"""Small builders for made-up test tables."""

from datetime import datetime
from decimal import Decimal

from ledgerline import schemas


def ts(s: str) -> datetime:
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def d(s) -> Decimal:
    return Decimal(str(s))


def feed(spark, rows):
    """order_feed rows: (order_id, email, order_date, amount, currency, created_at)."""
    return spark.createDataFrame([(r[0], r[1], ts(r[2]) if isinstance(r[2], str) else r[2],
                                   d(r[3]) if r[3] is not None else None, r[4],
                                   ts(r[5]) if isinstance(r[5], str) else r[5]) for r in rows],
                                 schemas.ORDER_FEED)


def uid(n: int) -> str:
    """A valid lower-case UUID text numbered n."""
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def sorted_rows(df, *cols):
    rows = df.select(*cols).collect() if cols else df.collect()
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
