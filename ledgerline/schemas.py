"""Declared schemas of every table the jobs read or write.

Reads always pass one of these schemas; nothing is inferred.  Timestamps are
zoneless (``timestamp_ntz``) and compared as stored.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

TS = TimestampNTZType()
MONEY_IN = DecimalType(12, 2)      # landed amounts, before the table rule
MONEY = DecimalType(10, 2)         # amounts the order and target tables store
STORED_RATE = DecimalType(16, 6)   # rate column of the EUR target
SUM_MONEY = DecimalType(20, 2)     # exact totals of MONEY columns


def _struct(*fields):
    # The third item records the table rule; file reads mark every column
    # nullable anyway, so the Spark field stays nullable and the rules are
    # enforced by the validation operators instead.
    return StructType([StructField(n, t, True) for n, t, _rule in fields])


# Orders as landed, before any rule is checked.
ORDER_FEED = _struct(
    ("order_id", StringType(), True),
    ("customer_email", StringType(), True),
    ("order_date", TS, True),
    ("amount", MONEY_IN, True),
    ("currency", StringType(), True),
    ("created_at", TS, True),
)

# The order store: one row per order id, rules enforced.
ORDERS = _struct(
    ("order_id", StringType(), False),
    ("customer_email", StringType(), False),
    ("order_date", TS, False),
    ("amount", MONEY, False),
    ("currency", StringType(), False),
    ("created_at", TS, True),
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
GENERATED_COLUMNS = ORDER_COLUMNS[:5]

# Processing ledger: one row per order id the transfer has seen.
LEDGER = _struct(
    ("order_id", StringType(), False),
    ("processed", BooleanType(), True),
    ("processed_at", TS, True),
)

# The EUR target table.
CONVERTED = _struct(
    ("order_id", StringType(), False),
    ("customer_email", StringType(), False),
    ("order_date", TS, False),
    ("original_amount", MONEY, False),
    ("original_currency", StringType(), False),
    ("amount_eur", MONEY, False),
    ("exchange_rate", STORED_RATE, False),
    ("rate_date", TS, False),
    ("created_at", TS, True),
    ("transferred_at", TS, True),
)

CONVERTED_COLUMNS = [f.name for f in CONVERTED.fields]

# Raw responses of the exchange-rate service.
API_PAYLOADS = _struct(
    ("payload_id", LongType(), False),
    ("endpoint", StringType(), False),
    ("fetched_at", TS, False),
    ("http_status", IntegerType(), False),
    ("payload", StringType(), True),
)

# Static dated fallback rates, units per EUR.
FALLBACK_RATES = _struct(
    ("currency", StringType(), False),
    ("rate", DoubleType(), False),
    ("rate_date", TS, False),
)

# Long rate table: one row per snapshot and currency, rates per USD.
RATE_SNAPSHOTS = _struct(
    ("snapshot_ts", TS, True),
    ("payload_id", LongType(), True),
    ("fetched_at", TS, True),
    ("base", StringType(), True),
    ("currency", StringType(), True),
    ("rate_per_usd", DoubleType(), True),
)

# Payments store and the purchases mart.
SHOP_ORDERS = _struct(
    ("id", LongType(), False),
    ("merchant_id", LongType(), True),
    ("status", StringType(), True),
    ("amount", MONEY_IN, True),
    ("currency", StringType(), True),
    ("created_at", TS, False),
    ("updated_at", TS, True),
)

PAYMENT_TRANSACTIONS = _struct(
    ("id", LongType(), False),
    ("order_id", LongType(), False),
    ("status", StringType(), True),
    ("processor", StringType(), True),
    ("amount", MONEY_IN, True),
    ("currency", StringType(), True),
    ("created_at", TS, False),
    ("updated_at", TS, True),
)

VERIFICATIONS = _struct(
    ("id", LongType(), False),
    ("transaction_id", LongType(), False),
    ("method", StringType(), True),
    ("outcome", StringType(), True),
    ("updated_at", TS, True),
)

PURCHASES = _struct(
    ("order_id", LongType(), False),
    ("uploaded_at", TS, True),
    ("load_id", LongType(), False),
)

TABLES = {
    "order_feed": ORDER_FEED,
    "order_ledger": LEDGER,
    "converted_orders": CONVERTED,
    "api_payloads": API_PAYLOADS,
    "fallback_rates": FALLBACK_RATES,
    "shop_orders": SHOP_ORDERS,
    "payment_transactions": PAYMENT_TRANSACTIONS,
    "verifications": VERIFICATIONS,
    "purchases": PURCHASES,
}

ORDER_STORE_CLUSTERED = StructType(ORDERS.fields + [StructField("order_day", DateType(), True)])
