"""Order id rules."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column

# Canonical UUID text: 8-4-4-4-12 hex digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def is_uuid_text(col: Column) -> Column:
    """TRUE when ``col`` is UUID text (the length test rules out a trailing newline)."""
    return (F.length(col) == 36) & col.rlike(UUID_PATTERN)


def order_key(col: Column) -> Column:
    """The key an order id is stored and matched under: lower-case text."""
    return F.lower(col)
