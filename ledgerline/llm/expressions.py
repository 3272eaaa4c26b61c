"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often a nested expression refers to it."""
    return F.transform(F.array(value), use)[0]
