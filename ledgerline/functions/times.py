"""Zone-free arithmetic on zoneless timestamps."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column


def hour_start(ts: Column) -> Column:
    """The full hour at or before a zoneless timestamp."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts).cast("decimal(18,6)"))


def next_hour(ts: Column) -> Column:
    """The full hour at or after a zoneless timestamp."""
    return hour_start(ts + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (double), computed on the wall-clock values.

    Subtracting two zoneless timestamps gives a day-time interval, so no
    session time zone (and no daylight-saving shift) enters the result.
    """
    iv = end - start
    return (F.extract(F.lit("DAY"), iv).cast("double") * 86400
            + F.extract(F.lit("HOUR"), iv).cast("double") * 3600
            + F.extract(F.lit("MINUTE"), iv).cast("double") * 60
            + F.extract(F.lit("SECOND"), iv).cast("double"))
