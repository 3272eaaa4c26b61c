"""Join helpers."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

# Dimensions up to this many rows are shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows; else leave a shuffle join.

    Meant for small derived dimensions (rate tables, catalogues, a run's ids)
    whose size the planner cannot estimate.  The rows are counted with a
    cheap job on the small side unless the caller passes an upper bound
    ``known_rows`` it already has.
    """
    n = known_rows if known_rows is not None else df.count()
    if n <= max_rows:
        return F.broadcast(df)
    return df


def keys_present(big: DataFrame, keys: DataFrame, key: str = "order_id",
                 max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Distinct ``key`` values of ``keys`` that also occur in ``big``.

    When ``keys`` is small (an hourly batch) its keys are broadcast and
    ``big`` (the target, ledger or store) is only scanned for one column,
    never shuffled; beyond ``max_rows`` keys it is an ordinary shuffle join.
    """
    wanted = broadcast_checked(keys.select(key).distinct(), max_rows, known_rows)
    return big.select(key).join(wanted, key, "left_semi").distinct()
