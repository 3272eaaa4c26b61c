"""Small literal tables built inside the JVM.

Run reports, state lists and empty inputs are a handful of rows known on the
driver.  Building them from literals keeps them out of the Python worker
path (``createDataFrame`` on a list ships pickled rows through a Python
task), so writing a one-row report is a plain JVM job.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, schema: StructType | str, rows: list[tuple]) -> DataFrame:
    """``rows`` (tuples in schema order) as a DataFrame of ``schema``; empty when no rows."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
