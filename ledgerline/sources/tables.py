"""Read the landed tables with their declared schemas.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.session import join_path


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_order_feed(spark: SparkSession, tables_dir: str, with_row_id: bool = False) -> DataFrame:
    """The landed order feed, typed and complete (repeats and NULLs kept).

    ``with_row_id`` adds ``_row_id``, a stable identity of the landed row
    (file path and row position), used to tell exact repeats apart.
    """
    df = read_table(spark, tables_dir, "order_feed")
    if with_row_id:
        import pyspark.sql.functions as F
        df = df.withColumn(
            "_row_id",
            F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row")))
    return df


# Typed order-store tables with their defaults.  Parquet tables accept
# NOT NULL and keys are not enforced by the format, so the operators in
# ``operators.orders`` and ``operators.ledger`` check them on every write.
TABLE_DDL = {
    "orders": """
        order_id STRING NOT NULL,
        customer_email STRING NOT NULL,
        order_date TIMESTAMP_NTZ NOT NULL,
        amount DECIMAL(10,2) NOT NULL,
        currency STRING NOT NULL,
        created_at TIMESTAMP_NTZ DEFAULT localtimestamp()""",
    "orders_processed": """
        order_id STRING NOT NULL,
        processed BOOLEAN DEFAULT false,
        processed_at TIMESTAMP_NTZ DEFAULT NULL""",
    "orders_eur": """
        order_id STRING NOT NULL,
        customer_email STRING NOT NULL,
        order_date TIMESTAMP_NTZ NOT NULL,
        original_amount DECIMAL(10,2) NOT NULL,
        original_currency STRING NOT NULL,
        amount_eur DECIMAL(10,2) NOT NULL,
        exchange_rate DECIMAL(16,6) NOT NULL,
        rate_date TIMESTAMP_NTZ NOT NULL,
        created_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
        transferred_at TIMESTAMP_NTZ DEFAULT localtimestamp()""",
}


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Create the order store, ledger and EUR target tables under ``root`` if missing.

    Safe to repeat: existing tables and their data are left as they are.
    Inserts that omit a defaulted column get its default (load time, FALSE
    or NULL).  Returns the qualified table names.
    """
    names = []
    for name, columns in TABLE_DDL.items():
        qualified = f"{database}.{name}" if database else name
        location = join_path(root, name).replace("'", "''")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet LOCATION '{location}'")
        names.append(qualified)
    return names
