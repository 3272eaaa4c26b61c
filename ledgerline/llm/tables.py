"""Reading the corpus tables, and shared folders for intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import join_path, new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder, by any path that Spark can read."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
