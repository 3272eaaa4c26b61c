"""Helpers shared by the streams."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import join_path, path_exists
from ledgerline.sources.literal import literal_rows

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def batch_dir(root: str, batch_id: int) -> str:
    return join_path(root, f"batch_id={batch_id}")


def fs_and_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was completed."""
    fs, path = fs_and_path(spark, join_path(pattern, "_SUCCESS"))
    found = fs.globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """TRUE when batch ``batch_id`` was fully written under ``root`` before."""
    return bool(_committed_folders(spark, join_path(batch_dir(root, batch_id), "attempt=*")))


def last_committed(spark: SparkSession, root: str) -> int | None:
    """The highest number of a batch that was fully written under ``root``."""
    folders = _committed_folders(spark, join_path(root, "batch_id=*", "attempt=*"))
    return max((int(folder.split("/batch_id=")[-1].split("/")[0]) for folder in folders), default=None)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (an empty batch still commits).

    Each attempt has a folder of its own, so what a stopped attempt left behind
    is never read.
    """
    df.write.parquet(join_path(batch_dir(root, batch_id), f"attempt={uuid.uuid4().hex}"))


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All committed batches under ``root``, or those numbered below ``before``; ``root`` may be one batch's folder."""
    folders = _committed_folders(spark, join_path(root, "attempt=*"))
    for folder in _committed_folders(spark, join_path(root, "batch_id=*", "attempt=*")):
        if before is None or int(folder.split("/batch_id=")[-1].split("/")[0]) < before:
            folders.append(folder)
    if not folders:
        return literal_rows(spark, schema, [])
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def parse_ts(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.strptime(str(value)[:19], TS_FORMAT)


def trigger_time(start_ts, batch_id: int, interval_minutes: int) -> datetime:
    return parse_ts(start_ts) + timedelta(minutes=interval_minutes * batch_id)


def run_once(query_builder) -> None:
    """Run a stream until all data available now is processed, however long it takes."""
    q = query_builder.trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")
