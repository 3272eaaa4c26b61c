"""Jobs over the landed rate-service responses and the fallback table."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.operators import rates as rate_ops
from ledgerline.plans.context import DEFAULT_BASE, DEFAULT_RUN_TS, RunFolder, Tables


def rate_snapshots(spark: SparkSession, tables_dir: str, out: RunFolder | None = None) -> DataFrame:
    """Build the long rate table, written partitioned by snapshot day, plus its quarantine."""
    out = out or RunFolder(spark, "rate_snapshots")
    res = rate_ops.rate_snapshots_with_quarantine(Tables(spark, tables_dir).payloads,
                                                  stage=lambda df: out.write(df, "parsed"))
    out.write(res.quarantine, "quarantine")
    # Range partitioning gives each task a contiguous run of days (and still
    # splits a busy day), so a day folder gets one or two files, not one per task.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_day = (res.rates.withColumn("snapshot_day", F.to_date("snapshot_ts"))
              .repartitionByRange(n, "snapshot_day", "snapshot_ts"))
    # The declared schema also reads the folder of a feed without any usable response.
    return out.write(by_day, "rates", schemas.RATE_SNAPSHOTS, partition_by=["snapshot_day"])


def rebase_rates(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE,
                 out: RunFolder | None = None) -> DataFrame:
    """Every snapshot's rates per one unit of ``base``.

    Snapshots dropped for a missing, NULL or zero base rate are written to
    the run folder as ``dropped_snapshots``.
    """
    out = out or RunFolder(spark, "rebase_rates")
    # The rates and the dropped snapshots both read one staged parse of the bodies.
    snaps = out.write(rate_ops.rate_snapshots(Tables(spark, tables_dir).payloads), "snapshots")
    res = rate_ops.rebase_with_report(snaps, base)
    out.write(res.dropped, "dropped_snapshots")
    return res.rates


def rebase_report(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Snapshots dropped by the rebase because the base rate is missing or not positive."""
    snaps = rate_ops.rate_snapshots(Tables(spark, tables_dir).payloads)
    return rate_ops.rebase_with_report(snaps, base).dropped


def live_rate_table(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                    base: str = DEFAULT_BASE) -> DataFrame:
    """The live rates a run at ``run_ts`` uses."""
    return rate_ops.live_rate_table(Tables(spark, tables_dir).payloads, run_ts, base)


def fallback_rate_dimension(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """The fallback rates per ``base`` with their usability."""
    return rate_ops.fallback_rate_dimension(Tables(spark, tables_dir).fallback, base)


def resolve_rate(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                 base: str = DEFAULT_BASE) -> DataFrame:
    """The rate each currency of the stored orders converts with at ``run_ts``."""
    t = Tables(spark, tables_dir)
    dim = rate_ops.run_rate_dimension(t.payloads, t.fallback, run_ts, base)
    return rate_ops.resolve_rate(t.store, dim)


def lookup_live_rate(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                     base: str = DEFAULT_BASE) -> DataFrame:
    """Each stored order with its live rate, or NULL."""
    t = Tables(spark, tables_dir)
    return rate_ops.lookup_live_rate(t.store, rate_ops.live_rate_table(t.payloads, run_ts, base))


def currency_catalogue(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The codes the service offered at ``run_ts``."""
    return rate_ops.currency_catalogue(Tables(spark, tables_dir).payloads, run_ts)


def currency_catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each code appeared in and left the catalogue."""
    return rate_ops.currency_catalogue_changes(Tables(spark, tables_dir).payloads)


def daily_rates(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Daily rate history per currency."""
    snaps = rate_ops.rate_snapshots(Tables(spark, tables_dir).payloads)
    return rate_ops.daily_rates(rate_ops.rebase_rates(snaps, base))


def rate_feed_gaps(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Stretches with no usable snapshot for more than seven hours."""
    return rate_ops.rate_feed_gaps(rate_ops.rate_snapshots(Tables(spark, tables_dir).payloads), base)


def rate_feed_quality(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Per-response quality report of the rate feed."""
    return rate_ops.rate_feed_quality(Tables(spark, tables_dir).payloads, base)


def refresh_fallback_rates(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                           base: str = DEFAULT_BASE, out: RunFolder | None = None) -> DataFrame:
    """Rebuild the fallback table from the latest live rates; written beside the old one."""
    t = Tables(spark, tables_dir)
    rebased = rate_ops.rebase_rates(rate_ops.rate_snapshots(t.payloads), base)
    out = out or RunFolder(spark, "refresh_fallback_rates")
    return out.write(rate_ops.refresh_fallback_rates(rebased, t.fallback, run_ts), "fallback_rates")
