"""Rate tables: snapshots, rebasing, live and fallback rates, feed reports.

A rate is units of the currency per one unit of the base, so conversion
divides by it.  The service quotes rates per USD; ``rebase`` divides each
snapshot by its base-currency rate.  Rate inputs are small next to the
order tables (one row per snapshot and currency), so the dimensions built
here are broadcast to the order joins after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from ledgerline.functions.money import rate_as_decimal, stored_rate
from ledgerline.functions.times import seconds_between
from ledgerline.sources.payloads import (
    CATALOGUE_ENDPOINT, HTTP_OK, RATES_ENDPOINT, catalogue_payloads, is_number,
    number_or_null, rate_payloads, usable_rate_payloads,
)

DEFAULT_BASE = "EUR"
FEED_CADENCE_HOURS = 6
GAP_HOURS = 7  # consecutive snapshots further apart than this are a gap


class MissingRates(Exception):
    """No usable rate data exists for the request; nothing should be written."""


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


# ---------------------------------------------------------------- snapshots

@dataclass
class SnapshotResult:
    rates: DataFrame        # long table, one row per snapshot and currency
    quarantine: DataFrame   # unusable responses with their problem


def rate_snapshots_with_quarantine(payloads: DataFrame, stage=None) -> SnapshotResult:
    """Long rate table plus the responses that could not be used.

    Usable responses sharing a rate timestamp form one snapshot, represented
    by the earliest fetched (then smallest payload id); the others are
    recorded as ``duplicate_snapshot``.  Rate values become doubles inside
    the map (NULL for null or text).  ``stage`` (write a frame to shared
    storage and return it read back) receives the parsed responses, so the
    table and the quarantine share one parse of the bodies.  The ranking
    window holds the few responses of one rate timestamp.
    """
    parsed = rate_payloads(payloads).select(
        "payload_id", "fetched_at", "http_status", "snapshot_ts", "base",
        F.transform_values("rates", lambda _, v: number_or_null(v)).alias("rates"), "problem")
    if stage is not None:
        parsed = stage(parsed)
    usable = parsed.filter(F.col("problem").isNull())
    first = Window.partitionBy("snapshot_ts").orderBy("fetched_at", "payload_id")
    tagged = usable.withColumn("_is_rep", F.row_number().over(first) == 1)
    chosen = tagged.filter(F.col("_is_rep"))
    rates = chosen.select("snapshot_ts", "payload_id", "fetched_at", "base",
                          F.explode("rates").alias("currency", "rate_per_usd"))
    quarantine = (parsed.filter(F.col("problem").isNotNull())
                  .select("payload_id", "fetched_at", "http_status", "problem")
                  .unionByName(tagged.filter(~F.col("_is_rep"))
                               .select("payload_id", "fetched_at", "http_status",
                                       F.lit("duplicate_snapshot").alias("problem"))))
    return SnapshotResult(rates, quarantine)


def rate_snapshots(payloads: DataFrame) -> DataFrame:
    return rate_snapshots_with_quarantine(payloads).rates


@dataclass
class RebaseResult:
    rates: DataFrame     # snapshot_ts, payload_id, fetched_at, currency, rate
    dropped: DataFrame   # snapshots without a positive base rate


def rebase_with_report(snapshots: DataFrame, base: str = DEFAULT_BASE) -> RebaseResult:
    """Divide each snapshot's rates by its ``base`` rate (exact code match)."""
    base_rows = (snapshots.filter((F.col("currency") == base) & (F.col("rate_per_usd") > 0))
                 .select("snapshot_ts", F.col("rate_per_usd").alias("_base_rate")))
    joined = snapshots.join(base_rows, "snapshot_ts")
    rates = joined.select(
        "snapshot_ts", "payload_id", "fetched_at", "currency",
        F.when(F.col("currency") == base, F.lit(1.0))
        .otherwise(F.col("rate_per_usd") / F.col("_base_rate")).alias("rate"))
    dropped = (snapshots.join(base_rows, "snapshot_ts", "left_anti")
               .groupBy("snapshot_ts", "payload_id", "fetched_at")
               .agg(F.max(F.when(F.col("currency") == base, F.col("rate_per_usd"))).alias("_b"),
                    F.max((F.col("currency") == base).cast("int")).alias("_has"))
               .select("snapshot_ts", "payload_id", "fetched_at",
                       F.when(F.col("_has").isNull() | (F.col("_has") == 0), F.lit("base_missing"))
                       .when(F.col("_b").isNull(), F.lit("base_null"))
                       .otherwise(F.lit("base_not_positive")).alias("reason")))
    return RebaseResult(rates, dropped)


def rebase_rates(snapshots: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    return rebase_with_report(snapshots, base).rates


# ---------------------------------------------------------- rates of a run

def _latest_usable(candidates: DataFrame, parse, usable: Column, run_ts, what: str,
                   first_batch: int = 64, size: Column | None = None):
    """Payload id of the newest candidate (by fetched_at, then payload_id) that is usable.

    Candidates are ranked on their metadata columns alone, so bodies are not
    read; only the newest ``first_batch`` bodies are parsed, widening the
    window eightfold until a usable one is found or all were tried.  With
    ``size`` (a column of the parsed body) the result is ``(id, size)``,
    gathered by the same job.
    """
    ranked = candidates.select("payload_id", "fetched_at")
    n = first_batch
    while True:
        top = ranked.orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc()).limit(n)
        ids = candidates.join(F.broadcast(top.select("payload_id")), "payload_id", "left_semi")
        extra = [] if size is None else [size.alias("_size")]
        pick = (parse(ids).filter(usable)
                .agg(F.max(F.struct("fetched_at", "payload_id", *extra)).alias("p")).collect()[0]["p"])
        if pick is not None:
            if size is None:
                return int(pick["payload_id"])
            return int(pick["payload_id"]), int(pick["_size"] or 0)
        if top.count() < n:
            raise MissingRates(f"no usable {what} fetched by {run_ts}")
        n *= 8


def live_rate_table(payloads: DataFrame, run_ts, base: str = DEFAULT_BASE) -> DataFrame:
    """The rates a run at ``run_ts`` uses: the latest usable response fetched by then.

    The response must quote a positive number for ``base``.  Columns:
    currency, rate (units per ``base``), rate_date (its fetch time),
    payload_id.  Raises :class:`MissingRates` when no response qualifies.
    """
    return _live_rate_table(payloads, run_ts, base)[0]


def _live_rate_table(payloads: DataFrame, run_ts, base: str) -> tuple[DataFrame, int]:
    """The live rate table and a bound on its rows: the size of the chosen body's rate map."""
    cands = payloads.filter((F.col("endpoint") == RATES_ENDPOINT) & (F.col("http_status") == HTTP_OK)
                            & (F.col("fetched_at") <= _ts(run_ts)))
    base_value = number_or_null(F.col("rates")[base])
    pid, n_rates = _latest_usable(cands, usable_rate_payloads, base_value > 0, run_ts, "rate snapshot",
                                  size=F.size("rates"))
    chosen = usable_rate_payloads(cands.filter(F.col("payload_id") == F.lit(pid))).withColumn("_base", base_value)
    return (chosen.select("payload_id", "fetched_at", "_base",
                          F.explode("rates").alias("currency", "_v"))
            .withColumn("_value", number_or_null(F.col("_v")))
            .filter(F.col("_value") > 0)
            .select("currency",
                    F.when(F.col("currency") == base, F.lit(1.0))
                    .otherwise(F.col("_value") / F.col("_base")).alias("rate"),
                    F.col("fetched_at").alias("rate_date"), "payload_id"), n_rates)


def fallback_rate_dimension(fallback: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Fallback rates re-expressed per ``base``, with ``usable`` = rate > 0.

    Raises :class:`MissingRates` when the base has no positive fallback rate.
    """
    return _fallback_rate_dimension(fallback, base)[0]


def _fallback_rate_dimension(fallback: DataFrame, base: str) -> tuple[DataFrame, int]:
    """The fallback dimension and its row count, read by the job that finds the base rate."""
    got = (fallback.agg(F.max(F.when(F.col("currency") == base, F.col("rate"))).alias("r"),
                        F.count(F.lit(1)).alias("n")).collect()[0])
    row, n_rows = got["r"], int(got["n"])
    if row is None or not row > 0:
        raise MissingRates(f"no positive fallback rate for base {base}")
    base_rate = float(row)
    rate = F.col("rate") if base_rate == 1.0 else F.col("rate") / F.lit(base_rate)
    return fallback.select("currency", rate.alias("rate"), "rate_date",
                           (rate > 0).alias("usable")), n_rows


def rate_dimension(live: DataFrame, fallback_dim: DataFrame) -> DataFrame:
    """One row per currency either table can convert: live if positive, else fallback.

    Carries the conversion-ready forms of the rate: ``rate_dec`` (exact
    decimal of the double) and ``exchange_rate`` (six places, as stored).
    """
    lv = live.filter(F.col("rate") > 0).select(
        "currency", F.col("rate").alias("_lr"), F.col("rate_date").alias("_ld"))
    fb = fallback_dim.filter("usable").select(
        "currency", F.col("rate").alias("_fr"), F.col("rate_date").alias("_fd"))
    j = lv.join(fb, "currency", "full")
    is_live = F.col("_lr").isNotNull()
    rate = F.when(is_live, F.col("_lr")).otherwise(F.col("_fr"))
    return j.select(
        "currency", rate.alias("rate"),
        F.when(is_live, F.col("_ld")).otherwise(F.col("_fd")).alias("rate_date"),
        F.when(is_live, F.lit("live")).otherwise(F.lit("fallback")).alias("rate_source"),
        rate_as_decimal(rate).alias("rate_dec"),
        stored_rate(rate).alias("exchange_rate"))


def run_rate_dimension(payloads: DataFrame, fallback: DataFrame, run_ts,
                       base: str = DEFAULT_BASE) -> DataFrame:
    """The size-checked, broadcast rate dimension of a run.

    The dimension has at most one row per currency of the live table or the
    fallback table, so the two row bounds gathered while picking the live
    response and the fallback base rate bound it; it is never counted.
    """
    from ledgerline.operators.joins import broadcast_checked
    live, n_live = _live_rate_table(payloads, run_ts, base)
    fallback_dim, n_fallback = _fallback_rate_dimension(fallback, base)
    return broadcast_checked(rate_dimension(live, fallback_dim), known_rows=n_live + n_fallback)


def resolve_rate(store: DataFrame, dim: DataFrame) -> DataFrame:
    """For each distinct currency text of the orders, the rate a run uses (or NULLs)."""
    return (store.select("currency").distinct()
            .join(dim.select("currency", "rate", "rate_date", "rate_source"), "currency", "left"))


def lookup_live_rate(store: DataFrame, live: DataFrame) -> DataFrame:
    """Each order with its live rate for the exact currency text, or NULL."""
    from ledgerline.operators.joins import broadcast_checked
    lv = broadcast_checked(live.select("currency", F.col("rate").alias("live_rate")))
    return store.select("order_id", "currency").join(lv, "currency", "left") \
        .select("order_id", "currency", "live_rate")


# ------------------------------------------------------------ feed reports

def daily_rates(rebased: DataFrame) -> DataFrame:
    """Per day and currency: snapshot count, closing rate and range (positive rates only)."""
    pos = rebased.filter(F.col("rate") > 0).withColumn("rate_day", F.to_date("snapshot_ts"))
    return (pos.groupBy("rate_day", "currency")
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.max(F.struct("snapshot_ts", "rate")).alias("_close"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
            .select("rate_day", "currency", "n_snapshots",
                    F.col("_close.rate").alias("close_rate"), "min_rate", "max_rate",
                    F.col("_close.snapshot_ts").alias("close_snapshot_ts")))


def base_snapshots(snapshots: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Snapshot times whose representative quotes a positive ``base`` rate."""
    return (snapshots.filter((F.col("currency") == base) & (F.col("rate_per_usd") > 0))
            .select("snapshot_ts").distinct())


def sequence_by_month(df: DataFrame, ts: str, *tie: str, name: str = "seq") -> DataFrame:
    """``df`` with ``name``: each row's 1-based position in (``ts``, ``tie``...) order.

    Rows are numbered within their calendar month (one window partition per
    month) and shifted by the number of rows in earlier months, which comes
    from a table of one row per month.  No task sees the whole history.
    """
    m = df.withColumn("_month", F.date_trunc("month", F.col(ts)))
    per_month = m.groupBy("_month").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_month.select("_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = m.withColumn("_in", F.row_number().over(Window.partitionBy("_month").orderBy(ts, *tie)))
    return (numbered.join(F.broadcast(offsets), "_month")
            .withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
            .drop("_month", "_in", "_off"))


def rate_feed_gaps(snapshots: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Consecutive usable snapshots more than seven hours apart.

    Snapshot times are numbered in order (:func:`sequence_by_month`) and each
    is joined to the next number, an equi-join, so no single task walks the
    whole feed history.
    """
    times = sequence_by_month(base_snapshots(snapshots, base), "snapshot_ts")
    nxt = times.select((F.col("seq") - 1).alias("seq"), F.col("snapshot_ts").alias("to_ts"))
    pairs = times.join(nxt, "seq").select(F.col("snapshot_ts").alias("from_ts"), "to_ts")
    hours = seconds_between(F.col("from_ts"), F.col("to_ts")) / 3600
    return (pairs.filter(F.col("to_ts").isNotNull())
            .withColumn("gap_hours", hours)
            .filter(F.col("gap_hours") > GAP_HOURS)
            .select("from_ts", "to_ts", "gap_hours",
                    (F.round(F.col("gap_hours") / FEED_CADENCE_HOURS) - 1).cast("int").alias("missed")))


def rate_feed_quality(payloads: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """One quality row per rate response: parse outcome, value counts, repeats, status."""
    parsed = rate_payloads(payloads)
    ok = (F.col("http_status") == 200) & F.col("rates").isNotNull()
    vals = F.map_values("rates")
    earlier = Window.partitionBy("payload").orderBy("fetched_at", "payload_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    out = parsed.select(
        "payload_id", "fetched_at", "http_status",
        ok.alias("parse_ok"),
        F.when(ok, F.size(vals)).alias("n_rates"),
        F.when(ok, F.size(F.filter(vals, lambda v: ~is_number(v)))).alias("n_null"),
        F.when(ok, F.size(F.filter(vals, lambda v: is_number(v) & (F.try_variant_get(v, "$", "double") == 0))))
        .alias("n_zero"),
        (ok & F.coalesce(number_or_null(F.col("rates")[base]) > 0, F.lit(False))).alias("has_base"),
        F.when(F.col("payload").isNotNull(), F.min("payload_id").over(earlier)).alias("duplicate_of"))
    status = (F.when(F.col("http_status") != 200, F.lit("error"))
              .when(~F.col("parse_ok"), F.lit("broken"))
              .when(F.col("duplicate_of").isNotNull(), F.lit("duplicate"))
              .when(~F.col("has_base"), F.lit("no_base"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status).select(
        "payload_id", "fetched_at", "http_status", "parse_ok",
        F.col("n_rates").cast("int"), F.col("n_null").cast("int"), F.col("n_zero").cast("int"),
        "has_base", "duplicate_of", "status")


def refresh_fallback_rates(rebased: DataFrame, fallback: DataFrame, run_ts) -> DataFrame:
    """New fallback table: the latest positive live rate per currency, else the old row."""
    cand = rebased.filter((F.col("rate") > 0) & (F.col("fetched_at") <= _ts(run_ts)))
    latest = (cand.groupBy("currency")
              .agg(F.max(F.struct("snapshot_ts", "payload_id", "rate", "fetched_at")).alias("_l"))
              .select("currency", F.col("_l.rate").alias("rate"),
                      F.col("_l.fetched_at").alias("rate_date"), F.lit("live").alias("source")))
    kept = (fallback.join(latest.select("currency"), "currency", "left_anti")
            .select("currency", "rate", "rate_date", F.lit("kept").alias("source")))
    return latest.unionByName(kept)


# ---------------------------------------------------------------- catalogue

def currency_catalogue(payloads: DataFrame, run_ts) -> DataFrame:
    """Codes offered by the latest usable catalogue response fetched by ``run_ts``."""
    cands = payloads.filter((F.col("endpoint") == CATALOGUE_ENDPOINT) & (F.col("http_status") == HTTP_OK)
                            & (F.col("fetched_at") <= _ts(run_ts)))
    pid = _latest_usable(cands, catalogue_payloads, F.lit(True), run_ts, "currency catalogue")
    return (catalogue_payloads(cands.filter(F.col("payload_id") == F.lit(pid)))
            .select("payload_id", F.explode("codes").alias("code", "_v"))
            .select("code",
                    F.when(F.schema_of_variant("_v") == "STRING",
                           F.variant_get("_v", "$", "string")).alias("name"),
                    "payload_id"))


def currency_catalogue_changes(payloads: DataFrame) -> DataFrame:
    """When each code appeared in and left the catalogue, and how often it went missing.

    Responses are numbered in fetch order (:func:`sequence_by_month`, so no
    single task walks the whole history); per code, a gap is a run of
    responses between its first and last listing that omit it.
    """
    cat = catalogue_payloads(payloads)
    seq = sequence_by_month(cat.select("payload_id", "fetched_at", "codes"), "fetched_at", "payload_id")
    last = seq.agg(F.max("seq").alias("last")).collect()[0]["last"]
    listed = seq.select("seq", "fetched_at", F.explode(F.map_keys("codes")).alias("code"))
    prev = Window.partitionBy("code").orderBy("seq")
    runs = listed.withColumn("_prev", F.lag("seq").over(prev))
    per_code = (runs.groupBy("code")
                .agg(F.min(F.struct("seq", "fetched_at")).alias("_first"),
                     F.max(F.struct("seq", "fetched_at")).alias("_last"),
                     F.count(F.lit(1)).alias("n_payloads"),
                     F.sum(F.when(F.col("seq") - F.col("_prev") > 1, 1).otherwise(0)).alias("gaps")))
    return per_code.select("code", F.col("_first.fetched_at").alias("first_seen"),
                F.col("_last.fetched_at").alias("last_seen"),
                F.col("n_payloads").cast("bigint"),
                (F.col("_last.seq") == F.lit(last)).alias("in_latest"),
                F.col("gaps").cast("bigint"))
