"""The processing ledger and the first-write-wins EUR target.

An order is pending when it has no ledger row or its flag is FALSE.  A NULL
flag is neither done nor pending (unknown is not FALSE).  All joins here are
on ``order_id``; the ledger and target hold one row per id.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from ledgerline.functions.times import hour_start
from ledgerline.schemas import CONVERTED_COLUMNS, ORDER_COLUMNS, SUM_MONEY
from ledgerline.sources.literal import literal_rows

STATES = ("no_row", "false", "null", "true", "orphan")


def _ledger_side(ledger: DataFrame) -> DataFrame:
    return ledger.select("order_id", "processed", "processed_at",
                         F.lit(True).alias("_has_row"))


def orders_with_ledger(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every stored order beside its ledger row (NULLs when it has none)."""
    return (store.join(_ledger_side(ledger), "order_id", "left")
            .select(*ORDER_COLUMNS, "processed", "processed_at",
                    F.coalesce(F.col("_has_row"), F.lit(False)).alias("has_ledger_row")))


def pending_orders(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders the next transfer picks up, with ``ledger_state`` 'no_row' or 'false'.

    The order dates are not considered: an order is never too old.
    """
    j = store.join(_ledger_side(ledger), "order_id", "left")
    state = (F.when(F.col("_has_row").isNull(), F.lit("no_row"))
             .when(F.col("processed") == F.lit(False), F.lit("false")))
    return j.withColumn("ledger_state", state).filter(F.col("ledger_state").isNotNull()) \
        .select(*ORDER_COLUMNS, "ledger_state")


def upsert_ledger(ledger: DataFrame, done_ids: DataFrame, run_ts) -> DataFrame:
    """The ledger after marking ``done_ids`` processed at ``run_ts``.

    Missing rows are inserted, existing rows (any flag) overwritten, other
    rows kept as they are.  Repeated ids give one row; reapplying is a no-op.
    A run's done ids are usually few, so they are broadcast (after a size
    check) and the ledger streams through without a shuffle.
    """
    from ledgerline.operators.joins import broadcast_checked
    from ledgerline.operators.rates import _ts
    done = done_ids.select("order_id").distinct()
    kept = ledger.select("order_id", "processed", "processed_at").join(
        broadcast_checked(done), "order_id", "left_anti")
    marked = done.select("order_id", F.lit(True).alias("processed"),
                         _ts(run_ts).alias("processed_at"))
    return kept.unionByName(marked)


def rows_to_insert(target: DataFrame, incoming: DataFrame, n_incoming: int | None = None) -> DataFrame:
    """Incoming target rows whose order id the target does not hold, one per id.

    The target is probed with the incoming ids (see ``joins.keys_present``),
    so a small run reads one column of a large target and shuffles none of it.
    ``n_incoming``, when the caller knows it, bounds the id count without a
    counting job.
    """
    from ledgerline.operators.joins import keys_present
    one = (incoming.groupBy("order_id").agg(F.min(F.struct(*CONVERTED_COLUMNS[1:])).alias("_r"))
           .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in CONVERTED_COLUMNS[1:]]))
    held = keys_present(target, one, known_rows=n_incoming)
    return one.join(held, "order_id", "left_anti").select(*CONVERTED_COLUMNS)


def insert_if_absent(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """The whole target after the insert, ``inserted_now`` TRUE for added rows."""
    new = rows_to_insert(target, incoming)
    return (target.select(*CONVERTED_COLUMNS).withColumn("inserted_now", F.lit(False))
            .unionByName(new.withColumn("inserted_now", F.lit(True))))


def _presence(store: DataFrame, ledger: DataFrame, target: DataFrame | None) -> DataFrame:
    """One row per id seen in any input, with where it exists and its flag.

    Built as a union and one grouped aggregation instead of chained full
    outer joins: a single shuffle on ``order_id`` with map-side combine.
    """
    t = F.lit(True)
    parts = [
        store.select("order_id", t.alias("in_orders"), F.lit(None).cast("boolean").alias("in_ledger"),
                     F.lit(None).cast("boolean").alias("in_target"),
                     F.lit(None).cast("boolean").alias("processed")),
        ledger.select("order_id", F.lit(None).cast("boolean").alias("in_orders"), t.alias("in_ledger"),
                      F.lit(None).cast("boolean").alias("in_target"), "processed"),
    ]
    if target is not None:
        parts.append(target.select("order_id", F.lit(None).cast("boolean").alias("in_orders"),
                                   F.lit(None).cast("boolean").alias("in_ledger"), t.alias("in_target"),
                                   F.lit(None).cast("boolean").alias("processed")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.groupBy("order_id")
            .agg(F.coalesce(F.max("in_orders"), F.lit(False)).alias("in_orders"),
                 F.coalesce(F.max("in_ledger"), F.lit(False)).alias("in_ledger"),
                 F.coalesce(F.max("in_target"), F.lit(False)).alias("in_target"),
                 F.max("processed").alias("processed")))


def ledger_status_summary(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counts of orders per ledger state, and of ledger rows naming no order."""
    p = _presence(store, ledger, None)
    state = (F.when(~F.col("in_orders"), F.lit("orphan"))
             .when(~F.col("in_ledger"), F.lit("no_row"))
             .when(F.col("processed").isNull(), F.lit("null"))
             .when(F.col("processed"), F.lit("true"))
             .otherwise(F.lit("false")))
    counts = p.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("n"))
    spark = store.sparkSession
    all_states = literal_rows(spark, "state string", [(s,) for s in STATES])
    return (F.broadcast(all_states).join(counts, "state", "left")
            .select("state", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.col("state").isin("no_row", "false").alias("pending")))


def reconcile_ledger_target(store: DataFrame, ledger: DataFrame, target: DataFrame) -> DataFrame:
    """Ids whose ledger state and target presence disagree, with the first issue that applies."""
    p = _presence(store, ledger, target)
    issue = (F.when(F.col("in_ledger") & ~F.col("in_orders"), F.lit("ledger_orphan"))
             .when(F.col("in_target") & ~F.col("in_orders"), F.lit("target_orphan"))
             .when(F.col("in_target") & (~F.col("in_ledger") | (F.col("processed") == F.lit(False))),
                   F.lit("in_target_not_marked"))
             .when(F.col("in_ledger") & (F.col("processed") == F.lit(True)) & ~F.col("in_target"),
                   F.lit("marked_not_in_target"))
             .when(F.col("in_ledger") & F.col("processed").isNull(), F.lit("null_flag")))
    return (p.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("order_id", "issue", "in_orders", "in_ledger", "in_target", "processed"))


def ledger_run_history(ledger: DataFrame, target: DataFrame) -> DataFrame:
    """Per transfer run hour: orders marked done then and their target rows.

    The transfer runs hourly, so the hour of ``processed_at`` names the run;
    the first and last stamps of the hour show whether more than one run or
    a manual fix wrote in it.
    ``n_missing_from_target`` counts orders a run marked done that the
    target does not hold, as a lost target row leaves them.  Both sides are
    unique by order id, so the join never multiplies rows; the per-run
    counts are combined map-side, so a run that marked most orders is not
    gathered into one task.
    """
    done = ledger.filter(F.col("processed") == F.lit(True)).select("order_id", "processed_at")
    held = target.select("order_id", F.lit(True).alias("_held"), "amount_eur")
    return (done.join(held, "order_id", "left")
            .groupBy(hour_start(F.col("processed_at")).alias("run_hour"))
            .agg(F.min("processed_at").alias("first_marked_at"),
                 F.max("processed_at").alias("last_marked_at"),
                 F.count(F.lit(1)).alias("n_marked"),
                 F.count("_held").alias("n_in_target"),
                 F.count_if(F.col("_held").isNull()).alias("n_missing_from_target"),
                 F.sum("amount_eur").cast(SUM_MONEY).alias("eur_total")))


def apply_ledger_log(base: DataFrame, log: DataFrame, newest: str = "processed_at") -> DataFrame:
    """The ledger ``base`` with a log of later marks applied: the newest mark per order wins.

    Column ``newest`` of the log tells which one that is.  A number that grows
    with every write also ranks marks without a time, such as a reset by hand.

    ``log`` holds ledger rows written by runs since ``base`` was written.  A
    run only appends its own marks, so its write grows with its batch, not
    with the ledger; folding the log into a new base can run rarely.  The
    newest mark per order is a grouped ``max`` over a struct, combined
    map-side.
    """
    latest = (log.groupBy("order_id")
              .agg(F.max(F.struct(F.col(newest).alias("_newest"), "processed_at", "processed")).alias("_l"))
              .select("order_id", F.col("_l.processed").alias("processed"),
                      F.col("_l.processed_at").alias("processed_at")))
    kept = base.select("order_id", "processed", "processed_at").join(latest, "order_id", "left_anti")
    return kept.unionByName(latest)
