"""Rules of the order table and loading landed orders into the store.

The order store holds one row per order id: the id is UUID text stored in
lower case, e-mail and currency keep their exact text, the amount fits
decimal(10,2) and only ``created_at`` may be NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from ledgerline.functions.keys import is_uuid_text, order_key
from ledgerline.schemas import GENERATED_COLUMNS, MONEY, MONEY_IN, ORDER_COLUMNS

MAX_EMAIL_CHARS = 255
MAX_CURRENCY_CHARS = 3
AMOUNT_LIMIT = 100_000_000  # |amount| must stay below this to fit decimal(10,2)

# Rule names in the order they are reported.
RULES = (
    "order_id_null", "order_id_malformed", "email_null", "email_too_long",
    "order_date_null", "amount_null", "amount_overflow", "currency_null",
    "currency_too_long",
)


def _rule_checks() -> list[tuple[Column, str]]:
    """(broken, rule name) per rule, in rule order; ``broken`` may be NULL for NULL input."""
    oid, email, amount, cur = (F.col("order_id"), F.col("customer_email"),
                               F.col("amount"), F.col("currency"))
    return [
        (oid.isNull(), "order_id_null"),
        (oid.isNotNull() & ~is_uuid_text(oid), "order_id_malformed"),
        (email.isNull(), "email_null"),
        (F.char_length(email) > MAX_EMAIL_CHARS, "email_too_long"),
        (F.col("order_date").isNull(), "order_date_null"),
        (amount.isNull(), "amount_null"),
        (F.abs(amount) >= AMOUNT_LIMIT, "amount_overflow"),
        (cur.isNull(), "currency_null"),
        (F.char_length(cur) > MAX_CURRENCY_CHARS, "currency_too_long"),
    ]


def violations(df: DataFrame) -> Column:
    """Array of the rule names a landed order row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in _rule_checks()]))


def passes_rules() -> Column:
    """TRUE when a row breaks no rule: the same rules as :func:`violations`.

    A plain conjunction rather than a test on the violations array, so it
    stays inside generated code and its NOT NULL parts reach the Parquet
    scan as pushed filters.
    """
    ok = F.lit(True)
    for cond, _ in _rule_checks():
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return ok


def with_violations(df: DataFrame) -> DataFrame:
    return df.withColumn("violations", violations(df))


def check_constraints(feed: DataFrame) -> DataFrame:
    """Every landed row that breaks at least one rule, with all its rules."""
    return (with_violations(feed.select(*ORDER_COLUMNS))
            .filter(F.size("violations") > 0))


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows that pass every rule, id lower-cased and amount as decimal(10,2)."""
    cols = [c for c in feed.columns if c not in ORDER_COLUMNS]
    return (feed.filter(passes_rules())
            .select(order_key(F.col("order_id")).alias("order_id"),
                    "customer_email", "order_date",
                    F.col("amount").cast(MONEY).alias("amount"),
                    "currency", "created_at", *cols))


def _winner_key(extra: list[str]) -> Column:
    # Earliest created_at wins with NULL last, then the smallest amount; the
    # remaining columns make the choice deterministic among other ties.
    return F.struct(
        F.col("created_at").isNull().alias("_late"), "created_at", "amount",
        "customer_email", "order_date", "currency", *extra)


def one_row_per_order(valid: DataFrame, row_id: str | None = None) -> DataFrame:
    """Keep one row per order id by the store's tie rule.

    A grouped ``min`` over a struct is combined map-side, so an id that
    repeats millions of times never gathers its rows in one task.
    """
    extra = [row_id] if row_id else []
    best = (valid.groupBy("order_id")
            .agg(F.min(_winner_key(extra)).alias("_w")))
    out = [F.col("order_id")] + [F.col(f"_w.{c}").alias(c) for c in ORDER_COLUMNS[1:]]
    if row_id:
        out.append(F.col(f"_w.{row_id}").alias(row_id))
    return best.select(*out)


def ingest_orders(feed: DataFrame) -> DataFrame:
    """The order store built from landed rows: valid rows, one per order id."""
    return one_row_per_order(valid_rows(feed.select(*ORDER_COLUMNS)))


@dataclass
class IngestResult:
    """Store rows and the quarantine of one ingest."""
    store: DataFrame
    quarantine: DataFrame


def ingest_with_quarantine(feed: DataFrame, row_id: str = "_row_id", stage=None) -> IngestResult:
    """Ingest ``feed`` (which carries a stable ``row_id``) and explain every row left out.

    Quarantine reasons: each broken rule (``violations``), ``duplicate_row``
    for an exact copy of the stored row, ``duplicate_key`` for a differing
    row that lost the tie.  ``stage`` (write a frame to shared storage and
    return it read back) receives the winning rows, so the store and the
    quarantine both read them instead of each repeating the aggregation.
    """
    checked = with_violations(feed)
    bad = (checked.filter(F.size("violations") > 0)
           .select(*ORDER_COLUMNS, "violations",
                   F.lit("rule_violation").alias("reason")))
    valid = valid_rows(feed)
    winners = one_row_per_order(valid, row_id)
    if stage is not None:
        winners = stage(winners)
    w = winners.select("order_id", F.col(row_id).alias("_win_id"),
                       F.struct(*ORDER_COLUMNS[1:]).alias("_win"))
    losers = (valid.join(w, "order_id")
              .filter(F.col(row_id) != F.col("_win_id"))
              .select(*ORDER_COLUMNS,
                      F.array().cast("array<string>").alias("violations"),
                      F.when(F.struct(*ORDER_COLUMNS[1:]).eqNullSafe(F.col("_win")),
                             F.lit("duplicate_row"))
                      .otherwise(F.lit("duplicate_key")).alias("reason")))
    return IngestResult(store=winners.drop(row_id), quarantine=bad.unionByName(losers))


# What becomes of a landed row.  The first two are stored; ``superseded`` is a stored row that lost to a landed one.
STORED_FATES = ("added", "replacing")


def merge_landed(landed: DataFrame, held: DataFrame, row_id: str = "_row_id") -> DataFrame:
    """What becomes of each row of a landed batch, given the stored rows with the same order ids.

    ``landed`` carries a stable ``row_id``.  The tie rule picks a minimum, so it
    may be applied batch by batch: the winner of the batch and the stored row
    together is the winner of all rows so far, whatever the order of the batches.

    Returns the order columns, ``violations`` and ``fate``: ``added`` (a new id),
    ``replacing`` (wins over the stored row, which comes back as ``superseded``),
    ``rule_violation``, ``duplicate_row`` (an exact copy of the winner) or
    ``duplicate_key``.
    """
    no_rules = F.array().cast("array<string>")
    stored = held.select("order_id", "customer_email", "order_date", F.col("amount").cast(MONEY_IN).alias("amount"),
                         "currency", "created_at", F.lit(None).cast(landed.schema[row_id].dataType).alias(row_id),
                         no_rules.alias("violations"), F.lit(False).alias("_new"))
    every = (landed.select(*ORDER_COLUMNS, row_id, violations(landed).alias("violations"), F.lit(True).alias("_new"))
             .unionByName(stored)
             .withColumn("_id", F.when(F.size("violations") == 0, order_key(F.col("order_id")))))
    # A stored row wins over an exact copy of it, since FALSE sorts first.
    winners = (every.filter(F.col("_id").isNotNull()).groupBy("_id")
               .agg(F.min(_winner_key(["_new", row_id])).alias("_w"), F.min("_new").alias("_only_new")))
    same = F.struct(*ORDER_COLUMNS[1:]).eqNullSafe(F.struct(*[F.col(f"_w.{c}") for c in ORDER_COLUMNS[1:]]))
    fate = (F.when(F.col("_id").isNull(), F.lit("rule_violation"))
            .when(~F.col("_new"), F.when(F.col("_w._new"), F.lit("superseded")))   # NULL: stays stored
            .when(F.col(row_id).eqNullSafe(F.col(f"_w.{row_id}")),
                  F.when(F.col("_only_new"), F.lit("added")).otherwise(F.lit("replacing")))
            .when(same, F.lit("duplicate_row")).otherwise(F.lit("duplicate_key")))
    return (every.join(winners, "_id", "left")
            .select(F.coalesce("_id", "order_id").alias("order_id"), *ORDER_COLUMNS[1:], "violations", fate.alias("fate"))
            .filter(F.col("fate").isNotNull()))


def check_primary_key(feed: DataFrame) -> DataFrame:
    """Order ids (lower-cased) found in two or more landed rows.

    ``n_versions`` counts distinct rows (all six columns, NULLs equal); a
    key with more than one version is a conflict rather than a plain repeat.
    Both steps are grouped aggregations with map-side combine.
    """
    keyed = (feed.filter(F.col("order_id").isNotNull())
             .select(order_key(F.col("order_id")).alias("order_id"), *ORDER_COLUMNS[1:]))
    versions = keyed.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("order_id")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") > 1)
            .select("order_id", F.col("n_rows").cast("bigint"),
                    F.col("n_versions").cast("bigint"),
                    (F.col("n_versions") > 1).alias("conflict")))


def apply_order_defaults(rows: DataFrame, load_ts: Column) -> DataFrame:
    """Fill the columns an insert omits with the table defaults.

    Only absent columns are filled: ``created_at`` takes the load time.
    A column the insert supplies, NULL or not, is kept as given.
    """
    out = rows
    if "created_at" not in rows.columns:
        out = out.withColumn("created_at", load_ts.cast("timestamp_ntz"))
    return out.select(*ORDER_COLUMNS)


def apply_ledger_defaults(rows: DataFrame) -> DataFrame:
    """Omitted ledger columns: ``processed`` FALSE, ``processed_at`` NULL."""
    out = rows
    if "processed" not in rows.columns:
        out = out.withColumn("processed", F.lit(False))
    if "processed_at" not in rows.columns:
        out = out.withColumn("processed_at", F.lit(None).cast("timestamp_ntz"))
    return out.select("order_id", "processed", "processed_at")


def apply_target_defaults(rows: DataFrame, load_ts: Column) -> DataFrame:
    """Omitted target audit columns take the load time."""
    out = rows
    for name in ("created_at", "transferred_at"):
        if name not in rows.columns:
            out = out.withColumn(name, load_ts.cast("timestamp_ntz"))
    return out


def generated_columns(store: DataFrame) -> DataFrame:
    """The five columns an order generator inserts."""
    return store.select(*GENERATED_COLUMNS)


class BatchRejected(Exception):
    """An append was refused; nothing was written.

    ``violations`` is a DataFrame of the offending batch rows with reasons.
    """

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def batch_violations(batch: DataFrame, store: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` that stop it from being appended to ``store``.

    Reasons: each broken rule, ``duplicate_in_batch`` when two batch rows
    share an id (after lower-casing) and ``already_stored`` when the store
    holds the id.  Store ids are probed with the batch's ids, so a small
    batch reads one column of a large store without shuffling it.  A
    ``store`` of None is a new, empty store: nothing is probed.
    """
    keyed = with_violations(batch.select(*ORDER_COLUMNS)).withColumn(
        "_key", order_key(F.col("order_id")))
    dup_keys = (keyed.filter(F.col("_key").isNotNull()).groupBy("_key")
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                .select("_key", F.lit(True).alias("_dup")))
    flagged = keyed.join(dup_keys, "_key", "left")
    if store is None:
        flagged = flagged.withColumn("_stored", F.lit(None).cast("boolean"))
    else:
        from ledgerline.operators.joins import keys_present
        stored = (keys_present(store.select(F.col("order_id").alias("_key")),
                               keyed.filter(F.col("_key").isNotNull()), "_key")
                  .withColumn("_stored", F.lit(True)))
        flagged = flagged.join(stored, "_key", "left")
    flagged = (flagged
               .withColumn("violations", F.array_compact(F.concat(
                   F.col("violations"),
                   F.array(F.when(F.col("_dup"), F.lit("duplicate_in_batch")),
                           F.when(F.col("_stored"), F.lit("already_stored")))))))
    return flagged.filter(F.size("violations") > 0).select(*ORDER_COLUMNS, "violations")


def prepare_append(batch: DataFrame) -> DataFrame:
    """Batch rows in stored form: id lower-cased, amount as decimal(10,2)."""
    return batch.select(order_key(F.col("order_id")).alias("order_id"), "customer_email",
                        "order_date", F.col("amount").cast(MONEY).alias("amount"),
                        "currency", "created_at")
