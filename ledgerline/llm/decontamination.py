"""Benchmark passages in documents, found with SimHash fingerprints of item-sized windows.

A window has as many words as the benchmark item it is held against.  Windows are
laid where a document shares a run of five words with an item, since without one
there is no similarity: once with the run at its place in the item, and once
starting with the shared words, which finds passages whose parts are swapped.  Each gets a 64-bit fingerprint, cut into one block more
than the number of bits that may differ, so that every fingerprint within that
distance shares a block.  Blocks are looked up in an index of the items.  What is
found is confirmed by the exact weighted similarity of the runs.

All of it is column expressions.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.expressions import once
from ledgerline.operators.joins import broadcast_checked

RUN = 5
SIMILARITY = 75  # percent
# Fingerprints of windows at the threshold differ in 11 bits on average; four standard deviations more are allowed.
RADIUS = 23


# Letters of scripts without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}]"


def _words(text: str) -> Column:
    """Lower-case words of a text: runs of letters and digits; in scripts without spaces, each letter."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hashes of all runs of five words."""
    return once(words, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - (RUN - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, RUN)])))


def _fingerprint(runs: Column) -> Column:
    """SimHash: a bit is set if it is set in at least half of the runs, each counted as often as it occurs."""
    def bit(hashes: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b))
        return F.when(2 * ones >= F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return once(runs, lambda hashes: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(bit(hashes, b))))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks, as structs of block number and bits."""
    n = RADIUS + 1
    edges = [64 * i // n for i in range(n + 1)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.expr(
        f"shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _common(a: str, b: str) -> Column:
    """Size of the common part of two lists of runs, each run weighted by how often it occurs."""
    return F.expr(f"""aggregate(array_intersect({a}, {b}), 0, (n, x) -> n + least(
        size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))""")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that stand in ``docs`` (doc_id, text), exactly or nearly.

    One row for each document and item with a window of 75 percent similarity
    or more: doc_id, ``text_hash`` (xxhash64 of the text), item_id,
    ``similarity`` of the best window, its ``first_word`` (from 0) and
    ``n_words``.  Documents without a leak have no row.  NULL and empty texts
    match nothing, nor do items of fewer than five words, which any text may
    hold by chance.  Documents with the same doc_id, or without one, are told
    apart by their texts; rows that repeat both are one document.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", "text").alias("doc"))
    items = (benchmark.select("item_id", _words("text").alias("words")).where(f"size(words) >= {RUN}")
             .select("item_id", F.size("words").alias("n_words"), _runs(F.col("words")).alias("item_runs")))
    items = tables.staged(items.withColumn("item_print", _fingerprint(F.col("item_runs"))), "benchmark-items")
    anchors = items.select("n_words", F.posexplode("item_runs").alias("offset", "run")).distinct()
    hits = (docs.select("doc", F.posexplode(_runs(_words("text"))).alias("at", "run"))
            .join(broadcast_checked(anchors), "run"))
    places = (hits.groupBy("doc", "n_words", F.expr("at - offset").alias("aligned")).agg(F.min("at").alias("shared"))
              .select("doc", "n_words", F.explode(F.array_distinct(F.array("aligned", "shared"))).alias("first_word")))
    places = tables.staged(places.distinct(), "benchmark-windows")
    texts = (docs.join(broadcast_checked(places.select("doc").distinct()), "doc", "left_semi")
             .select("doc", "doc_id", "text_hash", _runs(_words("text")).alias("runs")))
    # A window that would reach over an end of the text is moved inside.
    inside = F.expr(f"greatest(0, least(first_word, size(runs) + {RUN - 1} - n_words))")
    windows = (texts.join(places, "doc").withColumn("first_word", inside)
               .select("doc", "doc_id", "text_hash", "n_words", "first_word",
                       F.expr(f"slice(runs, first_word + 1, n_words - {RUN - 1})").alias("window_runs"))
               .withColumn("window_print", _fingerprint(F.col("window_runs"))))
    windows = tables.staged(windows, "benchmark-windows")
    index = items.select("n_words", "item_id", "item_print", F.inline(_blocks("item_print")))
    near = (windows.select("*", F.inline(_blocks("window_print")))
            .join(broadcast_checked(index), ["n_words", "block", "bits"])
            .where(f"bit_count(window_print ^ item_print) <= {RADIUS}")
            .groupBy("doc", "item_id", "n_words", "first_word")
            .agg(*[F.first(c).alias(c) for c in ("doc_id", "text_hash", "window_runs")]))
    judged = (near.join(broadcast_checked(items.select("item_id", "n_words", "item_runs")), ["item_id", "n_words"])
              .withColumn("common", _common("window_runs", "item_runs"))
              .withColumn("either", F.expr("size(window_runs) + size(item_runs) - common"))
              .where(f"100 * common >= {SIMILARITY} * either"))
    best = F.max(F.struct((F.col("common") / F.col("either")).alias("similarity"), (-F.col("first_word")).alias("place"),
                          F.col("n_words")))
    return judged.groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best")).select(
        "doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"), "best.n_words")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents; see ``find_leaks`` for the columns."""
    return find_leaks(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
