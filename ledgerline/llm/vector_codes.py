"""Vectors compressed to short codes, with codebooks learned by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its part's codebook.  The parts that chose an entry form a
ball around it.  Once an entry has moved, a part at distance d from it can only
be nearer to entries within 2d of it.  So the ball's radius gives the neighbour
entries, parts nearer than half the way to the first neighbour are a stable core
that needs no comparison, and the rings beyond meet only the neighbours in reach.

Each task works on its own rows and hands on one row of sums for each batch, so
only the codebooks, whose size is fixed, pass through Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exactly."""
    reach = float(np.abs(points).max(initial=0)) + float(np.abs(entries).max(initial=0))
    if points.shape[1] * reach * reach < 2**52:  # floats of this size are exact, and much faster
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    squares = (points * points).sum(axis=1)[:, None] + (entries * entries).sum(axis=1)
    return (squares - 2 * (points @ entries.T)).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lowest of equally near ones, and its squared distance.

    ``before`` holds an entry for each point that is likely to be near, as the
    round before chose it; it saves comparisons and changes no result.
    """
    if before is None:
        found = _distances(points, entries)
        chosen = found.argmin(axis=1)
        return chosen, found[np.arange(len(points)), chosen]
    between = _distances(entries, entries)
    chosen, least = before.copy(), ((points - entries[before]) ** 2).sum(axis=1)
    for ball in np.unique(before):
        members = np.flatnonzero(before == ball)
        reach = 4 * least[members]
        by_distance = np.argsort(between[ball], kind="stable")
        neighbours = by_distance[between[ball][by_distance] <= reach.max()]
        in_reach = np.searchsorted(between[ball][neighbours], reach, side="right")
        inner = 1  # the ball's own entry: members that reach no other are its core
        while inner < len(neighbours):
            outer = min(2 * inner, len(neighbours))
            ring = members[(in_reach > inner) & (in_reach <= outer)]
            if len(ring):
                candidates = np.sort(neighbours[:outer])
                found = _distances(points[ring], entries[candidates])
                best = found.argmin(axis=1)
                chosen[ring], least[ring] = candidates[best], found[np.arange(len(ring)), best]
            inner = outer
    return chosen, least


def _assign(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Choose the entries of ``rows`` (id, label, vector, and code from the second time on) again.

    Adds ``error``, and ``totals`` on the first row of each batch: how often
    each entry was chosen, and the sums of the parts that chose it.
    """
    n_parts, n_entries, width = codebooks.shape
    again = "code" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = batch["vector"].flatten().to_numpy().reshape(n, n_parts, width)
            if again:
                before = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(n, n_parts).astype(np.int64)
            codes, error = np.empty((n, n_parts), np.uint8), np.zeros(n, np.int64)
            totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
            for p in range(n_parts):
                chosen, distance = nearest(parts[:, p], codebooks[p], before[:, p] if again else None)
                codes[:, p] = chosen
                error += distance
                np.add.at(totals[p, :, 1:], chosen, parts[:, p])
                totals[p, :, 0] = np.bincount(chosen, minlength=n_entries)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(error), pa.array([totals.ravel()] + [None] * (n - 1), pa.list_(pa.int64()))],
                ["id", "label", "vector", "code", "error", "totals"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("id", "label", "vector", *["code"] * again).mapInArrow(
        run, f"id long, label {label}, vector array<long>, code binary, error long, totals array<long>")


def _moved(codebooks: np.ndarray, coded: DataFrame) -> np.ndarray:
    """Each entry moved to the rounded-down mean of the parts that chose it; unused entries stay."""
    sums = (coded.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("sum"))
            .toPandas())
    n_parts, n_entries, width = codebooks.shape
    totals = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    totals[sums["pos"]] = sums["sum"]
    totals = totals.reshape(n_parts, n_entries, width + 1)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (id, label, vector array<long>), and the codebooks (part, entry, position).

    The codes are rows of id, label, ``code`` (one byte for each part) and
    ``error``, the squared distance to the entries.  Codebooks start from the
    vectors with the smallest ids (those without one last), of equal ids the smaller vector; with fewer
    vectors than ``entries`` (256 at most) there are fewer entries.  All vectors
    need the length of the first of these; others take no part.  A length that
    ``parts`` does not divide is filled up with zeros.  Squared distances must fit
    64 bits.  Repeated rows are each coded, and count each.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else 0
    width = -(-length // parts)
    filling = F.array_repeat(F.lit(0).cast("long"), width * parts - length)
    rows = vectors.where(F.size("vector") == length).select("id", "label", F.concat("vector", filling).alias("vector"))
    start = [row["vector"] + [0] * (width * parts - length) for row in first if len(row["vector"]) == length]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        rows = tables.staged(_assign(rows, codebooks), "vector-codes")
        codebooks = _moved(codebooks, rows)
    return tables.staged(_assign(rows, codebooks).select("id", "label", "code", "error"), "vector-codes"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings: vec_id, code (hex), error, label_error, codebooks_sha256.

    Components are floor(256 * x).  Embeddings that are NULL or hold NULL or
    non-finite components take no part.  ``label_error`` adds up the errors of
    all embeddings with the same label, those without one together.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    vectors = tables.read(spark, tables_dir, "embeddings").where("embedding is not null").where(finite).select(
        F.col("vec_id").alias("id"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    coded, codebooks = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Written first, so that Spark knows the size of this side and broadcasts it only if it is small.
    by_label = tables.staged(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
