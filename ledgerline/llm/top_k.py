"""Exact top-k search by inner product, reading sorted lists without random access.

For each dimension, a block of vectors is a list sorted by what it adds to a
query's score.  The lists are read side by side.  What has been read of a
vector, with the last and the least value of the lists where it has not come up
yet, bounds its score from above and below.  A query stops when no vector outside
a small set can reach its k-th lower bound; only that set is scored in full.
All queries of a block read the lists together, so the bounds are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession, Window

from ledgerline.llm import tables

SCALE = 1_024
QUERIES_PER_BLOCK = 1_024
# Shares of the lists after which the bounds are compared.
DEPTHS = (0.25, 0.6, 1.0)


def top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors for each query: query numbers, vector ids and scores. A query's own id takes no part."""
    n = len(vectors)
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if bound < 2**53 else np.int64  # floats of this size are exact, and much faster
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    order = np.argsort(-vectors, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(vectors, order, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)  # lists read from the top, and from the bottom
    active, out = np.arange(len(queries)), []
    for share in DEPTHS:
        depth = max(1, int(np.ceil(n * share)))
        p, m = up[active], down[active]
        from_top, from_end = place < depth, place >= n - depth
        scores = p @ (vectors * from_top).T + m @ (vectors * from_end).T
        own = query_ids[active][:, None] == ids
        if depth == n:
            lower = upper = scores
        else:
            rest = np.hstack([~from_top, ~from_end]).astype(kind).T
            upper = scores + np.hstack([p * lists[depth - 1], m * lists[n - depth]]) @ rest
            lower = scores + np.hstack([p * lists[-1], m * lists[0]]) @ rest
        lower = np.where(own, -np.inf if kind is np.float64 else np.iinfo(kind).min, lower)
        cut = max(0, n - k)
        least = np.partition(lower, cut, axis=1)[:, cut]
        may = (upper >= least[:, None]) & ~own
        settled = np.full(len(active), depth == n) | (may.sum(axis=1) <= 8 * k)
        for row in np.flatnonzero(settled):
            query = active[row]
            left = np.flatnonzero(may[row])
            full = (vectors[left] @ queries[query]).astype(np.int64)
            best = np.lexsort((ids[left], -full))[:k]
            out.append((np.full(len(best), query), ids[left[best]], full[best]))
        active = active[~settled]
        if not len(active):
            break
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*out))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors packed as one row for each batch and number of dimensions."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["id"].to_numpy(), batch["vector"]
            sizes = np.diff(found.offsets.to_numpy())
            flat = found.flatten().to_numpy()
            for dims in np.unique(sizes):
                rows = sizes == dims
                values = flat[np.repeat(rows, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(dims)], pa.int32()), pa.array([ids[rows].tobytes()], pa.binary()),
                     pa.array([values.tobytes()], pa.binary())], ["dims", "ids", "vectors"])

    return vectors.mapInArrow(pack, "dims int, ids binary, vectors binary")


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, both given as (id, vector array<long>).

    Returns query_id, rank (from 1), vec_id and score.  Equal scores rank by
    smaller id.  A query meets all vectors with as many components, but not
    those with its own id.  Blocks of queries meet blocks of vectors, each pair
    giving k rows for a query at most.
    """
    n_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    pairs = _blocks(vectors).crossJoin(_blocks(queries.repartition(n_blocks)).toDF("q_dims", "q_ids", "q_values"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                dims, ids, vectors, q_dims, q_ids, queries = (x.as_py() for x in pair)
                if dims != q_dims:  # compared here, as a join on it would bring all blocks to one task
                    continue
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                query, found, score = top_k(np.frombuffer(queries, np.int64).reshape(len(q_ids), dims), q_ids,
                                            np.frombuffer(vectors, np.int64).reshape(len(ids), dims), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[query]), pa.array(found), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best matches of every hundredth embedding (by vec_id) among all others.

    Components are floor(1024 * x).  Embeddings that are NULL or hold NULL or
    non-finite components take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    vectors = (tables.read(spark, tables_dir, "embeddings").where("vec_id is not null and embedding is not null")
               .where(finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector")))
    return search(vectors.where("id % 100 = 0"), vectors, k)
