"""Ranked full-text search with bounds on pairs of terms.

Documents are indexed in blocks: for each term of the queries, the documents of
the block that hold it.  A block knows the most that a term adds to any score,
and for each pair of terms that a query puts together also the most that both
add to one document (its intersection list).  A pair's bound is the larger of
these, which is at most the sum of its terms' bounds and often less.

Once a query has k documents, those that hold only pairs whose bounds together
stay below its k-th score are never looked at, and the others are dropped as soon
as what is left cannot lift them there.  No document that belongs to a result is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession, Window

from ledgerline.llm import tables

# ASCII letters are lower-cased, digits and all bytes outside ASCII stay, the rest separates terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
DOCUMENTS_PER_BLOCK = 4_096
# Queries are answered in groups whose texts have about this many bytes, so that every worker can hold a group.
QUERY_BYTES = 32 << 20
_NO_ID = np.iinfo(np.int64).max

BLOCK = "ids array<long>, sizes array<long>, terms array<int>, counts array<int>, docs array<int>, times array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters outside ASCII."""
    return text.translate(_FOLD).split()


def index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents (doc_id, text) with the places of the terms in ``vocabulary``.

    A block lists its documents that have terms (``ids``, ``sizes``), its terms
    with the number of their documents (``terms``, ``counts``), and term by
    term the documents and how often they hold it (``docs``, ``times``).
    """
    def block(ids, sizes, found, times) -> pa.RecordBatch:
        number = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = np.concatenate([*found, np.zeros(0, np.int64)])
        order = np.argsort(term, kind="stable")
        terms, counts = np.unique(term, return_counts=True)
        values = (ids, sizes, terms, counts, number[order], np.concatenate([*times, np.zeros(0, np.int64)])[order])
        kinds = (np.int64, np.int64, np.int32, np.int32, np.int32, np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([np.asarray(v).astype(kind)], pa.list_(pa.from_numpy_dtype(kind))) for v, kind in zip(values, kinds)],
            ["ids", "sizes", "terms", "counts", "docs", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ids, sizes, found, times = [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text.as_py())
                if not words:
                    continue
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                ids.append(_NO_ID if doc_id.as_py() is None else doc_id.as_py())
                sizes.append(len(words))
                found.append(np.fromiter(held.keys(), np.int64, len(held)))
                times.append(np.fromiter(held.values(), np.int64, len(held)))
                if len(ids) == DOCUMENTS_PER_BLOCK:
                    yield block(*columns)
                    columns = ids, sizes, found, times = [], [], [], []
        if ids:
            yield block(*columns)

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, BLOCK)


class Block:
    """A block's terms with what they add to the score of each of their documents."""

    def __init__(self, block: dict[str, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = block["ids"]
        length = 10 + 90 * block["sizes"] * n_docs // n_terms
        ends = np.cumsum(block["counts"])
        self.docs = dict(zip(block["terms"].tolist(), np.split(block["docs"], ends[:-1])))
        times = block["times"].astype(np.int64)
        impacts = (np.repeat(weights[block["terms"]], block["counts"])
                   * (1_000_000_000 * times // (1_000 * times + 8 * length[block["docs"]])))
        self.impacts = dict(zip(block["terms"].tolist(), np.split(impacts, ends[:-1])))
        self.bounds: dict[tuple[int, ...], int] = {}

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that a pair of terms, or a single one, adds to a document of the block."""
        if (known := self.bounds.get(pair)) is None:
            known = max(int(self.impacts[term].max()) for term in pair)
            if len(pair) == 2:
                a, b = sorted(pair, key=lambda term: len(self.docs[term]))
                beside = np.zeros(len(self.ids), np.int64)
                beside[self.docs[b]] = self.impacts[b]
                other = beside[self.docs[a]]
                known = max(known, int((self.impacts[a] + other)[other > 0].max(initial=0)))
            self.bounds[pair] = known
        return known

    def search(self, pairs: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that reach the score ``least``, and maybe of some others."""
        pairs = [held for pair in pairs if (held := tuple(t for t in pair if t in self.docs))]
        pairs.sort(key=self.bound)
        # reach[i]: the most that a document gets from the first i pairs
        reach = np.concatenate([[0], np.cumsum([self.bound(pair) for pair in pairs], dtype=np.int64)])
        skipped = max(0, int(np.searchsorted(reach, least, side="left")) - 1)
        scores = np.zeros(len(self.ids), np.int64)
        for pair in pairs[skipped:]:
            for term in pair:
                scores[self.docs[term]] += self.impacts[term]
        left = np.flatnonzero(scores)
        for i in reversed(range(skipped)):
            left = left[scores[left] + reach[i + 1] >= least]
            for term in pairs[i]:
                docs = self.docs[term]
                at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                held = docs[at] == left
                scores[left[held]] += self.impacts[term][at[held]]
        left = left[scores[left] >= max(least, 1)]
        return self.ids[left], scores[left]


def _pairs(terms: set[int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """A query's terms in pairs of similar weight, so that common terms, which meet often, stand together."""
    order = sorted(terms, key=lambda term: (weights[term], term))
    return [tuple(order[i:i + 2]) for i in range(0, len(order), 2)]


def search(docs: DataFrame, queries: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query, given as its terms: item, rank, doc_id, score."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    blocks = tables.staged(index(docs, vocabulary), "lexical-index")
    n_docs, n_terms = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in (blocks.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                    .groupBy("t.terms").agg(F.sum("t.counts")).collect()):  # one row for each query term
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted = [_pairs({vocabulary[term] for term in terms}, weights) for terms in queries.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 2 for _ in wanted]
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block({name: batch[name][row].values.to_numpy() for name in batch.schema.names}, weights, n_docs, n_terms)
                for item, pairs in enumerate(wanted):
                    ids, scores = best[item]
                    found = block.search(pairs, int(scores[-1]) if len(scores) == k else 0)
                    if len(found[0]):
                        ids, scores = np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]])
                        order = np.lexsort((ids, -scores))[:k]
                        best[item] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)),
                                              *(pa.array(np.concatenate(column)) for column in zip(*best))],
                                             ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (blocks.mapInArrow(run, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item", "rank", F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "score"))


def ranked_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best of all documents for each benchmark item: item_id, rank (from 1), doc_id, score.

    Rows with the same item_id, or without one, are one item with the terms of
    all their texts.  Items without terms, or whose terms stand in no document,
    have no rows.  Texts that are NULL have no terms.  Equal scores rank by
    doc_id; documents without one come last among them, and repeated rows each
    have a rank.
    """
    docs, items = (tables.read(spark, tables_dir, name) for name in ("documents", "benchmark"))
    n_groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    out = None
    for group in range(n_groups):
        queries: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == group).select("item_id", "text").toLocalIterator():
            queries.setdefault(row["item_id"], set()).update(terms_of((row["text"] or "").encode()))
        names = F.array(*[F.lit(item).cast("long") for item in queries] or [F.lit(None).cast("long")])
        found = search(docs, queries, k).select(names[F.col("item").cast("int")].alias("item_id"), "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out
