"""Removal of passages that stand earlier in the corpus, by super-k-mer partitioning.

A window is a run of words.  Its minimiser is the least of the fingerprints of
the short runs in it, so equal windows have equal minimisers.  Consecutive
windows with the same minimiser travel as one packed string to the bucket of
that minimiser, where sorting brings equal windows together.

Frequent short runs count as larger than all others.  A window that reaches
over the edge of a common passage therefore goes by its rarer words, and the
windows inside the passage are alike, so that each batch sends them once.  No
bucket grows with the number of documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.wording import Fingerprints, word_bounds

WINDOW = 20
SHORT_RUN = 3
# Bytes of text for each bucket.
BUCKET_BYTES = 4 << 20
# A short run is frequent if it makes up this share of all, and so there are at most as many as its inverse.
FREQUENT = 1 / 20_000
_BINS = 1 << 20
# Bytes of text that a task packs at a time, to bound its memory.
CHUNK_BYTES = 8 << 20

_ONE, _TWO = Fingerprints(seed=21), Fingerprints(seed=22)


def _short_runs(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A text with single spaces, the bounds of its words, and the fingerprints of its short runs."""
    text = b" ".join(text.split())
    starts, ends = word_bounds(text)
    if len(starts) < WINDOW:
        return text, starts, ends, np.zeros(0, np.uint64)
    return text, starts, ends, _ONE.runs(_ONE.sums(text), starts[:len(starts) - SHORT_RUN + 1], ends[SHORT_RUN - 1:])


def minimisers(runs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """For each window, the least fingerprint of its short runs, the frequent ones last."""
    least = runs >> np.uint64(1) | frequent[(runs >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    reach, width = 1, WINDOW - SHORT_RUN + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _frequent_runs(docs: DataFrame) -> np.ndarray:
    """Which bins of short runs are frequent in the corpus.

    Every batch reports the bins that are frequent in it, so what reaches the
    driver is bounded by the share, not by the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, total = np.zeros(_BINS, np.int64), 0
            for text in batch["text"]:
                runs = _short_runs(text.as_py())[3]
                total += len(runs)
                np.add.at(bins, (runs >> np.uint64(44)).astype(np.int64), 1)
            often = np.flatnonzero(bins > max(1, total * FREQUENT))
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *often], pa.int64()), pa.array([total, *bins[often]], pa.int64())], ["bin", "n"])

    counts = docs.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    total = counts.where("bin = -1").first()
    frequent = np.zeros(_BINS, bool)
    if total and total["n"]:
        frequent[[r["bin"] for r in counts.where((F.col("bin") >= 0) & (F.col("n") > total["n"] * FREQUENT)).collect()]] = True
    return frequent


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes]]]:
    """Documents of each batch by id, in chunks of bounded size."""
    for batch in batches:
        ids, chunk, size = batch["doc_id"].to_numpy(), [], 0
        for row in np.argsort(ids, kind="stable").tolist():
            chunk.append((int(ids[row]), batch["text"][row].as_py()))
            size += len(chunk[-1][1])
            if size >= CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
        yield chunk


def _squeeze(numbers: tuple[int, ...]) -> bytes:
    """Numbers as compressed differences, which are small for sorted ids."""
    return zstandard.compress(np.diff(np.array(numbers, np.int64), prepend=0).tobytes())


def _numbers(squeezed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(squeezed), np.int64))


def _packer(frequent: np.ndarray, n_buckets: int) -> Callable:
    """Packs windows of (doc_id, text) rows for their buckets.

    A string that a chunk holds several times is sent once, for its earliest
    place; its other places are sent as known repeats, without text.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            seen: dict[bytes, tuple[int, int]] = {}
            packed: dict[int, list] = {}
            repeats: dict[int, list] = {}
            for doc, text in chunk:
                text, starts, ends, runs = _short_runs(text)
                if not len(runs):
                    continue
                least = minimisers(runs, frequent)
                begins = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
                stops = np.append(begins[1:], len(least))
                for begin, n, a, b, bucket in zip(begins.tolist(), (stops - begins).tolist(), starts[begins].tolist(),
                                                  ends[stops + WINDOW - 2].tolist(),
                                                  (least[begins] % np.uint64(n_buckets)).tolist()):
                    part = text[a:b]
                    if (first := seen.setdefault(part, (doc, begin))) == (doc, begin):
                        packed.setdefault(bucket, []).append((doc, begin, n, part))
                    elif first < (doc, begin):
                        repeats.setdefault(doc % n_buckets, []).append((doc, begin, n))
            rows = [(bucket, *map(_squeeze, places), zstandard.compress(b" ".join(words), 3))
                    for bucket, found in packed.items() for *places, words in [zip(*found)]]
            rows += [(bucket, *map(_squeeze, zip(*found)), None) for bucket, found in repeats.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(5)],
                ["bucket", "docs", "starts", "counts", "words"])
    return pack


def _ranges(docs: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Windows as ranges of consecutive starts."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)])[:len(docs)])
    last = np.append(first[1:], len(docs))[:len(first)] - 1
    return pa.table({"doc_id": docs[first], "start": starts[first], "n": starts[last] - starts[first] + 1})


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """Windows of a bucket that stand earlier too, and the repeats known before."""
    known, found = [], []
    for docs, starts, counts, words in zip(*(rows[c] for c in ("docs", "starts", "counts", "words"))):
        docs, starts, counts = (_numbers(x.as_py()) for x in (docs, starts, counts))
        if words.as_py() is None:
            known.append((docs, starts, counts))
            continue
        text = zstandard.decompress(words.as_py())
        begin, end = word_bounds(text)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        lengths = counts + WINDOW - 1
        at = within + np.repeat(np.cumsum(lengths) - lengths, counts)
        spans = begin[at], end[at + WINDOW - 1]
        found.append((_ONE.runs(_ONE.sums(text), *spans), _TWO.runs(_TWO.sums(text), *spans),
                      np.repeat(docs, counts), np.repeat(starts, counts) + within))
    out = [pa.table({"doc_id": d, "start": s, "n": n}) for d, s, n in known]
    if found:
        one, two, docs, starts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(one)
        alike = one[order][1:] == one[order][:-1]
        some = order[np.append(alike, False) | np.insert(alike, 0, False)]
        some = some[np.lexsort((starts[some], docs[some], two[some], one[some]))]
        one, two, docs, starts = one[some], two[some], docs[some], starts[some]
        new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])[:len(some)]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (docs != docs[first]) | (starts != starts[first])
        out.append(_ranges(docs[later], starts[later]))
    return pa.concat_tables(out)


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Each text's words outside the windows of its ranges."""
    rows = []
    for text, found in zip(texts, ranges):
        words = text.split()
        n = len(words)
        if found is not None:
            change = np.zeros(n + 1, np.int64)
            for r in found:
                change[r["start"]] += 1
                change[r["start"] + r["n"] + WINDOW - 1] -= 1
            words = list(compress(words, np.cumsum(change[:n]) == 0))
        rows.append((b" ".join(words).decode(), n, n - len(words)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut the words of ``docs`` (doc_id, text) that lie in a window of 20 words that also starts earlier.

    Earlier is a smaller doc_id, or a smaller place in the same document.
    Returns doc_id, ``text`` (the other words, joined by one space), ``n_words``
    and ``n_removed``, one row for each row of ``docs``.  NULL texts count as
    empty.  Rows without a doc_id have no place in the order and stay whole.
    Rows that repeat a doc_id and its text stand at the same place, so neither
    is a repeat of the other.  Windows are compared by fingerprints of 128 bits.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    placed = docs.where("doc_id is not null")
    size = placed.agg(F.sum(F.length("text"))).first()[0] or 0
    packed = placed.mapInArrow(_packer(_frequent_runs(placed), -(-size // BUCKET_BYTES) or 1),
                               "bucket long, docs binary, starts binary, counts binary, words binary")
    ranges = packed.groupBy("bucket").applyInArrow(_sort_bucket, "doc_id long, start long, n long")
    ranges = tables.staged(ranges, "repeated-passages")
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    cut = F.pandas_udf(_cut, "text string, n_words long, n_removed long")
    return docs.join(by_doc, "doc_id", "left").select("doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, doc_id, n_words, n_removed and the SHA-256 of the words kept."""
    kept = remove_repeated_passages(tables.read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
