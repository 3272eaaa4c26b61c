"""Near-duplicate documents by compressed min-hash registers.

A document's set of word shingles is hashed into registers.  A register keeps
the smallest hash that falls to it, as the number of leading zeros and the bits
that follow.  Bands of registers give buckets in which similar documents meet:

1. Documents with equal sets are represented by the one with the smallest id.
2. Every member of a bucket is compared with two hubs, its smallest and largest id.
   Pairs whose registers rule out the similarity are left; the others are
   confirmed on their full sets.
3. In buckets that still hold documents of several components, every member
   outside the largest component is compared with all members, on full sets.

So work grows with the number of members, not of pairs, and no link is given up:
two documents at the threshold miss all buckets with a chance of 1 in 190,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.components import connected_components
from ledgerline.llm.memory import releasing
from ledgerline.llm.wording import Fingerprints, shingles

REGISTERS = 128  # a power of two
MANTISSA_BITS = 26
ROWS_PER_BAND = 4
SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
# Documents of a bucket compared in one task at a time.
BLOCK = 1_024

_FINGERPRINTS = Fingerprints(seed=5)
_INDEX_BITS = REGISTERS.bit_length() - 1
# For each register, the order in which an empty one looks for another's value.
_LENDERS = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Registers of a sorted set of 64-bit hashes; 0 where no hash falls."""
    out = np.zeros(REGISTERS, np.uint32)
    index = (hashes >> np.uint64(64 - _INDEX_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(index, prepend=-1))  # hashes are sorted, so the first of each register is its least
    # 53 bits fit a float exactly, whose exponent gives the leading zeros.
    rest = (hashes[first] << np.uint64(_INDEX_BITS)) >> np.uint64(11)
    zeros = np.minimum(53 - np.frexp(rest.astype(np.float64))[1], 53 - MANTISSA_BITS).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(12))) >> np.uint64(64 - MANTISSA_BITS)
    out[index[first]] = (zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS) | mantissa
    return out


def bands(values: np.ndarray) -> list[int]:
    """One key per band of registers; an empty register takes the value of another."""
    if not values.any():
        return []
    held = values > 0
    if not held.all():
        values = np.where(held, values, values[_LENDERS[np.arange(REGISTERS), held[_LENDERS].argmax(axis=1)]])
    rows = values.reshape(-1, ROWS_PER_BAND)
    return [int.from_bytes(hashlib.blake2b(row.tobytes(), digest_size=8, salt=i.to_bytes(2, "little")).digest(),
                           "little", signed=True) for i, row in enumerate(rows)]


def may_be_similar(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int, percent: int = SIMILARITY) -> bool:
    """Whether two documents can reach the similarity, judged by their registers.

    The share of equal registers is corrected for registers that agree by
    chance.  It may fall short by four standard deviations of an estimate from
    as many registers, drawn from a union of the size that the similarity implies.
    """
    used = np.count_nonzero(a | b)
    chance = 2.0**-MANTISSA_BITS / 3
    share = (np.count_nonzero((a == b) & (a > 0)) / used - chance) / (1 - chance)
    wanted = percent / 100
    union = max((n_a + n_b) / (1 + wanted), used + 1)
    return share >= wanted - 4 * (wanted * (1 - wanted) / used * (1 - used / union)) ** 0.5 - 1 / used


def similar(common: int | np.ndarray, n_a: int, n_b: int | np.ndarray, percent: int = SIMILARITY):
    """Whether sets with so many common elements have a Jaccard similarity of ``percent`` or more."""
    return 100 * common >= percent * (n_a + n_b - common)


def links_within(sets: list[np.ndarray], component: np.ndarray, probes: np.ndarray) -> list[tuple[int, int]]:
    """Links from each probe to members of other components, one for each component found similar.

    All sets are compared with a probe at once: its elements are marked, and
    the marks are summed over each set.
    """
    sizes = np.array([len(s) for s in sets])
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marks, found = np.zeros(len(elements), np.int32), []
    for probe in probes:
        own = codes[offsets[probe]:offsets[probe] + sizes[probe]]
        marks[own] = 1
        common = np.add.reduceat(marks[codes], offsets)
        marks[own] = 0
        linked = np.flatnonzero(similar(common, sizes[probe], sizes) & (component != component[probe]))
        _, one_each = np.unique(component[linked], return_index=True)
        found += [(int(probe), int(other)) for other in linked[one_each]]
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, same, values, keys = [], [], [], []
        for text in batch["text"]:
            hashes = shingles(text.as_py() or b"", SHINGLE_WORDS, _FINGERPRINTS)
            own = registers(hashes)
            sizes.append(len(hashes))
            same.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            values.append(own.tobytes())
            keys.append(bands(own))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(values, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "registers", "bands"])


def _may_link(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    return pd.Series([may_be_similar(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), n, m)
                      for x, y, n, m in zip(a, b, n_a, n_b)], dtype=bool)


def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def check(x: bytes, y: bytes) -> bool:
        x, y = (shingles(t, SHINGLE_WORDS, _FINGERPRINTS) for t in (x, y))
        return bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
    return pd.Series([check(x, y) for x, y in zip(a, b)], dtype=bool)


def _link_block(rows: pa.Table) -> pa.Table:
    """Links of one block: probes against members of other components."""
    ids = rows["doc_id"].to_numpy()
    found = links_within([shingles(t.as_py(), SHINGLE_WORDS, _FINGERPRINTS) for t in rows["text"]],
                         rows["component"].to_numpy(), np.flatnonzero(rows["probe"].to_numpy()))
    return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()),
                     "b": pa.array([ids[b] for _, b in found], pa.int64())})


def _hub_links(members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links of bucket members to the hubs of their buckets."""
    hubs = (members.groupBy("bucket").agg(F.array(F.min("doc_id"), F.max("doc_id")).alias("hubs"))
            .where("hubs[0] <> hubs[1]"))
    pairs = (members.join(hubs, "bucket").select("doc_id", F.explode("hubs").alias("hub")).where("doc_id <> hub")
             .selectExpr("greatest(doc_id, hub) a", "least(doc_id, hub) b").distinct())
    for side in ("a", "b"):
        pairs = pairs.join(sketches.selectExpr(f"doc_id {side}", f"registers r_{side}", f"n_shingles n_{side}"), side)
    pairs = tables.staged(pairs.where(F.pandas_udf(_may_link, "boolean")("r_a", "r_b", "n_a", "n_b")).select("a", "b"), "near-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(texts.selectExpr(f"doc_id {side}", f"text text_{side}"), side)
    return tables.staged(pairs.where(F.pandas_udf(_linked, "boolean")("text_a", "text_b")).select("a", "b"), "near-links")


def _remaining_links(members: DataFrame, component: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that share a bucket, found by comparing its members outside the largest one with all.

    A large bucket is cut into blocks of members and blocks of probes, and each
    pair of blocks is one group, so a group is bounded whatever the bucket holds.
    """
    members = (members.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")))
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    # Three members or fewer have all been hubs or compared with them.
    mixed = (sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max("n").alias("most"),
                                         F.max_by("component", F.struct("n", "component")).alias("largest"))
             .where("n > most and n > 3")
             .selectExpr("bucket", "largest", f"int(ceil(n / {BLOCK})) blocks", f"int(ceil((n - most) / {BLOCK})) probes"))
    rows = members.join(mixed, "bucket").withColumn("outside", F.expr("component <> largest"))
    place = F.xxhash64("doc_id")
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_member = rows.select("bucket", "doc_id", "component", F.lit(False).alias("probe"),
                            F.pmod(place, "blocks").cast("int").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.col("probes") - 1)).alias("part"))
    as_probe = rows.where("outside").select("bucket", "doc_id", "component", F.lit(True).alias("probe"),
                                            F.explode(blocks).alias("block"),
                                            F.pmod(place, "probes").cast("int").alias("part"))
    grouped = (as_member.unionByName(as_probe).groupBy("bucket", "block", "part", "doc_id")
               .agg(F.min("component").alias("component"), F.max("probe").alias("probe")))
    found = grouped.join(texts, "doc_id").groupBy("bucket", "block", "part").applyInArrow(_link_block, "a long, b long")
    return tables.staged(found.distinct(), "near-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicate documents among ``docs`` (doc_id, text), one row for each of its rows.

    - ``n_shingles``: distinct runs of five words; a shorter text is one run.
    - ``component_id``: smallest doc_id that links lead to, or its own.
    - ``kept``: whether the document is that one.

    Documents whose sets have a Jaccard similarity of 75 percent or more are
    linked.  Texts that are NULL or have no words are linked with nothing.  Rows
    without a doc_id stand alone: their component_id is NULL and they are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sketches = tables.staged(texts.mapInArrow(
        releasing(_sketch), "doc_id long, n_shingles long, same binary, registers binary, bands array<long>"), "near-sketches")
    known = sketches.where("doc_id is not null")
    first = known.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"))
    own = known.join(first, known["doc_id"] == first["first"], "left_semi").dropDuplicates(["doc_id"])
    texts = texts.where("text is not null")
    members = own.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = tables.staged(members.join(shared, "bucket"), "near-buckets")
    links = _hub_links(members, own, texts)
    more = _remaining_links(members, connected_components(links), texts)
    component = connected_components(links.unionByName(more))
    classes = first.join(component, first["first"] == component["node"], "left").select(
        "same", F.coalesce("root", "first").alias("class"))
    return (sketches.select("doc_id", "n_shingles", "same").join(classes, "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents; see ``near_duplicates`` for the columns."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
