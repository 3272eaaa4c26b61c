"""Even, stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size.  The shards take turns, each claiming the first free slot in its order,
until the table is full.  Placing a row is then one hash and one lookup.  When
a shard is added or removed, most slots keep their owner, so few rows move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables

# Prime; with 100 or more slots per shard, shares differ by about a percent.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{name}".encode(), digest_size=8).digest(), "little")


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index in ``shards`` of its owner.

    Offset and step of a shard's preference order depend on its name alone.
    As ``size`` is prime, every step visits all slots.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be a non-empty list of distinct names")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime not below the number of shards")
    at = [_number(s, "offset") % size for s in shards]
    step = [_number(s, "step") % (size - 1) + 1 if size > 2 else 1 for s in shards]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` (int) and ``shard`` (string) to ``rows`` by a hash of column ``key``.

    The lookup table has ``size`` rows whatever the input, so it is broadcast,
    and placement neither shuffles nor depends on how often a key occurs.
    Equal keys share a shard; NULL is a key like any other.  Existing columns
    named ``slot`` or ``shard`` are replaced.
    """
    owner = lookup_table(shards, size)
    slots = rows.sparkSession.createDataFrame(
        pd.DataFrame({"slot": range(size), "shard": [shards[i] for i in owner]}), "slot int, shard string")
    keyed = rows.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int"))
    return keyed.join(F.broadcast(slots), "slot").select(*keyed.columns, "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as one folder per shard, each split over ``files_per_shard`` files.

    Rows are dealt out by slot as well as shard, so a large shard is written by
    several tasks.
    """
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    (placed.withColumn("part", part).repartition("shard", "part").drop("part")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 256) -> DataFrame:
    """The shard of every document: doc_id, slot, shard."""
    names = [f"shard-{i:05d}" for i in range(n_shards)]
    return place(tables.read(spark, tables_dir, "documents").select("doc_id"), "doc_id", names)
