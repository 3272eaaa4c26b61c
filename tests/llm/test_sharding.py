from collections import Counter

import pytest

from ledgerline.llm.sharding import document_shards, lookup_table, place, write_shards
from tests.llm.helpers import documents, folder


def test_table_is_even_and_mostly_stable():
    names = [f"s{i}" for i in range(20)]
    before = lookup_table(names, 2003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    after = lookup_table(names[:-1], 2003)
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.15 * 2003


def test_table_needs_a_prime_and_distinct_shards():
    for names, size in ((["a"], 10), (["a", "a"], 11), ([], 11), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            lookup_table(names, size)


def test_every_row_gets_one_shard(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "w")], "id long, shard string")
    placed = place(rows, "id", ["a", "b", "c"], 101)
    found = placed.collect()
    assert placed.columns == ["id", "slot", "shard"] and len(found) == 4
    assert len({r["shard"] for r in found if r["id"] == 1}) == 1
    write_shards(placed, f"{tmp_path}/out", files_per_shard=2)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_document_query(spark, tmp_path):
    path = folder(tmp_path, documents=documents(spark, ["a", None, "a"]))
    assert document_shards(spark, path).count() == 3
    empty = folder(tmp_path / "empty", documents=documents(spark, []))
    assert document_shards(spark, empty).count() == 0
