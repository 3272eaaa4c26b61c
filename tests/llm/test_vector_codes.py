import hashlib
import math

import numpy as np

from ledgerline.llm.vector_codes import embedding_codes, nearest
from tests.llm.helpers import folder

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def brute_force(rows):
    """Expected rows, in plain Python: every part is compared with every entry."""
    whole = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(whole[0][1]) // 16
    parts = [[v[p * width:(p + 1) * width] for p in range(16)] for _, v, _ in whole]
    books = [[row[p] for row in parts[:64]] for p in range(16)]

    def choose(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            groups = {}
            for row in parts:
                groups.setdefault(choose(row[p], book)[1], []).append(row[p])
            books[p] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[choose(row[p], books[p]) for p in range(16)] for row in parts]
    errors = [sum(d for d, _ in row) for row in found]
    by_label = {}
    for (_, _, label), error in zip(whole, errors):
        by_label[label] = by_label.get(label, 0) + error
    return sorted((i, "".join(f"{e:02x}" for _, e in row), error, by_label[label], digest)
                  for (i, _, label), row, error in zip(whole, found, errors))


def test_equals_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, np.float32(rng.normal(size=32) / 4).tolist(), i % 5 or None, 1) for i in range(600)]
    rows += [(i, rows[7][1], 1, 1) for i in range(600, 640)]  # copies, which tie
    rows += [(-1, rows[7][1], 1, 1), (-2, rows[7][1], None, 1), (-3, rows[7][1], None, 1)]  # equal entries
    rows += [(700, None, 1, 1), (701, [None] * 32, 1, 1), (702, [float("nan")] * 32, 1, 1), (703, [float("inf")] * 32, 9, 1)]
    path = folder(tmp_path, embeddings=spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, embedding_codes(spark, path).collect())) == brute_force(rows)


def test_few_rows_odd_lengths_and_no_rows(spark, tmp_path):
    rows = [(1, [0.5] * 5, 1, 1), (2, [0.25] * 5, None, 1), (3, [1.0], 1, 1), (None, [0.5] * 5, 1, 1)]
    found = embedding_codes(spark, folder(tmp_path / "few", embeddings=spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r["vec_id"] for r in found} == {1, 2, None} and {r["error"] for r in found} == {0}
    empty = folder(tmp_path / "no", embeddings=spark.createDataFrame([], SCHEMA))
    assert embedding_codes(spark, empty).count() == 0


def test_entries_of_the_round_before_change_no_result():
    rng = np.random.default_rng(5)
    for scale in (4, 100, 1 << 28):
        points, entries = rng.integers(-scale, scale, (2_000, 4)), rng.integers(-scale, scale, (64, 4))
        entries[9] = entries[3]
        full = nearest(points, entries)
        for before in (rng.integers(0, 64, 2_000), full[0], np.full(2_000, 9)):
            again = nearest(points, entries, before)
            assert (again[0] == full[0]).all() and (again[1] == full[1]).all()
