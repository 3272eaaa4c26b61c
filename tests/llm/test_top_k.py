import math

import numpy as np

from ledgerline.llm.top_k import similar_embeddings, top_k
from tests.llm.helpers import folder

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows, k=10):
    """Expected rows, from all scores in plain Python."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, np.float32(rng.normal(size=8)).tolist(), 1) for i in range(900)]
    rows += [(i, rows[5][1], 1) for i in range(900, 960)]  # ties
    rows += [(1000, None, 1), (1100, [None] * 8, 1), (1200, [float("nan")] * 8, 1), (1300, [float("inf")] * 8, 1),
             (None, [1.0] * 8, 1), (1400, [1.0, 2.0], 1), (1401, [1.0, -2.0], 1), (1500, [], 1)]
    path = folder(tmp_path, embeddings=spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, similar_embeddings(spark, path).collect())) == brute_force(rows)
    empty = folder(tmp_path / "no", embeddings=spark.createDataFrame([], SCHEMA))
    assert similar_embeddings(spark, empty).count() == 0


def test_large_components_stay_exact():
    vectors = np.array([[3 * 10**9, 1], [3 * 10**9, 2], [-(10**9), 5]])
    _, ids, scores = top_k(np.array([[10**9, 1]]), np.array([9]), vectors, np.array([0, 1, 2]), 2)
    assert ids.tolist() == [1, 0] and scores.tolist() == [3 * 10**18 + 2, 3 * 10**18 + 1]
