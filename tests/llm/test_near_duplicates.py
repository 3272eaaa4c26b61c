import random

from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm.components import connected_components
from ledgerline.llm.near_duplicates import document_duplicates
from tests.llm.helpers import documents, folder


def brute_force(texts):
    """Class and set size of each text, from all pairs of plain Python sets."""
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        k = min(5, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def edited(words, n, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_equals_brute_force(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", " \n ", "One", "one", "a b c", "A  b c", "a b c d e f g h", "a b c d e f g h i"]
    for size in (12, 40, 150, 400):
        for _ in range(5):
            base = [f"w{rng.randrange(900)}" for _ in range(size)]
            texts += [edited(base, rng.randint(0, max(1, size // 25)), rng) for _ in range(6)]
    # One family whose members are often closer to others than to the threshold.
    base = [f"v{i}" for i in range(150)]
    texts += [edited(base, rng.randint(1, 6), rng) for _ in range(120)]
    # Pairs of which often only one document fills all registers.
    for size in range(500, 1_000, 20):
        base = [f"u{rng.randrange(9_000)}" for _ in range(size)]
        texts += [" ".join(base), edited(base, size // 40, rng)]
    texts += ["same words again and again " * 40] * 30 + ["long " + "x y z " * 60_000]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumnRenamed("source", "component_id")
    found = document_duplicates(spark, folder(tmp_path, documents=docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts)


def test_missing_ids_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, "a b c d e f")]
    path = folder(tmp_path / "odd", documents=spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted(map(tuple, document_duplicates(spark, path).collect()), key=str)
    assert found == [(3, 2, 3, True), (3, 2, 3, True), (5, 2, 3, False), (None, 2, None, True)]
    assert document_duplicates(spark, folder(tmp_path / "no", documents=documents(spark, []))).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 107), (107, 103), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 107: 100, 103: 100}


@given(st.lists(st.integers(0, 2**64 - 1), max_size=300))
def test_registers_do_not_depend_on_larger_hashes(values):
    import numpy as np

    from ledgerline.llm.near_duplicates import REGISTERS, registers
    hashes = np.unique(np.array(values, np.uint64))
    least = {int(h) >> 57: h for h in hashes[::-1]}
    assert (registers(hashes) == registers(np.array(sorted(least.values()), np.uint64))).all()
    assert np.count_nonzero(registers(hashes)) == len(least) <= REGISTERS
