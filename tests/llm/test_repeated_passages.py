import hashlib
import random

from ledgerline.llm.repeated_passages import WINDOW, document_passages
from tests.llm.helpers import documents, folder


def brute_force(texts):
    """Expected rows, from a dictionary of all windows in order."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - WINDOW + 1):
            window = tuple(words[s:s + WINDOW])
            if window in seen:
                gone[s:s + WINDOW] = [True] * WINDOW
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out.append((i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_equals_brute_force(spark, tmp_path):
    rng = random.Random(2)

    def words(n):
        return [rng.choice(["é", "a", "b", "The", "the", "x.", "longer", "w%d" % rng.randrange(99)]) for _ in range(n)]

    shared = [words(n) for n in (19, 20, 21, 55, 300)]
    texts = [None, "", "one", " ".join(words(20)), "z " * 5_000, "z " * 30, "p q " * 80]
    for _ in range(150):
        parts = [words(rng.randrange(60)), rng.choice(shared), words(rng.randrange(60)), rng.choice([shared[3], []])]
        texts.append(rng.choice([" ", "  ", "\n"]).join(w for part in parts for w in part))
    texts += texts[40:60]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumnRenamed("source", "n_words").repartition(7)
    found = document_passages(spark, folder(tmp_path, documents=docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts)


def test_missing_ids_repeated_rows_and_empty_tables(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (1, text), (1, text), (2, text)]
    path = folder(tmp_path / "odd", documents=spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted(((r["doc_id"] or 0, r["n_removed"]) for r in document_passages(spark, path).collect()))
    assert found == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert document_passages(spark, folder(tmp_path / "no", documents=documents(spark, []))).count() == 0
