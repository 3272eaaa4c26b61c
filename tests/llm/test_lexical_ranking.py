import math
import random
import re
from collections import Counter

from ledgerline.llm import lexical_ranking
from ledgerline.llm.lexical_ranking import ranked_documents
from tests.llm.helpers import DOC_SCHEMA, folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    """Expected rows, scoring every document for every item in plain Python."""
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical_ranking, "DOCUMENTS_PER_BLOCK", 50)
    rng = random.Random(4)
    words = [f"{'Wort' if i % 3 else 'añ'}{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))) for i in range(1_500)]
    docs += [(i, docs[3][1]) for i in range(1_500, 1_530)]  # ties
    docs += [(2_000, None), (2_001, ""), (2_002, "--- !"), (2_003, "wort1 " * 50_000)]
    items = [(i, "-".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(40)]
    items += [(90, None), (91, "unseen"), (92, docs[3][1])]
    rows = [(i, text, None, None, None) for i, text in docs]
    path = folder(tmp_path, documents=spark.createDataFrame(rows, DOC_SCHEMA).withColumnRenamed("source", "score").repartition(3),
                  benchmark=spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, ranked_documents(spark, path).collect())) == brute_force(docs, items)


def test_repeated_items_missing_ids_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a"), (7, "c"), (None, "b")], "item_id long, text string")
    found = ranked_documents(spark, folder(tmp_path / "x", documents=docs, benchmark=items)).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in found if r["item_id"]) == [(7, 1, 2), (7, 2, 1), (7, 3, None)]
    assert [r["doc_id"] for r in found if r["item_id"] is None] == [1, None]
    for name, d, i in (("docs", docs.limit(0), items), ("items", docs, items.limit(0))):
        assert ranked_documents(spark, folder(tmp_path / name, documents=d, benchmark=i)).count() == 0
