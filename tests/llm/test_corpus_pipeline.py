import random

from corpus_pipeline import STAGES, run
from tests.llm.helpers import DOC_SCHEMA, folder


def test_documents_become_tokens(spark, tmp_path):
    rng = random.Random(5)

    def text(lang, n=60):
        syllables = ["the", "ing", "wh", "on"] if lang == "aa" else ["ñor", "que", "lla", "ez"]
        return " ".join("".join(rng.choices(syllables, k=3)) + str(rng.randrange(99)) for _ in range(n))

    rows = [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb", "s", 1) for i in range(200)]
    item = text("aa", 25)
    rows += [(200, rows[1][1] + " more", "aa", "s", 1), (201, f"{text('aa')} {item} {text('aa')}", "aa", "s", 1),
             (202, None, "aa", "s", 1), (203, "%%% 12", None, "s", 1), (None, text("aa"), None, None, None)]
    path = folder(tmp_path, documents=spark.createDataFrame(rows, DOC_SCHEMA),
                  benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    found = run(spark, path).collect()
    assert len(STAGES) == 5
    assert {r["doc_id"] for r in found} == {*range(200), None} and len(found) == 201
    assert all(r["n_tokens"] * 4 == len(r["ids"]) > 0 for r in found)
