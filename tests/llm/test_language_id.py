import random
import zlib

from ledgerline.llm.language_id import document_languages, fit
from tests.llm.helpers import DOC_SCHEMA, documents, folder

# Made-up vocabularies that stand for two languages.
SYLLABLES = {"aa": ["the", "ing", "wh", "sh", "on"], "bb": ["ñor", "ió", "que", "lla", "ez"]}


def rows(n, seed=1):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        out.append((i, " ".join(words), lang, "s", None))
    return out


def test_held_out_texts_are_recognised(spark, tmp_path):
    odd = [(1000, None, "aa", "s", None), (1001, "", "aa", "s", None), (1002, "12 %% 7", None, "s", None),
           (1003, "theing " * 100_000, None, "s", None)]
    path = folder(tmp_path, documents=spark.createDataFrame(rows(400) + odd, DOC_SCHEMA))
    found = {r["doc_id"]: r for r in document_languages(spark, path).collect()}
    assert len(found) == 404
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in found.items())
    held = [k for k, r in found.items() if r["held_out"] and k < 400]
    right = sum(found[k]["lang_pred"] == ("aa" if k % 2 else "bb") for k in held)
    assert len(held) > 50 and right / len(held) > 0.97
    assert [found[k]["lang_pred"] for k in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert not found[1000]["sure"]


def test_nothing_to_learn_from(spark, tmp_path):
    path = folder(tmp_path, documents=documents(spark, []))
    assert document_languages(spark, path).count() == 0
    assert fit(documents(spark, [None])).languages == ["und"]
