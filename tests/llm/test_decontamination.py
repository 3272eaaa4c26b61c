import random

from ledgerline.llm.decontamination import document_leaks
from tests.llm.helpers import documents, folder

ITEMS = "item_id long, text string, source string"


def test_leaks_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [words(n) for n in (5, 12, 30, 45, 60, 80)]
    texts = []
    for _ in range(240):
        item = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):  # made-up edits of the passage
            item[rng.randrange(len(item))] = "edited"
        item = item[rng.choice([0, 0, 3]):]
        texts.append(words(rng.randrange(50)) + item + words(rng.randrange(50)))
    texts += [words(90) for _ in range(60)]

    def runs(w):
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    wanted = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for s in range(max(1, len(text) - len(item) + 1)):
                a, b = runs(text[s:s + len(item)]), runs(item)
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    wanted.add((d, i))
    docs = documents(spark, [", ".join(t).upper() for t in texts]).withColumnRenamed("source", "item_id")
    path = folder(tmp_path, documents=docs,
                  benchmark=spark.createDataFrame([(i, " ".join(w), "s") for i, w in enumerate(items)], ITEMS))
    found = document_leaks(spark, path).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == wanted and len(found) == len(wanted) > 100
    assert all(0.75 <= r["similarity"] <= 1 for r in found)


def test_odd_rows(spark, tmp_path):
    item = "one two three four five six"
    docs = documents(spark, [None, "", item, f"{item} {item}", "two words", "a " * 100_000 + item])
    items = spark.createDataFrame([(1, item, None), (1, item, None), (2, None, None), (None, "", None), (3, "two words", None)], ITEMS)
    path = folder(tmp_path, documents=docs, benchmark=items)
    found = sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in document_leaks(spark, path).collect())
    assert found == [(2, 1, 0), (3, 1, 0), (5, 1, 100_000)]
    none = folder(tmp_path / "no", documents=documents(spark, []), benchmark=items.limit(0))
    assert document_leaks(spark, none).count() == 0


def test_swapped_halves_unspaced_scripts_and_rows_without_id(spark, tmp_path):
    first, second = (" ".join(f"{c}{i}" for i in range(30)) for c in "pq")
    # Made-up Chinese and Thai sentences, each a single run of letters.
    chinese, thai = "水在标准大气压下的沸点是一百度", "น้ำเดือดที่อุณหภูมิหนึ่งร้อยองศา"
    rows = [(0, f"x y {second} {first} z"), (1, f"他说{chinese}吗"), (2, f"ก {thai}"), (3, "他说今天的天气很好所以我们去公园"),
            (None, f"{first} {second}"), (None, "nothing of the kind in this row"), (4, first), (4, f"{first} {second}")]
    items = [(1, f"{first} {second}", None), (2, chinese, None), (3, thai, None)]
    path = folder(tmp_path, documents=spark.createDataFrame(rows, "doc_id long, text string"),
                  benchmark=spark.createDataFrame(items, ITEMS))
    found = document_leaks(spark, path).collect()
    assert sorted(((r["doc_id"], r["item_id"]) for r in found), key=str) == [(0, 1), (1, 2), (2, 3), (4, 1), (None, 1)]
