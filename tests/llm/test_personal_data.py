import re

from ledgerline.llm.personal_data import anonymous_documents, replace_personal_data
from tests.llm.helpers import DOC_SCHEMA, documents, folder

# All personal data here is made up for the test.
TEXTS = [
    None, "", "Nothing private, 12 of 2024.", "Ann.Lee@mail.example.com wrote to ann.lee@mail.example.com",
    "call +1 (487) 555-7209 or (487) 555-7209", "host 152.143.123.131### card 4785 3805 9239 1139$$$ and 4785380592391139",
    'TOKEN = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"', "Mrs. Miller met Mr. Jones; Mrs. Miller left. Госпожа Иванова",
    "ann.lee@mail.example.com", "x" * 200_000 + " 10.20.30.40",
]


def test_surrogates_keep_form_and_coreference(spark, tmp_path):
    docs = documents(spark, TEXTS).withColumnRenamed("source", "row")
    found = {r["doc_id"]: r["text"] for r in anonymous_documents(spark, folder(tmp_path, documents=docs)).collect()}
    assert len(found) == len(TEXTS) and [found[i] for i in range(3)] == TEXTS[:3]
    first, second = re.fullmatch(r"(\S+@mail\d+\.example\.net) wrote to (\S+@mail\d+\.example\.net)", found[3]).groups()
    assert first.lower() == second == found[8] and first[0].isupper() and first != second
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \(\d{3}\) \d{3}-\d{4}", found[4]) and "7209" not in found[4]
    assert re.fullmatch(r"host 10\.\d+\.\d+\.\d+### card \d{4} \d{4} \d{4} \d{4}\$\$\$ and \d{16}", found[5])
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{40}"', found[6]) and found[6] != TEXTS[6]
    names = re.fullmatch(r"Mrs\. (\w+a) met Mr\. (\w+o); Mrs\. (\w+a) left\. Госпожа ([А-Я][а-я]+а)", found[7])
    assert names and names[1] == names[3] != "Miller"
    assert found[9].startswith("x" * 200_000 + " 10.") and found[9] != TEXTS[9]


def test_surrogates_are_distinct(spark):
    # Two-letter addresses clash often, so many are drawn again.
    texts = [f"{a}{b}@x.example" for a in "abcdefghij" for b in "abcdefghij"]
    found = [r["text"] for r in replace_personal_data(documents(spark, texts), "k").collect()]
    assert len(set(found)) == len(texts) and not set(found) & set(texts)
    other = [r["text"] for r in replace_personal_data(documents(spark, texts), "another key").collect()]
    assert sorted(found) != sorted(other)
    assert replace_personal_data(spark.createDataFrame([], DOC_SCHEMA), "k").count() == 0


def test_card_numbers_stay_valid(spark):
    # Made-up numbers: the first two have a valid check digit, the third has not.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "4111 1111 1111 1112"]
    docs = spark.createDataFrame(list(enumerate(cards)), "doc_id long, text string")
    rows = replace_personal_data(docs, "k").selectExpr(
        "doc_id", "text", "luhn_check(regexp_replace(text, '[ -]', '')) valid").orderBy("doc_id").collect()
    assert [r.valid for r in rows[:2]] == [True, True]
    for old, row in zip(cards, rows):
        assert row.text != old and [c.isdigit() for c in row.text] == [c.isdigit() for c in old]


def test_forms_of_phone_numbers_addresses_and_keys(spark):
    # All numbers, addresses and keys are made up for the test.
    private = ["487-555-7209", "487.555.7209", "487 555 7209", "1-487-555-7209", "+1 487 555 7209", "+14875557209",
               "+49 30 1234567", "+49 (0)30 1234567", "+44 20 7946 0958", "0049 30 1234567", "020 7946 0958", "01 23 45 67 89",
               "2001:db8:0:0:8:800:200c:417a", "2001:db8::8:800:200C:417A", "fe80::1", "::ffff:c0a8:101",
               "AKIA" + "QWERTYUIOP123456", "ghp_" + "aB3dEfGhIjKlMnOpQrStUvWxYz0123456789", "sk-" + "proj-Zx81Qw72Er63Ty54Ui45",
               "xoxb-" + "123456789012-AbCdEfGhIjKl", "eyJ" + "hbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl"]
    plain = ["2024-05-01", "05.06.2024", "12:30:45", "std::add", "a[::2]", "1,234,567.89", "3-16-148410-0", "10 000 000",
             "sk-learn-is-a-package-name", "3.141592653589", "00:1A:2B:3C:4D:5E", "abc::def"]
    texts = [f"see {value}, then 12 more" for value in private + plain]
    rows = replace_personal_data(documents(spark, texts), "k").orderBy("doc_id").collect()
    for value, row in zip(private, rows):
        new = re.fullmatch("see (.+), then 12 more", row["text"])
        assert new and new[1] != value, value
        if ":" not in value:
            assert re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", new[1]))) == re.sub(
                "[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))
    assert [r["text"] for r in rows[len(private):]] == texts[len(private):]


def test_a_number_has_one_surrogate_in_all_its_forms(spark):
    # Made-up numbers.
    texts = ["call 487-555-7209", "call (487) 555-7209", "call 487.555.7209", "call +1 487 555 7209", "call 1-487-555-7209",
             "card 4785 3805 9239 1139", "card 4785380592391139", "card 4785-3805-9239-1139"]
    found = [re.sub(r"\D", "", r["text"]) for r in replace_personal_data(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert len({n[-10:] for n in found[:5]}) == 1 and len(set(found[5:])) == 1
    assert found[0] != "4875557209" and found[5] != "4785380592391139"


def test_later_surnames_follow_the_name(spark):
    text = "Miller? Mrs. Anna Miller met Dr. Weiss. Miller left, Weiss stayed; Millers and McMiller are others."
    other = "Miller is no one's name here."
    rows = replace_personal_data(documents(spark, [text, other]), "k").orderBy("doc_id").collect()
    match = re.fullmatch(r"(\w+)\? Mrs\. (\w+) (\w+) met Dr\. (\w+)\. (\w+) left, (\w+) stayed; Millers and McMiller are others\.",
                         rows[0]["text"])
    assert match[1] == match[3] == match[5] != "Miller" and match[4] == match[6] != "Weiss" and match[2] != "Anna"
    assert rows[1]["text"] == other


def test_more_entities_than_surrogates_of_the_first_draw(spark):
    # One-letter addresses: the first draw has 2,600 surrogates.
    docs = spark.range(5_000).selectExpr("id doc_id", "concat('a@h', id, '.example.com') text")
    assert replace_personal_data(docs, "k").select("text").distinct().count() == 5_000
