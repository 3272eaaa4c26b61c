import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.token_counts import TokenCounter, document_token_counts
from tests.llm.helpers import documents, folder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(MODEL)
with open(MODEL, "rb") as file:
    COUNTER = TokenCounter(file.read())


def expected(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'aeltsz.,é1")), max_size=60))
def test_counts_equal_the_library(text):
    assert COUNTER.text(text) == expected(text)


def test_white_space_does_not_depend_on_texts_seen_before():
    for text in ("a  b", "a   b", " ", "a \n b", "a    b  ", "a \t", "\n\n\n c"):
        assert COUNTER.text(text) == expected(text)


def test_odd_texts(spark, tmp_path):
    texts = [None, "", " ", "a" * 40_000, "<|endoftext|> x <|endoftext|>", "a  b \n c ", "é" * 999, "word " * 20_000]
    docs = documents(spark, texts).withColumnRenamed("source", "n_tokens")
    rows = document_token_counts(spark, folder(tmp_path, documents=docs)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [expected(t or "") for t in texts]
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in rows] == [r["n_tokens"] > 1024 for r in rows]
