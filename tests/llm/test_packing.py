import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.packing import END, WordIds, document_sequences, pack
from tests.llm.helpers import documents, folder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(MODEL)
WORDS = WordIds(open(MODEL, "rb").read())


def padding(lengths, capacity=4096):
    return sum(capacity - n for n in lengths if n & (n - 1))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=60), st.sampled_from([32, 64]))
def test_sequences_cover_each_token_once_and_fit(sizes, capacity):
    sequences = pack(sizes, capacity, least_gap=4)
    places = sorted((doc, at) for pieces in sequences for doc, start, n in pieces for at in range(start, start + n))
    assert places == [(doc, at) for doc, size in enumerate(sizes) for at in range(size)]
    lengths = [sum(n for _, _, n in pieces) for pieces in sequences]
    assert all(0 < n <= capacity for n in lengths) and all(n > 0 for pieces in sequences for _, _, n in pieces)
    assert padding(lengths, capacity) < 4 * max(1, len(lengths))


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'stA9é́Σ")), max_size=40))
def test_ids_equal_the_library(text):
    for text in (text, f"{text} <|endoftext|>{text}"):
        assert np.frombuffer(WORDS.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_document_query(spark, tmp_path):
    texts = [None, "", " ", "one two", "one two", "x" * 9_000, "many words here " * 6_000] + [f"short text {i}" * 40 for i in range(300)]
    docs = documents(spark, texts).withColumnRenamed("source", "start")
    rows = document_sequences(spark, folder(tmp_path, documents=docs)).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    for doc_id, text in enumerate(texts):
        ids = np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [END], "<u4")
        at = 0
        for row in sorted(pieces.pop(doc_id), key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)
    assert not pieces
    for found in sequences.values():
        at = 0
        for row in sorted(found, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 4096
    assert document_sequences(spark, folder(tmp_path / "no", documents=documents(spark, []))).count() == 0
