import base64
import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.byte_bpe import ByteBpe, document_tokens, encode, read_ranks
from ledgerline.llm.token_counts import WORDS
from tests.llm.helpers import documents, folder

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
CODEC = ByteBpe(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=WORDS, special_tokens={}, mergeable_ranks={
    base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, RANKS.splitlines())})


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\taelst'é")), max_size=50)))
def test_ids_equal_the_library_and_decode_to_the_text(texts):
    ids = CODEC.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [LIBRARY.encode_ordinary(t) for t in texts]
    assert CODEC.decode(ids) == [t.encode() for t in texts]


def test_any_order_of_words_gives_the_same_ids():
    """A batch of made-up words in shuffled orders, each order encoded by a codec that remembers nothing."""
    rng = random.Random(2)
    words = [" " + "".join(rng.choices("aeinrst ﷹé日", k=rng.randrange(1, 9))).strip() for _ in range(4_000)] + [" ﷹ"]
    expected = {word: LIBRARY.encode_ordinary(word) for word in words}
    for _ in range(30):
        rng.shuffle(words)
        CODEC.known_words.clear()
        CODEC.known_parts.clear()
        assert [np.frombuffer(x, "<u4").tolist() for x in CODEC.encode(words)] == [expected[word] for word in words]


def test_a_word_of_many_letters():
    word = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    assert np.frombuffer(CODEC.encode([word])[0], "<u4").tolist() == LIBRARY.encode_ordinary(word)


def test_document_query(spark, tmp_path):
    texts = [None, "", " ", "a" * 20_000, "=-" * 3_000, "a   b \n c  ", "<|endoftext|>", "niño 12½ 日本 " * 4_000, "x\0y"]
    docs = documents(spark, texts).withColumnRenamed("source", "ids")
    rows = document_tokens(spark, folder(tmp_path, documents=docs)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = LIBRARY.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert document_tokens(spark, folder(tmp_path / "no", documents=documents(spark, []))).count() == 0


def test_long_batches_are_decoded_in_small_statements(spark, monkeypatch):
    class Rows:
        """Runs the work of a task here, on one batch."""

        def select(self, *_):
            return self

        def mapInArrow(self, work, _):
            return list(work(iter([pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["a b " * 12_500] * 40})])))

    sizes, decode = [], ByteBpe.decode
    monkeypatch.setattr(ByteBpe, "decode", lambda self, ids: sizes.append(sum(map(len, ids))) or decode(self, ids))
    found = [text for batch in encode(Rows(), RANKS, decoded=True) for text in batch["decoded"].to_pylist()]
    assert found == [b"a b " * 12_500] * 40
    assert max(sizes) <= (1 << 20) + 200_000 < sum(sizes)


def test_rare_words_are_forgotten_and_common_ones_are_not(monkeypatch):
    monkeypatch.setattr("ledgerline.llm.byte_bpe.REMEMBERED_WORDS", 1_000)
    monkeypatch.setattr("ledgerline.llm.byte_bpe.REMEMBERED_PARTS", 1_000)
    codec, learned, learn = ByteBpe(RANKS), [], ByteBpe._learn
    monkeypatch.setattr(ByteBpe, "_learn", lambda self, words: learned.extend(words) or learn(self, words))
    letters = str.maketrans("0123456789", "abcdefghij")
    for start in range(0, 6_000, 300):
        # Made-up words: each text has 300 of its own, half of them with a comma, and two that all texts share.
        text = "common words " + " ".join(f"{n}{',' * (n % 2)}" for n in range(start, start + 300)).translate(letters)
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == LIBRARY.encode_ordinary(text)
        assert len(codec.known_words) + len(codec.known_parts) <= 2 * 1_000 + 2 * 303
    assert learned.count("common") == learned.count(" words") == 1 and len(learned) >= 6_000


def test_known_words_take_no_python_call_each():
    texts, calls = [" ".join(["known words, again and again"] * 20_000)], []
    expected = CODEC.encode(texts)
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        found = CODEC.encode(texts)
    finally:
        sys.setprofile(None)
    assert found == expected and np.frombuffer(found[0], "<u4").tolist() == LIBRARY.encode_ordinary(texts[0])
    assert len(calls) < 1_000
