import random

import numpy as np

from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.wording import Fingerprints, shingles, word_bounds
from tests.llm.helpers import documents

# Two words of 2,048 letters that polynomials modulo 2**64 cannot tell apart: each letter goes by the parity of its place's bits.
EVEN = "".join("ab"[i.bit_count() % 2] for i in range(2_048))
ODD = EVEN.translate(str.maketrans("ab", "ba"))


def test_fingerprints_tell_parity_patterns_apart():
    for seed in range(5):
        prints = Fingerprints(seed)
        assert len(shingles(f"{EVEN} {ODD}".encode(), 1, prints)) == 2


def test_equal_runs_have_equal_fingerprints():
    rng = random.Random(8)
    words = [rng.choice(["a", "b", "cc", "ddd"]) for _ in range(90_000)]  # more than two blocks of bytes
    text = " ".join(words).encode()
    starts, ends = word_bounds(text)
    prints = Fingerprints(3)
    found = prints.runs(prints.sums(text), starts[:-3], ends[3:])
    runs = [tuple(words[i:i + 4]) for i in range(len(words) - 3)]
    by_run = dict(zip(runs, found.tolist()))
    assert [by_run[r] for r in runs] == found.tolist() and len(np.unique(found)) == len(set(runs))


def test_long_patterned_words_are_not_taken_for_each_other(spark):
    near = documents(spark, [f"a b c d {EVEN} a b c d {ODD}"])
    assert near_duplicates(near).first()["n_shingles"] == 6
    before = " ".join(f"w{i}" for i in range(19))
    cut = remove_repeated_passages(documents(spark, [f"{before} {EVEN}", f"{before} {ODD}", f"{before} {ODD}"])).orderBy("doc_id")
    assert [r["n_removed"] for r in cut.collect()] == [0, 0, 20]
