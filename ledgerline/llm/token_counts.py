"""Token counts of a byte-level BPE vocabulary, without producing token ids.

A text's token count is the number of its bytes minus the number of merges
that byte-pair encoding makes.  Each word is a linked list of symbols with a
heap of its adjacent pairs: the pair of lowest rank, and of these the leftmost,
is merged until no pair has a rank.  Words repeat, so each worker remembers
counts, up to a fixed number of them.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import pyspark.sql.functions as F
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.llm import tables

# The split pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Parts of texts whose counts a worker remembers (about 150 bytes each).
REMEMBERED_PARTS = 600_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary files: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


# Beside other white space, a space may belong to a longer word.
TOUCHING_SPACE = re.compile(r"\s | \s")


def independent_parts(text: str, words: regex.Pattern) -> list[str]:
    """Parts of a text that are split into words the same way wherever they stand.

    No word spans a single space between two other characters, so these spaces
    begin the parts.  A text with other white space beside a space is split into its words.
    """
    if TOUCHING_SPACE.search(text):
        return words.findall(text)
    first, *rest = text.split(" ")
    return [first, *(f" {part}" for part in rest)]


class TokenCounter:
    """Counts tokens by the merges of a ``tokenizers`` JSON model."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        vocab = spec["model"]["vocab"]
        self.first = [vocab[letter] for letter in byte_letters()]
        # Pair of symbols -> rank and merged symbol, each packed in one number.
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left] << 20 | vocab[right]] = rank << 20 | vocab[left + right]
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges made."""
        merge_of, first = self.merges.get, self.first
        symbols = [first[b] for b in word.encode()]
        size = end = len(symbols)
        # A heap entry is a rank and a place, packed so that the lowest rank, then the leftmost place, comes first.
        heap = [merge >> 20 << 32 | at for at in range(end - 1)
                if (merge := merge_of(symbols[at] << 20 | symbols[at + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            entry = heappop(heap)
            at = entry & 0xFFFFFFFF
            right = after[at]
            if right == end or (symbol := symbols[at]) < 0:
                continue
            merge = merge_of(symbol << 20 | symbols[right])
            if merge is None or merge >> 20 != entry >> 32:
                continue  # the pair at this place has changed since
            size -= 1
            symbols[at] = symbol = merge & 0xFFFFF
            symbols[right] = -1
            after[at] = beyond = after[right]
            if beyond != end:
                before[beyond] = at
                if (merge := merge_of(symbol << 20 | symbols[beyond])) is not None:
                    heappush(heap, merge >> 20 << 32 | at)
            left = before[at]
            if left >= 0 and (merge := merge_of(symbols[left] << 20 | symbol)) is not None:
                heappush(heap, merge >> 20 << 32 | left)
        return size

    def text(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as one token."""
        if self.special is not None and (found := self.special.findall(text)):
            return len(found) + sum(self._plain(part) for part in self.special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        parts = independent_parts(text, self.words)
        distinct, known = set(parts), self.known
        if len(known) + len(distinct) > REMEMBERED_PARTS:
            known.clear()
        for part in distinct:
            if part not in known:
                known[part] = self._words(part)
        return sum(map(known.__getitem__, parts))

    def _words(self, text: str) -> int:
        total, known = 0, self.known
        for word in self.words.findall(text):
            if (n := known.get(word)) is None:
                known[word] = n = self.word(word)
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_count(text: str | Column, model: bytes) -> Column:
    """The number of tokens of a string column, as the ``tokenizers`` library gives it.

    ``model`` is the content of a byte-level BPE JSON file; it travels with the
    job, so executors need no copy of the file.  NULL counts as an empty text,
    which has no tokens.
    """
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(model)
        return pd.Series([counter.text(t) for t in texts], dtype="int64")

    text = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(count, "long")(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    ``model_path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        model = file.read()
    text = F.coalesce("text", F.lit(""))
    counted = tables.read(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count("text", model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
