"""Token sequences of bounded length, packed from documents with little padding.

Documents meet in random groups.  Within a group, whole sequences are cut from
the start of long documents.  What is left of each document goes, longest first,
to the first sequence with room for it; a tournament tree of the free room finds
that sequence in logarithmic time.  Then the emptiest sequences are given up to
fill the gaps of the others.  The last one is cut into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from ledgerline.llm import tables
from ledgerline.llm.token_counts import byte_letters

CAPACITY = 4_096
END = 2
# Gaps of fewer tokens stay padding, as filling them would cut documents into crumbs.
LEAST_GAP = 16
# Tokens of a group: enough for close packing, and few enough for a worker's memory.
GROUP_TOKENS = 4 << 20
# Words, and parts of texts, whose ids a worker remembers (about 170 bytes each).
REMEMBERED_WORDS = 1_000_000
# ASCII punctuation except the apostrophe, which may belong to a contraction.
_PUNCTUATION = string.punctuation.replace("'", "")

Piece = tuple[int, int, int]  # document, start, length


class FirstFit:
    """Bins of equal capacity; the first with enough room is found through a tree of the largest rooms."""

    def __init__(self, n_bins: int, capacity: int):
        self.leaves = 1 << max(0, n_bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> int:
        """Take ``size`` from the first bin with that much room, and return its number."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        bin_number = at - self.leaves
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return bin_number


def pack(sizes: list[int], capacity: int = CAPACITY, least_gap: int = LEAST_GAP) -> list[list[Piece]]:
    """Sequences of pieces that together cover documents of the given sizes, each token once."""
    whole = [[(doc, start, capacity)] for doc, size in enumerate(sizes) for start in range(0, size - capacity + 1, capacity)]
    rests = sorted((-(size % capacity), doc) for doc, size in enumerate(sizes) if size % capacity)
    bins: list[list[Piece]] = []
    fit = FirstFit(len(rests), capacity)
    for rest, doc in rests:
        number = fit.put(-rest)
        if number == len(bins):
            bins.append([])
        bins[number].append((doc, sizes[doc] + rest, -rest))
    bins.sort(key=lambda pieces: -sum(length for _, _, length in pieces))
    first, last = 0, len(bins) - 1
    while first < last:
        gap = capacity - sum(length for _, _, length in bins[first])
        if gap < least_gap:
            first += 1
            continue
        bins[first].append(_cut(bins[last], gap))
        if not bins[last]:
            bins.pop()
            last -= 1
    if bins and capacity - sum(length for _, _, length in bins[-1]) >= least_gap:
        bins += _powers_of_two(bins.pop())
    return whole + bins


def _cut(pieces: list[Piece], most: int) -> Piece:
    """Take up to ``most`` tokens off the end of the last piece."""
    doc, start, length = pieces.pop()
    taken = min(length, most)
    if taken < length:
        pieces.append((doc, start, length - taken))
    return doc, start + length - taken, taken


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    left, out = sum(length for _, _, length in pieces), []
    while left:
        size = 1 << left.bit_length() - 1
        left -= size
        out.append([])
        while size:
            out[-1].append(_cut(pieces, size))
            size -= out[-1][-1][2]
    return out


class WordIds:
    """Token ids of a ``tokenizers`` model that drops white space and case, remembered for known words.

    Such a model treats the parts between spaces alone, and within them runs of
    letters that ASCII punctuation ends, so a text's ids are those of these words.
    """

    def __init__(self, model: bytes):
        self.model = Tokenizer.from_str(model.decode())
        self.merge, self.letters = self.model.model.tokenize, dict(enumerate(byte_letters()))
        self.known_parts: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, without special tokens around them."""
        parts, known = text.replace("\n", " ").split(" "), self.known_parts
        if new := set(parts).difference(known):
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(parts)
            split = {part: self._words(part) for part in new}
            self._learn({word for words in split.values() for word in words})
            for part, words in split.items():
                known[part] = b"".join(map(self.known_words.__getitem__, words))
        return b"".join(map(known.__getitem__, parts))

    @staticmethod
    def _words(part: str) -> tuple[str, ...]:
        """A run of letters, in lower case, and the punctuation after it; or the part as it is."""
        letters = part.rstrip(_PUNCTUATION)
        # Of Σ, the small form depends on its neighbours.
        if not letters.isalpha() or "Σ" in letters or not is_normalized("NFC", letters):
            return (part,)
        return (letters.lower(),) if letters == part else (letters.lower(), part[len(letters):])

    def _learn(self, words: set[str]) -> None:
        known = self.known_words
        new = list(words.difference(known))
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(words)
        for word in new:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):  # nothing to normalize or split
                ids = [token.id for token in self.merge(word.encode().decode("latin-1").translate(self.letters))]
            else:
                ids = self.model.encode(word, add_special_tokens=False).ids
            known[word] = array("I", ids).tobytes()


@lru_cache(maxsize=1)
def _word_ids(model: bytes) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return WordIds(model)


def pack_documents(docs: DataFrame, model: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of sequences from ``docs`` (doc_id, text), tokenized by ``model`` (a ``tokenizers`` JSON file's content).

    Columns: doc_id, start, length and ``ids`` of the piece, doc_tokens of its
    document, sequence_id, and the piece's ``offset`` in that sequence.  Every
    document ends with the token ``END``, so a NULL or empty text has one token.
    Repeated rows, and rows without doc_id, are documents of their own.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = _word_ids(model).encode, TaskContext.get().partitionId() << 40
        group: list[tuple[int | None, bytes]] = []
        n_tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for pieces in pack([len(ids) // 4 for _, ids in group], capacity):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = group[doc]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, next_id, offset))
                    offset += length
                next_id += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text.as_py()) + end
                group.append((doc_id.as_py(), ids))
                n_tokens += len(ids) // 4
                if n_tokens >= GROUP_TOKENS:
                    yield packed()
                    group.clear()
                    n_tokens = 0
        if group:
            yield packed()

    # The hash deals documents at random, yet the same way when a task runs again.
    mixed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "place", F.xxhash64("doc_id", "text"))
    return mixed.repartition("place").sortWithinPartitions("place").select("doc_id", "text").mapInArrow(run, schema)


def document_sequences(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, one row for each piece.

    Columns: doc_id, start, length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.
    ``model_path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = file.read()
    return pack_documents(tables.read(spark, tables_dir, "documents"), model).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
