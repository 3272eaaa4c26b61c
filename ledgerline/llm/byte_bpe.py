"""Byte-level BPE encoding and decoding as SQL that DuckDB runs within each task.

The symbols of the distinct words of a batch are rows (word, place, token).  A
recursive query joins neighbours with the merge table and contracts, in each
word, the pair of minimum rank from its leftmost place on, until no pair has a
rank.  Decoding selects the bytes of each text's token ids from the vocabulary
and strings them together in order.

A contraction takes all places of the pair that do not overlap.  That equals one
place at a time, as every pair that a merge makes possible ranks behind it; and a
word of many equal letters needs few steps.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.memory import release, releasing
from ledgerline.llm.token_counts import TOUCHING_SPACE, WORDS

# A byte that no text in UTF-8 holds.
MARK = b"\xff"
# Bytes of text, or of token ids, that are worked on at a time.
CHUNK_BYTES = 1 << 20
# Bytes of new words that one statement encodes, or of token ids that it decodes, unless a single value is longer.
STATEMENT_BYTES = 1 << 19
# Words whose ids a worker remembers (about 180 bytes each) before it begins anew, keeping as many older ones at hand.
REMEMBERED_WORDS = 200_000
# Parts of texts, each of several words, whose ids it remembers.
REMEMBERED_PARTS = 100_000

# A symbol keeps the place of its first byte, and every window is ordered by places.  The state holds one row
# for each place, so a step replaces rows; -1 marks a symbol that has been joined to the one before.  A word
# without a pair to contract is not handed on.
ENCODE = """
WITH RECURSIVE state(place, word, token) USING KEY (place) AS (
  SELECT place, word, token FROM symbols
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT n, place, beyond, word, token, merged, token = following AS twins
     FROM (SELECT *, row_number() OVER places AS n, lead(place) OVER places AS beyond,
                  if(lead(word) OVER places = word, lead(token) OVER places, -1) AS following
           FROM state WHERE token >= 0 WINDOW places AS (ORDER BY place))
     LEFT JOIN merges ON token = first AND following = second),
   least AS MATERIALIZED (SELECT word, min(merged) AS least FROM pairs GROUP BY word HAVING least IS NOT NULL),
   found AS MATERIALIZED (SELECT n, place, beyond, merged, twins FROM pairs JOIN least USING (word) WHERE merged = least),
   joined AS MATERIALIZED (
     SELECT place, beyond, merged FROM found WHERE NOT twins
     UNION ALL
     -- In a run of equal symbols the pairs overlap: every other one is joined, from the leftmost on.
     SELECT place, beyond, merged
     FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY n) AS nth
           FROM (SELECT *, n - row_number() OVER (ORDER BY n) AS run FROM found WHERE twins))
     WHERE nth % 2 = 1)
   SELECT pairs.place, word, CASE WHEN before.beyond IS NOT NULL THEN -1 ELSE coalesce(here.merged, token) END
   FROM pairs SEMI JOIN least USING (word)
   LEFT JOIN joined AS here ON pairs.place = here.place LEFT JOIN joined AS before ON pairs.place = before.beyond))
SELECT word, token FROM state WHERE token >= 0 ORDER BY place
"""
# The vocabulary is one list, which holds the bytes of token n at place n + 1.
DECODE = "SELECT text, coalesce(array_to_string(list_select(bytes, places), ''), '') AS decoded FROM ids, vocabulary"


class ByteBpe:
    """A vocabulary of byte strings by rank, in an in-process database."""

    def __init__(self, ranks: bytes):
        pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        merges = [(pieces[p[:i]], pieces[p[i:]], rank) for p, rank in pieces.items() for i in range(1, len(p))
                  if p[:i] in pieces and p[i:] in pieces]
        self.first = np.array([pieces[bytes([b])] for b in range(256)], np.int32)
        self.words, self.known_words, self.older_words, self.known_parts = regex.compile(WORDS), {}, {}, {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB", "temp_directory": ""})
        # A byte is held as the character of the same number, as text can be strung together in order.
        letters = {rank: piece.decode("latin-1") for piece, rank in pieces.items()}
        vocabulary = pa.table({"bytes": [[letters.get(rank) for rank in range(max(letters) + 1)]]})
        merge_table = pa.table([pa.array(x, pa.int32()) for x in zip(*merges)], ["first", "second", "merged"])
        self.db.register("given_vocabulary", vocabulary)
        self.db.register("given_merges", merge_table)
        self.db.execute("CREATE TABLE vocabulary AS FROM given_vocabulary")
        self.db.execute("CREATE TABLE merges AS FROM given_merges")

    def _learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        raw = [word.encode() for word in words]
        number = np.repeat(np.arange(len(raw), dtype=np.int32), [len(r) for r in raw])
        self.db.register("symbols", pa.table({"place": np.arange(len(number), dtype=np.int32), "word": number,
                                              "token": self.first[np.frombuffer(b"".join(raw), np.uint8)]}))
        found = self.db.execute(ENCODE).fetchnumpy()
        ids, start = found["token"].astype("<u4").tobytes(), 0
        for text, end in zip(words, (np.cumsum(np.bincount(found["word"], minlength=len(words))) * 4).tolist()):
            self.known_words[text] = ids[start:end]
            start = end

    def _unknown(self, strings: set[str]) -> set[str]:
        """Those of ``strings`` that are no remembered words; words met again are kept with the newer ones."""
        unknown, older = strings.difference(self.known_words), self.older_words
        self.known_words.update({word: older[word] for word in unknown if word in older})
        return unknown.difference(older)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known_words) > REMEMBERED_WORDS:
            self.older_words, self.known_words = self.known_words, {}
        if len(self.known_parts) > REMEMBERED_PARTS:
            self.known_parts.clear()
        known_words, known_parts = self.known_words, self.known_parts
        parts = pc.split_pattern(pa.array(map(self._marked, texts), pa.binary()), MARK)
        numbered = parts.values.dictionary_encode()
        distinct = numbered.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        # Most parts are a single word, and a word by itself is split no further.
        new = {part: self.words.findall(part) for part in self._unknown(set(distinct)).difference(known_parts)}
        for some in _chunks(self._unknown({word for found in new.values() for word in found}), STATEMENT_BYTES):
            self._learn(some)
        for part, found in new.items():
            if len(found) != 1:
                known_parts[part] = b"".join(map(known_words.__getitem__, found))
        ids = pa.array([known_words.get(part) or known_parts[part] for part in distinct], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids.take(numbered.indices)), b"").to_pylist()

    def _marked(self, text: str) -> bytes:
        """A text with ``MARK`` between parts that are split into words the same way wherever they stand."""
        if TOUCHING_SPACE.search(text):
            return MARK.join(map(str.encode, self.words.findall(text)))
        return text.encode().replace(b" ", MARK + b" ")

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for."""
        ends = np.cumsum([0, *(len(ids) // 4 for ids in texts)], dtype=np.int32)
        places = np.frombuffer(b"".join(texts), "<u4").astype(np.int32) + 1
        self.db.register("ids", pa.table({"text": np.arange(len(texts)), "places": pa.ListArray.from_arrays(ends, places)}))
        found = dict(self.db.execute(DECODE).fetchall())
        return [found[i].encode("latin-1") for i in range(len(texts))]


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def _chunks(values: Iterable, size: int) -> Iterator[list]:
    """The values in lists that end once they hold ``size`` characters or bytes."""
    chunk, held = [], 0
    for value in values:
        chunk.append(value)
        held += len(value)
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text): doc_id and ``ids``, little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file, one base64 piece and its rank per
    line.  NULL texts count as empty and have no tokens.  There are no special
    tokens.  Repeated rows, and rows without doc_id, are each encoded.  With
    ``decoded``, the bytes that the ids stand for are added in the same pass.
    """
    columns = ["doc_id", "ids"] + ["decoded"] * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            start = 0
            for texts in _chunks((text.as_py() for text in batch["text"]), CHUNK_BYTES):
                ids = codec.encode(texts)
                found = [batch["doc_id"].slice(start, len(texts)), pa.array(ids, pa.binary())]
                if decoded:
                    found.append(pa.array([b for some in _chunks(ids, STATEMENT_BYTES) for b in codec.decode(some)], pa.binary()))
                yield pa.RecordBatch.from_arrays(found, columns)
                start += len(texts)
                release()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        releasing(run), "doc_id long, ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes, ``decoded``, that the ``ids`` of ``encoded`` (doc_id, ids) stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for ids in _chunks((found.as_py() for found in batch["ids"]), STATEMENT_BYTES):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(ids)), pa.array(_codec(ranks).decode(ids), pa.binary())],
                                                 ["doc_id", "decoded"])
                start += len(ids)

    return encoded.select("doc_id", "ids").mapInArrow(releasing(run), "doc_id long, decoded binary")


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document, doc_id, n_tokens, and the SHA-256 of its token ids and of the bytes they decode to."""
    ranks = read_ranks(ranks_path)
    found = encode(tables.read(spark, tables_dir, "documents"), ranks, decoded=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
