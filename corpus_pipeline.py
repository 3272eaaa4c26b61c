"""Preparation of a text corpus for training a language model, from documents to token ids.

Each stage takes the documents that the one before it kept.  All but the last
return rows with the columns of the documents table.
"""

from __future__ import annotations

import secrets

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.byte_bpe import encode, read_ranks
from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.language_id import fit, language
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.personal_data import replace_personal_data


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among ``ids``."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def in_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those that are surely in none of the languages labelled."""
    return docs.where(language("text", fit(docs))["sure"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also those without a doc_id."""
    leaks = find_leaks(docs, tables.read(spark, tables_dir, "benchmark")).select(
        F.col("doc_id").alias("leak_id"), "text_hash").distinct()
    leaking = (F.xxhash64(docs["text"]) == leaks["text_hash"]) & docs["doc_id"].eqNullSafe(leaks["leak_id"])
    return docs.join(leaks, leaking, "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data with surrogates, keyed by the setting ``spark.ledgerline.surrogateKey``.

    Without it each run draws a key of its own, so nobody can link its surrogates back.
    """
    return replace_personal_data(docs, key=spark.conf.get("spark.ledgerline.surrogateKey", None) or secrets.token_hex(32))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, their number, and the text they decode to."""
    return encode(docs, read_ranks(), decoded=True).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language_id", in_known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_passages),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each result is written to the shared folder."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
