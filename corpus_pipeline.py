"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on. ``run`` writes every stage's result as Parquet to the shared scratch folder
and reads it again, so a lost executor never sends the work back beyond one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.benchmark_leaks import drop_leaks
from jobpulse.llm.bpe import token_round_trip
from jobpulse.llm.exact_copies import drop_copies
from jobpulse.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from jobpulse.llm.near_copies import keep_one_of_each
from jobpulse.session import scratch_path
from jobpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a language can be told; those without any letter go.

    Null and empty texts have none. Where no document is labelled, no language
    can be learned, and every text with a letter stays. Repeated rows are judged alike.
    """
    found = identify_languages(docs, learn_languages(docs), kept=[F.struct("*").alias("row")])
    return found.where((F.col("lang_pred") != UNDETERMINED) | F.col("row.text").rlike(r"\p{L}")).select("row.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space.

    The smallest id stays, of repeated rows one; null counts as empty text.
    """
    return drop_copies(docs)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Texts without a word are no copies, and rows without an id stay.
    """
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question; null and empty texts hold none."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document with its ``token_ids``, its text decoded from them; a null text has no token and becomes empty."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = token_round_trip(docs, tokenizer, kept=[F.struct(*[c for c in docs.columns if c not in ("text", "token_ids")]).alias("row")])
    return tokens.select("row.*", F.col("decoded").alias("text"), "token_ids")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_near_copy),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
