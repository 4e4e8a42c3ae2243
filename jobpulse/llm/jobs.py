"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.benchmark_leaks import benchmark_leaks
from jobpulse.llm.bpe import token_round_trip
from jobpulse.llm.exact_copies import copy_decisions
from jobpulse.llm.language_id import identify_languages, learn_languages
from jobpulse.llm.license_scan import scan_licenses
from jobpulse.llm.near_copies import near_copies
from jobpulse.llm.ranked_search import best_documents
from jobpulse.llm.repeated_spans import remove_repeated
from jobpulse.llm.shards import write_shards
from jobpulse.llm.similar_signatures import similar_documents
from jobpulse.llm.text_scores import score_texts
from jobpulse.llm.url_filter import judge_urls
from jobpulse.llm.vector_codes import vector_codes
from jobpulse.session import bounded_broadcast, cut_lineage, scratch_path
from jobpulse.sources.tables import read_table


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy that stays in its place and the size of its group."""
    return copy_decisions(read_table(spark, tables_dir, "documents"))


RECORD_BYTES = 64  # of a document's columns beside its text


def shuffled_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes eight shuffled shards whose row counts differ by one at most, and lists the documents read from them."""
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "shards")
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    write_shards(docs, path, shards=8, record_bytes=text_bytes + RECORD_BYTES, seed=17)
    return spark.read.parquet(path).select(
        "doc_id",
        (text_bytes + 1).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other numbers and names."""
    leaks = benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.drop("text_key")


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "template_labels")).alias("labels"),
        "score",
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones; the rest tests it."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    return identify_languages(docs, model, kept=["doc_id", "held_out"])


URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on each crawled page's URL by host and path rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, kept=["page_id"])


def token_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = token_round_trip(read_table(spark, tables_dir, "documents"), path, kept=["doc_id"])
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def repeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that stand earlier in the corpus."""
    left = remove_repeated(read_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document, learned from six sevenths of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    return score_texts(docs, ~F.coalesce("held_out", F.lit(False)), kept=["held_out"])


LABELS_AT_ONCE = 1_000_000


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as eight codebook entries, with its error and that of all embeddings with its label."""
    coded, books = vector_codes(read_table(spark, tables_dir, "embeddings"), kept=["vec_id", "label"])
    coded = cut_lineage(coded)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(bounded_broadcast(by_label, LABELS_AT_ONCE), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def best_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark question best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies by its pairs of words, and whether it is the one that stays."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
