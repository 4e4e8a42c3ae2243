"""Exact copies of documents, with the largest groups taken out before the shuffle.

Two texts are copies when they are the same after each run of white space became
one space. A document is known by the SHA-256 digest of that text.

A Misra-Gries summary (``DataFrame.stat.freqItems``) names the few digests that
may be frequent. Their exact counts and winners are then computed with map-side
aggregation, and broadcast: rows of the largest groups get their answer where
they are read and never meet in one task. All other digests, each a small share
of the rows, go through one ordinary shuffle. The summary only steers the work;
a frequent digest that it misses still gets the right answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobpulse.session import bounded_broadcast, cut_lineage

SUPPORT = 1e-4  # share of rows from which a digest counts as frequent; at most 1 / SUPPORT are broadcast
BROADCAST_ROWS = 1_000_000  # about 40 bytes each


def normalised(text: Column) -> Column:
    """Text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(normalised(text), "UTF-8"), 256))


def copy_decisions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of each group of copies exactly one row is kept, the one with the smallest
    id; ``keep_id`` is that id. Null ids come last, so they stay only where a
    group has no other. Rows repeated with the same id count as copies of each
    other. Null and empty texts form one group. An empty table gives no rows.
    """
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest")).select(
            "id", "digest", F.xxhash64("digest").alias("short"), F.monotonically_increasing_id().alias("row")
        )
    )
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    suspects = rows.stat.freqItems(["short"], support).select(F.explode("short_freqItems").alias("short"))
    winners = (
        rows.join(F.broadcast(suspects), "short", "left_semi")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("heavy_size"), F.min(rank).alias("heavy_first"))
        .where("heavy_size > 1")
    )
    marked = rows.join(F.broadcast(winners), "digest", "left").withColumn("rank", rank)
    heavy = marked.where(F.col("heavy_size").isNotNull()).select("id", "digest", "rank", F.col("heavy_size").alias("size"), F.col("heavy_first").alias("first"))
    group = Window.partitionBy("digest")
    light = marked.where(F.col("heavy_size").isNull()).select(
        "id", "digest", "rank", F.count(F.lit(1)).over(group).alias("size"), F.min("rank").over(group).alias("first")
    )
    return heavy.unionByName(light).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("rank") == F.col("first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of copies, all columns as they were.

    Only ids and digests are shuffled. Where the dropped rows are few enough to
    broadcast, texts don't move at all.
    """
    decided = copy_decisions(docs, id_col, text_col)
    keys = decided.select(F.col(id_col).alias("_id"), F.xxhash64("text_sha256").alias("_text"), "kept")
    named = cut_lineage(
        keys.groupBy("_id", "_text").agg(F.max("kept").alias("_stays"), F.count(F.lit(1)).alias("_rows")).where("not _stays or _rows > 1").drop("_rows")
    )
    own_text = F.xxhash64(F.lower(F.sha2(F.encode(normalised(docs[text_col]), "UTF-8"), 256)))
    gone = bounded_broadcast(named, BROADCAST_ROWS)
    stays = docs.join(gone, docs[id_col].eqNullSafe(gone["_id"]) & (own_text == gone["_text"]), "left_anti")
    repeated = named.where("_stays").select("_id", "_text")
    if repeated.isEmpty():
        return stays
    # rows repeated with the same id and text: one of each
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), own_text.alias("key"))
    again = rows.join(bounded_broadcast(repeated, BROADCAST_ROWS), F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_text")), "left_semi")
    return stays.unionByName(again.dropDuplicates(["id", "key"]).select("row.*"))
