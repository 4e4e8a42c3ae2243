"""Documents that share most of their five-word shingles: a chosen-path similarity join.

A text is its set of shingles. Min-hashes pick tokens from the set so that two sets pick the
same one with a probability equal to their Jaccard similarity. From several
starts, documents are split by the tokens they picked; a bucket that is still
large is split again, each document following two further tokens. Two similar
documents go a common way to the end from one start with a known probability,
and the number of starts follows from the recall that is asked for. Documents
with little in common part after a few splits, also where thousands share a passage.
Buckets too large for one task are split by Spark, all others within a task.

Documents of a small bucket are joined where their min-hashes agree. A large one whose
documents mostly resemble one of them is not split further: it is joined as a whole. What is
joined makes neighbourhoods, and in each of these all exact sets are compared
once, in blocks, so a document's links are counted without a list of pairs.
A neighbourhood that is too wide costs work, never a result. Documents with
equal sets are one node all along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.byte_text import BASE, buffers, mix, prefix_hashes, range_hashes, row_slices, words
from jobpulse.llm.components import connected_components
from jobpulse.llm.set_links import BROADCAST_ROWS, equal_runs, linked_roots, links_within
from jobpulse.session import bounded_broadcast, cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
PICKS = 64  # min-hashes of a document
SMALL = 256  # documents in a bucket that are compared outright
SPLITS = 8  # at most; who still goes together then has picked the same token nine times
ALIKE = 0.5  # part of a large bucket that must resemble one of its documents for it to stay whole; splitting would only copy it
SLACK = 0.2  # how far the min-hashes may underrate a similarity; four standard deviations at 0.8
GROUP_ROWS = 20_000  # of buckets in a task; a larger bucket is split by shuffles until it fits

MULTIPLIERS = np.random.RandomState(5).randint(0, 1 << 62, PICKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``size`` words; all words are one run in a shorter text."""
    starts, ends, rows = words(data, offsets)
    hashes = range_hashes(prefix_hashes(data), starts, ends)
    runs = hashes.copy()
    for k in range(1, size):
        runs[:-k] = runs[:-k] * np.uint64(BASE) + hashes[k:]
    runs = mix(runs)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if 0 < high - low < size:
            sets.append(mix(np.array([np.sum(hashes[low:high] * (np.arange(high - low, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))])))
        else:
            sets.append(np.unique(runs[low : max(low, high - size + 1)]))
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column(1))
        for a, b in row_slices(offsets):
            sets = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            picks = np.zeros((len(sets), PICKS), np.uint32)
            keys = np.zeros(len(sets), np.uint64)
            if len(filled):
                every = np.concatenate(sets)
                heads = (np.cumsum(sizes) - sizes)[filled]
                keys[filled] = mix(np.add.reduceat(mix(every), heads) + sizes[filled].astype(np.uint64))
                for i, factor in enumerate(MULTIPLIERS):
                    picks[filled, i] = np.minimum.reduceat(every * factor, heads) >> np.uint64(32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(sets) * PICKS + 1, PICKS, dtype=np.int32)), pa.array(picks.view(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(keys.view(np.int64)), pa.array(sizes.astype(np.int64)), lists], names=["id", "node", "size", "picks"])


def starts_for(recall: float, similarity: float) -> int:
    """Starts needed so that a pair of this similarity is missed by all with probability 1 - ``recall`` at most."""
    stay = 1.0
    for _ in range(SPLITS):
        stay = 1 - (1 - similarity * stay) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * stay))


def _sketch() -> Column:
    """The min-hashes cut to 15 bits: enough to follow them and to see how many agree."""
    return F.transform("picks", lambda pick: pick.bitwiseAND(32767).cast("smallint")).alias("sketch")


def _buckets(nodes: DataFrame, starts: int, least: float) -> tuple[DataFrame, DataFrame]:
    """``bucket, depth, node`` of the buckets that fit a task, and ``node, root`` of larger ones that stay whole."""
    pick = lambda path, turn: F.get("picks", F.pmod(F.xxhash64(path, F.lit(turn)), F.lit(PICKS)).cast("int"))
    follow = lambda path, turns: F.explode(F.array(*[F.xxhash64(path, F.lit(t), pick(path, t)) for t in range(turns)])).alias("bucket")
    agree = F.size(F.filter(F.zip_with("sketch", "root_sketch", lambda a, b: a == b), lambda same: same)) >= least * PICKS
    level = nodes.select("node", follow(F.lit(0), starts))
    fitting, whole = [], []
    for depth in range(SPLITS + 1):
        sizes = level.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("root")).where("members > 1")
        level = cut_lineage(level.join(sizes, "bucket"))
        fitting.append(level.where(F.col("members") <= GROUP_ROWS).select("bucket", F.lit(depth).alias("depth"), "node"))
        large = level.where(F.col("members") > GROUP_ROWS)
        if depth == SPLITS or large.isEmpty():
            whole.append(large.select("node", "root"))
            break
        roots = large.select("bucket", "root").distinct().join(nodes.select(F.col("node").alias("root"), _sketch().alias("root_sketch")), "root")
        seen = large.select("bucket", "node").join(nodes.select("node", _sketch()), "node").join(roots, "bucket")
        alike = seen.groupBy("bucket").agg(F.avg(agree.cast("int")).alias("alike"))
        mixed = cut_lineage(alike.where(F.col("alike") < ALIKE).select("bucket"))
        whole.append(large.join(mixed, "bucket", "left_anti").select("node", "root"))
        level = large.select("bucket", "node").join(mixed, "bucket").join(nodes.select("node", "picks"), "node").select("node", follow(F.col("bucket"), 2)).distinct()
    return reduce(DataFrame.unionByName, fitting), reduce(DataFrame.unionByName, whole)


def _split_and_join(node: np.ndarray, sketches: np.ndarray, bucket: int, depth: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one bucket and the rows they are joined to: it is split as ``_buckets`` does until its parts are small or alike."""
    waiting = [(np.uint64(bucket & (1 << 64) - 1), depth, np.argsort(node, kind="stable"))]
    while waiting:
        path, depth, rows = waiting.pop()
        own = sketches[rows]
        if len(rows) <= SMALL:
            yield rows, rows[linked_roots((own[:, None] == own[None, :]).sum(axis=2) >= least * PICKS)[0]]
        elif depth >= SPLITS or ((own == own[0]).sum(axis=1) >= least * PICKS).mean() >= ALIKE:
            yield rows, np.full(len(rows), rows[0])
        else:
            for way in mix(np.array([path, path ^ np.uint64(1)])):
                picked = own[:, int(way % np.uint64(PICKS))]
                for part in equal_runs(picked):
                    if len(part) > 1:
                        waiting.append((way ^ np.uint64(int(picked[part[0]]) << 32), depth + 1, rows[part]))


def _neighbourhoods(nodes: DataFrame, starts: int, least: float) -> DataFrame:
    """``node, component``: nodes that may be linked are in the same component."""
    fitting, whole = _buckets(nodes, starts, least)
    members = fitting.join(nodes.select("node", _sketch()), "node")

    def join_alike(table: pa.Table) -> pa.Table:
        sketches = np.asarray(table.column("sketch").combine_chunks().flatten()).reshape(-1, PICKS)
        node, bucket, depth = (table.column(c).to_numpy() for c in ("node", "bucket", "depth"))
        joined = [np.zeros((2, 0), np.int64)]
        for rows in equal_runs(bucket):
            for some, roots in _split_and_join(node[rows], sketches[rows], int(bucket[rows[0]]), int(depth[rows[0]]), least):
                joined.append(node[rows[np.stack([some, roots])[:, some != roots]]])
        pairs = np.unique(np.concatenate(joined, axis=1), axis=1)
        return pa.table({"node": pairs[0], "root": pairs[1]})

    groups = max(1, fitting.count() // GROUP_ROWS)
    near = members.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(groups)).alias("group")).applyInArrow(join_alike, "node long, root long")
    found = connected_components(near.unionByName(whole).select(F.col("node").alias("a"), F.col("root").alias("b")))
    return found.select(F.col("vertex").alias("node"), "component")


def _links(docs: DataFrame, nodes: DataFrame, starts: int, similarity: float) -> DataFrame:
    """``node, root, links, texts``: for each comparison that links a node, its linked documents and texts there."""
    near = cut_lineage(_neighbourhoods(nodes, starts, similarity - SLACK).join(nodes.drop("picks"), "node"))
    return links_within(near, docs, shingle_sets, similarity)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per input row: ``id_col, class_id, n_links, n_linked_texts``.

    A link joins two documents whose sets of five-word shingles (words by white space) have a
    Jaccard similarity of ``similarity`` or more; a class is all that links
    connect, named by its smallest id. ``n_links`` counts the linked documents, copies included, and
    ``n_linked_texts`` the different sets among them. Null and empty texts and those without a
    word have no link and their own id as class. Rows repeated with the same id
    are copies of each other. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = cut_lineage(texts.mapInArrow(_signatures, f"id {kind}, node long, size long, picks array<int>"))
    nodes = cut_lineage(
        signed.where("size > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("picks").alias("picks"))
    )
    links = cut_lineage(_links(texts, nodes, starts_for(recall, similarity), similarity))
    classes = connected_components(links.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))
    named = (
        nodes.select("node", "first_id", "copies")
        .join(classes.select(F.col("vertex").alias("node"), "component"), "node", "left")
        .join(counted, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    answers = named.where("copies > 1 or links > 0").join(smallest, "component").select("node", "class_id", "copies", "links", "texts")
    return (
        signed.select("id", F.when(F.col("size") > 0, F.col("node")).alias("node"))
        .join(answers, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            (F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies"), F.lit(1)) - 1).alias("n_links"),
            F.coalesce("texts", F.lit(0)).alias("n_linked_texts"),
        )
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near copies: of each class the document with the smallest id stays.

    Rows without an id stay, and so do rows repeated with the id that stays.
    """
    others = cut_lineage(near_copies(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_id")))
    gone = bounded_broadcast(others, BROADCAST_ROWS)
    return docs.join(gone, docs[id_col] == gone["_id"], "left_anti")
