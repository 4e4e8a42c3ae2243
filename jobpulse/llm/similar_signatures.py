"""Near copies by short signatures: a Hamming join with several indexes.

A document's set of two-word shingles becomes a signature of min-hashes, each cut to 16
bits. The signatures of similar sets differ in few places. They are split into chunks: if
two differ in no more places than ``DISTANCE``, then some chunk differs in one place at most. So each chunk is
indexed once for each place that may differ, by the hash of its other places, and all
pairs within the distance meet under some key.

Documents of a key are compared by their signatures. Where all resemble the first one, it stands for them;
a key with very many documents is compared in blocks over many tasks. What resembles each
other makes neighbourhoods, in which whole sets confirm the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.byte_text import ASCII_LOWER, buffers, mix, row_slices
from jobpulse.llm.components import connected_components
from jobpulse.llm.near_copies import shingle_sets
from jobpulse.llm.set_links import equal_runs, linked_roots, links_within
from jobpulse.session import cut_lineage

SHINGLE = 2
SIMILARITY = 0.8
CHUNKS = 10
PLACES = 5  # of a chunk
DISTANCE = 2 * CHUNKS - 1  # 19 of 50 places; sets alike to 0.8 differ in 10 on average and in more than 19 once in a thousand times
KEY_ROWS = 3000  # documents of a key that are compared within one task
GROUP_ROWS = 20_000  # of keys in a task

MULTIPLIERS = np.random.RandomState(13).randint(0, 1 << 62, CHUNKS * PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return shingle_sets(ASCII_LOWER[data], offsets, SHINGLE)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column(1))
        for a, b in row_slices(offsets):
            sets = word_pairs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            least, keys = np.zeros((len(sets), len(MULTIPLIERS)), np.uint16), np.zeros(len(sets), np.uint64)
            if len(filled):
                every, heads = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
                keys[filled] = mix(np.add.reduceat(mix(every), heads) + sizes[filled].astype(np.uint64))
                for i, factor in enumerate(MULTIPLIERS):
                    # leading bits of minima are small numbers for large sets, so they are mixed before they are cut
                    least[filled, i] = mix(np.minimum.reduceat(every * factor, heads)) >> np.uint64(48)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(keys.view(np.int64)), pa.array(sizes.astype(np.int64)), pa.array([row.tobytes() for row in least], pa.binary())], names=["id", "node", "size", "signature"]
            )


def signatures_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return buffers(column)[0].view(np.uint16).reshape(-1, len(MULTIPLIERS))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each place of a signature: the hash of the other places of its chunk."""
    place = np.arange(len(MULTIPLIERS), dtype=np.uint64)
    for batch in batches:
        spread = mix(signatures_of(batch.column(1)).astype(np.uint64) | (place + np.uint64(1)) << np.uint64(16)).reshape(-1, CHUNKS, PLACES)
        keys = mix((spread.sum(axis=2, keepdims=True) - spread).reshape(-1, len(place)) ^ mix(place + np.uint64(1)))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), len(place)))], names=["key", "node"])


def alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which signatures of ``left`` and ``right`` are within the distance of each other."""
    apart = np.zeros((len(left), len(right)), np.uint8)
    for place in range(left.shape[1]):
        apart += left[:, place, None] != right[None, :, place]
    return apart <= DISTANCE


def _join_keys(table: pa.Table) -> pa.Table:
    """``node, root`` of documents that resemble each other under the same key."""
    key, node, signature = table.column("key").to_numpy(), table.column("node").to_numpy(), signatures_of(table.column("signature"))
    order = np.lexsort((node, key))
    key, node, signature = key[order], node[order], signature[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    sizes = np.diff(np.append(heads, len(key)))
    first = np.repeat(heads, sizes)
    near = (signature != signature[first]).sum(axis=1) <= DISTANCE
    joined = [np.stack([node[near], node[first[near]]])]
    mixed = np.flatnonzero((np.add.reduceat(near, heads, dtype=np.int64) < sizes) & (sizes > 2)) if len(heads) else []
    for run in mixed:
        own = slice(heads[run], heads[run] + sizes[run])
        joined.append(np.stack([node[own], node[own][linked_roots(alike(signature[own], signature[own]))[0]]]))
    pairs = np.concatenate(joined, axis=1)
    pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
    return pa.table({"node": pairs[0], "root": pairs[1]})


def _join_blocks(table: pa.Table) -> pa.Table:
    """The same for some blocks of large keys: ``asks`` tells the two sides apart."""
    node, asks, signature = table.column("node").to_numpy(), table.column("asks").to_numpy(), signatures_of(table.column("signature"))
    joined = [np.zeros((2, 0), np.int64)]
    for rows in equal_runs(*(table.column(c).to_numpy() for c in ("asked", "asking", "key"))):
        left, right = rows[asks[rows]], rows[~asks[rows]]
        if len(left) and len(right):
            linked = alike(signature[left], signature[right])
            roots, other = linked_roots(linked)
            joined += [np.stack([node[left], node[left[roots]]]), np.stack([node[right[linked.any(axis=0)]], node[left[other[linked.any(axis=0)]]]])]
    pairs = np.concatenate(joined, axis=1)
    pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
    return pa.table({"node": pairs[0], "root": pairs[1]})


def _near_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, first = (signatures_of(batch.column(batch.schema.get_field_index(c))) for c in ("signature", "first_signature"))
        near = pa.array((own != first).sum(axis=1) <= DISTANCE)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], near], names=[*batch.schema.names[:-1], "near"])


def _large_keys(large: DataFrame, signed: DataFrame) -> DataFrame:
    """``node, root`` for keys that no single task compares: those unlike a key's first document are compared with all others, in blocks."""
    firsts = large.select("key", "first").distinct().join(signed.select(F.col("node").alias("first"), F.col("signature").alias("first_signature")), "first")
    seen = large.select("key", "node", "first", "signature").join(firsts.drop("first"), "key")
    judged = cut_lineage(seen.mapInArrow(_near_first, "key long, node long, first long, signature binary, near boolean"))
    blocks = judged.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / KEY_ROWS).cast("int").alias("all"), F.ceil(F.count_if(~F.col("near")) / KEY_ROWS).cast("int").alias("some")).where("some > 0")
    rest = judged.join(blocks, "key")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = rest.where("not near").select("key", "node", "signature", F.lit(True).alias("asks"), own("some").alias("asking"), every("all").alias("asked"))
    asked = rest.select("key", "node", "signature", F.lit(False).alias("asks"), every("some").alias("asking"), own("all").alias("asked"))
    compared = asking.unionByName(asked).groupBy(F.xxhash64("key", "asking", "asked")).applyInArrow(_join_blocks, "node long, root long")
    return judged.where("near and node != first").select("node", F.col("first").alias("root")).unionByName(compared)


def _neighbourhoods(signed: DataFrame) -> DataFrame:
    """``node, component``: documents within the signature distance of each other are in one component."""
    keys = signed.select("node", "signature").mapInArrow(_index, "key long, node long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first")).where("members > 1")
    members = cut_lineage(keys.join(shared, "key").join(signed.select("node", "signature"), "node"))
    small, large = members.where(F.col("members") <= KEY_ROWS), members.where(F.col("members") > KEY_ROWS)
    groups = max(1, small.count() // GROUP_ROWS)
    found = small.select("key", "node", "signature").groupBy(F.pmod(F.xxhash64("key"), F.lit(groups))).applyInArrow(_join_keys, "node long, root long")
    if not large.isEmpty():
        found = found.unionByName(_large_keys(large, signed))
    return connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).select(F.col("vertex").alias("node"), "component")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``id_col, n_shingles, component_id``.

    Documents are linked when their sets of two-word shingles (A-Z lower-cased, words by white space) have a Jaccard similarity
    of ``similarity`` or more; a component is all that links connect, named by its smallest id. The signature distance
    is made for 0.8 and more. Null and empty texts and those without a word have no shingle and no link. Rows repeated with
    the same id are copies of each other. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = cut_lineage(texts.mapInArrow(_signatures, f"id {kind}, node long, size long, signature binary"))
    filled = signed.where("size > 0").groupBy("node")
    nodes = cut_lineage(filled.agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature")))
    near = cut_lineage(_neighbourhoods(nodes).join(nodes.drop("signature"), "node"))
    links = links_within(near, texts, word_pairs, similarity).where("node != root")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.join(classes.withColumnRenamed("vertex", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("n")).where("n > 1")
    answers = named.join(smallest, "component").select("node", "component_id")
    placed = signed.select("id", "size", F.when(F.col("size") > 0, F.col("node")).alias("node")).join(answers, "node", "left")
    return placed.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
