"""Which sets of a neighbourhood share enough elements, by comparing the whole sets in blocks over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.byte_text import buffers, mix, row_slices
from jobpulse.session import bounded_broadcast, cut_lineage

BLOCK = 2000  # documents in one side of a comparison
BLOCK_SHINGLES = 1 << 21  # their elements
BROADCAST_ROWS = 1_000_000


def shared_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set of ``left`` with each of ``right``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right)]
    values = np.intersect1d(*[np.unique(every) for every, _ in sides], assume_unique=True)
    if left is right:
        values, counts = np.unique(sides[0][0], return_counts=True)
        values = values[counts > 1]
    placed = []
    for every, row in sides:
        column = np.searchsorted(values, every)
        known = column < len(values)
        known[known] = values[column[known]] == every[known]
        order = np.argsort(column[known], kind="stable")
        placed.append((column[known][order], row[known][order]))
    shared = np.zeros((len(left), len(right)), np.float32)
    step = max(1, (1 << 22) // max(len(left), len(right)))
    for first in range(0, len(values), step):
        has = []
        for (column, row), sets in zip(placed, (left, right)):
            part = slice(*np.searchsorted(column, [first, first + step]))
            has.append(np.zeros((len(sets), min(step, len(values) - first)), np.float32))
            has[-1][row[part], column[part] - first] = 1
        shared += has[0] @ has[1].T
    return shared


def linked_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row that each row, and each column with a link, is connected to."""
    rows = np.arange(len(linked), dtype=np.int32)
    none = np.int32(len(linked))
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0)
        new = np.minimum(rows, np.where(linked, columns[None, :], none).min(axis=1))
        new = new[new]
        if (new == rows).all():
            return rows, columns
        rows = new


def equal_runs(*keys: np.ndarray) -> list[np.ndarray]:
    """Row indexes of each group of rows with equal keys."""
    order = np.lexsort(keys)
    new = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    return np.split(order, np.flatnonzero(new) + 1) if len(order) else []


def in_blocks(members: DataFrame) -> DataFrame:
    """Adds ``block`` and ``low, high``: the pairs of blocks of a component in which a node is compared.

    Any two nodes of a component meet in exactly one pair where they are of different
    blocks; those of one block meet where it is paired with itself.
    """
    weight = members.groupBy("component").agg(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES).alias("weight"))
    blocks = F.ceil("weight").cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return members.join(weight, "component").select("component", "node", "size", "copies", own.alias("block"), F.inline(pairs))


def links_within(near: DataFrame, docs: DataFrame, sets_of: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], similarity: float) -> DataFrame:
    """``node, root, links, texts``: for each comparison that links a node, its linked documents and texts there.

    ``near`` has ``node, component, first_id, copies, size``; only nodes of one
    component are compared. ``sets_of`` makes the sets again from ``body`` of ``docs`` whose ``id`` is a ``first_id``.
    """
    wanted = bounded_broadcast(near.select("first_id"), BROADCAST_ROWS)
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("first_id")), "left_semi").select("body")

    def exact_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            for a, b in row_slices(offsets):
                sets = [s for s in sets_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) if len(s)]
                keys = [mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0] for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        node, copies, block, low, high, component = (table.column(c).to_numpy() for c in ("node", "copies", "block", "low", "high", "component"))
        shingles = table.column("shingles")
        found = [[], [], [], []]
        for rows in equal_runs(high, low, component):
            sides = [rows[block[rows] == low[rows]], rows[block[rows] == high[rows]]]
            if not len(sides[0]) or not len(sides[1]):
                continue
            left, right = ([np.frombuffer(shingles[int(r)].as_buffer(), np.uint64) for r in side] for side in sides)
            same = low[rows[0]] == high[rows[0]]
            shared = shared_sizes(left, left if same else right)
            sizes = [np.array([len(s) for s in side], np.float64) for side in (left, right)]
            linked = shared >= similarity * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-6
            if same:
                np.fill_diagonal(linked, True)  # a node's row and column are one
            roots = linked_roots(linked)
            if same:
                np.fill_diagonal(linked, False)
            for own, other, links, root in list(zip(sides, sides[::-1], (linked, linked.T), roots))[: 1 if same else 2]:
                some = np.flatnonzero(links.any(axis=1))
                for out, values in zip(found, (node[own[some]], node[sides[0][root[some]]], links[some] @ copies[other], links[some].sum(axis=1))):
                    out.append(values)
        return pa.table([pa.array(np.concatenate(v) if v else [], pa.int64()) for v in found], names=["node", "root", "links", "texts"])

    sets = texts.mapInArrow(exact_sets, "node long, shingles binary").dropDuplicates(["node"])
    placed = cut_lineage(in_blocks(near))
    groups = (placed.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    group = F.when(F.col("high") > 0, F.xxhash64("component", "low", "high")).otherwise(F.pmod(F.xxhash64("component"), F.lit(groups)))
    return placed.join(sets, "node").groupBy(group.alias("group")).applyInArrow(compare, "node long, root long, links long, texts long")
