"""Euclidean k-means for many k at once.

Every round moves the centres of all models in one pass over the points, so
the number of Spark jobs depends on the slowest fit and not on how many there
are. A point keeps, for each model, its cluster and by how much its second
nearest centre is farther off than its nearest. While the centres have moved
less than that, its cluster can't have changed and no distance is computed.

All models start from one k-means|| start with twice as many centres as the
largest needs. These few centres, weighted by their points, are drawn from by
k-means++ and settled on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from jobpulse.functions.vectors import MAX_BLOCK_DOUBLES, as_matrix, nearest, squared_distances

POINTS_AT_ONCE = 10_000  # points that one task holds as a matrix
FRESH_EVERY = 25  # rounds after which clusters are found anew, so that a lost block needs few rounds again
SETTLED = 1e-4  # a fit has converged when no centre moves farther
START_ROUNDS = 30


def point_blocks(features: DataFrame) -> RDD:
    """The column ``features`` as single-precision matrices of about ``POINTS_AT_ONCE`` rows, one for each partition."""
    tasks = max(-(-features.count() // POINTS_AT_ONCE), features.sparkSession.sparkContext.defaultParallelism)

    def packed(batches):
        matrices = [as_matrix(batch.column(0)) for batch in batches if batch.num_rows]
        if matrices:
            matrix = np.concatenate(matrices)
            yield pa.RecordBatch.from_arrays([pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.astype(np.float32).tobytes()], pa.binary())], names=["width", "cells"])

    rows = features.select("features").repartition(tasks).mapInArrow(packed, "width int, cells binary").rdd
    return rows.map(lambda row: np.frombuffer(row["cells"], dtype=np.float32).reshape(-1, row["width"]))


def squared_lengths(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def nearest_and_gap(points: np.ndarray, lengths: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and how much farther off its second nearest is at least (infinitely with one centre).

    ``lengths`` are the points' squared lengths. Distances are taken in single precision. Where its rounding could decide, the
    nearest centre is found again in double precision, and the gap is 0.
    """
    cluster, gap = np.empty(len(points), dtype=np.int32), np.empty(len(points), dtype=np.float32)
    of_centres = np.einsum("ij,ij->i", centres, centres).astype(np.float32)
    turned = (-2.0 * centres.T).astype(np.float32)
    step = max(1, MAX_BLOCK_DOUBLES // max(len(centres), points.shape[1]))
    for start in range(0, len(points), step):
        rows = points[start : start + step]
        d2 = rows @ turned
        d2 += of_centres
        at, best, own = np.arange(len(rows)), np.argmin(d2, axis=1), lengths[start : start + step]
        slack = 32 * np.finfo(np.float32).eps * (own + of_centres.max())
        first = np.maximum(d2[at, best] + own, 0.0) + slack
        d2[at, best] = np.inf
        second = np.maximum(d2.min(axis=1) + own - slack, 0.0)
        close = np.flatnonzero(second <= first)
        if len(close):
            best[close] = nearest(rows[close].astype(np.float64), centres)[0]
        cluster[start : start + step] = best
        gap[start : start + step] = np.maximum(np.sqrt(second) - np.sqrt(first), 0.0)
    return cluster, gap


def reassign(points: np.ndarray, known: dict, models: dict) -> dict:
    """For each model ``k``, the points' clusters now and before (-1: none) and their gaps.

    ``models`` has the centres of each and how far they moved since ``known``.
    """
    found, lengths = {}, squared_lengths(points)
    for k, (centres, moved) in models.items():
        if k not in known:
            cluster, gap = nearest_and_gap(points, lengths, centres)
            found[k] = cluster, np.full(len(points), -1, dtype=np.int32), gap
            continue
        before, _, gap = known[k]
        cluster, gap = before.copy(), gap - (moved[before] + moved.max()).astype(np.float32)
        # the margin is far wider than what rounding adds up to in the gaps
        unsure = np.flatnonzero(gap <= 1e-5 * np.sqrt(np.einsum("ij,ij->i", centres, centres).max()))
        if len(unsure):
            cluster[unsure], gap[unsure] = nearest_and_gap(points[unsure], lengths[unsure], centres)
        found[k] = cluster, before, gap
    return found


def cluster_changes(points: np.ndarray, found: dict):
    """``k`` and, for each of its clusters, the sum of the points that came less those that left, and their number."""
    for k, (cluster, before, _) in found.items():
        changed = np.flatnonzero(cluster != before)
        if len(changed):
            signs = np.zeros((len(changed), k))
            at, left = np.arange(len(changed)), np.flatnonzero(before[changed] >= 0)
            signs[at, cluster[changed]] = 1.0
            signs[left, before[changed[left]]] = -1.0
            yield k, np.column_stack([signs.T @ points[changed].astype(np.float64), signs.sum(axis=0)])


def _next_round(blocks: RDD, models: Broadcast) -> RDD:
    return blocks.map(lambda block: (block[0], reassign(*block, models.value))).persist(StorageLevel.MEMORY_AND_DISK)


def move_centres(points: RDD, starts: dict[int, np.ndarray], max_iter: int) -> dict[int, tuple[np.ndarray, int, bool]]:
    """Lloyd's rounds for all starts together: ``k`` to its centres, the rounds it took and whether it converged."""
    context = points.context
    models = {k: (centres, np.zeros(len(centres))) for k, centres in starts.items()}
    done, totals, blocks, shipped, stale = {}, {}, None, [], []
    for turn in range(max_iter):
        if turn % FRESH_EVERY == 0:
            source, totals, stale, shipped = points.map(lambda matrix: (matrix, {})), {}, shipped, []
        else:
            source = blocks
        shipped.append(context.broadcast(models))
        last, blocks = blocks, _next_round(source, shipped[-1])
        changes = blocks.flatMap(lambda block: cluster_changes(*block)).reduceByKey(np.add).collectAsMap()  # a row for each centre
        if last is not None:
            last.unpersist()
        while stale:
            stale.pop().destroy()
        moving = {}
        for k, (centres, _) in models.items():
            totals[k] = totals.get(k, 0.0) + changes.get(k, np.zeros((k, centres.shape[1] + 1)))
            sums, counts = totals[k][: len(centres), :-1], totals[k][: len(centres), -1:]
            new = np.where(counts > 0, sums / np.maximum(counts, 1.0), centres)
            moved = np.sqrt(((new - centres) ** 2).sum(axis=1))
            if moved.max() <= SETTLED or turn == max_iter - 1:
                done[k] = new, turn + 1, bool(moved.max() <= SETTLED)
            else:
                moving[k] = new, moved
        models = moving
        if not models:
            break
    if blocks is not None:
        blocks.unpersist()
    for models_sent in shipped:
        models_sent.destroy()
    return done


def _drawn(centres: np.ndarray, weights: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Positions of up to ``n`` different centres in the order in which k-means++ draws them; its first k are a draw of k."""
    rng = np.random.default_rng(seed)
    order = [int(rng.choice(len(centres), p=weights / weights.sum()))]
    d2 = squared_distances(centres, centres[order])[:, 0]
    while len(order) < n and (weights * d2).sum() > 0:
        order.append(int(rng.choice(len(centres), p=weights * d2 / (weights * d2).sum())))
        d2 = np.minimum(d2, squared_distances(centres, centres[order[-1:]])[:, 0])
    return np.array(order)


def _settled(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centres after a few rounds over the weighted points, all on the driver."""
    cluster = None
    for _ in range(START_ROUNDS):
        last, cluster = cluster, nearest(points, centres)[0]
        if last is not None and np.array_equal(last, cluster):
            break
        share = (cluster[:, None] == np.arange(len(centres))) * weights[:, None]
        total = share.sum(axis=0)[:, None]
        centres = np.where(total > 0, share.T @ points / np.maximum(total, 1.0), centres)
    return centres


def starting_centres(features: DataFrame, points: RDD, ks: list[int], seed: int) -> dict[int, np.ndarray]:
    """Starting centres for each k, from one k-means|| start over all points."""
    vectors = features.select(array_to_vector("features").alias("v"))
    start = KMeans(k=2 * max(ks), maxIter=0, seed=seed, featuresCol="v", predictionCol="p").fit(vectors)
    centres = np.array([np.asarray(c, dtype=np.float64) for c in start.clusterCenters()])
    weights = points.map(lambda matrix: np.bincount(nearest_and_gap(matrix, squared_lengths(matrix), centres)[0], minlength=len(centres))).reduce(np.add).astype(np.float64)
    order = _drawn(centres, weights, max(ks), seed)
    return {k: _settled(centres, weights, centres[order[:k]]) for k in ks}


def fit_together(features: DataFrame, ks: list[int], max_iter: int, seed: int) -> dict[int, tuple[np.ndarray, int, bool]]:
    """Fit every k (2 or more) on ``features``, which must hold more different vectors than the largest k."""
    points = point_blocks(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return move_centres(points, starting_centres(features, points, ks, seed), max_iter)
    finally:
        points.unpersist()
