"""Squared Euclidean distance kernels used inside Arrow-batched tasks.

One matrix product (``|a|² + |b|² - 2ab``) tells which pairs can be nearest at all.
Its rounding error is bounded, and the pairs within that bound are computed again from
explicit differences. So near-ties are resolved the way a plain sum of squared
differences would resolve them. All work is in bounded chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# Upper bound on the doubles held by one block of distances or differences (about 32 MB).
MAX_BLOCK_DOUBLES = 4_000_000


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equal-length arrays as a 2-D float64 array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """``d2[i, j] = sum((points[i] - centres[j]) ** 2)``, chunked over points."""
    n, k = points.shape[0], centres.shape[0]
    out = np.empty((n, k), dtype=np.float64)
    if n == 0 or k == 0:
        return out
    step = max(1, MAX_BLOCK_DOUBLES // max(1, k * points.shape[1]))
    for start in range(0, n, step):
        diff = points[start : start + step, None, :] - centres[None, :, :]
        out[start : start + step] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def _rough_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances less each point's own ``|a|²``, and how far two of a point's may be out of order by rounding."""
    lengths = np.einsum("ij,ij->i", centres, centres)
    largest = np.einsum("ij,ij->i", points, points) + lengths.max()
    return lengths - 2.0 * (points @ centres.T), 16 * (points.shape[1] + 4) * np.finfo(np.float64).eps * largest


def _paired_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the other in the same place."""
    diff = (points - others)[:, None, :]
    return np.einsum("ijk,ijk->ij", diff, diff)[:, 0]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (the lowest index on ties) and its distance."""
    idx, d2 = np.empty(len(points), dtype=np.int64), np.empty(len(points), dtype=np.float64)
    step = max(1, MAX_BLOCK_DOUBLES // max(1, len(centres), points.shape[1]))
    for start in range(0, len(points), step):
        rows = points[start : start + step]
        rough, slack = _rough_distances(rows, centres)
        best = np.argmin(rough, axis=1)
        exact = _paired_distances(rows, centres[best])
        close = np.flatnonzero((rough <= (rough.min(axis=1) + slack)[:, None]).sum(axis=1) != 1)
        if len(close):
            all_exact = squared_distances(rows[close], centres)
            best[close] = np.argmin(all_exact, axis=1)
            exact[close] = all_exact[np.arange(len(close)), best[close]]
        idx[start : start + step], d2[start : start + step] = best, exact
    return idx, d2


def nearest_n(points: np.ndarray, others: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` nearest others of each point, ties by smaller id: positions of the point and the id, and their distance."""
    # of equal vectors only those with the n smallest ids can be among the nearest
    order = np.argsort(ids, kind="stable")
    vectors = pd.Series([others[i].tobytes() for i in order])
    order = order[vectors.groupby(vectors).cumcount().to_numpy() < n]
    others, found = others[order], []
    step = max(1, MAX_BLOCK_DOUBLES // len(others))
    pairs = max(1, MAX_BLOCK_DOUBLES // max(1, others.shape[1]))
    for start in range(0, len(points), step):
        rows = points[start : start + step]
        rough, slack = _rough_distances(rows, others)
        last = np.partition(rough, n - 1, axis=1)[:, n - 1] if len(others) > n else rough.max(axis=1)
        point, other = np.nonzero(rough <= (last + slack)[:, None])
        d2 = np.concatenate([_paired_distances(rows[point[i : i + pairs]], others[other[i : i + pairs]]) for i in range(0, len(point), pairs)])
        ranked = np.lexsort((other, d2, point))  # others are in the order of their ids
        point, other, d2 = point[ranked], other[ranked], d2[ranked]
        kept = np.arange(len(point)) - np.searchsorted(point, point) < n
        found.append((point[kept] + start, order[other[kept]], d2[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))
