"""Counting 64-bit hashes over a corpus, in buckets by their leading bits.

Each task counts the hashes of its own rows first, so a hash that is common
everywhere still costs one entry for each batch. A bucket's counts then meet in
one task, as packed arrays. The number of buckets follows the size of the
corpus, so that each stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.byte_text import buffers, portions, row_slices

BUCKET_TEXT = 8 << 20  # bytes of text for each bucket


def bucket_bits(texts: DataFrame, text_col: str) -> int:
    """Leading bits that name a bucket, for a corpus of this size."""
    total = texts.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(4, int(total // BUCKET_TEXT).bit_length())


def shortened(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The part of a hash that is kept where a rare collision does no harm: its bucket and 32 bits more."""
    low = np.uint64(32 - min(bits, 32))
    return hashes >> low << low


def bucket_bounds(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Ends of the buckets in sorted hashes, from 0 on."""
    firsts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(hashes, firsts), [len(hashes)]])


def count_hashes(
    texts: DataFrame,
    text_col: str,
    hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
    bits: int,
    summary: Callable[[np.ndarray, np.ndarray, int], dict],
    schema: str,
    short: bool = True,
) -> DataFrame:
    """One row for each bucket that is not empty: what ``summary`` makes of its distinct hashes and their counts.

    ``hashes_of`` gets the bytes and row offsets of some texts. With ``short``,
    hashes are compared in shortened form only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64(32 - min(bits, 32))
        packed = (lambda h: (h >> low).astype(np.uint32).tobytes()) if short else np.ndarray.tobytes
        for batch in portions(batches, 0):
            data, offsets = buffers(batch.column(0))
            found = [hashes_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_slices(offsets)]
            hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
            hashes, counts = np.unique(shortened(hashes, bits) if short else hashes, return_counts=True)
            at = bucket_bounds(hashes, bits)
            rows = {"bucket": [], "once": [], "often": [], "times": []}
            for bucket in np.flatnonzero(np.diff(at)):
                own, n = hashes[at[bucket] : at[bucket + 1]], counts[at[bucket] : at[bucket + 1]]
                rows["bucket"].append(int(bucket))
                rows["once"].append(packed(own[n == 1]))
                rows["often"].append(packed(own[n > 1]))
                rows["times"].append(n[n > 1].astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows["bucket"], pa.int32()), *[pa.array(rows[c], pa.binary()) for c in ("once", "often", "times")]], names=list(rows))

    def merge(table: pa.Table) -> pa.Table:
        bucket, low = table.column("bucket")[0].as_py(), np.uint64(32 - min(bits, 32))
        joined = {c: b"".join(table.column(c).to_pylist()) for c in ("once", "often", "times")}

        def unpacked(block: bytes) -> np.ndarray:
            if not short:
                return np.frombuffer(block, np.uint64)
            return np.frombuffer(block, np.uint32).astype(np.uint64) << low | np.uint64(bucket << (64 - bits))

        once, often = unpacked(joined["once"]), unpacked(joined["often"])
        hashes = np.concatenate([once, often])
        counts = np.concatenate([np.ones(len(once), np.int64), np.frombuffer(joined["times"], np.int64)])
        order = np.argsort(hashes, kind="stable")
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        made = summary(hashes[first], np.add.reduceat(counts, first), bucket)
        return pa.table({k: [v] for k, v in ({"bucket": bucket} | made).items()}, schema=target)

    target = pa.schema([("bucket", pa.int32()), *[(f.split()[0], {"binary": pa.binary(), "bigint": pa.int64()}[f.split()[1]]) for f in schema.split(",")]])
    counted = texts.select(text_col).mapInArrow(count, "bucket int, once binary, often binary, times binary")
    return counted.groupBy("bucket").applyInArrow(merge, f"bucket int, {schema}")
