"""Compressing vectors: each of their parts is replaced by the number of the closest entry of a codebook.

Codebooks are fitted by k-means with exact whole numbers. From round to round each part keeps an upper bound
of the distance to its own entry, ordered lower bounds for the few entries closest
after it, and one outer bound for all others. When entries move, the bounds move
with them; only where they no longer settle which entry is closest are distances
computed again, in whole numbers. How many close entries are kept adapts to how
many were needed.

Vectors are packed into blocks with their bounds. Each round rewrites the blocks as a
table and adds up the parts of each entry; only codebooks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.session import drop_scratch, scratch_path, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK_NUMBERS = 1 << 20  # vector components in a block
LARGEST = 1 << 26  # of a whole number, so that sums of squares stay exact
SLACK = 1e-6  # bounds closer than this are settled in whole numbers
STATE = {"code": np.uint8, "upper": np.float32, "outer": np.float32, "near": np.uint8, "lower": np.float32}


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((x - entries) ** 2).sum(axis=-1)


def rank_all(x: np.ndarray, entries: np.ndarray, keep: int) -> dict[str, np.ndarray]:
    """Bounds of parts that are compared with every entry."""
    every = squared(x[:, None, :], entries[None, :, :])
    order = np.argsort(every, axis=1, kind="stable")
    distance = np.sqrt(np.take_along_axis(every, order, axis=1))
    outer = distance[:, keep + 1] if len(entries) > keep + 1 else np.full(len(x), np.inf)
    return {"code": order[:, 0], "upper": distance[:, 0], "outer": outer, "near": order[:, 1 : keep + 1], "lower": distance[:, 1 : keep + 1]}


def settle(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, state: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], int]:
    """Bounds after the entries ``moved`` so far, and how many close entries were needed at most."""
    code, near = state["code"].copy(), state["near"].copy()
    upper, lower = state["upper"] + moved[code], state["lower"] - moved[near]
    outer = state["outer"] - moved.max()
    least = np.minimum(lower.min(axis=1, initial=np.inf), outer)
    unsure = np.flatnonzero(upper >= least - SLACK)
    upper[unsure] = np.sqrt(squared(x[unsure], entries[code[unsure]]))
    unsure = unsure[upper[unsure] >= least[unsure] - SLACK]
    options = np.column_stack([code, near])[unsure]
    distance = squared(x[unsure][:, None, :], entries[options])
    order = np.lexsort((options, distance), axis=1)
    best = np.sqrt(np.take_along_axis(distance, order, axis=1))
    options = np.take_along_axis(options, order, axis=1)
    known = best[:, 0] < outer[unsure] - SLACK
    rows = unsure[known]
    code[rows], near[rows] = options[known, 0], options[known, 1:]
    upper[rows], lower[rows] = best[known, 0], best[known, 1:]
    needed = int(order[known, 0].max(initial=0))
    rest = unsure[~known]
    new = {"code": code, "upper": upper, "outer": outer, "near": near, "lower": lower}
    for name, values in rank_all(x[rest], entries, near.shape[1]).items():
        new[name][rest] = values
    return new, needed


def fewer(state: dict[str, np.ndarray], keep: int) -> dict[str, np.ndarray]:
    """The same bounds with only ``keep`` close entries; the outer bound takes in the others."""
    order = np.argsort(state["lower"], axis=1, kind="stable")
    near, lower = (np.take_along_axis(state[c], order, axis=1) for c in ("near", "lower"))
    return state | {"near": near[:, :keep], "lower": lower[:, :keep], "outer": np.minimum(state["outer"], lower[:, keep:].min(axis=1, initial=np.inf))}


def packed(states: list[dict[str, np.ndarray]]) -> dict[str, bytes]:
    """Bounds of all parts, rounded to the safe side."""
    joined = {c: np.stack([s[c] for s in states]) for c in STATE}
    for name, way in (("upper", np.inf), ("outer", -np.inf), ("lower", -np.inf)):
        joined[name] = np.nextafter(joined[name].astype(np.float32), np.float32(way))
    return {c: joined[c].astype(kind).tobytes() for c, kind in STATE.items()}


def unpacked(row: dict[str, bytes], rows: int) -> list[dict[str, np.ndarray]]:
    parts = {c: np.frombuffer(row[c], kind).reshape(PARTS, rows, -1) for c, kind in STATE.items()}
    wide = {c: v.astype(np.float64) if v.dtype == np.float32 else v for c, v in parts.items()}
    return [{c: v[p] if c in ("near", "lower") else v[p, :, 0] for c, v in wide.items()} for p in range(PARTS)]


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", kept: list[Column | str] = ()) -> tuple[DataFrame, np.ndarray]:
    """``kept`` columns with ``codes`` (one number for each part) and ``error``, and the codebooks (part, entry, component).

    Rows without a vector, or with a component that is null or not finite, are left out. Codebooks begin with the vectors of the
    smallest ids, of repeated ids with the smallest vector; fewer vectors than entries make smaller codebooks, no vector
    makes empty ones. All vectors must have one length, a multiple of the number of parts, and
    components below 16384; others raise an error that says so.
    """
    spark = vectors.sparkSession
    whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    numbers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(F.col(vector_col).isNotNull() & whole).select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), F.col(id_col).alias("id"), numbers.alias("numbers"))
    sizes = rows.agg(F.min(F.size("numbers")), F.max(F.size("numbers")), F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers")))).first()
    if sizes[0] != sizes[1] or (sizes[0] or 0) % PARTS:
        raise ValueError(f"vectors need one length that {PARTS} divides, not {sizes[0]} to {sizes[1]}")
    if (sizes[2] or 0) > LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE}")
    width = (sizes[0] or 0) // PARTS
    first = rows.groupBy("id").agg(F.min("numbers").alias("numbers")).orderBy(F.asc_nulls_last("id")).limit(ENTRIES).collect()
    books = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)

    kind = rows.schema["row"].dataType
    schema = T.StructType([T.StructField("rows", T.ArrayType(kind)), T.StructField("numbers", T.BinaryType()), *[T.StructField(c, T.BinaryType()) for c in STATE], T.StructField("sums", T.ArrayType(T.LongType()))])
    small = np.int16 if (sizes[2] or 0) < 1 << 15 else np.int32

    def block(own: pa.Array, numbers: np.ndarray, states: list[dict[str, np.ndarray]], entries: int) -> pa.RecordBatch:
        """A block as one row, with the sums of each entry's parts and their number."""
        sums = np.zeros((PARTS, entries, width + 1), np.int64)
        for part, state in enumerate(states):
            np.add.at(sums[part], state["code"], np.column_stack([numbers[part], np.ones(numbers.shape[1], np.int64)]))
        one = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array)
        state = packed(states)
        columns = [one(own), pa.array([numbers.astype(small).tobytes()], pa.binary()), *[pa.array([state[c]], pa.binary()) for c in STATE], one(pa.array(sums.ravel()))]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = max(1, len(books[0]) // 4)
        step = max(1, BLOCK_NUMBERS // max(1, PARTS * width))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                numbers = some.column(1).flatten().to_numpy().reshape(some.num_rows, PARTS, width).transpose(1, 0, 2)
                yield block(some.column(0), numbers, [rank_all(x, entries, keep) for x, entries in zip(numbers, books)], len(books[0]))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, dict]]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column(0).slice(i, 1).flatten()
                numbers = np.frombuffer(batch.column(1)[i].as_py(), small).astype(np.int64).reshape(PARTS, len(own), width)
                yield own, numbers, {c: batch.column(batch.schema.get_field_index(c))[i].as_py() for c in STATE}

    def go_on(books: np.ndarray, moved: np.ndarray):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for own, numbers, row in opened(batches):
                found = [settle(*each) for each in zip(numbers, books, moved, unpacked(row, len(own)))]
                keep = max(1, len(books[0]) // 8, *[needed for _, needed in found])
                states = [state for state, _ in found]
                yield block(own, numbers, [fewer(s, keep) for s in states] if keep < states[0]["near"].shape[1] else states, len(books[0]))

        return assign

    def finish(books: np.ndarray, moved: np.ndarray):
        def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for own, numbers, row in opened(batches):
                code = [settle(*each)[0]["code"] for each in zip(numbers, books, moved, unpacked(row, len(own)))]
                error = sum(squared(x, entries[c]) for x, entries, c in zip(numbers, books, code))
                flat = pa.array(np.stack(code, axis=1).astype(np.int32).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, PARTS, dtype=np.int32)), flat)
                yield pa.RecordBatch.from_arrays([own, lists, pa.array(error, pa.int64())], names=["row", "codes", "error"])

        return codes

    def result(blocks: DataFrame, function) -> DataFrame:
        made = blocks.mapInArrow(function, T.StructType([T.StructField("row", kind), T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]))
        return made.select("row.*", "codes", "error").drop("_")

    if not first:
        return result(spark.createDataFrame([], schema), finish(books, np.zeros((PARTS, 0)))), books
    path = scratch_path(spark, "vector-blocks")
    blocks = stored(rows.select("row", "numbers").mapInArrow(begin, schema), path)
    for turn in range(ROUNDS):
        if turn:
            old, path = path, scratch_path(spark, "vector-blocks")
            blocks = stored(blocks.mapInArrow(go_on(books, moved), schema), path)
            drop_scratch(spark, old)
        sums = np.zeros(books.shape[0] * books.shape[1] * (width + 1), np.int64)
        for row in blocks.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum")).collect():
            sums[row["at"]] = row["sum"]
        sums = sums.reshape(*books.shape[:2], width + 1)
        new = np.where(sums[:, :, -1:] > 0, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
        books, moved = new, np.sqrt(squared(new, books))
    return result(blocks, finish(books, moved)), books
