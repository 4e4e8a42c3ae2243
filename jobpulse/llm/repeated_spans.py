"""Removing every long byte string that stands earlier in the corpus.

Which windows of ``length`` bytes repeat is what a suffix array sorted only
through that depth would show: equal suffixes are repeated windows. To sort few
of them, each window is known by the smallest hash of the short strings within
it. Equal windows have equal smallest hashes, so only neighbourhoods whose hash
occurs twice can hold a repeat.

1. Count the smallest hashes; a bitmap of fixed size marks the repeated ones.
2. Cut the marked neighbourhoods out of the texts and bring those with the same
   hash together. Equal ones are settled at once, within a task even before the
   shuffle, so a passage that stands in most documents does not pile up.
   Where very many share a hash, their windows are told apart by a hash of all
   their bytes instead, and only the earliest of each task is sent on.
3. Radix-sort the windows of the others from the most significant bytes on,
   keeping groups of two or more, until ``length`` bytes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.byte_text import SLICE_BYTES, buffers, mix, portions, prefix_hashes, range_hashes, row_slices
from jobpulse.llm.hash_counts import bucket_bits, bucket_bounds, count_hashes, shortened

LENGTH = 100
GRAM = 32  # bytes of the short strings whose smallest hash names a window
BITMAP_BITS = 1 << 28  # 32 MB; a fuller bitmap costs work, never a result
PART_BYTES = 1 << 20  # of neighbourhoods compared at once
CROWD = 10_000  # neighbourhoods with one smallest hash that a task may compare, about 40 MB
NO_ID = (1 << 63) - 1


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def window_names(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all short strings, the smallest in each window, and whether a window lies within one row."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    starts = np.arange(len(data) - gram + 1)
    hashes = range_hashes(prefix_hashes(data), starts, starts + gram)
    inside = np.ones(len(data) - length + 1, dtype=bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    return hashes, sliding(np.minimum, hashes, length - gram + 1), inside


def window_slices(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Byte ranges to work on; those of a very long row overlap so that each window lies in one."""
    for first, last in row_slices(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        while high - low > 2 * SLICE_BYTES:
            yield low, low + SLICE_BYTES + length - 1
            low += SLICE_BYTES
        yield low, high


def earlier_equal(data: np.ndarray, at: np.ndarray, group: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Indexes of windows that equal another one of their group with a smaller place.

    ``at`` are the windows' starts in ``data``; ``place`` orders them, and equal
    places are the same window. A radix sort by eight bytes at a time, most
    significant first, that drops windows as soon as they are alone.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    digits = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left = np.arange(len(at))
    for depth in range(0, length, 8):
        digit = digits[at[left] + min(depth, length - 8)].view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((digit, group))
        left, digit, group = left[order], digit[order], group[order]
        new = np.concatenate([[True], (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])])[: len(left)]
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        left, group = left[shared], group[shared]
        if not len(left):
            return left
    order = np.lexsort((place[left], group))
    left, group = left[order], group[order]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.repeat(place[left[first]], np.diff(np.append(first, len(left))))
    return left[place[left] > earliest]


def first_and_later(doc: np.ndarray, start: np.ndarray, text_key: np.ndarray, *content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first of each set with equal content, and of those that stand later than an equal one."""
    order = np.lexsort((start, doc, *content))
    doc, start, text_key = doc[order], start[order], text_key[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in content], axis=0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else np.zeros(0, np.int64)
    later = (doc != doc[first]) | (start != start[first])
    # rows repeated with the same id stand at the same place: neither is the later one, and one answers for both
    return order[new | (~later & (text_key != text_key[first]))], order[later]


class Cuts:
    """Neighbourhoods cut out of texts: the windows from ``start`` on that share one smallest hash."""

    FIELDS = {"name": np.uint64, "doc": np.int64, "text_key": np.int64, "start": np.int64, "size": np.int64}

    def __init__(self, data: np.ndarray, **fields: np.ndarray) -> None:
        self.data, self.fields = data, fields
        self.at = np.concatenate([[0], np.cumsum(fields["size"])]).astype(np.int64)

    def settle_equal(self) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the first of each set of equal cuts, and of those that stand later than an equal one."""
        f = self.fields
        content = range_hashes(prefix_hashes(self.data), self.at[:-1], self.at[1:])
        return first_and_later(f["doc"], f["start"], f["text_key"], f["size"], content)

    def by_name(self, size: int) -> Iterator[Cuts]:
        """These cuts in parts of about ``size`` bytes; those of one name stay together."""
        order = np.argsort(self.fields["name"], kind="stable")
        name = self.fields["name"][order]
        heads = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])[: len(name)])
        filled = (np.cumsum(self.fields["size"][order]) - self.fields["size"][order])[heads] // size
        first = heads[np.flatnonzero(np.diff(filled, prepend=-1))]
        for low, high in zip(first, np.append(first[1:], len(order))):
            yield self.take(order[low:high])

    def windows(self, length: int) -> tuple[np.ndarray, ...]:
        """Hash of its bytes, document, start and text key of each window."""
        n = self.fields["size"] - length + 1
        owner = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        at = self.at[owner] + within
        return range_hashes(prefix_hashes(self.data), at, at + length), self.fields["doc"][owner], self.fields["start"][owner] + within, self.fields["text_key"][owner]

    def take(self, which: np.ndarray) -> Cuts:
        size = self.fields["size"][which]
        ends = np.cumsum(size)
        index = np.repeat(self.at[which] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        return Cuts(self.data[index], **{k: v[which] for k, v in self.fields.items()})


SPAN_FIELDS = ("doc", "text_key", "start", "size")
CROWD_FIELDS = {"content": np.uint64, "doc": np.int64, "start": np.int64, "text_key": np.int64}


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, text_key, start, size``: byte ranges covered by strings of ``length`` bytes that also start earlier.

    Earlier is a smaller id, or a smaller start in the same document. Ranges may
    overlap. Ids are whole numbers; a missing one is given as ``NO_ID`` and comes last.
    Null texts are empty, and texts shorter than ``length`` have no range.
    """
    gram = min(GRAM, length)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("body"))
    bits = bucket_bits(texts, "body") + 2  # the cut-out neighbourhoods overlap and take about four times their text
    segment = max(64, BITMAP_BITS >> bits)

    def names_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each place whose hash is the smallest of some window."""
        found = []
        for low, high in window_slices(offsets, length):
            inner = offsets[(offsets > low) & (offsets < high)] - low
            hashes, smallest, inside = window_names(data[low:high], np.concatenate([[0], inner, [high - low]]), length, gram)
            edge = np.zeros(length - gram, np.uint64)
            largest = sliding(np.maximum, np.concatenate([edge, np.where(inside, smallest, 0), edge]), length - gram + 1)
            found.append(hashes[hashes == largest] if len(hashes) else hashes)
        # smallest hashes crowd near zero; mixed again they spread over all buckets
        return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)

    def mark(hashes: np.ndarray, counts: np.ndarray, bucket: int) -> dict:
        marks = np.zeros(segment, dtype=bool)
        marks[(hashes[counts > 1] >> np.uint64(32 - min(bits, 32))) % np.uint64(segment)] = True
        return {"marks": np.packbits(marks).tobytes(), "crowded": hashes[counts > crowd].tobytes()}

    crowd = CROWD
    rows = count_hashes(texts, "body", names_of, bits, mark, "marks binary, crowded binary").collect()  # BITMAP_BITS in all, and few names
    crowded = docs.sparkSession.sparkContext.broadcast(np.frombuffer(b"".join(row["crowded"] for row in rows), np.uint64))
    bitmap = np.zeros((1 << bits, (segment + 7) // 8), dtype=np.uint8)
    for row in rows:
        bitmap[row["bucket"]] = np.frombuffer(row["marks"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def repeats(names: np.ndarray) -> np.ndarray:
        bit = (shortened(names, bits) >> np.uint64(32 - min(bits, 32))) % np.uint64(segment)
        return shared.value[names >> np.uint64(64 - bits), bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1 > 0

    columns = [*Cuts.FIELDS, "data", *[f"later_{c}" for c in SPAN_FIELDS], *[f"crowd_{c}" for c in CROWD_FIELDS]]

    def send_windows(content: np.ndarray, doc: np.ndarray, start: np.ndarray, text_key: np.ndarray) -> pa.RecordBatch:
        """Single windows by the hash of their bytes: the earliest of each, and the ranges of the later ones."""
        first, later = first_and_later(doc, start, text_key, content)
        fields = {"content": content, "doc": doc, "start": start, "text_key": text_key, "size": np.full(len(doc), length)}
        bounds, later_bounds = bucket_bounds(content[first], bits), bucket_bounds(content[later], bits)
        buckets = np.flatnonzero(np.diff(bounds))
        made = {c: [b""] * len(buckets) for c in columns}
        for names, prefix, which, at in ((CROWD_FIELDS, "crowd_", first, bounds), (SPAN_FIELDS, "later_", later, later_bounds)):
            for c in names:
                values = fields[c][which]
                made[prefix + c] = [values[at[b] : at[b + 1]].tobytes() for b in buckets]
        return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), *[pa.array(made[c], pa.binary()) for c in columns]], names=["bucket", *columns])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            data, offsets = buffers(batch.column(2))
            found = {k: [] for k in ("name", "low", "size")}
            crowds = []
            for low, high in window_slices(offsets, length):
                inner = offsets[(offsets > low) & (offsets < high)] - low
                _, smallest, inside = window_names(data[low:high], np.concatenate([[0], inner, [high - low]]), length, gram)
                if not len(smallest):
                    continue
                new = np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])])
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(smallest)))
                kept = inside[first]
                first, windows = first[kept], windows[kept]
                name = mix(smallest[first])
                kept = repeats(name)
                found["name"].append(name[kept])
                found["low"].append(first[kept] + low)
                found["size"].append(windows[kept] + length - 1)
            if not found["name"]:
                continue
            name, low, size = (np.concatenate(found[k]) for k in found)
            row = np.searchsorted(offsets, low, side="right") - 1
            order = np.argsort(name, kind="stable")
            name, low, size, row = name[order], low[order], size[order], row[order]
            bounds = bucket_bounds(name, bits)
            made = {"bucket": []} | {c: [] for c in columns}
            for bucket in np.flatnonzero(np.diff(bounds)):
                part = slice(bounds[bucket], bounds[bucket + 1])
                ends = np.cumsum(size[part])
                index = np.repeat(low[part] - (ends - size[part]), size[part]) + np.arange(ends[-1])
                cuts = Cuts(data[index], name=name[part], doc=ids[row[part]], text_key=keys[row[part]], start=low[part] - offsets[row[part]], size=size[part])
                first, later = cuts.settle_equal()
                own = cuts.take(first)
                many = np.isin(shortened(own.fields["name"], bits), crowded.value)
                if many.any():
                    crowds.append(own.take(np.flatnonzero(many)).windows(length))
                    own = own.take(np.flatnonzero(~many))
                made["bucket"].append(int(bucket))
                made["data"].append(own.data.tobytes())
                for c, kind in Cuts.FIELDS.items():
                    made[c].append(own.fields[c].astype(kind).tobytes())
                for c in SPAN_FIELDS:
                    made[f"later_{c}"].append(cuts.fields[c][later].astype(np.int64).tobytes())
                for c in CROWD_FIELDS:
                    made[f"crowd_{c}"].append(b"")
            yield pa.RecordBatch.from_arrays([pa.array(made["bucket"], pa.int32()), *[pa.array(made[c], pa.binary()) for c in columns]], names=["bucket", *columns])
            if crowds:
                yield send_windows(*map(np.concatenate, zip(*crowds)))

    def settle_part(cuts: Cuts, spans: dict[str, list[np.ndarray]]) -> None:
        first, later = cuts.settle_equal()
        for c in SPAN_FIELDS:
            spans[c].append(cuts.fields[c][later])
        own = cuts.take(first)
        f = own.fields
        windows = f["size"] - length + 1
        owner = np.repeat(np.arange(len(windows)), windows)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        # places as numbers that order the windows by document and start
        order = np.lexsort((f["start"][owner] + within, f["doc"][owner]))
        doc, start = f["doc"][owner][order], (f["start"][owner] + within)[order]
        place = np.empty(len(owner), np.int64)
        place[order] = np.cumsum(np.concatenate([[1], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])])[: len(owner)])
        _, name = np.unique(f["name"], return_inverse=True)
        again = np.sort(earlier_equal(own.data, own.at[owner] + within, name[owner], place, length))
        # neighbouring windows of one cut make one range
        new = np.concatenate([[True], (again[1:] != again[:-1] + 1) | (owner[again[1:]] != owner[again[:-1]])])[: len(again)]
        head = again[new]
        count = np.diff(np.append(np.flatnonzero(new), len(again)))
        spans["doc"].append(f["doc"][owner[head]])
        spans["text_key"].append(f["text_key"][owner[head]])
        spans["start"].append(f["start"][owner[head]] + within[head])
        spans["size"].append(count + length - 1)

    def settle(table: pa.Table) -> pa.Table:
        joined = {c: b"".join(table.column(c).to_pylist()) for c in columns}
        cuts = Cuts(np.frombuffer(joined["data"], np.uint8), **{c: np.frombuffer(joined[c], kind) for c, kind in Cuts.FIELDS.items()})
        spans = {c: [np.frombuffer(joined[f"later_{c}"], np.int64)] for c in SPAN_FIELDS}
        single = {c: np.frombuffer(joined[f"crowd_{c}"], kind) for c, kind in CROWD_FIELDS.items()}
        _, later = first_and_later(single["doc"], single["start"], single["text_key"], single["content"])
        for c in ("doc", "text_key", "start"):
            spans[c].append(single[c][later])
        spans["size"].append(np.full(len(later), length))
        for part in cuts.by_name(PART_BYTES):
            settle_part(part, spans)
        return pa.table([pa.array(np.concatenate(spans[c]).astype(np.int64)) for c in SPAN_FIELDS], names=["id", "text_key", "start", "size"])

    packed = texts.mapInArrow(cut, ", ".join(["bucket int", *[f"{c} binary" for c in columns]]))
    return packed.groupBy("bucket").applyInArrow(settle, "id long, text_key long, start long, size long")


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per input row: ``id_col, n_bytes, removed, kept_bytes``.

    ``removed`` are the byte ranges (start, end) that ``repeated_spans`` covers,
    joined where they touch; ``kept_bytes`` is the rest of the UTF-8 text, which
    may end or begin within a character. Rows repeated with the same id and text
    get the same answer and do not count as earlier than each other.
    """
    spans = repeated_spans(docs, id_col, text_col, length)
    merged = spans.groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    texts = docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_col).alias("text_key"), F.encode(text_col, "UTF-8").alias("body"))
    joined = texts.join(merged, ["id", "text_key"], "left").select("own_id", "body", F.col("spans.start").alias("starts"), F.col("spans.size").alias("sizes"))
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for body, starts, lengths in zip(batch.column(1), batch.column(2), batch.column(3)):
                text, touching = body.as_py() or b"", []
                if starts.is_valid:
                    low, high = (a.values.to_numpy() for a in (starts, lengths))
                    reach = np.maximum.accumulate(low + high)
                    new = np.flatnonzero(np.concatenate([[True], low[1:] > reach[:-1]]))
                    touching = list(zip(low[new].tolist(), np.append(reach[new[1:] - 1], reach[-1]).tolist()))
                edges = [0, *[e for span in touching for e in span], len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in touching])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "removed", "kept_bytes"])

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return joined.mapInArrow(remove, f"`{id_col}` {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept_bytes binary")
