"""Scoring texts with an n-gram model kept in a log-frequency Bloom filter.

Counts of words and word pairs are gathered from the whole training text. A count
is quantised to the level ``1 + floor(log2(count))``, and an n-gram of level 3 is put into the
filter three times, marked 1, 2 and 3. Asking for 1, 2 and so on until the
filter says no gives the level back. The filter has eight bits for each entry. While
it is small it is broadcast; a larger one stays in segments, and the n-grams of the
texts are sent to them.

Beside the model's score there is an exact one from single words with add-one
smoothing. Counts of the words that make up most of the text are
broadcast; those of all others meet their documents in a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobpulse.llm.byte_text import ASCII_LOWER, BASE, buffers, mix, prefix_hashes, range_hashes, row_slices, words
from jobpulse.llm.hash_counts import bucket_bits, bucket_bounds, count_hashes, shortened
from jobpulse.session import cut_lineage

FREQUENT_WORDS = 1_000_000  # of which exact counts are broadcast, 16 bytes each, at most
FILTER_BITS = 1 << 30  # 128 MB, for word pairs and single words together; a larger filter is not broadcast
ENTRY_BITS = 8
PROBES = 4
MAX_LEVEL = 48
PAIR_WEIGHT = 0.3  # of the pair's share in a word's probability; the single word has the rest

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some texts, each text closed by an end, and their row numbers."""
    data = ASCII_LOWER[data]
    starts, ends, rows = words(data, offsets)
    n = len(offsets) - 1
    found = np.full(len(starts) + n, END, np.uint64)
    found[np.arange(len(starts)) + rows] = range_hashes(prefix_hashes(data), starts, ends)
    return found, np.repeat(np.arange(n), np.bincount(rows, minlength=n) + 1)


def pairs(found: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before it, and that one."""
    before = np.concatenate([[END], found[:-1]]).astype(np.uint64)
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = END
    return mix(before * np.uint64(BASE) + found), before


def _bits(hashes: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    return mix(hashes ^ np.uint64(level * PROBES + probe + 1)) % np.asarray(size, np.uint64)


def filter_segment(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """The part of the filter that holds these n-grams."""
    levels = np.frexp(counts.astype(np.float64))[1]  # 1 + floor(log2(count))
    size = max(64, int(levels.sum()) * ENTRY_BITS)
    marks = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = hashes[levels >= level]
        for probe in range(PROBES):
            marks[_bits(own, level, probe, size)] = True
    return np.packbits(marks).tobytes()


class CountFilter:
    """Approximate counts of n-grams by repeated probes of the filter's segments."""

    def __init__(self, bits: int, ends: np.ndarray, marks: np.ndarray) -> None:
        self.bits, self.ends, self.marks = bits, ends, marks

    @staticmethod
    def join(bits: int, segments: dict[int, bytes]) -> tuple[int, np.ndarray, np.ndarray]:
        ends = np.cumsum([0, *[len(segments.get(b, b"")) for b in range(1 << bits)]])
        return bits, ends, np.frombuffer(b"".join(segments.get(b, b"") for b in range(1 << bits)), np.uint8)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 for what was never seen."""
        bucket = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        low = self.ends[bucket]
        size = (self.ends[bucket + 1] - low).astype(np.uint64) * np.uint64(8)
        levels = np.zeros(len(hashes), np.int64)
        live = np.flatnonzero(size)
        for level in range(1, MAX_LEVEL):
            for probe in range(PROBES):
                bit = _bits(hashes[live], level, probe, size[live])
                byte = self.marks[low[live] + (bit >> np.uint64(3)).astype(np.int64)]
                live = live[byte >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1 > 0]
            if not len(live):
                break
            levels[live] = level
        return levels


def middle(levels: np.ndarray) -> np.ndarray:
    """The middle of the range of counts that each level stands for."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1), levels)


def _totals(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=n)


def _ngrams(bodies: pa.ChunkedArray, bits: int) -> list[np.ndarray]:
    """Sorted different hashes of the words, an end among them, and of the word pairs of some texts."""
    found = [[shortened(np.array([END]), bits)], [np.zeros(0, np.uint64)]]
    for chunk in bodies.chunks:
        data, offsets = buffers(chunk)
        for a, b in row_slices(offsets):
            here, rows = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            found[0].append(np.unique(shortened(here, bits)))
            found[1].append(np.unique(shortened(pairs(here, rows)[0], bits)))
    return [np.unique(np.concatenate(parts)) for parts in found]


def _levels_by_group(texts: DataFrame, segments: DataFrame, bits: int) -> DataFrame:
    """``text_group, bucket, words, pairs``: levels of each group's n-grams in the order of ``_ngrams``, a byte each."""
    low = np.uint64(32 - min(bits, 32))

    def ask(table: pa.Table) -> pa.Table:
        asked = _ngrams(table.column("body"), bits)
        bounds = [bucket_bounds(hashes, bits) for hashes in asked]
        buckets = np.flatnonzero(np.diff(bounds[0]) + np.diff(bounds[1]))
        packed = [pa.array([(h[at[b] : at[b + 1]] >> low).astype(np.uint32).tobytes() for b in buckets], pa.binary()) for h, at in zip(asked, bounds)]
        group = np.full(len(buckets), table.column("text_group")[0].as_py(), np.int32)
        return pa.table([pa.array(group), pa.array(buckets.astype(np.int32)), *packed], names=["text_group", "bucket", "words", "pairs"])

    def answer(asked: pa.Table, own: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return asked
        bucket = asked.column("bucket")[0].as_py()
        segment = dict(zip(own.column("n").to_pylist(), own.column("segment").to_pylist()))
        answers = []
        for n, name in enumerate(("words", "pairs")):
            blocks = asked.column(name).to_pylist()
            hashes = np.frombuffer(b"".join(blocks), np.uint32).astype(np.uint64) << low | np.uint64(bucket << (64 - bits))
            levels = CountFilter(*CountFilter.join(bits, {bucket: segment.get(n, b"")})).levels(hashes).astype(np.uint8).tobytes()
            ends = np.cumsum([0, *[len(block) // 4 for block in blocks]])
            answers.append(pa.array([levels[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()))
        return pa.table([asked.column("text_group"), asked.column("bucket"), *answers], names=["text_group", "bucket", "words", "pairs"])

    schema = "text_group int, bucket int, words binary, pairs binary"
    asked = texts.groupBy("text_group").applyInArrow(ask, schema)
    return asked.groupBy("bucket").cogroup(segments.groupBy("bucket")).applyInArrow(answer, schema)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", kept: list[str] = ()) -> DataFrame:
    """``id_col``, the ``kept`` columns and ``n_tokens, n_known, train_tokens, base_score, score`` for each input row.

    Learns from the rows where ``learn`` is true and scores all. Scores are log10
    probabilities of the text with its end. ``base_score`` adds up log10((c + 1) / (N + V + 1)) with the exact
    count c of each token, N tokens and V different ones in the training text.
    Null text counts as empty: it has its end only. Without any training text all words are
    unknown. Ids may be null or repeated.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col), F.lit("")).alias("body"), *[F.col(c).alias(f"kept_{c}") for c in kept]
    )
    training = texts.where("learn")
    bits = bucket_bits(training, "body")
    spark = docs.sparkSession

    def words_seen(hashes: np.ndarray, counts: np.ndarray, bucket: int) -> dict:
        # at most FREQUENT_WORDS >> bits words have this share of the bucket's tokens
        often = counts * (FREQUENT_WORDS >> bits) >= counts.sum()
        return {
            "different": len(hashes), "total": int(counts.sum()), "frequent": hashes[often].tobytes(),
            "times": counts[often].astype(np.int64).tobytes(), "segment": filter_segment(shortened(hashes, bits), counts),
        }

    def pairs_seen(hashes: np.ndarray, counts: np.ndarray, bucket: int) -> dict:
        return {"segment": filter_segment(hashes, counts)}

    schema = "different bigint, total bigint, frequent binary, times binary, segment binary"
    word_rows = cut_lineage(count_hashes(training, "body", lambda data, offsets: tokens(data, offsets)[0], bits, words_seen, schema, short=False))
    pair_rows = cut_lineage(count_hashes(training, "body", lambda data, offsets: pairs(*tokens(data, offsets))[0], bits, pairs_seen, "segment binary"))
    segments = word_rows.select("bucket", F.lit(0).alias("n"), "segment").unionAll(pair_rows.select("bucket", F.lit(1).alias("n"), "segment"))
    filter_bytes = segments.agg(F.sum(F.octet_length("segment").cast("long"))).first()[0] or 0
    seen = word_rows.drop("segment").collect()
    different, total = sum(r["different"] for r in seen), sum(r["total"] for r in seen)
    seen.sort(key=lambda r: r["bucket"])
    frequent = np.frombuffer(b"".join(r["frequent"] for r in seen), np.uint64)
    times = np.frombuffer(b"".join(r["times"] for r in seen), np.int64)
    counted = spark.sparkContext.broadcast((frequent, times))
    del seen

    def exact(found: np.ndarray) -> np.ndarray:
        """Counts of frequent words, and -1 for the others."""
        known, n = counted.value
        if not len(known):
            return np.full(len(found), -1)
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        return np.where(known[at] == found, n[at], -1)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(3))
            for a, b in row_slices(offsets):
                found, rows = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                rare = exact(found) < 0
                found, rows = found[rare], rows[rare]
                order = np.lexsort((found, rows))
                found, rows = found[order], rows[order]
                first = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 0) | (np.diff(rows) != 0)])[: len(found)])
                owner = pa.array(rows[first] + a)
                columns = [batch.column(i).take(owner) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found[first].view(np.int64)), pa.array(np.diff(np.append(first, len(found))))], names=["id", "text_key", "learn", "word", "n"])

    id_kind = texts.schema["id"].dataType.simpleString()
    rare = texts.select("id", "text_key", "learn", "body").mapInArrow(rare_words, f"id {id_kind}, text_key long, learn boolean, word long, n long")
    with_counts = rare.withColumn("c", F.sum(F.when(F.col("learn"), F.col("n")).otherwise(0)).over(Window.partitionBy("word")))
    by_text = (
        with_counts.groupBy("word", "id", "text_key").agg(F.first("n").alias("n"), F.first("c").alias("c"))  # rows repeated with the same id and text count once here
        .groupBy("id", "text_key")
        .agg(F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_sum"))
    )

    def score(batches: Iterator[pa.RecordBatch], single: Callable[[np.ndarray], np.ndarray], double: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Scores with the levels that ``single`` and ``double`` give for words and word pairs."""
        for batch in batches:
            data, offsets = buffers(batch.column(2))
            for a, b in row_slices(offsets):
                found, rows = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                different_here, which = np.unique(np.append(found, END), return_inverse=True)
                times_exact = exact(different_here)[which[:-1]]
                about = middle(single(shortened(different_here, bits)))[which]
                pair, before = pairs(found, rows)
                # the token before is the one at the place before, or an end
                about_before = np.where(before == END, about[-1], np.concatenate([about[-1:], about[:-2]]))
                together = middle(double(shortened(pair, bits)))
                share = np.minimum(together / np.maximum(about_before, 1), 1)
                chance = PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * (about[:-1] + 1) / (total + different + 1)
                n = b - a
                sums = [
                    np.bincount(rows, minlength=n),
                    _totals(times_exact > 0, rows, n).astype(np.int64),
                    _totals(np.log10(np.maximum(times_exact, 0) + 1), rows, n),
                    _totals(np.log10(chance), rows, n),
                ]
                own = [c.slice(a, n) for i, c in enumerate(batch.columns) if i != 2]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, sums)], names=names)

    scored = texts.select("id", "text_key", "body", *[f"kept_{c}" for c in kept])
    own_fields = [f for f in scored.schema if f.name != "body"]
    names = [*[f.name for f in own_fields], "n_tokens", "frequent_known", "frequent_sum", "score"]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in own_fields], "n_tokens long, frequent_known long, frequent_sum double, score double"])
    if filter_bytes * 8 <= FILTER_BITS:
        parts = [{}, {}]
        for row in segments.collect():
            parts[row["n"]][row["bucket"]] = bytes(row["segment"])
        model = spark.sparkContext.broadcast([CountFilter.join(bits, part) for part in parts])

        def score_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from score(batches, *(CountFilter(*part).levels for part in model.value))

        all_texts = scored.mapInArrow(score_here, schema)
    else:
        groups = 1 << bucket_bits(texts, "body")
        grouped = scored.withColumn("text_group", F.pmod(F.xxhash64("id", "text_key"), F.lit(groups)).cast("int"))
        levels = _levels_by_group(grouped.select("text_group", "body"), segments, bits)

        def score_group(table: pa.Table, answers: pa.Table) -> pa.Table:
            asked = _ngrams(table.column("body"), bits)
            order = np.argsort(answers.column("bucket").to_numpy())
            found = [np.frombuffer(b"".join(answers.column(c).take(pa.array(order)).to_pylist()), np.uint8).astype(np.int64) for c in ("words", "pairs")]
            look_up = [lambda hashes, k=k: found[k][np.searchsorted(asked[k], hashes)] for k in (0, 1)]
            return pa.Table.from_batches(score(table.drop_columns(["text_group"]).to_batches(), *look_up))

        all_texts = grouped.groupBy("text_group").cogroup(levels.groupBy("text_group")).applyInArrow(score_group, schema)
    by_text = by_text.select(F.col("id").alias("rare_id"), F.col("text_key").alias("rare_key"), "rare_known", "rare_sum")
    joined = all_texts.join(by_text, F.col("id").eqNullSafe(F.col("rare_id")) & (F.col("text_key") == F.col("rare_key")), "left")
    return joined.select(
        F.col("id").alias(id_col),
        *[F.col(f"kept_{c}").alias(c) for c in kept],
        "n_tokens",
        (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        "score",
    )
