"""Ranked lexical search: the documents whose terms match each query best.

1. Each portion of the documents is indexed for the terms that are asked for: how often
   each stands in which document. The index is written as a table, and
   document counts and lengths are added up over all of it.
2. Each portion answers all queries, one term at a time, the rarest first. A
   document gets an accumulator when a term first finds it. Once the terms left cannot lift
   a new document to the k-th best partial score, no more accumulators are
   made; those there are go on to their exact scores.
3. Each task sends on its k best documents of each query, and the best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.byte_text import ASCII_LOWER, buffers, portions, prefix_hashes, range_hashes, row_slices, words
from jobpulse.session import scratch_path, stored

BEST = 10
QUERIES_AT_ONCE = 5000
MERGE_TASKS = 64  # that the best documents of one query are first merged in

NO_TERM = np.ones(256, dtype=bool)
NO_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of letters, digits and non-ASCII characters, A-Z lower-cased."""
    starts, ends, rows = words(data, offsets, NO_TERM)
    return range_hashes(prefix_hashes(ASCII_LOWER[data]), starts, ends), rows


def read_queries(texts: list[str | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sorted hashes of all terms; for each query its terms' places in them and how often it repeats each."""
    hashes, rows = terms(*buffers(pa.array(texts, pa.large_string())))
    vocabulary = np.unique(hashes)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return vocabulary, [np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]


def index_portion(column: pa.Array, vocabulary: np.ndarray) -> dict[str, np.ndarray]:
    """Length in terms of each document, and the postings of asked terms: term, document and count, by term."""
    data, offsets = buffers(column)
    lengths, found = np.zeros(len(column), np.int64), []
    for a, b in row_slices(offsets):
        hashes, rows = terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        lengths[a:b] = np.bincount(rows, minlength=b - a)
        if len(vocabulary):
            term = np.searchsorted(vocabulary, hashes)
            asked = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes
            found.append(term[asked] * len(column) + rows[asked] + a)
    keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
    return {"lengths": lengths, "terms": keys // len(column), "rows": keys % len(column), "counts": counts}


def best_of_portion(weights: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, rows: np.ndarray, gains: np.ndarray, most: np.ndarray, n_docs: int, best: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query its best documents of a portion and their scores; ties at the end are all kept.

    ``weights`` are each query's terms, rarest first, with their weights; ``gains`` is what a posting adds for each unit of weight, ``most`` its largest value for a term.
    """
    scores, known = np.zeros(n_docs, np.int64), np.zeros(n_docs, dtype=bool)
    for asked, weight in weights:
        left = np.append(np.cumsum((weight * most[asked])[::-1])[::-1], 0)
        touched, growing, count = [], True, 0
        for i, term in enumerate(asked):
            part = slice(bounds[term], bounds[term + 1])
            own, gain = rows[part], weight[i] * gains[part]
            if growing:
                new = own[~known[own]]
                known[new] = True
                touched.append(new)
                count += len(new)
            else:
                old = known[own]
                own, gain = own[old], gain[old]
            scores[own] += gain
            if growing and count >= best:
                partial = scores[np.concatenate(touched)]
                growing = left[i + 1] >= np.partition(partial, -best)[-best]
        docs = np.concatenate([*touched, np.zeros(0, np.int64)])
        total = scores[docs]
        scores[docs], known[docs] = 0, False
        kept = total > 0
        if kept.sum() > best:
            kept &= total >= np.partition(total, -best)[-best]
        yield docs[kept], total[kept]


def _search(docs: DataFrame, queries: list, best: int) -> DataFrame:
    """``item, doc_id, score`` with up to ``best`` rows of each query, given as item numbers and texts."""
    spark = docs.sparkSession
    numbers = np.array([q["item"] for q in queries], np.int64)
    vocabulary, asked = read_queries([q["body"] for q in queries])
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = docs.schema["id"].dataType.simpleString()
    packed = {"lengths": np.int32, "terms": np.int32, "rows": np.int32, "counts": np.int32}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            made = index_portion(batch.column(1), shared.value)
            found, documents = np.unique(made["terms"], return_counts=True)
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(v.astype(np.int64))) for v in (found, documents)]
            sums = [pa.array([int(v)], pa.int64()) for v in ((made["lengths"] > 0).sum(), made["lengths"].sum())]
            blobs = [pa.array([made[c].astype(t).tobytes()], pa.binary()) for c, t in packed.items()]
            yield pa.RecordBatch.from_arrays([ids, *blobs, *lists, *sums], names=["ids", *packed, "found", "documents", "n_docs", "n_terms"])

    schema = f"ids array<{kind}>, {', '.join(f'{c} binary' for c in packed)}, found array<bigint>, documents array<bigint>, n_docs bigint, n_terms bigint"
    indexed = stored(docs.mapInArrow(index, schema), scratch_path(spark, "search-index"))
    n_docs, n_terms = (value or 0 for value in indexed.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    holding = np.zeros(len(vocabulary), np.int64)
    for row in indexed.select(F.inline(F.arrays_zip("found", "documents"))).groupBy("found").agg(F.sum("documents").alias("n")).collect():
        holding[row["found"]] = row["n"]
    worth = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    weights = []
    for places, repeats in asked:
        rarest = np.lexsort((places, holding[places]))
        rarest = rarest[holding[places[rarest]] > 0]
        weights.append((places[rarest], worth[places[rarest]] * repeats[rarest]))
    model = spark.sparkContext.broadcast((numbers, weights))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights = model.value
        waiting: list[pa.Table] = []

        def merged() -> pa.Table:
            """The best of each query so far; of equal scores the smallest ids."""
            table = pa.concat_tables(waiting).sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
            item = table.column("item").to_numpy()
            place = np.arange(len(item)) - np.searchsorted(item, item)
            return table.filter(pa.array(place < best))

        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column(0).slice(i, 1).flatten()
                lengths, term, rows, counts = (np.frombuffer(batch.column(c + 1)[i].as_py(), t).astype(np.int64) for c, t in enumerate(packed.values()))
                size = 25 + 75 * lengths * n_docs // max(1, n_terms)
                gains = 1_000_000_000 * counts // (1000 * counts + 8 * size[rows])
                bounds = np.searchsorted(term, np.arange(len(shared.value) + 1))
                most = np.zeros(len(shared.value), np.int64)
                np.maximum.at(most, term, gains)
                found = list(best_of_portion(weights, bounds, rows, gains, most, len(ids), best))
                item = np.repeat(numbers, [len(d) for d, _ in found])
                docs, score = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                waiting.append(pa.table({"item": pa.array(item), "doc_id": ids.take(pa.array(docs)), "score": pa.array(score)}))
            if sum(map(len, waiting)) > 4 * best * len(numbers):
                waiting = [merged()]
        if waiting:
            yield from merged().to_batches()

    some = indexed.select("ids", *packed).mapInArrow(answer, f"item bigint, doc_id {kind}, score bigint")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_TASKS))], ["item"]):
        some = some.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return some


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", best: int = BEST) -> DataFrame:
    """``item_col, rank, id_col, score`` of the ``best`` documents of each query with a score above 0.

    Rank 1 scores highest; equal scores go by the smaller id, a missing id last. Null and empty texts have no
    term: such documents are never found, such queries find nothing. Equal query rows are asked once; each row of ``docs``
    counts as a document, repeated ones too. More than ``QUERIES_AT_ONCE`` queries are asked in several passes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    items = queries.select(F.col(item_col).alias("name"), F.col(item_text_col).alias("body")).distinct()
    passes = items.count() // QUERIES_AT_ONCE + 1
    turn = F.pmod(F.xxhash64("name", "body"), F.lit(passes))
    answers = None
    for k in range(passes):
        asked = items.where(turn == k).collect()
        found = _search(texts, [{"item": i, "body": row["body"]} for i, row in enumerate(asked)], best)
        names = docs.sparkSession.createDataFrame([(i, row["name"]) for i, row in enumerate(asked)], f"item bigint, name {items.schema['name'].dataType.simpleString()}")
        some = found.join(F.broadcast(names), "item").select(F.col("name").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")
        answers = some if answers is None else answers.unionByName(some)
    return answers
