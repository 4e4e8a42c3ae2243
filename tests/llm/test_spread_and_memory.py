"""What keeps large corpora within a task's memory. All texts are made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from jobpulse.llm import bpe, repeated_spans
from jobpulse.llm.hash_counts import count_hashes
from jobpulse.llm.language_id import letters


def test_encoder_stays_within_its_memory(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 1000 * bpe.ENTRY_BYTES)
    encoder, library, pick = bpe.Encoder(bpe.read_tokenizer(path)), Tokenizer.from_file(path), random.Random(8)
    most = 0
    for _ in range(300):
        text = " ".join("".join(pick.choices("abcdefghinorst", k=pick.randint(2, 12))) for _ in range(30))
        assert list(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids
        most = max(most, len(encoder.known) + len(encoder.lasts) + len(encoder.fits))
    assert 500 < most < 1200  # one piece's entries may go beyond it


def test_neighbourhoods_spread_over_the_buckets(spark, monkeypatch):
    pick = random.Random(3)
    line = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=2000))
    docs = spark.createDataFrame([(i, line()) for i in range(200)], "doc_id long, text string")
    sizes = {}

    def counted(texts, text_col, hashes_of, bits, summary, schema, short=True):
        rows = count_hashes(texts, text_col, hashes_of, 6, lambda hashes, counts, bucket: {"n": len(hashes)}, "n bigint", short).collect()
        sizes.update({r["bucket"]: r["n"] for r in rows})
        return count_hashes(texts, text_col, hashes_of, bits, summary, schema, short)

    monkeypatch.setattr(repeated_spans, "count_hashes", counted)
    repeated_spans.repeated_spans(docs)
    assert len(sizes) == 64 and max(sizes.values()) < 2 * np.mean(list(sizes.values()))


def test_letters_of_many_texts_take_little_memory():
    texts = pa.array(["Some words, 12 times."] * 100_000)
    size = texts.nbytes
    tracemalloc.start()
    data, offsets = letters(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert data[: offsets[1]].tobytes() == b"some words times " and offsets[-1] == len(data) == 17 * 100_000
    assert most < 10 * size


@pytest.mark.parametrize("rows", [[(1, "a text", None), (2, "12 !", None), (3, None, None), (4, "東京", None)], []])
def test_language_stage_keeps_texts_where_none_is_labelled(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == ({1, 4} if rows else set())
