"""Vector codes against plain k-means in whole numbers. All vectors are made up for the tests."""

import random

import numpy as np
import pytest

from jobpulse.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, codes string, id string"


def plain(rows, rounds=6):
    """Codes and errors by comparing every part with every entry in every round."""
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 4096).astype(np.int64).reshape(8, -1)) for i, v in rows]
    first = {}
    for i, x in rows:
        first[i] = min(first.get(i, x), x, key=lambda a: a.ravel().tolist())
    books = np.stack([first[i] for i in sorted(first)[:16]], axis=1)
    every = np.stack([x for _, x in rows], axis=1)
    for turn in range(rounds + 1):
        distance = ((every[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
        codes = distance.argmin(axis=2)
        if turn < rounds:
            for part in range(8):
                for entry in set(codes[part].tolist()):
                    own = every[part][codes[part] == entry]
                    books[part, entry] = own.sum(axis=0) // len(own)
    return sorted((i, codes[:, n].tolist(), int(distance[:, n].min(axis=1).sum())) for n, (i, _) in enumerate(rows)), books


def vectors(n, seed):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    return [(i, [pick.gauss(x, 0.4) for x in pick.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize(("rows", "block"), [(vectors(2000, 1), 1 << 20), (vectors(700, 2), 800), (vectors(9, 3), 1 << 20), ([(i % 50, v) for i, v in vectors(300, 4)] * 2, 1600), ([(i, [1.0] * 8) for i in range(40)], 1 << 20)])
def test_codes_equal_plain_kmeans(spark, monkeypatch, rows, block):
    monkeypatch.setattr(vector_codes, "BLOCK_NUMBERS", block)
    odd = [(-1, None), (-2, [1.0, None] * 8), (-3, [float("nan")] * 16), (-4, [float("-inf")] * 16)]
    table = spark.createDataFrame([(i, v, 1, "a", "b", "c") for i, v in rows + odd], SCHEMA).repartition(3)
    coded, books = vector_codes.vector_codes(table, kept=["vec_id", "row"])
    want, want_books = plain(rows)
    assert sorted((r["vec_id"], r["codes"], r["error"]) for r in coded.collect()) == want
    assert (books == want_books).all()


def test_errors_add_up_by_label(spark, scratch_dir):
    rows = [(i, v, [None, 1, 2][i % 3]) for i, v in vectors(200, 5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = {r["vec_id"]: r for r in jobs.vector_codes_job(spark, scratch_dir).collect()}
    assert len(got) == 200 and len({r["codebooks_sha256"] for r in got.values()}) == 1
    for label in range(3):
        own = [got[i] for i in range(label, 200, 3)]
        assert {r["label_error"] for r in own} == {sum(r["error"] for r in own)}
        assert all(len(r["code"]) == 16 for r in own)


def test_no_vector_gives_no_row_and_mixed_lengths_are_refused(spark):
    coded, books = vector_codes.vector_codes(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), kept=["vec_id"])
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 16)], "vec_id long, embedding array<double>"))
