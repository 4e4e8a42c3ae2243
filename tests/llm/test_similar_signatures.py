"""Near copies by signatures against comparing all sets. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from jobpulse.llm import set_links, similar_signatures


def pairs_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def plain(rows):
    """Size of the set and smallest reachable id of each row, by comparing all rows with each other."""
    sets = [(i, pairs_of(t)) for i, t in rows]
    name = list(range(len(rows)))
    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                name = [name[b] if n == name[a] else n for n in name]
    least = {}
    for n, (i, _) in zip(name, sets):
        least[n] = min(least.get(n, i), i)
    return sorted((i, len(s), least[n]) for n, (i, s) in zip(name, sets))


@pytest.mark.parametrize("rows_in_a_task", [3000, 7])
def test_components_equal_comparing_all(spark, monkeypatch, rows_in_a_task):
    monkeypatch.setattr(similar_signatures, "KEY_ROWS", rows_in_a_task)
    monkeypatch.setattr(set_links, "BLOCK", 20)
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    rows, passage = [], " ".join(word() for _ in range(40))
    for _ in range(25):
        base = [word() for _ in range(pick.randint(30, 120))]
        for _ in range(pick.choice([1, 2, 3, 12])):
            own = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 25))):
                own[pick.randrange(len(own))] = word()
            rows.append(" ".join(own))
    rows += [f"{passage} {' '.join(word() for _ in range(60))}" for _ in range(30)]
    rows += [None, "", " \n", "one", "One", "two words", "Two\twords", rows[0].upper(), rows[0], "x " * 20_000]
    rows = list(enumerate(rows)) + [(0, rows[0])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, component string").repartition(4)
    got = similar_signatures.similar_documents(table).collect()
    assert sorted(tuple(r) for r in got) == plain(rows)


def test_signatures_within_the_distance_share_a_key():
    pick = np.random.RandomState(1)
    one = pick.randint(0, 1 << 16, (300, 50)).astype(np.uint16)
    other = one.copy()
    for row in other:
        row[pick.choice(50, similar_signatures.DISTANCE, replace=False)] ^= 1
    def keys(signatures):
        batch = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int64()), pa.array([s.tobytes() for s in signatures], pa.binary())], names=["node", "signature"])
        return next(similar_signatures._index([batch])).column(0).to_numpy().reshape(300, 50)

    assert (keys(one) == keys(other)).any(axis=1).all()


def test_an_empty_table_gives_no_rows(spark):
    assert similar_signatures.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
