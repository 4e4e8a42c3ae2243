"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re

import pytest

from jobpulse.llm import byte_text, ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, best=10):
    """Best documents of each item by the written-out formula."""
    bags = [(i, split(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(len(b) for _, b in bags)
    answers = []
    for item, text in items:
        found = []
        for i, bag in bags:
            score, size = 0, 25 + 75 * len(bag) * n_docs // max(1, n_terms)
            for term in split(text):
                if times := bag.count(term):
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in b for _, b in bags) + 1)))
                    score += weight * (1_000_000_000 * times // (1000 * times + 8 * size))
            if score > 0:
                found.append((-score, i))
        answers += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:best])]
    return sorted(answers)


def search(spark, docs, items):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, "y") for i, t in items], "item_id long, text string, rank string")
    return sorted(tuple(r) for r in ranked_search.best_documents(table, asked).collect())


@pytest.mark.parametrize(("portion", "queries"), [(1 << 20, 5000), (3000, 5)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, portion, queries):
    monkeypatch.setattr(byte_text, "PORTION_BYTES", portion)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", queries)
    pick = random.Random(6)
    words = [f"{a}{b}" for a in "abcdéf" for b in range(60)]
    often = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, often, k=pick.randint(1, 80)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " .,! "), (503, docs[0][1].upper()), (504, docs[0][1]), (505, "a0 " * 30_000)]
    items = [(i, "? ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard words"), (23, "a0 a0 a1 A0"), (23, "a0 a0 a1 A0")]
    assert search(spark, docs, items) == plain(docs, items[:-1])


def test_search_in_empty_tables_finds_nothing(spark):
    assert search(spark, [], [(1, "a")]) == search(spark, [(1, "a")], []) == []
