import math
import random
import re
from collections import Counter

import pytest

from cardrisk.llm.search import search, write_index


def plain_terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(documents, items, k):
    """Reference: the score of every document."""
    counted = [(i, Counter(plain_terms(t))) for i, t in documents]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            factor = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * factor)) for t in plain_terms(text))
            if score > 0:
                scored.append((-score, i is not None, i, score))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank + 1, s[2], s[3]) for rank, s in enumerate(scored[:k])]
    return out


def same(spark, documents, items, k=20):
    df = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, id int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    rows = [tuple(r) for r in search(write_index(df), df, asked, k).collect()]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(rows, key=key) == sorted(plain_search(documents, dict.fromkeys(items), k), key=key)
    return rows


def test_equals_scoring_every_document(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéÉß7") for _ in range(rng.randint(1, 4))) for _ in range(800)]
    some = lambda n: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    documents = [(i, some(rng.choice([1, 5, 40, 400]))) for i in range(700)]
    documents += [(1000 + i, documents[i % 5][1]) for i in range(60)]  # ties
    items = [(i, some(rng.choice([1, 3, 30]))) for i in range(25)]
    items += [(99, documents[7][1] + " " + documents[7][1])]
    assert len(same(spark, documents, items)) > 400


def test_odd_rows(spark):
    documents = [(1, None), (2, ""), (3, "\x00\x7f -"), (4, "A_b"), (4, "A_b"), (None, "a"), (7, "É é a1"), (8, "b " * 90_000)]
    items = [(1, "a"), (1, "a"), (2, None), (None, "b?"), (5, "é"), (6, "zz"), (7, "É")]
    same(spark, documents, items)
    same(spark, documents, items, k=1)


@pytest.mark.parametrize("documents, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, documents, items):
    assert same(spark, documents, items) == []
