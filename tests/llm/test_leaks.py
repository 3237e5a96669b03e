import random
from collections import Counter

import numpy as np

from cardrisk.llm.leaks import closest_window, edit_distance, find_leaks


def test_edit_distance():
    a = np.arange(20, dtype=np.uint64)
    assert edit_distance(a, a, 3) == (0, 20)
    assert edit_distance(a, np.delete(a, [4, 9]), 3) == (2, 18)
    assert edit_distance(a, np.insert(a, 5, 99), 3) == (1, 21)
    assert edit_distance(a, a + np.uint64(100), 3)[0] == 4


def test_closest_window():
    a = np.arange(20, dtype=np.uint64)
    text = np.concatenate([a[:9] + np.uint64(50), np.delete(a, 7), a + np.uint64(90)])
    assert closest_window(a, text, 3) == (1, 9, 19)
    assert closest_window(a[::-1], text, 3)[0] == 4


def test_finds_items_with_as_many_edits_as_allowed(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioubdfgtklm") for _ in range(9))
    sizes = [1, 2, 3, 4, 5, 8, 10, 15, 22, 25, 37, 38, 56, 57, 120]
    items = [(i, [word() for _ in range(n)]) for i, n in enumerate(sizes)]
    docs, cases = [], {}
    for item, words in items:
        edits = len(words) // 5
        for kind in ("replaced", "inserted", "deleted"):
            for evenly in (True, False):
                for _ in range(50):
                    places = ([k * len(words) // (edits + 1) for k in range(1, edits + 1)] if evenly
                              else rng.sample(range(len(words)), edits))
                    text = list(words)
                    for at in sorted(places, reverse=True):
                        text[at:at + 1] = {"replaced": [word()], "inserted": [word(), text[at]], "deleted": []}[kind]
                    cases[len(docs)] = (item, kind, evenly)
                    docs.append((len(docs), " ".join([word() for _ in range(30)] + text + [word() for _ in range(30)])))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    got = {(r.id, r.item_id) for r in find_leaks(df, benchmark).collect()}
    assert got <= {(doc, case[0]) for doc, case in cases.items()}
    found = Counter(cases[doc] for doc, _ in got)
    assert {case: found[case] for case in cases.values() if found[case] < 47} == {}
    assert len(got) >= 0.99 * len(docs)


def test_finds_changed_passages_and_nothing_else(spark):
    rng = random.Random(1)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("aeioubdfgt") for _ in range(6))
    items = [(i, [word() for _ in range(rng.randint(15, 57))]) for i in range(60)]
    docs, planted = [(1_000_000, None, 1), (1_000_001, "", 1)], set()
    for doc in range(600):
        text = [word() for _ in range(rng.randint(0, 200))]
        if doc % 2:
            item, words = rng.choice(items)
            words = list(words)
            for _ in range(rng.randint(0, len(words) // 5)):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[word()], [], [words[at], word()]]) if len(planted) % 3 else [word()]
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + rng.choice(["", ",", "."]) for w in words]
            planted.add((doc, item))
        docs.append((doc, " ".join(text), 1))
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id long").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "")], "item_id long, text string")
    got = {(r.id, r.item_id) for r in find_leaks(df, benchmark).collect()}
    assert got <= planted
    assert len(got) >= 0.95 * len(planted)
    assert find_leaks(df, benchmark.limit(0)).count() == 0
    assert find_leaks(df.limit(0), benchmark).count() == 0
