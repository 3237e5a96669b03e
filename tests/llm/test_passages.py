import random
import re
from collections import Counter

import numpy as np
import pytest

from cardrisk.llm.passages import Reference, factors, remove_passages


def plain_removal(texts, width):
    """Reference: count every window, then mark the words of those found twice."""
    told = [[w for w in re.split("[\x20\x09-\x0D]+", t or "") if w] for t in texts]
    windows = Counter(tuple(w[i:i + width]) for w in told for i in range(len(w) - width + 1))
    out = []
    for w in told:
        gone = {i + k for i in range(len(w) - width + 1) if windows[tuple(w[i:i + width])] > 1 for k in range(width)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def removed(spark, texts, **options):
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = remove_passages(df.repartition(5), **options).collect()
    return [(r.n_words, r.n_removed, r.kept) for r in sorted(rows, key=lambda r: r.document.doc_id)]


def corpus(rng, documents, kinds):
    """Made-up texts that share passages around and above the width, some with changed words."""
    word = lambda: "".join(rng.choice("abcé") for _ in range(kinds))
    passages = [[word() for _ in range(rng.randint(25, 70))] for _ in range(12)]
    texts = []
    for _ in range(documents):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [word() for _ in range(rng.randint(0, 40))]
            part = list(rng.choice(passages))[rng.randint(0, 3):]
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = word()
            words += part
        texts.append(rng.choice([" ", "\n", "\t  "]).join(words))
    return texts + [None, "", " ", "one", " ".join(["a"] * 200)]


@pytest.mark.parametrize("kinds, crowd", [(5, 5000), (5, 2), (1, 5000), (1, 3)])
def test_equals_counting_all_windows(spark, kinds, crowd):
    texts = corpus(random.Random(kinds), 60, kinds)
    got = removed(spark, texts, crowd=crowd)
    assert got == plain_removal(texts, 35)
    assert sum(r[1] for r in got) > 1000


def test_small_blocks(spark):
    texts = corpus(random.Random(8), 60, 4) * 2
    assert removed(spark, texts, crowd=3, block=1) == plain_removal(texts, 35)


def test_factors_are_longest_matches():
    rng = np.random.default_rng(4)
    bounds = np.array([0, 60, 60, 61, 200])
    codes = rng.integers(0, 3, 200)
    reference = Reference(codes, bounds, 139)
    told = [codes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    text, start, end = factors(reference, np.arange(4))
    for t, a, b in zip(text, start - reference.bounds[text], end - reference.bounds[text]):
        elsewhere = lambda n: any(told[u][i:i + n] == told[t][a:a + n] for u in range(4)
                                  for i in range(len(told[u]) - n + 1) if (u, i) != (t, a))
        assert (b == a or elsewhere(b - a)) and (b == len(told[t]) or not elsewhere(b - a + 1))


def test_odd_rows(spark):
    long = " ".join(str(k) for k in range(40))
    df = spark.createDataFrame([(None, long, 1), (None, long, 1), (3, "x " * 3, 2)], "doc_id long, text string, id int")
    rows = sorted((r.document.id, r.n_words, r.n_removed, r.kept) for r in remove_passages(df).collect())
    assert rows == [(1, 40, 40, ""), (1, 40, 40, ""), (2, 3, 0, "x x x")]
    assert remove_passages(df.limit(0)).count() == 0
