import hashlib
import random

import pytest

from cardrisk.llm.repeats import remove_repeats


def brute_force(documents, width):
    """Reference: mark every window whose bytes start earlier, in id order."""
    first, out = set(), {}
    for doc_id, text in sorted(documents, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            window = data[i:i + width]
            if window in first:
                gone[i:i + width] = [True] * width
            first.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents(seed):
    """Random texts (made up for the test) that share passages, lines and whole copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (10, 25, 30, 60, 200)]
    docs = [None, "", "a" * 700, "a" * 350 + "b", "ab" * 200, "x" * 99, "x" * 100, "x" * 100]
    for _ in range(120):
        docs.append(" ".join(rng.choice([prose(rng.randint(0, 40)), rng.choice(shared)])
                             for _ in range(rng.randint(1, 5))))
    docs += docs[20:40]
    docs += [d.replace("a", "c", 1) for d in docs[40:60]]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("per_shard", [20_000, 3])
def test_equals_brute_force(spark, per_shard):
    docs = made_up_documents(per_shard)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string").repartition(5)
    got = {r.document.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeats(df, per_shard=per_shard).collect()}
    assert got == brute_force(docs, 100)


def test_repeated_rows_and_empty_table(spark):
    passage = "one passage of made-up words that is long enough to count as a repeat of an earlier one, if it comes twice. "
    rows = [(1, passage), (1, passage), (2, passage), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.document.doc_id or 0, r.n_removed) for r in remove_repeats(df).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(passage))]
    assert remove_repeats(df.limit(0)).count() == 0
