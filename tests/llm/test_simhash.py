import random
import re

import numpy as np
import xxhash

from cardrisk.llm.components import components
from cardrisk.llm.golay import decode, nearby
from cardrisk.llm.simhash import fuzzy_keys, near_duplicates


def test_every_pattern_is_near_one_codeword():
    patterns = np.arange(1 << 23)
    index = decode(patterns)
    assert (np.bincount(index, minlength=4096) == 2048).all()


def test_patterns_two_bits_apart_share_an_index():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 23, 20_000)
    b = a ^ (1 << rng.integers(0, 23, len(a))) ^ (1 << rng.integers(0, 23, len(a)))
    assert (nearby(a)[:, :, None] == nearby(b)[:, None, :]).any((1, 2)).all()


def test_fingerprints_two_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    flip = lambda: np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    b = a ^ flip() ^ flip()
    assert (fuzzy_keys(a)[:, :, None] == fuzzy_keys(b)[:, None, :]).any((1, 2)).all()


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(600, 640)] + [(7, 7)]
    links += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: v for k, v in root.items() if k != 7}


def plain_fingerprint(text):
    """Reference: one bit after the other."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split("[\x20\x09-\x0D]+", lower) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdÉé") for _ in range(rng.randint(1, 5)))
    texts = [None, "", " ", "one", "ONE", "one two", "one\x0btwo"]
    for _ in range(12):
        words = [word() for _ in range(300)]
        for _ in range(15):
            own = list(words)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(300)] = word()
            texts.append(" ".join(own))
    rng.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint long")
    got = {r.id: (r.fingerprint % (1 << 64), r.component) for r in near_duplicates(df.repartition(4)).collect()}
    assert got == {i: (p, r) for i, (p, r) in enumerate(zip(prints, root))}
    assert len(set(root)) < len(set(prints))


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (5, "c")], "doc_id long, text string")
    got = sorted(((r.id or 0), r.component) for r in near_duplicates(df).collect())
    assert got == [(0, None), (1, None), (1, None), (5, 5)]
    assert near_duplicates(df.limit(0)).count() == 0
