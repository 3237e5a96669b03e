"""Near-duplicate groups by SimHash fingerprints and fuzzy Golay keys.

A text's fingerprint has 64 bits; each is set if it is set in over half of the
hashes of the text's word shingles.  Fingerprints that differ in ``distance``
bits or fewer are linked, and linked texts form groups.

To find the links, a fingerprint is cut into three segments of 22, 21 and 21
bits.  With two differing bits or fewer, one segment is equal, and the next
one differs in two bits at most, so its sets of nearby Golay codewords (see
`golay`) share an index.  The equal segment and that index make a key of 34
bits, of which a fingerprint has up to eighteen.

Fingerprints that share a key are candidates.  They are not compared in pairs:
each lists itself and its one-bit neighbours, and two that list the same
pattern are at most two bits apart, and the other way round.  Linking each
pattern's fingerprints to the smallest one keeps the work in proportion to the
number of fingerprints, however many share a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.columns import longs
from cardrisk.llm.components import components
from cardrisk.llm.golay import nearby
from cardrisk.llm.tables import written
from cardrisk.llm.words import split_words, text_blocks

DISTANCE = 2
SEED = 42
# Lowest bit and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_SLICE = 1 << 15


def fingerprints(words: list[str], bounds: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each text, given all words and where each text's begin.

    A text with fewer words than a shingle has one shingle of them all; a text
    without words has the fingerprint zero.
    """
    hashed = xxhash.xxh64_intdigest
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.zeros(len(counts), np.uint64)
    for row in np.flatnonzero(shingles):
        own = words[bounds[row]:bounds[row + 1]]
        line = " ".join(own).encode()
        ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in own]) + np.arange(len(own))
        starts = np.concatenate([[0], ends[:-1] + 1])[:shingles[row]].tolist()
        ends = ends[min(size, len(own)) - 1:].tolist()
        hashes = np.array([hashed(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), _SLICE):
            ones += np.unpackbits(hashes[at:at + _SLICE].view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(0, dtype=np.int64)
        out[row] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words = split_words(batch.column("text"), lower=True)
        every = words.values.take(pa.array(words.codes)).to_pylist()
        found = fingerprints(every, words.bounds, size).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=["id", "fingerprint"])


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, one column each; two within two bits have one in common."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in _SEGMENTS]
    keys = []
    for k, part in enumerate(parts):
        index = nearby(parts[(k + 1) % 3])
        keys.append((part[:, None] << 12 | index) << 2 | k)
    return np.concatenate(keys, axis=1)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = longs(batch.column("fingerprint"))
        keys = np.sort(fuzzy_keys(prints.view(np.uint64)), axis=1)
        first = np.ones(keys.shape, bool)
        first[:, 1:] = keys[:, 1:] != keys[:, :-1]
        rows = np.nonzero(first)[0]
        yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(prints[rows])], names=["key", "fingerprint"])


_FLIPS = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])


def _linked(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key and differ in two bits at most."""
    patterns = (prints.view(np.uint64)[:, None] ^ _FLIPS).ravel()
    groups = np.repeat(keys, 65)
    owners = np.repeat(prints, 65)
    order = np.lexsort((owners, patterns, groups))
    patterns, groups, owners = patterns[order], groups[order], owners[order]
    head = np.ones(len(order), bool)
    head[1:] = (patterns[1:] != patterns[:-1]) | (groups[1:] != groups[:-1])
    least = owners[head][np.cumsum(head) - 1]
    apart = owners != least
    links = np.unique(np.stack([least[apart], owners[apart]], 1), axis=0)
    return links[:, 0], links[:, 1]


def _link_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key; rows come ordered by key, and a key can span batches."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]

    def found(keys, prints):
        head = np.ones(len(keys), bool)
        head[1:] = keys[1:] != keys[:-1]
        shared = ~head | np.append(~head[1:], False)
        a, b = _linked(keys[shared], prints[shared])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate([held[0], longs(batch.column("key"))])
        prints = np.concatenate([held[1], longs(batch.column("fingerprint"))])
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield found(keys[:cut], prints[:cut])
        held = [keys[cut:], prints[cut:]]
    yield found(*held)


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3) -> DataFrame:
    """Fingerprint and group of each text: (id, fingerprint, component).

    ``fingerprint`` holds the 64 bits as a long, ``component`` the smallest id
    of the group.  Every row of ``df`` gives one row.  Null and empty texts
    have the fingerprint zero and link like any other.  A null id counts as
    smaller than all others, so its group has a null component.
    Other columns of ``df`` take no part.
    """
    prints = written(
        df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
        .mapInArrow(lambda it: _fingerprint_rows(it, shingle), "id long, fingerprint long"), "fingerprints")
    # Copies share a fingerprint; only distinct ones are compared.
    distinct = prints.groupBy("fingerprint").agg(
        F.min("id").alias("least"), F.max(F.col("id").isNull()).alias("nameless"))
    distinct = written(distinct, "distinct-fingerprints")
    links = (distinct.select("fingerprint").mapInArrow(_key_rows, "key long, fingerprint long")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_link_rows, "a long, b long"))
    found = components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("least"), F.max("nameless").alias("nameless"))
    groups = named.select("fingerprint", "component").join(least, "component").select(
        "fingerprint", F.when(~F.col("nameless"), F.col("least")).alias("component"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")
