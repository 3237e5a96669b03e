"""Benchmark items that occur in a corpus, exactly or with a few changed words.

Comparing every item with every window of a text by edit distance would cost
far too much, so places are first embedded: a short walk copies the word it
stands on to the output and then, as a random bit drawn from the word and the
step says, moves on or stays (the CGK embedding).  Samples of a few output
places make hash keys.  Walks start at every word of the items and of the
texts, because a walk that meets an edit may stay out of step for long; between
two edits there is always a start from which both sides agree.  `measured_walks`
draws walks until they reach a wanted recall at the full number of edits.
Where keys agree, exact edit distance finds the closest window.

Items of similar length are searched together.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.segments import mix
from cardrisk.llm.words import Words, split_words, text_blocks

# Largest share of an item's words that may differ.
EDITS = 0.2
# Steps of a walk, output places that make one key, and samples taken from one walk.
STEPS, SAMPLED, PER_WALK = 12, 4, 3
# Different words that a key must cover, lest frequent words alone agree.
COVERED = 3
# Most bytes of benchmark text sent to every task.
MOST_BYTES = 64 << 20
# Places embedded together.
_CHUNK = 1 << 16
# Item words times keys up to which a task keeps the sorted keys of the items.
_KEPT = 1 << 24

_MATCH = "id long, item_id long, start long, size long, edits long"


class _Walk:
    """One random walk: a seed for every step, and the places of its samples."""

    def __init__(self, rng: np.random.Generator, steps: int, covered: int):
        self.covered = covered
        self.seeds = rng.integers(0, 1 << 63, steps).astype(np.uint64) | np.uint64(1)
        self.samples = [np.sort(rng.choice(steps, min(steps, SAMPLED), replace=False)) for _ in range(PER_WALK)]

    def keys(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every sample, the starts whose key covers enough words (as indexes), and their keys."""
        at, out = starts.copy(), np.empty((len(self.seeds), len(starts)), np.uint64)
        moved = np.empty((len(self.seeds), len(starts)), np.int8)
        for step, seed in enumerate(self.seeds):
            out[step] = word = words[at]
            moved[step] = at - starts
            at += ((word * seed) >> np.uint64(63)).astype(np.int64)
        for places in self.samples:
            covers = 1 + sum((moved[b] != moved[a]).astype(np.int8) for a, b in zip(places, places[1:]))
            enough = np.flatnonzero(covers >= self.covered) if len(places) > 1 else np.arange(len(starts))
            key = np.zeros(len(enough), np.uint64)
            for place in places:
                key = mix(key ^ out[place][enough]) + np.uint64(1)
            yield enough, key


def _untouched(size: int, edits: float) -> float:
    """Mean length of the runs of words between the most edits that an item of ``size`` words may have."""
    changed = math.floor(edits * size)
    return (size - changed) / (changed + 1)


@functools.cache
def measured_walks(size: int, steps: int, recall: float, edits: float, trials: int = 1000) -> list[_Walk]:
    """Walks by which items of ``size`` words share a key with their edited copies in ``recall`` of all cases.

    Measured on random words with as many edits as allowed, evenly spaced,
    which leaves the shortest runs of equal words: all replaced, all inserted
    or all deleted.
    """
    rng, walks = np.random.default_rng(size), []
    covered = max(1, min(COVERED, math.ceil(_untouched(size, edits))))
    draw = lambda n: rng.integers(1, 1 << 63, (trials, n)).astype(np.uint64)
    changed, items = math.floor(edits * size), draw(size)
    places = np.round(np.arange(1, changed + 1) * _untouched(size, edits)).astype(int) + np.arange(changed)
    replaced, new = items.copy(), draw(changed)
    replaced[:, places] = new
    copies = [replaced, np.insert(items, places, new, axis=1), np.delete(items, places, axis=1)]
    found = np.zeros((len(copies), trials), bool)

    def keys(walk: _Walk, words: np.ndarray, after: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.concatenate([words, after], axis=1)
        starts = (np.arange(trials)[:, None] * rows.shape[1] + np.arange(words.shape[1])).ravel()
        for enough, key in walk.keys(np.append(rows.ravel(), np.zeros(steps, np.uint64)), starts):
            yield enough // words.shape[1], key

    while len(walks) < 1000:
        walks.append(walk := _Walk(rng, steps, covered))
        known = list(keys(walk, items, np.zeros((trials, steps), np.uint64)))
        for copy, hit in zip(copies, found):
            for (_, own), (trial, key) in zip(known, keys(walk, copy, draw(steps))):
                hit[trial[np.isin(key, own)]] = True
        if found.mean(axis=1).min() >= recall:
            return walks
    raise ValueError(f"a recall of {recall} is out of reach with {edits} of {size} words changed")


def _next_row(row: np.ndarray, first: int, word: np.uint64, text: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Edit distances to each end in ``text`` after one more ``word``."""
    changed = np.minimum(row[1:] + 1, row[:-1] + (text != word))
    return np.minimum.accumulate(np.concatenate([[first], changed]) - steps) + steps


def edit_distance(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest word edits between ``item`` and a beginning of ``text``, and that beginning's length.

    Gives ``most`` + 1 edits if there are more.
    """
    row = steps = np.arange(len(text) + 1)
    for k, word in enumerate(item):
        row = _next_row(row, k + 1, word, text, steps)
        if row.min() > most:
            return most + 1, 0
    return int(row.min()), int(row.argmin())


def closest_window(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any window of ``text``, and the first such window's start and length.

    Gives ``most`` + 1 edits if there are more.
    """
    # Read backwards, the row holds the best window that begins at each word.
    back, steps = text[::-1], np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item[::-1]):
        row = _next_row(row, k + 1, word, back, steps)
        if row.min() > most:
            return most + 1, 0, 0
    start = int(row[::-1].argmin())
    return int(row.min()), start, edit_distance(item, text[start:start + len(item) + most], most)[1]


def _word_hashes(words: Words) -> np.ndarray:
    """A hash of each word without punctuation around it, the same in every task."""
    bare = pc.utf8_trim(words.values, ".,;:!?\"'()[]").to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, bare), np.uint64, len(bare))
    return hashes[words.codes]


class _Group:
    """Items of similar length with the walks that find them."""

    def __init__(self, items: list[tuple[int, np.ndarray]], recall: float, edits: float):
        self.items = items
        sizes = [len(w) for _, w in items]
        self.least = min(sizes)
        self.most = [math.floor(edits * n) for n in sizes]
        self.longest = max(n + most for n, most in zip(sizes, self.most))
        self.vocabulary = np.unique(np.concatenate([w for _, w in items]))
        # The size whose edits leave the shortest runs needs the most walks.
        hardest = min(sizes, key=lambda n: (_untouched(n, edits), n))
        self.steps = min(STEPS, self.least)
        self.walks = measured_walks(hardest, self.steps, recall, edits)
        self.tables: dict[int, list] = {}

    @functools.cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All items' words with room for a walk after each item; each word's place there, item and offset."""
        sizes = np.array([len(w) for _, w in self.items])
        gap = np.zeros(self.steps, np.uint64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return (np.concatenate([part for _, w in self.items for part in (w, gap)]),
                np.arange(len(owner)) + owner * self.steps, owner, offset)

    def table(self, number: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted keys of a walk from every word of the items, with the words they start at."""
        if number in self.tables:
            return self.tables[number]
        words, starts, _, _ = self.places
        table = []
        for enough, keys in self.walks[number].keys(words, starts):
            order = np.argsort(keys, kind="stable")
            table.append((keys[order], enough[order]))
        if len(starts) * len(self.walks) * PER_WALK <= _KEPT:
            self.tables[number] = table
        return table

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edits) of the closest window of each item in each text."""
        # A word that no item has costs an edit, so windows with too many of them hold no item.
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words
        strange = np.concatenate([[0], np.cumsum(~known)])
        ahead = np.minimum(np.arange(len(words)) + self.least, len(words))
        opens = np.concatenate([[0], np.cumsum(strange[ahead] - strange[:-1] <= max(self.most))])
        behind = np.maximum(np.arange(len(words)) + 1 - self.longest, 0)
        starts = np.flatnonzero(known & (opens[1:] > opens[behind]))
        padded = np.concatenate([words, np.zeros(self.steps, np.uint64)])
        hits = [hit for number in range(len(self.walks)) if len(starts) for hit in self._hits(number, padded, starts)]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, number, first, last in self._regions(hits, bounds):
            item, most = self.items[number][1], self.most[number]
            begin = max(first - most, bounds[text])
            window = words[begin:min(last + len(item) + most, bounds[text + 1])]
            if np.isin(item, window).sum() < len(item) - most:
                continue
            edits, start, size = closest_window(item, window, most)
            if edits <= most:
                found = (edits, int(begin + start - bounds[text]), size)
                best[text, number] = min(found, best.get((text, number), found))
        for (text, number), (edits, start, size) in best.items():
            yield text, self.items[number][0], start, size, edits

    def _hits(self, number: int, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Item, place in the texts, and where the item would begin, for all keys that agree."""
        _, _, owner, offset = self.places
        table = self.table(number)
        for chunk in range(0, len(starts), _CHUNK):
            own = starts[chunk:chunk + _CHUNK]
            for (enough, keys), (sorted_keys, order) in zip(self.walks[number].keys(words, own), table):
                if not len(order):
                    continue
                first = np.searchsorted(sorted_keys, keys)
                same = np.flatnonzero(sorted_keys[np.minimum(first, len(order) - 1)] == keys)
                first = first[same]
                count = np.searchsorted(sorted_keys, keys[same], side="right") - first
                at = order[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())]
                place = np.repeat(own[enough[same]], count)
                yield np.stack([owner[at], place, place - offset[at]])

    def _regions(self, hits: list[np.ndarray], bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first begin, last begin) of hits that lie close together."""
        if not hits:
            return
        number, place, begin = np.concatenate(hits, axis=1)
        text = np.searchsorted(bounds, place, side="right") - 1
        order = np.lexsort((begin, number, text))
        text, number, begin = text[order], number[order], begin[order]
        apart = np.flatnonzero((np.diff(text) != 0) | (np.diff(number) != 0) | (np.diff(begin) > self.least)) + 1
        if len(text):
            first, last = np.append(0, apart), np.append(apart, len(text)) - 1
            yield from zip(text[first].tolist(), number[first].tolist(), begin[first].tolist(), begin[last].tolist())


def _groups(ids: list[int], texts: list[str], recall: float, edits: float) -> list[_Group]:
    words = split_words(pa.array(texts, pa.string()), lower=True)
    hashes = _word_hashes(words)
    items = sorted(((i, hashes[a:b]) for i, a, b in zip(ids, words.bounds[:-1], words.bounds[1:]) if b > a),
                   key=lambda item: len(item[1]))
    groups: list[list] = []
    for item in items:
        if not groups or len(item[1]) > 1.5 * len(groups[-1][0][1]):
            groups.append([])
        groups[-1].append(item)
    return [_Group(g, recall, edits) for g in groups]


def _search(batches: Iterator[pa.RecordBatch], groups: list[_Group]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words = split_words(batch.column("text"), lower=True)
        hashes = _word_hashes(words)
        rows = [row for group in groups if len(hashes) for row in group.search(hashes, words.bounds)]
        ids = batch.column("id").take(pa.array([r[0] for r in rows], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [ids, *(pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 5))],
            names=["id", "item_id", "start", "size", "edits"])


def find_leaks(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", recall: float = 0.99,
               edits: float = EDITS) -> DataFrame:
    """Items found in each text: (id, item_id, start, size, edits), one row per text and item.

    ``start`` and ``size`` give the closest window in words.  Case of A-Z and
    punctuation around words do not count.  Null and empty texts match
    nothing; repeated rows each give their matches.  The benchmark goes to
    every task and must stay below `MOST_BYTES`; a larger one is to be passed
    in parts.
    """
    given = benchmark.select(F.col(f"`{item_column}`").cast("long").alias("id"),
                             F.coalesce(F.col(f"`{item_text}`"), F.lit("")).alias("text"))
    size = given.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MOST_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; pass it in parts of {MOST_BYTES} at most")
    rows = given.collect()
    groups = _groups([r.id for r in rows], [r.text for r in rows], recall, edits)
    texts = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return texts.mapInArrow(lambda it: _search(it, groups), _MATCH)
