"""Re-Pair compression of integer sequences, in numpy.

Frequent pairs of neighbouring symbols are replaced by new symbols, round by
round; the rules that remain give the sequence back.  A round replaces many
pairs at once, as long as they do not overlap.  Every rule's expanded length
is stored, so any stretch can be read without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Pairs are counted by hash; a bucket's count bounds the count of its pairs.
_BUCKETS = 1 << 20
_FIRST, _SECOND, _SHIFT = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(12)


@dataclass
class Grammar:
    """Rules and the compressed sequence.

    Symbol ``base + k`` expands to ``left[k]``, ``right[k]``; smaller symbols
    stand for themselves.  ``sizes[k]`` is the expanded length of rule k.
    """

    base: int
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    sequence: np.ndarray

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Expanded length of each symbol."""
        out = np.ones(len(symbols), np.int64)
        rules = symbols >= self.base
        out[rules] = self.sizes[symbols[rules] - self.base]
        return out

    @cached_property
    def _expanded(self) -> tuple[np.ndarray, np.ndarray]:
        """Values of all rules, one after another, and where each begins.

        A rule that stands for many values is used rarely, so together they
        stay shorter than the sequence.
        """
        symbols = np.arange(self.base, self.base + len(self.left))
        while (rules := symbols >= self.base).any():
            at = np.arange(len(symbols)) + np.cumsum(rules) - rules
            out = np.empty(len(symbols) + int(rules.sum()), np.int64)
            out[at] = np.where(rules, self.left[(symbols - self.base) * rules], symbols)
            out[at[rules] + 1] = self.right[symbols[rules] - self.base]
            symbols = out
        return symbols.astype(np.int32), np.cumsum(self.sizes) - self.sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Original values of some symbols."""
        if not len(self.left):
            return symbols
        values, begins = self._expanded
        sizes = self.lengths(symbols)
        ends = np.cumsum(sizes)
        rules = symbols >= self.base
        out = np.repeat(symbols, sizes)
        begin = begins[symbols[rules] - self.base] - (ends - sizes)[rules]
        at = np.flatnonzero(np.repeat(rules, sizes))
        out[at] = values[np.repeat(begin, sizes[rules]) + at]
        return out

    def read(self, start: int, size: int) -> np.ndarray:
        """Original values ``start`` to ``start + size``; only the symbols that reach into them are expanded."""
        ends = np.cumsum(self.lengths(self.sequence))
        first = int(np.searchsorted(ends, start, side="right"))
        last = int(np.searchsorted(ends, start + size, side="left")) + 1
        before = int(ends[first - 1]) if first else 0
        return self.expand(self.sequence[first:last])[start - before:start - before + size]


def compress(values: np.ndarray, base: int, rounds: int = 6, least: int = 32, most: int = 16384) -> Grammar:
    """Re-Pair of ``values``, which must lie below ``base``.

    Each of up to ``rounds`` rounds replaces the ``most`` most frequent pairs
    that occur ``least`` times or more.  Where pairs overlap, the more frequent
    one is replaced.
    """
    sequence = values.astype(np.int32)
    left, right, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], np.zeros(0, np.int64)
    top = base
    for _ in range(rounds):
        if len(sequence) < 2 * least:
            break
        buckets = _buckets(sequence)
        counts = np.bincount(buckets, minlength=_BUCKETS)
        # Few buckets are full enough, so only their counts are ordered.
        full = counts[counts >= least]
        floor = int(np.partition(full, -most)[-most]) if len(full) > most else least
        frequent = np.flatnonzero((counts >= floor)[buckets])
        pairs, buckets = sequence[frequent].astype(np.int64), buckets[frequent]
        pairs <<= 32
        pairs |= sequence[frequent + 1]
        # One pair stands for its bucket; others that fall into it wait for a later round.
        held = np.zeros(_BUCKETS, np.int64)
        held[buckets] = pairs
        own = held[buckets] == pairs
        at, own = frequent.compress(own), buckets.compress(own)
        del counts, frequent, pairs, buckets
        total = np.bincount(own, minlength=_BUCKETS)
        chosen = np.flatnonzero(total >= least)
        if not len(chosen):
            break
        # Rank of each bucket's pair, the most frequent first; the others have none.
        order = chosen[np.argsort(-total[chosen], kind="stable")]
        rank = np.full(_BUCKETS, -1, np.int32)
        rank[order] = np.arange(len(order))
        own = rank[own]
        at, own = at.compress(own >= 0), own.compress(own >= 0)
        at, own = _apart(at, own, len(sequence))
        used = np.bincount(own, minlength=len(order)) > 0
        new = (np.cumsum(used) - 1)[own]
        rules = held[order[used]]
        a, b = (rules >> 32).astype(np.int32), (rules & 0xFFFFFFFF).astype(np.int32)
        length = lambda x: np.where(x < base, 1, sizes[np.maximum(x - base, 0)] if len(sizes) else 1)
        sizes = np.concatenate([sizes, length(a) + length(b)])
        left.append(a)
        right.append(b)
        sequence[at] = top + new
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence.compress(keep)
        top += len(rules)
    return Grammar(base, np.concatenate(left), np.concatenate(right), sizes, sequence)


def _buckets(sequence: np.ndarray) -> np.ndarray:
    """Bucket of each pair of neighbours."""
    symbols = sequence.view(np.uint32)
    out = symbols[:-1] * _FIRST
    out ^= symbols[1:]
    out *= _SECOND
    out >>= _SHIFT
    return out.astype(np.int64)


def _apart(at: np.ndarray, rank: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs that overlap, keep those ranked better than both neighbours, and every second of equal ones."""
    ranks = np.full(size + 1, np.iinfo(np.int32).max, np.int32)
    ranks[at] = rank
    before, after = ranks[at - 1], ranks[at + 1]
    before[at == 0] = np.iinfo(np.int32).max
    # In a run of one repeated symbol every pair is the same; take those at even steps from its start.
    same = before == rank
    step = np.arange(len(at), dtype=np.int32)
    run = step - np.maximum.accumulate(np.where(same, 0, step))
    keep = (rank <= before) & (rank <= after) & (run % 2 == 0)
    return at.compress(keep), rank.compress(keep)
