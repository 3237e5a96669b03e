"""Content-defined segments of byte texts, for finding repeated passages.

A *window* is any run of ``width`` bytes inside one text.  Every window has an
anchor: the leftmost of its ``GRAM``-byte grams with the smallest hash.  The
anchor depends on the window's bytes alone, so equal windows anywhere in a
corpus have equal anchors at equal offsets.  Consecutive windows that share
one anchor form a segment; a text has about one segment per
``(width - GRAM) / 2`` bytes, which is what makes a corpus-wide comparison
affordable: only segments whose anchor occurs more than once can hold a
repeated window.
"""

from __future__ import annotations

import numpy as np

GRAM = 16
# Positions are packed below the ordering bits of an anchor's hash.
_POSITION = np.uint64((1 << 31) - 1)

# Odd 64-bit constants for multiplicative mixing (golden ratio and two of
# the usual finaliser multipliers), and the base of the range hash.
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def octets(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one integer, most significant first."""
    n = len(data) - 7
    if n <= 0:
        return np.zeros(0, np.uint64)
    return np.ndarray(n, ">u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base``; the longest table made so far is kept."""
    if len(_tables.get(base, ())) < n:
        out = np.full(max(n, 1 << 18), base, np.uint64)
        out[0] = 1
        _tables[base] = np.multiply.accumulate(out)
    return _tables[base][:n]


class RangeHash:
    """Hashes of arbitrary byte ranges (8 bytes or longer) in constant time each.

    Sums the mixed eight-byte value of every position times a power of an odd
    base modulo 2**64; the power is divided out, so equal bytes hash equally
    wherever they stand.
    """

    def __init__(self, mixed: np.ndarray):
        self.sums = np.zeros(len(mixed) + 1, np.uint64)
        np.cumsum(mixed * _powers(_BASE, len(mixed)), out=self.sums[1:])
        self.undo = _powers(_BASE_INVERSE, len(mixed) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inner = (self.sums[end - 7] - self.sums[start]) * self.undo[start]
        return mix(inner + (end - start).astype(np.uint64) * _M1)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    out, have = x, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def segments(data: np.ndarray, bounds: np.ndarray, width: int):
    """Segments of texts that stand one after another in ``data``.

    ``bounds`` holds the texts' start offsets and the final end.  Returns
    (text index, first window, last window, anchor hash, content hash) arrays;
    the content hash covers the bytes of all windows of the segment and the
    anchor's place among them.  Texts shorter than ``width`` have none.
    """
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    mixed = mix(octets(data) * _M1)
    grams = len(data) - GRAM + 1
    gram = mix(mixed[:grams] * _M3 + mixed[GRAM - 8:])
    packed = (gram & ~_POSITION) | np.arange(grams, dtype=np.uint64)
    anchor = (sliding_min(packed, width - GRAM + 1) & _POSITION).astype(np.int64)

    inside = np.zeros(len(anchor) + 1, np.int8)
    first = bounds[:-1][np.diff(bounds) >= width]
    last = bounds[1:][np.diff(bounds) >= width] - width
    opens = np.zeros(len(anchor) + 1, bool)
    opens[first] = True
    opens[last + 1] = True
    opens[1:-1] |= anchor[1:] != anchor[:-1]
    np.add.at(inside, first, 1)
    np.add.at(inside, last + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8)
    start = np.flatnonzero(opens[:-1])
    end = np.append(start[1:], len(anchor)) - 1
    held = inside[start] > 0
    start, end = start[held], end[held]
    at = anchor[start]
    content = RangeHash(mixed)(start, end + width)
    content = mix(content ^ (at - start).astype(np.uint64) * _M2)
    text = np.searchsorted(bounds, start, side="right") - 1
    return text, start, end, gram[at], content
