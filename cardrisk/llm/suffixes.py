"""Suffix arrays and common prefixes of many short byte strings, in numpy."""

from __future__ import annotations

import numpy as np

# Symbols that the first ranking packs into one key: nine bits each, because
# the end of a string is a symbol of its own beside the 256 bytes.
FIRST_DEPTH = 7


def suffix_array(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes of the strings in ``data``, and each one's rank.

    ``bounds`` holds the strings' starts and the final end.  Larsson and
    Sadakane's refinement: suffixes are ranked by their first symbols, then
    the groups that are still equal, and only those, are sorted by the rank
    of what follows, which doubles the compared depth each time.  Equal
    suffixes of two strings come in the order of the strings.
    """
    n = len(data)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    symbols = np.concatenate([data.astype(np.int64) + 1, np.zeros(FIRST_DEPTH, np.int64)])
    left = ends - np.arange(n)
    key = np.zeros(n, np.int64)
    for k in range(FIRST_DEPTH):
        key = (key << 9) | np.where(left > k, symbols[k:k + n], 0)
    order = np.argsort(key)
    key = key[order]
    head = np.ones(n, bool)
    head[1:] = key[1:] != key[:-1]
    # A group's rank is the place of its first member.
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    single = head & np.append(head[1:], True)
    open_at = np.flatnonzero(~single)
    depth = FIRST_DEPTH
    while len(open_at):
        group = order[open_at]
        after = group + depth
        over = after >= ends[group]
        # A suffix that has ended equals only others that end alike: they
        # stay in place, by string, and before all that go on.
        follow = np.where(over, ends[group], n + 1 + rank[np.where(over, 0, after)])
        key = rank[group] * (2 * n + 2) + follow
        fine = np.argsort(key)
        group, key = group[fine], key[fine]
        order[open_at] = group
        head = np.ones(len(group), bool)
        head[1:] = key[1:] != key[:-1]
        rank[group] = np.maximum.accumulate(np.where(head, open_at, 0))
        open_at = open_at[~(head & np.append(head[1:], True))]
        depth *= 2
    return order, rank


def common_prefixes(data: np.ndarray, bounds: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it.

    Kasai's method: going from one suffix to the next shorter one, the shared
    length falls by one at most, so comparing goes on from there.  All
    strings take their steps together, one lane each.
    """
    n = len(data)
    shared = np.zeros(n, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    sizes = np.diff(bounds)
    lanes = np.argsort(-sizes, kind="stable")
    have = np.zeros(len(lanes), np.int64)
    active = int(np.count_nonzero(sizes))
    step = 0
    while active:
        at = bounds[lanes[:active]] + step
        place = rank[at]
        before = order[np.maximum(place - 1, 0)]
        most = np.where(place > 0, np.minimum(ends[at] - at, ends[before] - before), 0)
        length = np.minimum(np.maximum(have[:active] - 1, 0), most)
        going = np.flatnonzero(length < most)
        while len(going):
            same = data[at[going] + length[going]] == data[before[going] + length[going]]
            going = going[same]
            length[going] += 1
            going = going[length[going] < most[going]]
        shared[place] = length
        have[:active] = length
        step += 1
        active = int(np.searchsorted(-sizes[lanes], -step, side="left"))
    return shared
