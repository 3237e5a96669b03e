"""The binary Golay code, used to bring near-equal bit patterns to equal keys.

The code has 4096 words of 23 bits, and every 23-bit pattern lies within three
bits of exactly one of them.  `nearby` gives a pattern the indices of the
codewords that it or a pattern one bit away decodes to: one index, or six.
Two patterns that differ in two bits or fewer have a pattern within one bit of
both, and therefore an index in common.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BITS = 23
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
_GENERATOR = 0b101011100011


def _syndromes(patterns: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit patterns, as polynomials over two elements, by the generator."""
    rest = patterns.copy()
    for bit in range(BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << bit - 11, 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """The pattern of up to three bits that each of the 2048 syndromes stands for."""
    one = 1 << np.arange(BITS)
    patterns = np.array([0], np.int64)
    for _ in range(3):
        patterns = np.unique(np.concatenate([patterns, (patterns[:, None] ^ one).ravel()]))
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


def decode(patterns: np.ndarray) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit pattern: its upper twelve bits."""
    return (patterns ^ _errors()[_syndromes(patterns)]) >> 11


@cache
def _all_nearby() -> np.ndarray:
    """For each syndrome, the changes to a pattern that lead to its nearby codewords, filled up with the first."""
    one = np.concatenate([[0], 1 << np.arange(BITS)])
    table = np.zeros((2048, 6), np.int64)
    error = _errors()
    for syndrome in range(2048):
        # The error itself is a pattern with this syndrome.
        pattern = error[syndrome] ^ one
        change = np.unique(one ^ error[_syndromes(pattern)])
        table[syndrome, :len(change)] = change
        table[syndrome, len(change):] = change[0]
    return table


def nearby(patterns: np.ndarray) -> np.ndarray:
    """Six codeword indices for each pattern; patterns with only one have it six times."""
    return (patterns[:, None] ^ _all_nearby()[_syndromes(patterns)]) >> 11
