"""Words of whole texts as integer codes, for the functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm.columns import chunks, joined


@dataclass
class Words:
    """Words of several texts, one after another.

    ``codes`` numbers each word in ``values``, the distinct words; text k has
    the words ``bounds[k]`` to ``bounds[k + 1]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    values: pa.Array


def split_words(texts: pa.Array, lower: bool = False, spaces_only: bool = False) -> Words:
    """Split texts at ASCII white space (bytes 0x20 and 0x09 to 0x0D), or at 0x20 alone; nulls have no words."""
    texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.split_pattern(texts, " ") if spaces_only else pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, values = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    # White space at either end of a text leaves an empty word there.
    empty = pc.index(values, pa.scalar("", values.type)).as_py()
    if empty >= 0:
        real = codes != empty
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(codes, offsets, values)


class WordIds:
    """Ids that a vocabulary gives to words, kept between a task's blocks of texts.

    ``encode`` takes distinct words in sorted order and returns all their ids,
    one after another, and how many each word has.  Beyond ``most`` words,
    those that the block at hand lacks are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[Sequence[int], Sequence[int]]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin."""
        # Kept words are looked up among the block's, as a table of all kept words would cost far more to build.
        places = pc.index_in(self.words, value_set=words.values).fill_null(-1).to_numpy()
        known = np.flatnonzero(places >= 0)
        at = np.full(len(words.values), -1)
        at[places[known]] = known
        missing = np.flatnonzero(at < 0)
        if len(missing):
            if len(self.words) + len(missing) > self.most:
                self._keep(at[at >= 0])
                at[at >= 0] = np.arange(len(self.words))
            new = words.values.take(pa.array(missing))
            order = pc.sort_indices(new)
            new = new.take(order)
            at[missing[order.to_numpy()]] = len(self.words) + np.arange(len(new))
            ids, sizes = self.encode(new.to_numpy(zero_copy_only=False).tolist())
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, np.asarray(ids, np.int32)])
            self.sizes = np.concatenate([self.sizes, np.asarray(sizes, np.int64)])
        ids, ends = self._gather(at[words.codes])
        return ids, np.concatenate([[0], ends])[words.bounds]

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at some places, and where each word's end."""
        begins, sizes = (np.cumsum(self.sizes) - self.sizes)[places], self.sizes[places]
        ends = np.cumsum(sizes)
        at = np.repeat(begins - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.ids[at], ends

    def _keep(self, places: np.ndarray) -> None:
        self.ids, _ = self._gather(places)
        self.words, self.sizes = self.words.take(pa.array(places)), self.sizes[places]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        for a, b in chunks(joined(batch.column(column))[1], most):
            yield batch.slice(a, b - a)
