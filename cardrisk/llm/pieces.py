"""SentencePiece encoding and decoding over a trie of distinct words.

Text is cut into marked words: a run of space marks and what follows up to the
next one.  No piece of a vocabulary reaches across such a cut, so a word is
segmented the same way wherever it stands, and each batch of texts segments
each distinct word once.

The distinct words are sorted, which lists them as a depth-first walk of their
trie.  Going from one word to the next, the forward scores of their common
prefix stay, and only the rest is scored.  The forward step depends on the
kind of vocabulary:

* unigram: the best sum of piece scores up to each position (Viterbi);
* byte-pair: the last piece of the merged prefix.  A piece may follow another
  only if merging the two side by side leaves both standing, and exactly one
  piece fits at each position.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardrisk.llm.tables import small_batches
from cardrisk.llm.words import WordIds, Words, split_words, text_blocks

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

# Kinds of model and piece in a model file.
_UNIGRAM, _BYTE_PAIR = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)
# Bytes of text encoded at once.
_BLOCK = 1 << 22
# What an unknown character costs below the lowest score.
_UNKNOWN_PENALTY = 10.0


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, data[at:at + size]
            at += size


@dataclass
class Vocabulary:
    """Pieces of a model file with what encoding needs to know of it."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_pair: bool
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    ids: dict[str, int] = field(init=False)

    def __post_init__(self):
        self.ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k in (_NORMAL, _USER)}
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == _BYTE}
        self.unknown = self.kinds.index(_UNKNOWN)
        self.longest = max(map(len, self.ids))
        # Score of a character that no piece covers.
        self.floor = min(self.scores) - _UNKNOWN_PENALTY
        # Whether one piece can follow another, as far as asked; bounded by the vocabulary, not the corpus.
        self.pairs: dict[int, bool] = {}
        self.known = WordIds(self.segment)
        # What each piece says; a character cut into bytes needs its neighbours.
        self.says = [None if k == _UNKNOWN or k == _BYTE and int(p[3:5], 16) > 127 else "" if k == _CONTROL
                     else chr(int(p[3:5], 16)) if k == _BYTE else p for p, k in zip(self.pieces, self.kinds)]
        crossing = [p for p in self.ids if not _WORD.fullmatch(p)]
        if crossing or _USER in self.kinds:
            raise ValueError(f"pieces that reach across words aren't supported: {crossing[:3]}")

    @classmethod
    def read(cls, model: bytes) -> Vocabulary:
        """From the bytes of a ``.model`` file; only the identity normalisation is supported."""
        pieces, scores, kinds, options = [], [], [], {}
        kind_of_model = _UNIGRAM
        for number, value in _fields(model):
            if number == 1:
                own = dict(_fields(value))
                pieces.append(own[1].decode())
                scores.append(struct.unpack("<f", own[2])[0] if 2 in own else 0.0)
                kinds.append(own.get(3, _NORMAL))
            elif number == 2:
                kind_of_model = dict(_fields(value)).get(3, kind_of_model)
            elif number == 3:
                options |= dict(_fields(value))
        if options.get(1, b"identity") != b"identity":
            raise ValueError(f"unsupported normalisation {options[1]}")
        return cls(pieces, scores, kinds, kind_of_model == _BYTE_PAIR,
                   bool(options.get(3, 1)), bool(options.get(4, 1)))

    def marked(self, text: str) -> str:
        """The text with spaces as marks, as the model's options want it."""
        if self.remove_extra_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if self.add_dummy_prefix and text:
            text = " " + text
        return text.replace(" ", MARK)

    def plain(self, marked: str) -> str:
        """Undo `marked`, but for removed spaces."""
        if self.add_dummy_prefix or self.remove_extra_spaces:
            marked = marked.removeprefix(MARK)
        return marked.replace(MARK, " ")

    def _character(self, text: str) -> list[int]:
        """Ids of a character that no piece covers."""
        return [self.bytes[b] for b in text.encode()] if self.bytes else [self.unknown]

    def _stands(self, parts: tuple[str, ...]) -> bool:
        """Whether merging the characters of ``parts`` ends in just these pieces."""
        ids, scores = self.ids, self.scores
        found = [c for part in parts for c in part]
        while len(found) > 1:
            joined = [(scores[ids[pair]], -k) for k in range(len(found) - 1) if (pair := found[k] + found[k + 1]) in ids]
            if not joined:
                break
            k = -max(joined)[1]
            found[k:k + 2] = [found[k] + found[k + 1]]
        return tuple(found) == parts

    @cached_property
    def _whole(self) -> dict[str, int]:
        """Pieces that merging can make."""
        return {p: i for p, i in self.ids.items() if self._stands((p,))}

    @cached_property
    def _sizes(self) -> dict[str, list[int]]:
        """Lengths of the pieces that end in two or three given characters."""
        sizes: dict[str, set[int]] = {}
        for piece in self._whole:
            if len(piece) > 1:
                sizes.setdefault(piece[-3:], {1}).add(len(piece))
        for end, found in sizes.items():
            if end[-2:] in self._whole:
                found.add(2)
        return {end: sorted(found, reverse=True) for end, found in sizes.items()}

    def segment(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Piece ids of all words, one after another, and how many each has; ``words`` are sorted and distinct."""
        walk = self._merged if self.byte_pair else self._best
        ids, counts, before = [], [], ""
        # For each position of the current word: length, id and score of the last piece.
        states = [(0, -1, 0.0)]
        for word in words:
            common = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                common += 1
            del states[common + 1:]
            walk(word, states)
            own, at = [], len(word)
            while at:
                size, piece, _ = states[at]
                if piece >= 0:
                    own.append(piece)
                else:
                    own += reversed(self._character(word[at - size:at]))
                at -= size
            own.reverse()
            ids += own
            counts.append(len(own))
            before = word
        return ids, counts

    def _best(self, word: str, states: list[tuple[int, int, float]]) -> None:
        """Add the states of ``word`` that are missing, by the best sum of scores."""
        for end in range(len(states), len(word) + 1):
            best = (1, -1, states[end - 1][2] + self.floor)
            for size in range(1, min(end, self.longest) + 1):
                piece = self.ids.get(word[end - size:end])
                if piece is not None and (score := states[end - size][2] + self.scores[piece]) > best[2]:
                    best = (size, piece, score)
            states.append(best)

    def _merged(self, word: str, states: list[tuple[int, int, float]]) -> None:
        """Add the states of ``word`` that are missing, by the one piece that merging leaves at the end."""
        whole, sizes, pairs, count = self._whole, self._sizes, self.pairs, len(self.pieces)
        for end in range(len(states), len(word) + 1):
            tail = word[max(end - 3, 0):end]
            for size in sizes.get(tail) or sizes.get(tail[-2:], (1,)):
                start = end - size
                piece = whole.get(word[start:end]) if start >= 0 else None
                if piece is None:
                    continue
                last, before, _ = states[start]
                # The first piece follows none, and a character outside the vocabulary merges with nothing.
                if before < 0:
                    break
                pair = before * count + piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._stands((word[start - last:start], word[start:end]))
                if fits:
                    break
            else:
                size, piece = 1, -1
            states.append((size, piece, 0.0))


_loaded: dict[bytes, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """One per worker process, with what it has learnt about pairs."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Vocabulary.read(model)
    return _loaded[model]


def marked_words(texts: pa.Array, vocabulary: Vocabulary) -> Words:
    """The marked words of all texts; a null text has none."""
    plain = vocabulary.add_dummy_prefix and vocabulary.remove_extra_spaces
    if plain and not pc.any(pc.match_substring(texts, MARK)).as_py():
        words = split_words(texts, spaces_only=True)
        return replace(words, values=pc.binary_join_element_wise(MARK, words.values, ""))
    # A mark in a text counts as a space that is never removed.
    words, bounds = [], [0]
    for text in texts.to_pylist():
        words += _WORD.findall(vocabulary.marked(text or ""))
        bounds.append(len(words))
    coded = pa.array(words, pa.string()).dictionary_encode()
    return Words(coded.indices.to_numpy(), np.array(bounds), coded.dictionary)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Piece ids of each text; a null text has none."""
    ids, bounds = vocabulary.known.of(marked_words(texts, vocabulary))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))


def decode_texts(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Text of each list of piece ids; null stays null."""
    bounds = ids.offsets.to_numpy()
    flat = ids.flatten().to_numpy(zero_copy_only=False).tolist()
    said = list(map(vocabulary.says.__getitem__, flat))
    texts = []
    for k, (a, b) in enumerate(zip((bounds - bounds[0]).tolist(), (bounds[1:] - bounds[0]).tolist())):
        try:
            texts.append(vocabulary.plain("".join(said[a:b])))
        except TypeError:  # a None: bytes of longer characters
            texts.append(decode_ids(flat[a:b], vocabulary))
    found = pa.array(texts, pa.string())
    return pc.if_else(ids.is_valid(), found, None) if ids.null_count else found


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """Text of piece ids; byte pieces join into characters, control pieces say nothing."""
    out, pending = [], bytearray()
    for i in ids:
        kind = vocabulary.kinds[i]
        if kind == _BYTE:
            pending.append(int(vocabulary.pieces[i][3:5], 16))
            continue
        if pending:
            out.append(pending.decode(errors="replace"))
            pending.clear()
        if kind == _UNKNOWN:
            out.append(" ⁇ ")
        elif kind != _CONTROL:
            out.append(vocabulary.pieces[i])
    out.append(pending.decode(errors="replace"))
    return vocabulary.plain("".join(out))


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, column: str, name: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(model)
    for batch in text_blocks(batches, column, _BLOCK):
        yield batch.append_column(name, encode_texts(batch.column(column), vocabulary))


def _decode(batches: Iterator[pa.RecordBatch], model: bytes, column: str, name: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(model)
    for batch in batches:
        yield batch.append_column(name, decode_texts(batch.column(column), vocabulary))


def read_model(path: str) -> bytes:
    """Bytes of a vocabulary file, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, model: bytes, text_column: str = "text", into: str = "piece_ids") -> DataFrame:
    """``df`` with the piece ids of each text in a new column.

    Null and empty texts have no pieces.  ``into`` must not be a column of
    ``df`` yet.  Rows and other columns stay as they are.
    """
    if into in df.columns:
        raise ValueError(f"column {into} is there already")
    small_batches(df.sparkSession)
    return df.mapInArrow(lambda it: _encode(it, model, text_column, into),
                         T.StructType([*df.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, model: bytes, ids_column: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the text of each row's piece ids in a new column; null stays null."""
    if into in df.columns:
        raise ValueError(f"column {into} is there already")
    small_batches(df.sparkSession)
    return df.mapInArrow(lambda it: _decode(it, model, ids_column, into),
                         T.StructType([*df.schema.fields, T.StructField(into, T.StringType())]))
