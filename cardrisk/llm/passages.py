"""Removal of every copy of passages that occur more than once in a corpus.

A word is removed if it is covered by ``width`` consecutive words that also
start anywhere else, in another document or in the same one.  Everything is
judged on the input texts.

The repeats are found by relative Lempel-Ziv parsing.  Texts are read as a
sequence of factors, each the longest string from there on that a reference
block also holds elsewhere.  A factor of ``width`` words is a repeat.  A
shorter one matters only together with its neighbour, because a window that
holds a whole factor and the word after it stands nowhere else; the few
windows across the boundary of two factors are looked up one by one.

A text is parsed only against blocks that can hold a factor that long.  Every
window has an anchor: the leftmost of its ``GRAM``-word grams with the
smallest hash, which equal windows share.  Texts are cut where the anchor
changes; a piece whose anchor occurs once holds no repeat, and the others meet
in the block that their anchor belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.columns import longs
from cardrisk.llm.segments import RangeHash, mix, sliding_min
from cardrisk.llm.tables import small_batches, written
from cardrisk.llm.words import Words, split_words, text_blocks

GRAM = 12
_POSITION = np.uint64((1 << 31) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so no information is lost in products
_PLACE = np.dtype([("id", "<i8"), ("tag", "<i4"), ("start", "<i4")])
_NO_ID = -(1 << 63)

# A distinct piece of text within a batch: where it stands first, and its other places.
_PIECES = "anchor long, content long, size int, copies int, id long, tag int, start int, others binary"
_TEXTS = "route long, anchor long, content long, begin int, copies int, text string"
_SPANS = "anchor long, content long, begin int, length int"
_FOUND = "id long, tag int, start int, length int"

_KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _batch(schema: str, *columns) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, _KINDS[t]) for c, (_, t) in zip(columns, fields)],
        names=[n for n, _ in fields])


def _heads(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first`` to ``first + size - 1`` of each pair, one after another."""
    ends = np.cumsum(size)
    return np.repeat(first - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def _hashed(words: Words) -> np.ndarray:
    """A hash for each word of all texts."""
    return np.array([xxhash.xxh64_intdigest(w) for w in words.values.to_pylist()], np.uint64)[words.codes]


def pieces(hashes: np.ndarray, bounds: np.ndarray, width: int):
    """Runs of windows with one anchor: (text, first window, last window, anchor, content hash)."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(np.arange(len(hashes)) + width <= bounds[text + 1])
    if not len(start):
        return (start,) * 3 + (start.astype(np.uint64),) * 2
    n = len(hashes) - GRAM + 1
    gram = hashes[:n].copy()
    for k in range(1, GRAM):
        gram = gram * _STEP + hashes[k:k + n]
    gram = mix(gram)
    packed = (gram & ~_POSITION) | np.arange(n, dtype=np.uint64)
    anchor = (sliding_min(packed, width - GRAM + 1) & _POSITION).astype(np.int64)[start]
    head = np.flatnonzero(_heads(anchor, text[start]))
    first, last = start[head], start[np.append(head[1:], len(start)) - 1]
    # RangeHash sums values that cover eight places each; here each covers one.
    content = RangeHash(hashes)(first, last + width + 7)
    return text[first], first, last, gram[anchor[head]], content


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Distinct pieces of each batch of documents, with all their places."""
    for batch in text_blocks(batches, "text", 1 << 22):
        words = split_words(batch.column("text"))
        text, first, last, anchor, content = pieces(_hashed(words), words.bounds, width)
        order = np.lexsort((content, anchor))
        text, first, last, anchor, content = (x[order] for x in (text, first, last, anchor, content))
        places = np.empty(len(text), _PLACE)
        places["id"], places["tag"] = longs(batch.column("id"))[text], longs(batch.column("tag"))[text]
        places["start"] = first - words.bounds[text]
        head = np.flatnonzero(_heads(anchor, content))
        copies = np.diff(np.append(head, len(text)))
        others = [places[a + 1:a + n].tobytes() if n > 1 else None for a, n in zip(head.tolist(), copies.tolist())]
        yield _batch(_PIECES, anchor[head].view(np.int64), content[head].view(np.int64), (last - first)[head] + width,
                     copies, places["id"][head], places["tag"][head], places["start"][head], others)


def _listed(words: Words, at: np.ndarray, size: np.ndarray) -> pa.Array:
    """Runs of words as texts, with one space between words."""
    bounds = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
    run = words.values.take(pa.array(words.codes[_ranges(at, size)]))
    return pc.binary_join(pa.ListArray.from_arrays(bounds, run), " ")


def _read_pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Texts of the pieces wanted from each document; crowded ones window by window."""
    for batch in text_blocks(batches, "text", 1 << 22):
        words = split_words(batch.column("text"))
        wanted = batch.column("wanted")
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(wanted).to_numpy())
        anchor, content, start, size, copies, crowded = (longs(c) for c in wanted.flatten().flatten())
        windows = np.where(crowded > 0, size - width + 1, 1)
        k = np.repeat(np.arange(len(row)), windows)
        begin = _ranges(np.zeros(len(row), np.int64), windows)
        at, length = (words.bounds[row] + start)[k] + begin, np.where(crowded > 0, width, size)[k]
        route = anchor[k]
        alone = np.flatnonzero(crowded[k])
        if len(alone):
            route[alone] = RangeHash(_hashed(words))(at[alone], at[alone] + width + 7).view(np.int64)
        yield _batch(_TEXTS, route, anchor[k], content[k], begin, copies[k], _listed(words, at, length))


class Reference:
    """A block of texts, indexed so that the longest other occurrence from any place on can be found.

    Suffixes are sorted by doubling the compared length; the ranks of each
    length are kept and tell how far two suffixes agree.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, longest: int):
        # Every text ends in a symbol of its own, so no match runs past it.
        n, texts = len(codes) + len(bounds) - 1, len(bounds) - 1
        self.bounds = bounds + np.arange(texts + 1)
        rank = np.empty(n, np.int64)
        ends = self.bounds[1:] - 1
        inner = np.ones(n, bool)
        inner[ends] = False
        rank[inner], rank[ends] = codes + texts, np.arange(texts)
        self.ranks, depth = [rank], 1
        while depth <= longest:
            after = np.concatenate([rank[depth:], np.zeros(min(depth, n), np.int64)])[:n]
            key = rank * (n + texts + int(codes.max(initial=0)) + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(_heads(key[order])) - 1
            self.ranks.append(rank)
            depth *= 2
        self.order = order
        self.place = np.empty(n, np.int64)
        self.place[order] = np.arange(n)

    def _agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the suffixes at ``a`` and ``b`` have in common."""
        out = np.zeros(len(a), np.int64)
        last = len(self.place) - 1
        for k in range(len(self.ranks) - 1, -1, -1):
            same = self.ranks[k][np.minimum(a + out, last)] == self.ranks[k][np.minimum(b + out, last)]
            out += same.astype(np.int64) << k
        return out

    def longest(self, at: np.ndarray) -> np.ndarray:
        """Length of the longest string from ``at`` on that also starts elsewhere."""
        place, last = self.place[at], len(self.order) - 1
        before = np.where(place > 0, self._agree(at, self.order[np.maximum(place - 1, 0)]), 0)
        after = np.where(place < last, self._agree(at, self.order[np.minimum(place + 1, last)]), 0)
        return np.maximum(before, after)


def factors(reference: Reference, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors of some of the block's texts, all texts taking their steps together.

    Returns (text, start, end) in order; a word that stands nowhere else is a
    factor without length.
    """
    out = [(texts[:0], texts[:0], texts[:0])]
    at, ends = reference.bounds[texts], reference.bounds[texts + 1] - 1
    while len(texts):
        end = at + reference.longest(at)
        out.append((texts, at, end))
        at = np.maximum(end, at + 1)
        going = at < ends
        texts, at, ends = texts[going], at[going], ends[going]
    text, start, end = (np.concatenate(x) for x in zip(*out))
    order = np.argsort(start)
    return text[order], start[order], end[order]


def repeated_windows(reference: Reference, texts: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``texts`` that also stand elsewhere in the block."""
    text, start, end = factors(reference, texts)
    long = end - start >= width
    found = _ranges(start[long], (end - start - width + 1)[long])
    # Windows that begin after one factor's start and end within the next factor.
    joint = np.flatnonzero((text[1:] == text[:-1]) & (end[:-1] == start[1:]))
    first = np.maximum(start[joint] + 1, end[joint] - width + 1)
    last = np.minimum(end[joint] - 1, end[joint + 1] - width)
    across = _ranges(first[last >= first], (last - first + 1)[last >= first])
    return np.sort(np.concatenate([found, across[reference.longest(across) >= width]]))


def _parse_block(rows: pa.Table, width: int) -> pa.RecordBatch:
    words = split_words(rows.column("text").combine_chunks(), spaces_only=True)
    anchor, content, begin, copies = (longs(rows.column(c).combine_chunks()) for c in (
        "anchor", "content", "begin", "copies"))
    # A piece with several places stands twice in the block, so that it finds itself.
    again = np.flatnonzero(copies > 1)
    sizes = np.diff(words.bounds)
    codes = np.concatenate([words.codes, words.codes[_ranges(words.bounds[again], sizes[again])]])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([sizes, sizes[again]]))])
    reference = Reference(codes, bounds, int(sizes.max()))
    start = repeated_windows(reference, np.arange(len(sizes)), width)
    text = np.searchsorted(reference.bounds, start, side="right") - 1
    head = np.flatnonzero(_heads(text, start - np.arange(len(start))))
    length = np.diff(np.append(head, len(start))) + width - 1
    text, start = text[head], start[head]
    return _batch(_SPANS, anchor[text], content[text], begin[text] + start - reference.bounds[text], length)


def _parse(batches: Iterator[pa.RecordBatch], width: int, block: int) -> Iterator[pa.RecordBatch]:
    """Parse pieces in blocks of about ``block`` words; rows come ordered by route, and a route stays in one block.

    A route with more rows than a block holds has one window in all of them,
    so any two of its rows show that it repeats.
    """
    held: list[pa.RecordBatch] = []
    words = 0
    for batch in batches:
        held.append(batch)
        words += pc.sum(pc.count_substring(batch.column("text"), " ")).as_py() or 0
        if words < block:
            continue
        rows = pa.Table.from_batches(held)
        route = longs(rows.column("route").combine_chunks())
        cut = int(np.flatnonzero(_heads(route))[-1]) or len(route) - 2
        if cut > 0:
            yield _parse_block(rows.slice(0, cut), width)
        held = rows.slice(cut).combine_chunks().to_batches()
        words = pc.sum(pc.count_substring(held[0].column("text"), " ")).as_py()
    if held and sum(b.num_rows for b in held):
        yield _parse_block(pa.Table.from_batches(held), width)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of a distinct piece at each of its places."""
    for batch in batches:
        others = [np.frombuffer(o or b"", _PLACE) for o in batch.column("others").to_pylist()]
        row = np.repeat(np.arange(len(others)), [len(o) for o in others])
        other = np.concatenate([*others, np.empty(0, _PLACE)])
        begin, length = longs(batch.column("begin")), longs(batch.column("length"))
        columns = [np.concatenate([longs(batch.column(c)), other[c]]) for c in ("id", "tag", "start")]
        every = np.concatenate([np.arange(len(others)), row])
        yield _batch(_FOUND, columns[0], columns[1], columns[2] + begin[every], length[every])


def repeated_passages(documents: DataFrame, width: int = 35, crowd: int = 5000, block: int = 1 << 18) -> DataFrame:
    """Word spans that occur more than once: (id, tag, start, length), possibly overlapping.

    ``documents`` has (id long, tag int, text string).  ``crowd``: distinct
    pieces with one anchor, beyond which they are compared window by window.
    ``block``: words of a reference block, which takes such a crowd at least.
    """
    block = max(block, 2 * width * crowd)
    cut = documents.mapInArrow(lambda it: _cut(it, width), _PIECES).repartition("anchor")
    same = Window.partitionBy("anchor", "content").orderBy("id", "tag", "start")
    whole = Window.partitionBy("anchor")
    found = (cut.withColumn("first", (F.row_number().over(same) == 1).cast("int"))
             .withColumn("contents", F.sum("first").over(whole)).withColumn("all", F.sum("copies").over(whole))
             .where("all > 1"))
    found = written(found, "repeated-anchors")

    copies = (found.groupBy("anchor", "content").agg(F.sum("copies").alias("copies")))
    wanted = (found.where("first = 1").drop("copies").join(copies, ["anchor", "content"])
              .groupBy("id", "tag").agg(F.collect_list(F.struct(
                  "anchor", "content", "start", "size", F.least("copies", F.lit(2)).alias("copies"),
                  (F.col("contents") > crowd).cast("int").alias("crowded"))).alias("wanted")))
    texts = (documents.dropDuplicates(["id", "tag"]).join(wanted, ["id", "tag"]).select("text", "wanted")
             .mapInArrow(lambda it: _read_pieces(it, width), _TEXTS))
    spans = (texts.repartition("route").sortWithinPartitions("route")
             .mapInArrow(lambda it: _parse(it, width, block), _SPANS))
    return (found.join(written(spans, "repeated-spans"), ["anchor", "content"])
            .select("id", "tag", "start", "others", "begin", "length").mapInArrow(_placed, _FOUND))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number of words, of removed ones, and the words that stay."""
    for batch in text_blocks(batches, "_text", 1 << 22):
        words = split_words(batch.column("_text"))
        spans = batch.column("_spans")
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).fill_null(0).to_numpy())
        start, length = (longs(c) for c in spans.flatten().flatten())
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, words.bounds[row] + start, 1)
        np.add.at(change, words.bounds[row] + start + length, -1)
        stays = np.cumsum(change[:-1]) == 0
        before = np.concatenate([[0], np.cumsum(stays)])[words.bounds]
        left = Words(words.codes[stays], before, words.values)
        rest = [c for c in batch.schema.names if c not in ("_text", "_spans")]
        n = np.diff(words.bounds)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in rest]
            + [pa.array(n), pa.array(n - np.diff(before)), _listed(left, before[:-1], np.diff(before))],
            names=[*rest, "n_words", "n_removed", "kept"])


def remove_passages(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 35, crowd: int = 5000, block: int = 1 << 18) -> DataFrame:
    """Every document without the passages that occur more than once.

    Words are separated by ASCII white space.  Returns one row per row of
    ``df``: ``document`` (a struct of its columns but the text), ``n_words``,
    ``n_removed`` and ``kept`` (the remaining words, one space between them).
    A null text has no words.  Every row is a document, so a repeated row
    repeats all of the other one's windows.
    """
    small_batches(df.sparkSession)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text_column]).alias("document"),
        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_NO_ID)).alias("id"), F.hash(text).alias("tag"),
        text.alias("text"))
    spans = (repeated_passages(keyed.select("id", "tag", "text"), width, crowd, block)
             .groupBy("id", "tag").agg(F.collect_set(F.struct("start", "length")).alias("_spans")))
    rows = keyed.join(spans, ["id", "tag"], "left").select("document", F.col("text").alias("_text"), "_spans")
    kinds = rows.select("document").schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept", "string")):
        kinds = kinds.add(name, kind)
    return rows.mapInArrow(_keep, kinds)
