"""Ranked search for terms over bit-sliced document signatures.

`write_index` keeps, for blocks of documents, a Bloom filter of each document's
terms.  The filters of a block stand side by side and are stored by rows: row r
holds bit r of every document in the block.  Looking a term up means combining
a few rows, whatever the number of documents.  A document's filter also records
which terms it holds several times, so how often a term occurs is known from
above.  Filters never miss a term but sometimes report one too many; summed with
the terms' weights they give an upper bound of every document's score.

`search` scores the documents with the highest bounds exactly.  The lowest of
the best scores found excludes every document whose bound lies under it; all
others are scored exactly too, so the result is what scoring every document
would give.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.columns import joined, longs
from cardrisk.llm.segments import mix
from cardrisk.llm.tables import small_batches, written
from cardrisk.llm.words import Words, split_words, text_blocks

#: A document records a term once more for each of these counts that it reaches.
COUNTS = (1, 2, 3, 5, 9)
# Rows of the filter that a term sets, and rows per recorded term: about three
# in a hundred lookups of absent terms succeed.
_HASHES, _ROWS_PER_TERM = 3, 8.4
# What a term adds to a score approaches its weight times this.
_FULL = 1_000_000
_NO_ID = -(1 << 63)
# Bytes of query text searched at once; more queries are searched part by part.
_QUERY_BYTES = 1 << 24

_INDEX = ("ids array<long>, tags array<long>, sizes array<long>, width int, slices binary, "
          "terms array<string>, holders array<long>")

# Letters, digits and all beyond ASCII make terms; the rest separates them.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_terms(texts: pa.Array) -> Words:
    """Terms of each text, A to Z in lower case; nulls have none."""
    data, bounds = joined(texts)
    folded = pa.py_buffer(data.tobytes().translate(_FOLD))
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.tobytes()), folded))


def _term_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text holds each of its terms: (text, term, count)."""
    kinds = max(len(words.values), 1)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pairs, counts = np.unique(owner * kinds + words.codes, return_counts=True)
    return pairs // kinds, pairs % kinds, counts


def _hashes(terms: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64)


def _places(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """Rows that each term sets in filters of ``width`` rows, one line per hash function."""
    first = mix(hashes + np.uint64(2 * level + 1))
    step = mix(first) | np.uint64(1)
    return np.stack([(first + np.uint64(k) * step) % np.uint64(width) for k in range(_HASHES)]).astype(np.int64)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words = split_terms(batch.column("text"))
        text, term, counts = _term_counts(words)
        hashes = _hashes(words.values.to_pylist())
        held = [counts >= least for least in COUNTS]
        entries = sum(np.bincount(text[h], minlength=batch.num_rows) for h in held)
        # Documents with about equally many terms share a block, so that its width fits them all.
        scale = np.frexp(entries)[1]
        sizes = np.diff(words.bounds)
        terms, holders = words.values.to_pylist(), np.bincount(term, minlength=len(words.values))
        for k in np.unique(scale[entries > 0]):
            members = np.flatnonzero(scale == k)
            column = np.full(batch.num_rows, -1)
            column[members] = np.arange(len(members))
            width = int(entries[members].max() * _ROWS_PER_TERM) + 1
            bits = np.zeros((width, len(members)), bool)
            for level, h in enumerate(held):
                own = h & (column[text] >= 0)
                bits[_places(hashes[term[own]], level, width), column[text[own]]] = True
            rows = pa.array(members)
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column("id").take(rows).to_pylist(), "tags": batch.column("tag").take(rows).to_pylist(),
                "sizes": sizes[members].tolist(), "width": width, "slices": np.packbits(bits, axis=1).tobytes(),
                "terms": terms, "holders": holders.tolist()}], _INDEX_TYPES)
            terms, holders = [], holders[:0]  # once for all blocks of these texts


_INDEX_TYPES = pa.schema([
    ("ids", pa.list_(pa.int64())), ("tags", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("width", pa.int32()), ("slices", pa.binary()), ("terms", pa.list_(pa.string())), ("holders", pa.list_(pa.int64()))])


def _keyed(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    return df.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_NO_ID)).alias("id"),
                     F.xxhash64(text).alias("tag"), text.alias("text"))


def write_index(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the signatures of all documents to the shared folder and return them.

    One row per block of documents: their ids, text checksums and numbers of
    terms, the filter rows, and (on one block of those made together) the
    number of documents that hold each term.  Texts without terms are left out.
    """
    small_batches(df.sparkSession, 1 << 24)
    return written(_keyed(df, id_column, text_column).mapInArrow(_index_rows, _INDEX), "term-signatures")


@dataclass
class _Queries:
    """Query texts as weighted terms, and the corpus figures that scores depend on."""

    ids: list[int]
    terms: list[str]
    hashes: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]  # of each query: terms, and their weights times repeats
    documents: int
    total: int

    def length_factor(self, sizes: np.ndarray) -> np.ndarray:
        return 75 + 25 * sizes * self.documents // self.total


def _share(counts, factor: np.ndarray) -> np.ndarray:
    """What a term that occurs ``counts`` times adds, for a weight of one."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * factor)


def _bounds(queries: _Queries, width: int, slices: bytes, sizes: np.ndarray) -> np.ndarray:
    """Upper bound of every document's score, one line per query.

    All figures are whole numbers below 2**53, so doubles hold them exactly.
    """
    rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
    factor = queries.length_factor(sizes)
    out = np.zeros((len(queries.parts), len(sizes)))
    reached = 0
    for level in range(len(COUNTS)):
        held = np.bitwise_and.reduce(rows[_places(queries.hashes, level, width)], axis=0)
        held = np.unpackbits(held, axis=1, count=len(sizes))
        last = level + 1 == len(COUNTS)
        share = np.full(len(sizes), _FULL) if last else _share(COUNTS[level + 1] - 1, factor)
        for line, (terms, weights) in zip(out, queries.parts):
            line += (share - reached) * (weights @ held[terms])
        reached = share
    return out


def _blocks(queries: _Queries, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for k in range(batch.num_rows):
            ids, tags, sizes = (longs(batch.column(c)[k].values) for c in ("ids", "tags", "sizes"))
            yield ids, tags, _bounds(queries, batch.column("width")[k].as_py(), batch.column("slices")[k].as_py(), sizes)


_CANDIDATE = "query int, id long, tag long, bound double"


def _candidates(query, ids, tags, bounds) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int32()), pa.array(ids), pa.array(tags), pa.array(bounds)],
        names=["query", "id", "tag", "bound"])


def _highest(batches: Iterator[pa.RecordBatch], queries: _Queries, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` documents of this task with the highest bounds for each query."""
    n = len(queries.parts)
    best = [np.zeros((n, 0)), np.zeros((n, 0), np.int64), np.zeros((n, 0), np.int64)]
    for ids, tags, bounds in _blocks(queries, batches):
        every = [np.concatenate([a, np.broadcast_to(b, (n, len(ids)))], axis=1)
                 for a, b in zip(best, (bounds, ids, tags))]
        top = np.argpartition(-every[0], min(k, every[0].shape[1]) - 1, axis=1)[:, :k]
        best = [np.take_along_axis(x, top, axis=1) for x in every]
    query, at = np.nonzero(best[0] > 0)
    yield _candidates(query, best[1][query, at], best[2][query, at], best[0][query, at])


def _reaching(batches: Iterator[pa.RecordBatch], queries: _Queries, least: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every document whose bound reaches the ``least`` score of the query."""
    for ids, tags, bounds in _blocks(queries, batches):
        query, at = np.nonzero(bounds >= least[:, None])
        yield _candidates(query, ids[at], tags[at], bounds[query, at])


def _score(batches: Iterator[pa.RecordBatch], queries: _Queries, k: int) -> Iterator[pa.RecordBatch]:
    """Exact scores of whole texts for the queries listed with each; the ``k`` best of a batch are enough."""
    known = pa.array(queries.terms, pa.string())
    for batch in text_blocks(batches, "text"):
        words = split_terms(batch.column("text"))
        factor = queries.length_factor(np.diff(words.bounds))
        text, term, counts = _term_counts(words)
        term = pc.index_in(words.values, value_set=known).fill_null(-1).to_numpy()[term]
        text, term, counts = text[term >= 0], term[term >= 0], counts[term >= 0]
        shares, starts = _share(counts, factor[text]), np.searchsorted(text, np.arange(batch.num_rows + 1))
        found: list[tuple[int, int, int]] = []
        ids, held = longs(batch.column("id")), np.zeros(len(known), np.int64)
        for row, wanted in enumerate(batch.column("queries").to_pylist()):
            own = slice(starts[row], starts[row + 1])
            held[term[own]] = shares[own]
            found += [(q, int(queries.parts[q][1] @ held[queries.parts[q][0]]), ids[row]) for q in wanted]
            held[term[own]] = 0
        query, scores, ids = np.array(found, np.int64).reshape(-1, 3).T
        order = np.lexsort((ids, -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[place < k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query[best], pa.int32()), pa.array(ids[best]), pa.array(scores[best])],
            names=["query", "id", "score"])


def _query_terms(items: pa.Table) -> tuple[Words, list[int]]:
    texts = items.column("text").combine_chunks()
    return split_terms(texts), longs(items.column("id").combine_chunks()).tolist()


def _counted(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """Of the index, the numbers of documents that hold the given terms."""
    known = pa.array(terms, pa.string())
    for batch in batches:
        at = pc.index_in(batch.column("terms").flatten(), value_set=known)
        real = at.is_valid()
        yield pa.RecordBatch.from_arrays(
            [at.filter(real), batch.column("holders").flatten().filter(real)], names=["term", "holders"])


def _weighed(index: DataFrame, items: pa.Table) -> _Queries | None:
    """The queries with the weights that their terms have in this corpus; None if nothing can be found."""
    figures = index.agg(F.sum(F.size("sizes")).alias("n"),
                        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total")).first()
    words, ids = _query_terms(items)
    if not figures["n"] or not len(words.values):
        return None
    terms = words.values.to_pylist()
    counts = dict(index.select("terms", "holders").mapInArrow(lambda it: _counted(it, terms), "term int, holders long")
                  .groupBy("term").agg(F.sum("holders")).collect())  # one row per query term at most
    weights = np.array([math.floor(1000 * math.log((2 * figures["n"] + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(terms))])
    query, term, repeats = _term_counts(words)
    cuts = np.searchsorted(query, np.arange(len(ids) + 1))
    parts = [(term[a:b], weights[term[a:b]] * repeats[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return _Queries(ids, terms, _hashes(terms), parts, figures["n"], figures["total"])


def _exact(documents: DataFrame, candidates: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """Scores above 0 of the candidate documents that can be among the ``k`` best: (query, id, score)."""
    wanted = candidates.groupBy("id", "tag").agg(F.collect_set("query").alias("queries"))
    return (documents.join(written(wanted, "search-candidates"), ["id", "tag"]).select("id", "text", "queries")
            .mapInArrow(lambda it: _score(it, queries, k), "query int, id long, score long").where("score > 0"))


def _first(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(index: DataFrame, documents: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    queries = _weighed(index, items)
    if queries is None:
        return None
    blocks = index.select("ids", "tags", "sizes", "width", "slices")
    likely = blocks.mapInArrow(lambda it: _highest(it, queries, k), _CANDIDATE)
    order = Window.partitionBy("query").orderBy(F.col("bound").desc(), "id", "tag")
    likely = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    # With k exact scores at hand, the lowest of them is what any other document must reach.
    least = np.ones(len(queries.parts))
    for query, score in (_first(_exact(documents, likely, queries, k), k).where(F.col("rank") == k)
                         .select("query", "score").collect()):  # one row per query at most
        least[query] = score
    rest = blocks.mapInArrow(lambda it: _reaching(it, queries, least), _CANDIDATE)
    names = documents.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    no_id = lambda name: F.nullif(F.col(name), F.lit(_NO_ID))
    return _first(_exact(documents, rest, queries, k), k).join(F.broadcast(names), "query").select(
        no_id("item_id").alias("item_id"), "rank", no_id("id").alias("id"), "score")


def search(index: DataFrame, df: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id",
           text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: (item_id, rank, id, score).

    ``index`` comes from `write_index` over the same documents.  Scores are
    above 0; equal ones go by id, a null id first.  Every row of ``df`` is a
    document, repeated ones too.  Items with equal id and text count once; an
    item without terms, or an empty table, gives no rows.  Other columns take
    no part.
    """
    spark = df.sparkSession
    small_batches(spark, 1 << 24)
    documents = _keyed(df, id_column, text_column)
    asked = _keyed(items, item_column, item_text_column).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // _QUERY_BYTES + 1
    found = spark.createDataFrame([], "item_id long, rank int, id long, score long")
    for part in range(parts):
        some = _search(index, documents, asked.where(F.pmod("tag", F.lit(parts)) == part).toArrow(), k)
        if some is not None:
            found = found.unionAll(some)
    return found
