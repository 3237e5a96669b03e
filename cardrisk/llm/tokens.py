"""Token ids of a corpus as compressed binary shards.

Documents are dealt to ranges in the order of their ids, and each range is cut
into shards of bounded size.  A shard's token ids are compressed by Re-Pair
(see `grammar`) and stored as one row of bytes with the documents' lengths.  A
shard is a little-endian byte string::

    8 bytes   magic ``TOKPAIR1``
    4 x int64 documents, symbols, rules, base
    int64     id of each document, then its number of tokens
    int32     left and right side of each rule
    int64     expanded length of each rule
    int32     compressed sequence

A task tokenises each distinct word once, as long as it meets it again in time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardrisk.llm.columns import longs
from cardrisk.llm.grammar import Grammar, compress
from cardrisk.llm.tables import small_batches
from cardrisk.llm.words import WordIds, split_words, text_blocks

MAGIC = b"TOKPAIR1"
# ``before``: tokens in earlier shards of the same range.
_SHARD = "range int, before long, n_tokens long, bytes binary"
# Null ids come first, as Spark sorts them.
_NO_ID = -(1 << 63)

# Bytes of text in a shard.
_BLOCK = 1 << 22
# Words that the tokenizer takes as one text, and texts handed to it at once.
_WORDS, _TEXTS = 100, 100
# Words whose ids a worker keeps at most.
_KEPT = 1_000_000

_loaded: dict[str, tuple[Tokenizer, WordIds]] = {}


def word_ids(tokenizer: Tokenizer) -> WordIds:
    """Token ids of words; no token of ``tokenizer`` may reach across white space."""
    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, begins, counts = [], [], []
        texts = [" ".join(words[at:at + _WORDS]) for at in range(0, len(words), _WORDS)]
        for at in range(0, len(texts), _TEXTS):
            for text in tokenizer.encode_batch(texts[at:at + _TEXTS], add_special_tokens=False):
                own = text.ids
                ids.append(np.array(own, np.int32))
                begins.append(np.fromiter(chain.from_iterable(text.offsets), np.int32, 2 * len(own))[::2])
                counts.append(len(own))
        # A token belongs to the word in which its characters begin.
        texts_at = np.cumsum([0] + [len(text) + 1 for text in texts])[:-1]
        words_at = np.cumsum([0] + [len(word) + 1 for word in words])[:-1]
        begin = np.concatenate(begins) + np.repeat(texts_at, counts)
        return np.concatenate(ids), np.bincount(np.searchsorted(words_at, begin, side="right") - 1, minlength=len(words))

    return WordIds(encode, _KEPT)


def _tokenizer(definition: str) -> tuple[Tokenizer, WordIds]:
    """One per worker process, with the words that it has met."""
    if definition not in _loaded:
        _loaded.clear()
        # A task has one core; each thread of the library would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        _loaded[definition] = tokenizer, word_ids(tokenizer)
    return _loaded[definition]


def token_ids(texts: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts and where each text's begin."""
    return known.of(split_words(texts))


def pack(ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, base: int) -> bytes:
    """One shard: documents with their numbers of tokens, all tokens compressed."""
    g = compress(tokens, base)
    head = np.array([len(ids), len(g.sequence), len(g.left), base], "<i8")
    parts = [(head, "<i8"), (ids, "<i8"), (sizes, "<i8"), (g.left, "<i4"), (g.right, "<i4"), (g.sizes, "<i8"),
             (g.sequence, "<i4")]
    return MAGIC + b"".join(x.astype(kind).tobytes() for x, kind in parts)


def unpack(shard: bytes) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Document ids, their numbers of tokens, and the grammar that holds the tokens."""
    if shard[:8] != MAGIC:
        raise ValueError("not a shard of token ids")
    documents, symbols, rules, base = np.frombuffer(shard, "<i8", 4, 8).tolist()
    at, parts = 40, []
    for kind, count in (("<i8", documents), ("<i8", documents), ("<i4", rules), ("<i4", rules), ("<i8", rules),
                        ("<i4", symbols)):
        parts.append(np.frombuffer(shard, kind, count, at))
        at += parts[-1].nbytes
    return parts[0], parts[1], Grammar(base, *parts[2:])


def _shards(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """One shard per block of texts; rows come ordered by range and id."""
    tokenizer, known = _tokenizer(definition)
    base = max(tokenizer.get_vocab_size(), end_id + 1)
    current, before = None, 0
    for batch in text_blocks(batches, "text", _BLOCK):
        ranges = longs(batch.column("range"))
        tokens, bounds = token_ids(batch.column("text"), known)
        ids = longs(batch.column("id"), _NO_ID)
        cuts = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = np.insert(tokens[bounds[a]:bounds[b]], bounds[a + 1:b + 1] - bounds[a], end_id)
            packed = pack(ids[a:b], np.diff(bounds[a:b + 1]) + 1, own, base)
            if ranges[a] != current:
                current, before = int(ranges[a]), 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()), pa.array([before], pa.int64()), pa.array([len(own)], pa.int64()),
                 pa.array([packed], pa.binary())], names=["range", "before", "n_tokens", "bytes"])
            before += len(own)
        # Workers outlive their tasks, so memory that is no longer used goes back after each block.
        del tokens, bounds, own, packed
        pa.default_memory_pool().release_unused()


def write_tokens(df: DataFrame, path: str, definition: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", ranges: int | None = None) -> None:
    """Write the token ids of all texts to ``path``, in the order of their ids.

    ``definition`` is a tokenizer's JSON.  Every text is followed by
    ``end_id``, so null and empty texts have one token.  Null ids come first;
    rows with equal ids all stay, in the order of their texts.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    edges = rows.stat.approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)
    edges = F.array(*[F.lit(int(e)) for e in edges]).cast("array<bigint>")
    # An id that fills several ranges is spread over them.
    first = F.size(F.filter(edges, lambda e: e < F.col("id")))
    last = F.size(F.filter(edges, lambda e: e <= F.col("id")))
    dealt = rows.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(
        first + F.pmod(F.hash("text"), last - first + 1)).cast("int"))
    small_batches(df.sparkSession)
    (dealt.repartition(ranges, "range").sortWithinPartitions("range", "id", "text")
     .mapInArrow(lambda it: _shards(it, definition, end_id), _SHARD).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, shard in zip(batch.column("start").to_pylist(), batch.column("bytes")):
            ids, sizes, grammar = unpack(shard.as_buffer())
            tokens = grammar.expand(grammar.sequence).astype("<i4", copy=False)
            ends = np.cumsum(sizes)
            bounds = np.concatenate([[0], ends * 4])
            values = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == _NO_ID), pa.array(start + ends - sizes), pa.array(sizes),
                 values.cast(pa.binary())], names=["id", "start", "n_tokens", "tokens"])
            del tokens, values
            pa.default_memory_pool().release_unused()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a corpus that `write_tokens` wrote: (id, start, n_tokens, tokens).

    ``start`` counts the tokens of all documents before; ``tokens`` holds
    little-endian 32-bit integers.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    # One small row for each range; the shards themselves stay where they are read.
    order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = shards.groupBy("range").agg(F.sum("n_tokens").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))
    return shards.join(F.broadcast(ranges), "range").select((F.col("first") + F.col("before")).alias("start"), "bytes").mapInArrow(
        _documents, "id long, start long, n_tokens long, tokens binary")
