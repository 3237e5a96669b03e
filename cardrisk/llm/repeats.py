"""Removal of passages that already occur earlier in a corpus.

A byte is removed if it is covered by a string of ``width`` bytes that also
starts earlier: in a document with a smaller id, or further ahead in the
same one.  Matches never cross documents, overlapping repeats count, and
everything is judged on the input texts.

How the work is spread:

1. Tasks cut their documents into content-defined segments (`segments`) and
   settle among themselves what they can.  At most one row for each distinct
   anchor leaves a batch for the shuffle, so frequent passages stay small.
2. One shuffle by anchor finds segments that are copied whole (settled) and
   segments whose anchor also stands in other surroundings (*open*).
3. Open segments go, with their bytes, to shards by anchor.  Each shard sorts
   all their suffixes and takes the common prefixes of neighbours; runs that
   share ``width`` bytes are equal windows, of which the earliest stays.
4. An anchor with very many open segments is dealt over several shards.
   These write the distinct windows they hold, as sorted runs, which are
   merged by binary search to find the earliest owner across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.columns import chunks, joined, longs
from cardrisk.llm.segments import RangeHash, mix, octets, segments
from cardrisk.llm.suffixes import common_prefixes, suffix_array
from cardrisk.llm.tables import written

# Bytes hashed together; small enough for the arrays to stay in the cache.
_CHUNK = 1 << 17
# Bytes of open segments sorted together.
_SHARD = 1 << 20

_WHOLE, _OPEN, _SEEN = 0, 1, 2
_LOCAL = "kind int, anchor long, content long, id long, tag int, start int, size int, mixed boolean"
_RESOLVED = "id long, tag int, start int, size int, anchor long, slice int, run binary"

# A window of a shard's run: its hash and where it stands first.  Runs are cut
# by the top bits of the hash, so that one anchor's merge spreads over tasks.
_WINDOW = np.dtype([("hash", "<u8"), ("id", "<i8"), ("tag", "<i4"), ("start", "<i4")])
_SLICE_BITS = 6


def _runs(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    head = np.ones(len(columns[0]), bool)
    head[1:] = False
    for c in columns:
        head[1:] |= c[1:] != c[:-1]
    return head


def _spans(ids, tags, starts, ends, width):
    """Join windows ``starts`` to ``ends`` that follow on one another into byte spans."""
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts, ends = ids[order], tags[order], starts[order], ends[order]
    head = _runs(ids, tags)
    head[1:] |= starts[1:] > ends[:-1] + 1
    first = np.flatnonzero(head)
    last = np.append(first[1:], len(ids)) - 1 if len(first) else first
    return ids[first], tags[first], starts[first], ends[last] + width - starts[first]


def _local_segments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = joined(batch.column("text"))
        ids, tags = longs(batch.column("id")), longs(batch.column("tag"))
        parts = []
        for a, b in chunks(bounds, _CHUNK):
            text, start, end, anchor, content = segments(
                data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], width)
            begin = bounds[a + text] - bounds[a]
            parts.append((a + text, start - begin, end - begin, anchor.view(np.int64), content.view(np.int64)))
        if not parts:
            continue
        row, start, end, anchor, content = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, tags[row], ids[row], content, anchor))
        row, start, end, anchor, content = (x[order] for x in (row, start, end, anchor, content))
        own, tag = ids[row], tags[row]
        new_anchor = _runs(anchor)
        new_content = new_anchor | _runs(content)
        first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
        # A repeated row of the table is the same document, not an earlier one.
        seen = (own != own[first]) | (tag != tag[first]) | (start != start[first])
        contents = np.add.reduceat(new_content, np.flatnonzero(new_anchor)) if len(row) else np.zeros(0, int)
        mixed = contents[np.cumsum(new_anchor) - 1] > 1 if len(row) else seen
        kind = np.where(seen, _SEEN, np.where(new_anchor, _WHOLE, _OPEN))
        keep = new_content & ~seen
        s_id, s_tag, s_start, s_size = _spans(own[seen], tag[seen], start[seen], end[seen], width)
        none = np.zeros(len(s_id), np.int64)
        columns = [np.concatenate(x) for x in (
            (kind[keep], none + _SEEN), (anchor[keep], none), (content[keep], none), (own[keep], s_id),
            (tag[keep], s_tag), (start[keep], s_start), ((end - start)[keep] + width, s_size),
            (mixed[keep], none > 0))]
        yield _batch(columns, _LOCAL)


def _batch(columns, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c if t == "binary" else c.astype(kinds[t].to_pandas_dtype(), copy=False), kinds[t])
         for c, (_, t) in zip(columns, fields)],
        names=[name for name, _ in fields])


def _span_batch(ids, tags, starts, sizes) -> pa.RecordBatch:
    none = np.zeros(len(ids), np.int64)
    return _batch([ids, tags, starts, sizes, none, none - 1, [None] * len(ids)], _RESOLVED)


def _run_batch(anchors: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Windows as sorted runs, one row for each anchor and slice."""
    order = np.lexsort((windows["hash"], anchors))
    anchors, windows = anchors[order], windows[order]
    slices = (windows["hash"] >> np.uint64(64 - _SLICE_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.append(_runs(anchors, slices), True))
    first, none = cuts[:-1], np.zeros(len(cuts) - 1, np.int64)
    return _batch([none, none, none, none, anchors[first], slices[first],
                   [windows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]], _RESOLVED)


def _earliest(place: np.ndarray, head: np.ndarray) -> np.ndarray:
    """The smallest ``place`` of each run that starts at a True of ``head``, for every member."""
    return np.minimum.reduceat(place, np.flatnonzero(head))[np.cumsum(head) - 1]


def _resolve(group: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """Windows of open segments that also start earlier in the same shard."""
    data, bounds = joined(group.column("bytes").combine_chunks())
    ids, tags, starts, anchors, shards = (
        longs(group.column(c).combine_chunks()) for c in ("id", "tag", "start", "anchor", "shard"))
    order, rank = suffix_array(data, bounds)
    shared = common_prefixes(data, bounds, order, rank)
    text = np.repeat(np.arange(len(ids)), np.diff(bounds))[order]
    whole = order + width <= bounds[text + 1]
    # Suffixes shorter than a window share less than one with either neighbour.
    order, text, head = order[whole], text[whole], (shared < width)[whole]
    if not len(order):
        return
    head[0] = True
    at = starts[text] + order - bounds[text]
    document = np.unique(np.stack([ids, tags], 1), axis=0, return_inverse=True)[1].ravel()
    place = (document[text] << 32) + at
    first = _earliest(place, head)
    seen = place > first
    # Of segments dealt over several shards, the earliest windows go on to the merge.
    onward = np.flatnonzero((place == first) & (shards[text] >= 0))
    yield _span_batch(*_spans(ids[text[seen]], tags[text[seen]], at[seen], at[seen], width))
    if len(onward):
        windows = np.empty(len(onward), _WINDOW)
        windows["hash"] = RangeHash(mix(octets(data)))(order[onward], order[onward] + width)
        windows["id"], windows["tag"] = ids[text[onward]], tags[text[onward]]
        windows["start"] = at[onward]
        yield _run_batch(anchors[text[onward]], windows)


def _resolve_shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sort open segments shard by shard; rows come ordered by anchor and shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) < _SHARD:
            continue
        rows = pa.Table.from_batches(held)
        anchor, shard = (longs(rows.column(c).combine_chunks()) for c in ("anchor", "shard"))
        cuts = np.flatnonzero(_runs(anchor, shard))
        sizes = joined(rows.column("bytes").combine_chunks())[1]
        at = 0
        for cut, following in zip(cuts[1:], np.append(cuts[2:], cuts[-1])):
            if sizes[following] - sizes[at] > _SHARD or cut == cuts[-1]:
                yield from _resolve(rows.slice(at, cut - at), width)
                at = cut
        held = rows.slice(at).to_batches()
    if held:
        yield from _resolve(pa.Table.from_batches(held), width)


def _merge_runs(runs: list[np.ndarray], width: int) -> pa.RecordBatch:
    """Windows of one run that an earlier place in another run also has."""
    every = np.concatenate(runs)
    document = np.unique(np.stack([every["id"], every["tag"]], 1), axis=0, return_inverse=True)[1].ravel()
    place = (document << 32) + every["start"]
    distinct = np.unique(every["hash"])
    at = np.searchsorted(distinct, every["hash"])
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    begin = 0
    for run in runs:  # a run holds each window once
        own = slice(begin, begin + len(run))
        first[at[own]] = np.minimum(first[at[own]], place[own])
        begin += len(run)
    seen = every[place > first[at]]
    return _span_batch(*_spans(seen["id"], seen["tag"], seen["start"].astype(np.int64),
                               seen["start"].astype(np.int64), width))


def _merge_shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each anchor and slice; rows come ordered by them."""
    runs, current = [], None
    for batch in batches:
        for key in zip(*(batch.column(c).to_pylist() for c in ("anchor", "slice", "run"))):
            if key[:2] != current:
                if len(runs) > 1:
                    yield _merge_runs(runs, width)
                runs, current = [], key[:2]
            runs.append(np.frombuffer(key[2], _WINDOW))
    if len(runs) > 1:
        yield _merge_runs(runs, width)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what is left of each text, and the count of removed bytes and runs."""
    for batch in batches:
        data, bounds = joined(batch.column("_bytes"))
        kept, removed, runs = [], [], []
        for k, spans in enumerate(batch.column("_spans").to_pylist()):
            text = data[bounds[k]:bounds[k + 1]]
            if not spans:
                kept.append(text.tobytes())
                removed.append(0)
                runs.append(0)
                continue
            covered = np.zeros(len(text) + 1, np.int32)
            start = np.array([s["start"] for s in spans])
            np.add.at(covered, start, 1)
            np.add.at(covered, start + np.array([s["size"] for s in spans]), -1)
            gone = np.cumsum(covered[:-1]) > 0
            kept.append(text[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
        rest = [c for c in batch.schema.names if c not in ("_bytes", "_spans")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in rest]
            + [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=[*rest, "kept", "n_removed", "n_spans"])


def repeated_spans(documents: DataFrame, width: int = 100, per_shard: int = 20_000) -> DataFrame:
    """Byte spans to remove: (id, tag, start, size), possibly overlapping.

    ``documents`` has (id long, tag int, bytes binary); id and tag name a
    document, in the order of id.  ``per_shard``: open segments of one anchor
    that a shard takes before the anchor is dealt over several.
    """
    local = (documents.select("id", "tag", F.col("bytes").alias("text"))
             .mapInArrow(lambda it: _local_segments(it, width), _LOCAL))
    route = F.when(F.col("kind") == _WHOLE, F.col("anchor")).otherwise(F.xxhash64("id", "start"))
    places = ["kind", "route", "content", "id", "tag", "start"]
    anchor = Window.partitionBy("kind", "route")
    content = Window.partitionBy("kind", "route", "content").orderBy("id", "tag", "start")
    facts = (local.withColumn("route", route)
             .repartition("kind", "route").sortWithinPartitions(*places)
             .withColumn("many", (F.min("content").over(anchor) != F.max("content").over(anchor))
                         | F.max("mixed").over(anchor))
             .withColumn("copy", F.rank().over(content))
             .withColumn("kind", F.when(F.col("kind") != _WHOLE, F.col("kind"))
                         .when(F.col("copy") > 1, _SEEN).when(F.col("many"), _OPEN))
             .where("kind IS NOT NULL").select("kind", "anchor", "id", "tag", "start", "size"))
    facts = written(facts, "repeats-facts")

    unsettled = facts.where(F.col("kind") == _OPEN)
    crowded = (unsettled.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > per_shard)
               .select("anchor", F.ceil(F.col("n") / per_shard).cast("int").alias("shards")))
    dealt = F.when(F.col("shards").isNotNull(),
                   F.pmod(F.hash("id", "start"), F.col("shards"))).otherwise(F.lit(-1))
    wanted = (unsettled.join(crowded, "anchor", "left").withColumn("shard", dealt)
              .groupBy("id", "tag").agg(F.collect_list(F.struct("anchor", "shard", "start", "size")).alias("wanted")))
    passages = (documents.join(wanted, ["id", "tag"])
                .select("id", "tag", "bytes", F.explode("wanted").alias("w"))
                .select("id", "tag", "w.anchor", "w.shard", "w.start",
                        F.expr("substring(bytes, w.start + 1, w.size)").alias("bytes")))
    resolved = written(passages.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                       .mapInArrow(lambda it: _resolve_shards(it, width), _RESOLVED), "repeats-resolved")
    merged = (resolved.where("slice >= 0").repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
              .mapInArrow(lambda it: _merge_shards(it, width), _RESOLVED))
    spans = ["id", "tag", "start", "size"]
    return (facts.where(F.col("kind") == _SEEN).select(spans)
            .unionAll(resolved.where("slice < 0").select(spans)).unionAll(merged.select(spans)))


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   width: int = 100, per_shard: int = 20_000) -> DataFrame:
    """Every document without the passages that occur earlier.

    Returns one row per row of ``df``: ``document`` (a struct of its columns
    but the text), ``n_bytes``, ``kept`` (the remaining bytes; a cut can fall
    inside a character), ``n_removed`` and ``n_spans`` (maximal removed runs).
    A null text is empty; a null id comes before all others.  Rows with equal
    id and text are one document and share its result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text_column]).alias("document"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("id"),
        F.hash(text).alias("tag"), text.cast("binary").alias("bytes"))
    spans = (repeated_spans(keyed.select("id", "tag", "bytes"), width, per_shard)
             .groupBy("id", "tag").agg(F.collect_list(F.struct("start", "size")).alias("_spans")))
    joined_rows = (keyed.join(spans, ["id", "tag"], "left")
                   .select("document", F.length("bytes").cast("long").alias("n_bytes"),
                           F.col("bytes").alias("_bytes"), "_spans"))
    kinds = joined_rows.select("document", "n_bytes").schema
    for name, kind in (("kept", "binary"), ("n_removed", "long"), ("n_spans", "long")):
        kinds = kinds.add(name, kind)
    return joined_rows.mapInArrow(_cut, kinds)
