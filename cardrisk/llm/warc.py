"""WARC archives of pages, with an index of each url's captures in order of time.

Archives are written with Spark's text writer, one record per row: a record
ends in two line ends, which the writer puts between rows.  So they go to any
file system Spark can write, and each file is one gzip stream.

Of pages with equal content one is stored as a response; the others become
revisit records that name it.

To order all captures, each task that reads archives sorts its own by url key
and time.  These sorted runs are dealt to ranges of keys, and a loser tree
merges the runs of each range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.tables import written
from cardrisk.llm.urls import host_of, sort_key

LINE = "\r\n"
_CAPTURE = ("run string, id long, date string, url string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, payload binary")
_RECORD = "urn:page:"
# Bits below the task's number in an increasing id.
_RUN = 33


def _base32(data: Column) -> Column:
    """Upper-case base32 of a 20-byte digest, from its 32 groups of five bits."""
    bits = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.lpad(
        F.conv(F.hex(F.substring(data, i, F.lit(1))), 16, 2), 8, "0")), "")
    letter = lambda i: F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.conv(
        F.substring(bits, i * 5 + 1, F.lit(5)), 2, 10).cast("int") + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def _field(text: Column) -> Column:
    """A header's value on one line: line ends and percent signs are percent-encoded."""
    for plain, coded in (("%", "%25"), ("\r", "%0D"), ("\n", "%0A")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def write_archives(df: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   text_column: str = "html", date: Column | None = None, least_bytes: int = 0,
                   rows_per_file: int = 10_000) -> None:
    """Write one record per row of ``df`` as gzipped WARC files below ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is a response and the others revisit it.  ``date`` gives the
    time of capture (default: the epoch).  A null text is an empty payload, a
    null url an empty one.  A row without an id, or one that repeats an id and
    payload, is a record like any other; a null id counts as the smallest.
    """
    at = F.date_format(date if date is not None else F.timestamp_seconds(F.lit(0)), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{url_column}`").alias("url"),
                     at.alias("date"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    # One small row per payload that occurs more than once.
    kept = rows.groupBy("sha1").agg(F.max("id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    size = F.octet_length("payload")
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept")) & (size >= least_bytes)
    joined = rows.join(kept, "sha1", "left").withColumn("revisit", revisit)
    record_id = lambda c: F.concat(F.lit(f"<{_RECORD}"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    body = F.when(F.col("revisit"), "").otherwise(F.col("payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), _field(F.coalesce("url", F.lit("")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.unhex("sha1"))),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("kept")))),
        F.concat(F.lit("X-Payload-Length: "), size.cast("string")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    record = F.concat(F.concat_ws(LINE, *lines), F.lit(LINE + LINE), body)
    (joined.select(record.alias("value")).write.option("lineSep", LINE + LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", rows_per_file).text(path))


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of an archive."""
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(f"<{_RECORD}").rstrip(">")
    return None if number in ("", "none") else int(number)


def _captures(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _CAPTURE.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for headers, body in read_records(gzip.open(io.BytesIO(content.as_buffer()))):
                url = headers["WARC-Target-URI"].replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
                rows.append((path, _page_id(headers["WARC-Record-ID"]), headers["WARC-Date"], url, headers["WARC-Type"],
                             _page_id(headers.get("WARC-Refers-To")), int(headers["X-Payload-Length"]),
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"), body if payloads else None))
                held += len(body)
                if held > 1 << 24:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives below ``path``: their headers, and with ``payloads`` their content.

    Every response's content is checked against its digest.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(lambda it: _checked(_captures(it, True), payloads), _CAPTURE)


def _checked(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for kind, digest, body in zip(*(batch.column(c).to_pylist() for c in ("record_type", "payload_digest", "payload"))):
            if kind == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                raise ValueError(f"content of a record differs from its digest {digest}")
        at = batch.schema.get_field_index("payload")
        yield batch if payloads else batch.set_column(at, "payload", pa.nulls(len(batch), pa.binary()))


class LoserTree:
    """Merges sorted runs: each inner node holds the run that lost there, so the next row costs one climb."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [0] * len(runs)
        if runs:
            self.losers[0] = self._settle(1)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x, a) <= (y, b)

    def _settle(self, node: int) -> int:
        """Winner below ``node``; leaves follow the inner nodes."""
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._settle(2 * node), self._settle(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            node = (winner + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], winner):
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.losers[0] = winner


_HISTORY = ("key string, date string, id long, url string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, run string")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of one range of keys; ``at`` holds each row's run and its place there."""
    names = [f.split()[0] for f in _HISTORY.split(", ")]
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    at = table.column("at").to_numpy()
    order = np.argsort(at)
    runs = np.split(order, np.flatnonzero(np.diff(at[order] >> _RUN)) + 1)
    keys = list(zip(*(table.column(c).to_pylist() for c in ("key", "date"))))
    ids = table.column("id").to_pylist()
    merged = LoserTree([((*keys[k], ids[k] is not None, ids[k] or 0, k) for k in run.tolist()) for run in runs])
    yield from table.select(names).take(pa.array([row[-1] for row in merged], pa.int64())).combine_chunks().to_batches()


def capture_history(captures: DataFrame, ranges: int | None = None) -> DataFrame:
    """Captures in the order of url key, time and id, over all partitions.

    The key is the url's host with its labels reversed, then its path and query,
    so that pages which differ in a parameter have histories of their own; a
    fragment names no other page.  Urls without a host come first.  The sorted runs are written below the shared
    checkpoint folder, so archives are read once.
    """
    ranges = ranges or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col("url")
    key = F.concat(sort_key(host_of(url)), F.lit(")"), F.coalesce(F.regexp_extract(url, "://[^/?#]*([^#]*)", 1), F.lit("")))
    index = captures.select(key.alias("key"), *[f.split()[0] for f in _HISTORY.split(", ")[1:]])
    # The numbers ascend within a task, and their upper bits name the task.
    runs = index.sortWithinPartitions("key", "date", "id").withColumn("at", F.monotonically_increasing_id())
    return (written(runs, "capture-runs").repartitionByRange(ranges, "key", "date", "id")
            .mapInArrow(_merge, _HISTORY))
