"""Allow and block rules for urls, matched by a sort-merge range join.

A rule names a host and a path prefix; it fits its host, all subdomains of
it, and every path that starts with the prefix.  With the labels of a host
reversed (``news.example.org`` becomes ``org,example,news,``), all hosts a
rule fits form one interval of the sorted keys, and the intervals of two
rules are either disjoint or nested.

Keys are dealt to ranges; a rule goes to every range its interval touches.
Each range is then read in order, with a stack of the rules whose interval is
open.  The range edges come from a random sample of the keys and only decide
how even the ranges are.  A host that fills several ranges is spread over
them by row id, so no task holds it alone.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys sampled, about, to place the range edges.
_SAMPLE = 4096

_ROW = "bucket int, key string, page boolean, id long, host string, path string, verdict string"
_MATCH = "id long, host string, path string, rule string, verdict string"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))


def sort_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a comma; empty for no host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(",")))


def _edges(keys: DataFrame, ranges: int) -> list[str]:
    """Edges that cut the keys into about ``ranges`` even parts; a frequent key repeats."""
    share = min(1.0, _SAMPLE / max(1, keys.count()))
    found = sorted(r[0] for r in keys.sample(share, seed=7).collect())
    return [found[len(found) * k // ranges] for k in range(1, ranges)] if found else []


def _deal(batches: Iterator[pa.RecordBatch], edges: list[str], pages: bool) -> Iterator[pa.RecordBatch]:
    """Give each page one range, and each rule every range its interval touches."""
    for batch in batches:
        rows, buckets = [], []
        for at, (key, row) in enumerate(zip(batch.column("key").to_pylist(), batch.column("id").to_pylist())):
            first = bisect_left(edges, key)
            # A key ends in a comma; the character after it ends the interval.
            last = bisect_right(edges, key if pages else key[:-1] + "-")
            for bucket in [first + (row or 0) % (last - first + 1)] if pages else range(first, last + 1):
                rows.append(at)
                buckets.append(bucket)
        yield batch.take(pa.array(rows, pa.int64())).set_column(0, "bucket", pa.array(buckets, pa.int32()))


class _Rules:
    """The path prefixes of one host."""

    def __init__(self, key: str):
        self.key, self.paths, self.sizes = key, {}, []

    def add(self, host: str, path: str, verdict: str) -> None:
        # Of equal rules the blocking one holds.
        if self.paths.get(path, ("", ""))[1] != "block":
            self.paths[path] = (host + path, verdict)
        self.sizes = sorted({len(p) for p in self.paths}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.sizes if path[:n] in self.paths), None)


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Read pages and rules in key order, keeping a stack of the open intervals."""
    stack: list[_Rules] = []
    current = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("bucket", "key", "page", "host", "path", "verdict")]
        rows, rules, verdicts = [], [], []
        for at, (bucket, key, page, host, path, verdict) in enumerate(zip(*columns)):
            if bucket != current:
                stack, current = [], bucket
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if not page:
                if not stack or stack[-1].key != key:
                    stack.append(_Rules(key))
                stack[-1].add(host, path, verdict)
                continue
            # The innermost host comes first, so it wins between rules of equal length.
            fits = [found for rule in reversed(stack) if (found := rule.longest(path))]
            best = max(fits, key=lambda found: len(found[0]), default=(None, default))
            rows.append(at)
            rules.append(best[0])
            verdicts.append(best[1])
        pages = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pages.column("id"), pages.column("host"), pages.column("path"),
             pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=["id", "host", "path", "rule", "verdict"])


def judge_urls(df: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow", ranges: int | None = None) -> DataFrame:
    """The longest rule that fits each url: (id, host, path, rule, verdict).

    ``rules`` has (host, path, verdict), verdict being ``allow`` or ``block``;
    rules with a null or empty host fit nothing, a null path fits every path.
    Urls without a fitting rule get a null rule and the ``default`` verdict,
    as do null urls and those without ``://``, whose host and path are empty.
    Every row of ``df`` gives one row, repeated rows and null ids included;
    other columns of ``df`` take no part and are not returned.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(f"`{url_column}`")
    none = F.lit(None).cast("string")
    pages = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), host_of(url).alias("host"),
                      path_of(url).alias("path"))
    pages = pages.select(F.lit(0).alias("bucket"), sort_key(F.col("host")).alias("key"), F.lit(True).alias("page"),
                         "id", "host", "path", none.alias("verdict"))
    edges = _edges(pages.select("key"), ranges)
    lower = F.lower(F.col("host"))
    given = (rules.where("host IS NOT NULL AND host <> ''")
             .select(F.lit(0).alias("bucket"), sort_key(lower).alias("key"), F.lit(False).alias("page"),
                     F.lit(0).cast("long").alias("id"), lower.alias("host"),
                     F.coalesce("path", F.lit("")).alias("path"), "verdict"))
    dealt = (pages.mapInArrow(lambda it: _deal(it, edges, True), _ROW)
             .unionAll(given.mapInArrow(lambda it: _deal(it, edges, False), _ROW)))
    return (dealt.repartition(ranges, "bucket").sortWithinPartitions("bucket", "key", "page")
            .mapInArrow(lambda it: _sweep(it, default), _MATCH))
