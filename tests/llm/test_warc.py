import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from cardrisk.llm.queries import page_archives
from cardrisk.llm.warc import LoserTree, capture_history, read_archives, write_archives
from cardrisk.session import scratch_path

SCHEMA = "page_id long, url string, html string, date string"


def test_records_read_back(spark):
    texts = ["", None, "é\r\n\r\nWARC/1.1\r\n", "a", "same page", "x\n" * 900]
    rng = random.Random(1)
    rows = [(i, f"http://h{i % 3}.org/%\n{i}", rng.choice(texts), "x") for i in range(200)]
    path = scratch_path(spark, "warc-test")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, rows_per_file=40)
    got = {r.id: r for r in read_archives(spark, path, payloads=True).collect()}
    last = {}
    for i, _, html, _ in rows:
        last[html or ""] = i
    assert len(got) == 200
    for i, url, html, _ in rows:
        data = (html or "").encode()
        response = last[html or ""] == i
        assert (got[i].url, got[i].payload_bytes) == (url, len(data))
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].record_type == ("response" if response else "revisit")
        assert got[i].refers_to == (None if response else last[html or ""])
        assert got[i].payload == (data if response else b"")


def test_odd_rows(spark):
    path = scratch_path(spark, "warc-test")
    df = spark.createDataFrame([(None, None, None, None), (4, "u", "a", None), (4, "u", "a", None), (9, None, "ab", None)], SCHEMA)
    write_archives(df, path, least_bytes=5)
    got = read_archives(spark, path).collect()
    assert sorted((r.id or 0, r.record_type) for r in got) == [(0, "response"), (4, "response"), (4, "response"), (9, "response")]
    path = scratch_path(spark, "warc-test")
    write_archives(df.limit(0), path)
    assert read_archives(spark, path).count() == 0


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(2)
    for k in range(12):
        runs = [sorted((rng.randint(0, 50),) for _ in range(rng.randint(0, 30))) for _ in range(k)]
        assert list(LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_history_is_in_order(spark):
    path = scratch_path(spark, "warc-test")
    rows = [(i, f"http://h{i % 7}.org/{i % 3}", str(i), "x") for i in range(300)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path, rows_per_file=20)
    got = [(r.key, r.date, r.id) for r in capture_history(read_archives(spark, path), ranges=4).collect()]
    assert got == sorted(got) and len(got) == 300


def test_history_keeps_every_record(spark):
    path = scratch_path(spark, "warc-test")
    rows = [(i if i % 9 else None, f"http://h{i % 7}.org/é{i % 3}" if i % 5 else None, str(i % 50), "x") for i in range(300)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path, rows_per_file=20)
    captures = read_archives(spark, path)
    columns = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "run"]
    listed = capture_history(captures, ranges=4).select(columns).collect()
    assert sorted(map(str, listed)) == sorted(map(str, captures.select(columns).collect()))
    assert capture_history(captures.limit(0)).count() == 0


def test_pages_are_listed_in_order_of_url(spark, tmp_path):
    rows = [(i, f"http://h{i * 5 % 7}.org/{i % 3}", str(i % 50), "x") for i in range(300)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "pages.parquet"))
    got = [r.page_id for r in page_archives(spark, str(tmp_path)).collect()]
    assert got == [i for i, *_ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_every_page_has_its_own_history_in_order_of_time(spark):
    path, rng = scratch_path(spark, "warc-test"), random.Random(3)
    urls = ["http://h.org/a", "http://h.org/a?page=1", "http://H.org/a?page=1#top", "http://h.org/a?page=2", "http://h.org?page=2", "none"]
    rows = [(i, urls[i % 6], str(i), f"2020-01-{rng.randint(1, 28):02d} 10:00:00") for i in range(120)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path, date=F.to_timestamp("date"), rows_per_file=20)
    histories = {}
    for r in capture_history(read_archives(spark, path), ranges=3).collect():
        histories.setdefault(r.key, []).append((r.date, r.id))
    assert list(histories) == sorted(histories) and len(histories) == 5
    pages = [{1, 2}, {0}, {3}, {4}, {5}]
    expected = [sorted((date.replace(" ", "T") + "Z", i) for i, _, _, date in rows if i % 6 in page) for page in pages]
    assert sorted(histories.values()) == sorted(expected)
