"""Entry points: each applies one operator to its table below ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.language_model import score_documents
from cardrisk.llm.leaks import find_leaks
from cardrisk.llm.passages import remove_passages
from cardrisk.llm.pieces import decode, encode, read_model
from cardrisk.llm.quality import verdict
from cardrisk.llm.repeats import remove_repeats
from cardrisk.llm.search import search, write_index
from cardrisk.llm.simhash import near_duplicates
from cardrisk.llm.tokens import read_tokens, write_tokens
from cardrisk.llm.urls import judge_urls
from cardrisk.llm.warc import capture_history, read_archives, write_archives
from cardrisk.session import scratch_path

#: Host, path and verdict of the standing url rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = read_model(_tokenizer("piece_bpe_32k.model"))
    # The digest of a text stands for it from here on, so decoding does not carry both.
    encoded = encode(_documents(spark, data_dir).select("doc_id", "text"), model).select(
        "doc_id", "piece_ids", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    return decode(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.sha2("decoded", 256) == F.col("digest")).alias("restored"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; every seventh, by its id's checksum, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_documents(spark, data_dir), held_out).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return remove_repeats(_documents(spark, data_dir)).select(
        F.col("document.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it.

    The base rule rejects texts under 20 words and those with over 30% of
    their words in repeated passages.
    """
    judged = _documents(spark, data_dir).select("doc_id", verdict(F.col("text")).alias("verdict"))
    counts = F.col("verdict.counts")
    base_failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
    return judged.select(
        "doc_id", *[counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"), (~base_failed & (F.size("verdict.failed") == 0)).alias("kept"),
        F.col("verdict.failed").alias("failed"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the closest window and its edits."""
    return find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(
        F.col("id").alias("doc_id"), "item_id", "start", "size", "edits")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all pages, written as WARC archives, read back and listed in order of url and time."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return capture_history(read_archives(spark, path)).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    return near_duplicates(_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids stand in the written corpus, and their checksum."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-shards")
    write_tokens(_documents(spark, data_dir), path, definition, end_id=1)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules).withColumnRenamed("id", "page_id")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    documents = _documents(spark, data_dir)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search(write_index(documents), documents, items).withColumnRenamed("id", "doc_id")


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    return remove_passages(_documents(spark, data_dir)).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
