"""Prepares the documents of a corpus for training a language model.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept; ``run`` writes every stage's result below the shared
checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.leaks import find_leaks
from cardrisk.llm.pieces import encode, read_model
from cardrisk.llm.quality import verdict
from cardrisk.llm.repeats import remove_repeats
from cardrisk.llm.simhash import near_duplicates
from cardrisk.llm.tables import written


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return docs.where(F.size(verdict(F.col("text"))["failed"]) == 0)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row whole as ``document``, so that its columns meet no others, beside its id and a hash of its text."""
    return docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A row that repeats another's id and text goes too.  Documents without an
    id stay.
    """
    first = (near_duplicates(docs).where(F.col("id").eqNullSafe(F.col("component")) | F.col("id").isNull())
             .select(F.col("id").alias("first_id")).distinct())
    kept = _keyed(docs).join(first, F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["id", "text_hash"]).select("document.*")


def _whole_characters(text: Column) -> Column:
    """Text without the bytes of broken characters; replacement characters that it held itself stay."""
    lead, broken = "\x00", "\ufffd"
    hidden = F.replace(F.replace(text, F.lit(lead), F.lit(lead + "1")), F.lit(broken), F.lit(lead + "2"))
    valid = F.replace(F.make_valid_utf8(hidden), F.lit(broken), F.lit(""))
    return F.replace(F.replace(valid, F.lit(lead + "2"), F.lit(broken)), F.lit(lead + "1"), F.lit(lead))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes that an earlier one has.

    Where a cut falls inside a character, the rest of the character goes.
    """
    kept = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(_whole_characters(kept))
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = remove_repeats(docs).select(*[F.col("document")[c].alias(c) for c in rest], text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item in them.

    Ids may be missing or repeat, so a hash of id and text tells documents apart.
    """
    hashed = _keyed(docs).withColumn("row_hash", F.xxhash64("id", "text_hash"))
    leaks = find_leaks(hashed.select("row_hash", "document.text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"),
                       id_column="row_hash")
    leaking = leaks.select(F.col("id").alias("row_hash")).distinct()
    return hashed.join(leaking, "row_hash", "left_anti").select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document's text; a null or empty text has none."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(docs.select("doc_id", "text"), model).drop("text")


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents below ``data_dir`` through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
