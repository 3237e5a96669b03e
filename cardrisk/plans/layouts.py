"""Clustered layouts of the staged transactions that later jobs find and read.

A layout is found by what it was written from: the staged files' names, sizes
and times of change.  Its log entry is written last, so a layout that a
stopped run left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.operators import layout
from cardrisk.plans.storage import append_log, read_if_exists
from cardrisk.session import checkpoint_root
from cardrisk.sources.staging import fact_rows, read_staged

LOG_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("path", T.StringType()),
                           T.StructField("lowest_card", T.LongType())])


def _source(spark: SparkSession, data_dir: str) -> str:
    """Identifies the staged files as they are now; lists them without reading any."""
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/card_txn_staged.parquet")
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{}:{}".format(*files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def write_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clustered layout of the current facts, publish it and return its rows."""
    root, source = f"{checkpoint_root(spark)}/layouts", _source(spark, data_dir)
    path = f"{root}/{uuid.uuid4().hex}"
    rows = layout.write_clustered_layout(fact_rows(read_staged(spark, data_dir)), path)
    append_log(spark, f"{root}/_log", [(source, path, rows.agg(F.min("cc_num")).first()[0])], LOG_SCHEMA)
    return rows


def published_layout(spark: SparkSession, data_dir: str) -> tuple[str, int | None]:
    """Path and lowest card of the layout for the current staged files, written if there is none."""
    for _ in range(2):
        log = read_if_exists(spark, f"{checkpoint_root(spark)}/layouts/_log", LOG_SCHEMA)
        found = log.where(F.col("source") == _source(spark, data_dir)).first() if log else None
        if found:
            return found["path"], found["lowest_card"]
        write_layout(spark, data_dir)
    raise RuntimeError("the staged files change while their layout is written")
