"""Sums kept up to date from a change stream, without state that could expire.

Every micro-batch adds its own signed sums to a table, and readers add the
batches up, so a change counts however late it lands.  A batch's sums go to a
folder of their own, which a log names once they are complete.  If a batch is
run again after a stop, it writes a new folder and readers take one of the two.
Every so often the batches so far are merged into one folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk.plans.storage import append_log, read_if_exists
from cardrisk.streaming.versions import logged_changes

# A merged folder stands for its batch and all before it.
_COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
                         T.StructField("merged", T.BooleanType())])


def start_sums(changes: DataFrame, sums: Callable[[DataFrame], DataFrame], keys: list[str], root: str, checkpoint: str,
               available_now: bool = True, merge_every: int = 100) -> StreamingQuery:
    """Add ``sums`` of the changes that a stream of log entries names, one row per ``keys``, to the table at ``root``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        added = sums(logged_changes(batch))
        write_sums(added, root, batch_id)
        if (batch_id + 1) % merge_every == 0:
            # The batch at hand may still be run again, so it stays apart.
            merge_sums(batch.sparkSession, root, added.schema, keys, batch_id - 1)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_sums(rows: DataFrame, root: str, batch_id: int, merged: bool = False) -> None:
    """Write a batch's sums, then their log entry."""
    attempt = str(uuid.uuid4())
    rows.write.parquet(f"{root}/sums/attempt={attempt}")
    append_log(rows.sparkSession, f"{root}/commits", [(batch_id, attempt, merged)], _COMMITS)


def merge_sums(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], last_batch: int) -> None:
    """Replace the folders of all batches up to ``last_batch`` by one with a row per key."""
    measures = [f for f in schema if f.name not in keys]
    rows = read_sums(spark, root, schema, last_batch).groupBy(*keys).agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])
    write_sums(rows.select(schema.names), root, last_batch, merged=True)


def read_sums(spark: SparkSession, root: str, schema: T.StructType, last_batch: int | None = None) -> DataFrame:
    """The sums of every batch, or of those up to ``last_batch``; a key that changed in several has several rows."""
    commits = read_if_exists(spark, f"{root}/commits", _COMMITS)
    if commits is None:
        return spark.createDataFrame([], schema)
    if last_batch is not None:
        commits = commits.where(F.col("batch_id") <= last_batch)
    merged = commits.where("merged").agg(F.max("batch_id")).first()[0]
    if merged is not None:
        commits = commits.where((F.col("batch_id") > merged) | (F.col("merged") & (F.col("batch_id") == merged)))
    valid = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    # The folder names are a partition column, so unnamed folders are not read.
    table = spark.read.schema(T.StructType([*schema.fields, _COMMITS["attempt"]])).parquet(f"{root}/sums")
    return table.join(valid, "attempt", "left_semi").select(schema.names)
