"""Version resolution of streamed rows: what each micro-batch changes in the newest version per transaction.

A micro-batch is reduced to its newest row per ``trans_num`` and compared with
the versions logged before.  Only transaction numbers are shuffled to find the
few that were sent before, so a batch costs little more than its own rows.

Changes go to a folder of their own, which a log names once they are complete.
A batch that is run again after a stop is skipped if the log has it, so readers
of the log see every change once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk.plans.storage import append_log, read_if_exists
from cardrisk.sources.staging import STAGED_SCHEMA, clean_merchant_name, latest_versions

ORDER_FIELDS = [("arrived_at", T.TimestampType()), ("src_file", T.StringType()),
                ("row_id", T.IntegerType())]
PAYLOAD_FIELDS = [
    ("cc_num", T.LongType()), ("merchant_name", T.StringType()), ("category", T.StringType()),
    ("trans_date_trans_time", T.TimestampNTZType()), ("unix_time", T.LongType()),
    ("amt", T.DecimalType(10, 2)), ("merch_lat", T.DecimalType(9, 6)),
    ("merch_long", T.DecimalType(9, 6)), ("is_fraud", T.ByteType()),
]
CHANGE_SCHEMA = T.StructType([T.StructField("trans_num", T.StringType()),
                              T.StructField("sign", T.IntegerType())]
                             + [T.StructField(n, t) for n, t in ORDER_FIELDS + PAYLOAD_FIELDS])
_BATCHES = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("folder", T.StringType())])


def staged_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """Staged rows as a stream from a folder (or glob) of landed parquet files.

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch.
    """
    return (spark.readStream.schema(STAGED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(source))


def version_changes(staged: DataFrame, logged: DataFrame | None) -> DataFrame:
    """Signed changes of the newest version per ``trans_num`` that a batch of staged rows brings.

    ``logged`` holds the changes of earlier batches.  A newer version adds a
    row of sign 1, and one of sign -1 for the version it replaces.
    """
    sent = (latest_versions(staged).withColumn("merchant_name", clean_merchant_name(F.col("merchant")))
            .withColumn("sign", F.lit(1)).select(CHANGE_SCHEMA.names))
    if logged is None:
        return sent
    won = logged.where(F.col("sign") == 1)
    again = won.select("trans_num").join(
        staged.where(F.col("merchant").isNotNull()).select("trans_num"), "trans_num", "left_semi").distinct()
    version = F.struct(*[n for n, _ in ORDER_FIELDS])
    newest = Window.partitionBy("trans_num").orderBy(version.desc())
    held = (won.join(again, "trans_num", "left_semi").withColumn("_v", F.row_number().over(newest))
            .where(F.col("_v") == 1).withColumn("sign", F.lit(-1)).select(CHANGE_SCHEMA.names))
    # A version sent again changes nothing: the held one comes first among equals.
    first = F.first("sign").over(Window.partitionBy("trans_num").orderBy(version.desc(), "sign"))
    return sent.unionByName(held).withColumn("_first", first).where(F.col("_first") == 1).select(CHANGE_SCHEMA.names)


def start_version_log(staged: DataFrame, log_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the change log at ``log_path`` up to date with a stream of staged rows."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = read_if_exists(spark, f"{log_path}/batches", _BATCHES)
        if done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty():
            return
        folder = f"{log_path}/changes/{uuid.uuid4().hex}"
        logged = None if done is None else read_change_log(spark, log_path)
        version_changes(batch, logged).write.parquet(folder)
        append_log(spark, f"{log_path}/batches", [(batch_id, folder)], _BATCHES)

    writer = staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def logged_changes(batches: DataFrame) -> DataFrame:
    """The changes of some entries of the log."""
    folders = [r["folder"] for r in batches.select("folder").collect()]   # one row for each micro-batch
    reader = batches.sparkSession.read.schema(CHANGE_SCHEMA)
    return reader.parquet(*folders) if folders else batches.sparkSession.createDataFrame([], CHANGE_SCHEMA)


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All logged changes as a batch DataFrame."""
    return logged_changes(spark.read.schema(_BATCHES).parquet(f"{log_path}/batches"))


def change_log_stream(spark: SparkSession, log_path: str) -> DataFrame:
    """The log's entries as a stream; `logged_changes` reads what they name."""
    return spark.readStream.schema(_BATCHES).parquet(f"{log_path}/batches")
