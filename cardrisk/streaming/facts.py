"""The up-to-date fact table maintained from the streamed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.sources.staging import FACT_COLUMNS
from cardrisk.streaming.versions import read_change_log


def current_facts(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per ``trans_num``: its newest version that was ever emitted as a winner.

    Winners only move forward (each +1 change beats the version it
    replaces), so the newest +1 row per transaction is its current version.
    """
    log = read_change_log(spark, log_path).where(F.col("sign") == 1)
    w = Window.partitionBy("trans_num").orderBy(F.col("arrived_at").desc(), F.col("src_file").desc(),
                                                F.col("row_id").desc())
    return (log.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1)
            .select(*FACT_COLUMNS))


def compact_facts(spark: SparkSession, log_path: str, path: str) -> DataFrame:
    """Write the current facts as a plain snapshot (readers switch after the write)."""
    current_facts(spark, log_path).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
