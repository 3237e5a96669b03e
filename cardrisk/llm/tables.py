"""Intermediate results on shared storage, and how rows reach Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not the computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, most: int = 1 << 23) -> None:
    """From now on, hand Python workers at most ``most`` bytes at once, or one longer row.

    By default a batch has 10,000 rows, of which the JVM and the worker each
    hold several copies.  All rows still pass; the setting stays with the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most))
