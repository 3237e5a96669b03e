"""Streaming daily volume, fraud and loss by purchase date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk.streaming.sums import read_sums, start_sums

TOTALS_SCHEMA = T.StructType([
    T.StructField("txn_date", T.DateType()), T.StructField("total_txns", T.LongType()),
    T.StructField("fraud_txns", T.LongType()), T.StructField("fraud_loss", T.DecimalType(20, 2)),
])


def daily_sums(changes: DataFrame) -> DataFrame:
    """What signed changes add to each day."""
    sign = F.col("sign").cast("long")
    loss = F.sum(F.when(F.col("is_fraud") == 1, sign * F.col("amt")))
    return (changes.where(F.col("trans_date_trans_time").isNotNull())
            .groupBy(F.to_date("trans_date_trans_time").alias("txn_date")).agg(
                F.sum(sign).alias("total_txns"),
                F.sum(sign * F.coalesce(F.col("is_fraud").cast("long"), F.lit(0))).alias("fraud_txns"),
                F.coalesce(loss, F.lit(0)).cast("decimal(20,2)").alias("fraud_loss")))


def start_daily_totals(changes: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``root`` up to date with a change stream."""
    return start_sums(changes, daily_sums, ["txn_date"], root, checkpoint, available_now)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per day that has transactions."""
    return (read_sums(spark, root, TOTALS_SCHEMA).groupBy("txn_date").agg(
        F.sum("total_txns").alias("total_txns"), F.sum("fraud_txns").alias("fraud_txns"),
        F.sum("fraud_loss").cast("decimal(20,2)").alias("fraud_loss"))
        .where(F.col("total_txns") > 0))
