"""Streaming alerts for cards with several purchases in one clock hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions import hour_label
from cardrisk.streaming.sums import read_sums, start_sums

ALERT_SCHEMA = T.StructType([
    T.StructField("cc_num", T.LongType()), T.StructField("txn_hour_bucket", T.StringType()),
    T.StructField("txns_in_hour", T.LongType()), T.StructField("frauds_in_hour", T.LongType()),
])


def hourly_sums(changes: DataFrame) -> DataFrame:
    """What signed changes add to each card's clock hours."""
    ts, sign = F.col("trans_date_trans_time"), F.col("sign").cast("long")
    return (changes.where(F.col("cc_num").isNotNull() & ts.isNotNull())
            .groupBy("cc_num", hour_label(ts).alias("txn_hour_bucket")).agg(
                F.sum(sign).alias("txns_in_hour"),
                F.sum(sign * F.coalesce(F.col("is_fraud").cast("long"), F.lit(0))).alias("frauds_in_hour")))


def start_hourly_counts(changes: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts at ``root`` up to date with a change stream."""
    return start_sums(changes, hourly_sums, ["cc_num", "txn_hour_bucket"], root, checkpoint, available_now)


def velocity_alerts(spark: SparkSession, root: str, at_least: int = 3) -> DataFrame:
    """Cards and hours that now have ``at_least`` purchases."""
    return (read_sums(spark, root, ALERT_SCHEMA).groupBy("cc_num", "txn_hour_bucket").agg(
        F.sum("txns_in_hour").alias("txns_in_hour"), F.sum("frauds_in_hour").alias("frauds_in_hour"))
        .where(F.col("txns_in_hour") >= at_least))
