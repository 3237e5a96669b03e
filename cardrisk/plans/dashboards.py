"""Combined risk views: per-card features and per-merchant scorecards.

Each combines several analyses keyed the same way.  The parts are
aggregated separately to one row per key and then joined on the key, so
every join is between key-unique tables (no row explosion) and each part
keeps its own map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import distance_km, fraud_loss, fraud_sum, rate_aggs, with_rate
from cardrisk.operators import anomalies
from cardrisk.operators.ranking import rank_by_value


def card_risk_features(facts: DataFrame, z: float = 3.0, at_least: int = 3) -> DataFrame:
    """One row per card: volume, spend, fraud, outliers, burst hours, mean distance."""
    cards = facts.where(F.col("cc_num").isNotNull())
    d = distance_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    base = cards.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").cast("decimal(20,2)").alias("total_spend"),
        fraud_sum().alias("fraud_txns"),
        F.avg(d).alias("avg_distance_km"))
    outliers = (anomalies.amount_outliers(cards, z).groupBy("cc_num")
                .agg(F.count(F.lit(1)).alias("outlier_txns")))
    bursts = (anomalies.velocity_bursts(cards, at_least).groupBy("cc_num")
              .agg(F.count(F.lit(1)).alias("burst_hours")))
    out = base.join(outliers, "cc_num", "left").join(bursts, "cc_num", "left")
    return out.select("cc_num", "txns", "total_spend", "fraud_txns",
                      F.coalesce("outlier_txns", F.lit(0)).cast("long").alias("outlier_txns"),
                      F.coalesce("burst_hours", F.lit(0)).cast("long").alias("burst_hours"),
                      "avg_distance_km")


def merchant_risk_scorecard(facts: DataFrame) -> DataFrame:
    """Per merchant: rate, loss, rank by fraud count and comparison with its category."""
    merch = with_rate(facts.groupBy("merchant_name", "category").agg(
        *rate_aggs(), fraud_loss().alias("fraud_loss")))
    cats = merch.groupBy("category").agg(F.sum("total_txns").alias("_cn"),
                                         F.sum("fraud_txns").alias("_cf"))
    joined = merch.join(cats, merch["category"].eqNullSafe(cats["category"])).drop(cats["category"])
    above = F.col("fraud_txns").cast("decimal(38,0)") * F.col("_cn") > \
        F.col("_cf").cast("decimal(38,0)") * F.col("total_txns")
    joined = joined.withColumn("above_category", above)
    ranked = rank_by_value(joined, "fraud_txns", rank_name="fraud_rank", dense_name="_dense")
    return ranked.select("merchant_name", "category", "total_txns", "fraud_txns", "fraud_rate_pct",
                         "fraud_loss", "fraud_rank", "above_category")
