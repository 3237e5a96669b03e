"""Where a merchant's purchases took place.

Exact medians are found by counting, not by sorting a merchant's rows: a
position has six decimals, so its tenths of a degree make at most 3,600 groups
and the values within one tenth at most 100,000.  Both counts are taken before
rows are moved, and only counts are ordered per merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import distance_km

_UNIT, _TENTH = 1_000_000, 100_000


def _ahead(counts: DataFrame, value: str) -> DataFrame:
    """Add ``ahead``, the rows of the same merchant and axis with a smaller value."""
    smaller = (Window.partitionBy("merchant_name", "axis").orderBy(value)
               .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("ahead", F.coalesce(F.sum("n").over(smaller), F.lit(0)))


def median_points(located: DataFrame) -> DataFrame:
    """Exact median latitude and longitude per merchant: (merchant_name, median_lat, median_long).

    For an even number of rows the median is the mean of the middle two.
    """
    axis = lambda k, name: F.struct(F.lit(k).alias("axis"), (F.col(name) * _UNIT).cast("long").alias("value"))
    values = (located.select("merchant_name", F.inline(F.array(axis(0, "merch_lat"), axis(1, "merch_long"))))
              .withColumn("tenth", F.floor(F.col("value") / _TENTH)))
    keys = ["merchant_name", "axis"]
    tenths = _ahead(values.groupBy(*keys, "tenth").agg(F.count(F.lit(1)).alias("n")), "tenth")
    total = F.sum("n").over(Window.partitionBy(*keys))
    # Places of the middle rows, counted from 0; the same one twice for an odd number.
    holds = lambda place: (F.col(place) >= F.col("ahead")) & (F.col(place) < F.col("ahead") + F.col("n"))
    tenths = (tenths.withColumn("low", F.floor((total - 1) / 2)).withColumn("high", F.floor(total / 2))
              .where(holds("low") | holds("high")).select(*keys, "tenth", F.col("ahead").alias("below"), "low", "high"))
    middle = (values.join(tenths, [*keys, "tenth"])
              .groupBy(*keys, "tenth", "below", "low", "high", "value").agg(F.count(F.lit(1)).alias("n")))
    inside = (Window.partitionBy(*keys, "tenth").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    middle = middle.withColumn("ahead", F.col("below") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    at = lambda place: F.max(F.when(holds(place), F.col("value")))
    medians = middle.groupBy(*keys).agg(((at("low") + at("high")) / (2.0 * _UNIT)).alias("median"))
    of = lambda k: F.max(F.when(F.col("axis") == k, F.col("median")))
    return medians.groupBy("merchant_name").agg(of(0).alias("median_lat"), of(1).alias("median_long"))


def merchant_location_spread(facts: DataFrame, far_path: str, far_km: float = 100) -> DataFrame:
    """How widely each merchant's purchases scatter around their median point.

    Rows more than ``far_km`` away are written to ``far_path`` as (trans_num,
    merchant_name, distance_km).
    """
    rows = facts.select("trans_num", "merchant_name", "merch_lat", "merch_long")
    located = F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull()
    placed = rows.join(median_points(rows.where(located)), "merchant_name", "left")
    distance = distance_km(F.col("median_lat"), F.col("median_long"), F.col("merch_lat"), F.col("merch_long"))
    placed = placed.withColumn("distance_km", F.when(located, distance))
    (placed.where(F.col("distance_km") > far_km).select("trans_num", "merchant_name", "distance_km")
     .write.parquet(far_path))
    rounded = lambda c: F.round(c, 2)
    return placed.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("txns"), F.count("distance_km").alias("located_txns"),
        F.max("median_lat").alias("median_lat"), F.max("median_long").alias("median_long"),
        rounded(F.avg("distance_km")).alias("avg_distance_km"), rounded(F.max("distance_km")).alias("max_distance_km"),
        F.count_if(F.col("distance_km") > far_km).alias("far_txns"))
