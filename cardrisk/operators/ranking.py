"""Global ranks without a single-partition window.

A window with no partition key moves every row into one task.  The helpers
here rank large inputs with a distributed sort instead, and rank by a measure
through the (small) histogram of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no",
                      total_name: str | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` over the whole input, at any size.

    The rows are range-partitioned and sorted by ``order`` (a distributed
    sort), each range partition numbers its own rows, and a partition's
    offset is the row count of all lower partitions.  The sorted, numbered
    rows are checkpointed once to the shared checkpoint folder so both uses
    see the same partition boundaries; the per-partition counts have one row
    per partition, a proven bound, so they are broadcast.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    # monotonically_increasing_id restarts per partition at partition_id << 33,
    # and increases with the row's position inside its sorted partition.
    tagged = tagged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"),
                             F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (tagged.join(F.broadcast(offsets), "_part")
           .withColumn(name, F.col("_offset") + F.col("_local")))
    out = out.drop("_part", "_local", "_offset")
    return out.withColumnRenamed("_total", total_name) if total_name else out.drop("_total")


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """NTILE bucket (1-based) of a 0-based position among ``total`` rows.

    The first ``total % buckets`` buckets hold one row more than the rest.
    """
    q = F.call_function("div", total, F.lit(buckets))
    r = total % buckets
    big = (q + 1) * r
    return F.when(position < big, F.call_function("div", position, q + 1) + 1) \
        .otherwise(r + F.call_function("div", position - big, F.greatest(q, F.lit(1))) + 1) \
        .cast("int")


def rank_by_value(df: DataFrame, value: str, rank_name: str = "rnk",
                  dense_name: str = "dense_rnk") -> DataFrame:
    """RANK and DENSE_RANK by ``value`` descending, without a global window.

    A rank depends only on how many rows hold a larger value, so it is read
    from the histogram of distinct values: one row per distinct value, far
    fewer than the rows (for counts, at most sqrt(2 * total) values).  The
    histogram is ranked with a window and joined back on the value.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col(value).desc_nulls_last())
    hist = (hist.withColumn("_ahead", F.coalesce(
                F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn(dense_name, F.row_number().over(w).cast("int"))
            .withColumn(rank_name, (F.col("_ahead") + 1).cast("int"))
            .select(value, rank_name, dense_name))
    return df.join(hist, df[value].eqNullSafe(hist[value]), "left").drop(hist[value])
