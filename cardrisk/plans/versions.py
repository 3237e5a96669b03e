"""Every version of each transaction, with the period in which it was current.

The table only holds the row that opened each version.  When a version ended
follows from the next one, so recording a batch writes new versions and leaves
all earlier files as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.plans import appended
from cardrisk.plans.load import FACT_VERSION_SCHEMA, VERSION_COLUMNS, fact_versions
from cardrisk.sources.staging import FACT_COLUMNS

VALUES = [c for c in FACT_COLUMNS if c != "trans_num"]
_OPENED = T.StructType([*FACT_VERSION_SCHEMA.fields, T.StructField("version_no", T.IntegerType()),
                        T.StructField("changed_columns", T.ArrayType(T.StringType()))])


def _opened(spark: SparkSession, root: str) -> DataFrame:
    parts = appended.entries(spark, root)
    return appended.read(spark, root, parts, _OPENED) if parts else spark.createDataFrame([], _OPENED)


def _newest(opened: DataFrame) -> DataFrame:
    w = Window.partitionBy("trans_num").orderBy(F.col("version_no").desc())
    return opened.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def record_versions(staged_batch: DataFrame, root: str) -> int:
    """Add the versions that a batch of staged rows opens to the table at ``root``; return how many.

    Batches come in the order of arrival, split between arrival times.  Rows
    that are not newer than a transaction's current version were taken in
    before, so a batch that is recorded again adds nothing.
    """
    rows = fact_versions(staged_batch)
    current = _newest(_opened(staged_batch.sparkSession, root).join(rows.select("trans_num"), "trans_num", "left_semi"))
    both = rows.unionByName(current.drop("changed_columns"), allowMissingColumns=True)
    version, known = F.struct(*VERSION_COLUMNS), F.col("version_no").isNotNull()
    whole = Window.partitionBy("trans_num")
    order = whole.orderBy(*VERSION_COLUMNS)
    both = both.withColumn("_held", F.max(F.when(known, version)).over(whole)).where(
        known | F.col("_held").isNull() | (version > F.col("_held")))
    both = both.withColumn("_last", F.lag(F.struct(*VALUES)).over(order))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in sorted(VALUES)]))
    first = F.col("_last").isNull()
    both = both.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed))
    opens = ~known & (first | (F.size("changed_columns") > 0))
    number = F.coalesce(F.max("version_no").over(whole), F.lit(0)) + F.count_if(opens).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    new = both.withColumn("_no", number.cast("int")).where(opens).withColumn("version_no", F.col("_no"))
    return appended.append(new.select(*_OPENED.names), root)


def transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions; the period of the current one has no end."""
    order = Window.partitionBy("trans_num").orderBy("version_no")
    return _opened(spark, root).select(
        "trans_num", "version_no", F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"), "changed_columns", *VALUES)


def facts_known_at(spark: SparkSession, root: str, instant: dt.datetime) -> DataFrame:
    """The fact table as it was known at a past moment."""
    return _newest(_opened(spark, root).where(F.col("arrived_at") <= F.lit(instant))).select(*FACT_COLUMNS)
