"""Staged transaction rows and the latest version of each transaction.

Staging holds one row per line of a landed file.  Files overlap (fragments
loaded twice) and transactions are re-sent with corrections, so analyses run
over the *latest version* of each ``trans_num``: among staged rows with a
merchant, the one with the latest ``arrived_at``, then greatest ``src_file``,
then greatest ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 23 columns of the flat transaction layout, in file order.
LAYOUT_FIELDS = [
    ("row_id", T.IntegerType()),
    ("trans_date_trans_time", T.TimestampNTZType()),
    ("cc_num", T.LongType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DecimalType(10, 2)),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("lat", T.DecimalType(9, 6)),
    ("long", T.DecimalType(9, 6)),
    ("city_pop", T.IntegerType()),
    ("job", T.StringType()),
    ("dob", T.DateType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DecimalType(9, 6)),
    ("merch_long", T.DecimalType(9, 6)),
    ("is_fraud", T.ByteType()),
]
LAYOUT_COLUMNS = [name for name, _ in LAYOUT_FIELDS]

STAGED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LAYOUT_FIELDS]
    + [T.StructField("src_file", T.StringType(), True),
       T.StructField("arrived_at", T.TimestampType(), True)])

LABEL_FIXES_SCHEMA = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("is_fraud", T.ByteType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("note", T.StringType()),
])

REPORT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Columns of the fact rows most analyses return: the transaction's own values
# with the merchant name cleaned of its marker.
FACT_COLUMNS = [
    "trans_num", "cc_num", "merchant_name", "category", "trans_date_trans_time",
    "unix_time", "amt", "merch_lat", "merch_long", "is_fraud",
]

_SCHEMAS = {
    "card_txn_staged": STAGED_SCHEMA,
    "label_fixes": LABEL_FIXES_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "card_txn_csv": CSV_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txn_staged")


def read_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_fixes")


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def newest_first() -> list[Column]:
    """Version order of a transaction: newest arrival, then file, then line."""
    return [F.col("arrived_at").desc(), F.col("src_file").desc(), F.col("row_id").desc()]


def latest_versions(staged: DataFrame) -> DataFrame:
    """One row per ``trans_num``: its newest staged version that has a merchant.

    Expressed as ``row_number() = 1`` over ``trans_num`` so that Catalyst
    prunes unused columns below the shuffle and inserts a partial
    ``WindowGroupLimit`` before it (map-side reduction of exact repeats).
    ``trans_num`` is near-unique, so the hash partitioning is not skewed.
    """
    w = Window.partitionBy("trans_num").orderBy(*newest_first())
    return (staged.where(F.col("merchant").isNotNull())
            .withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


def clean_merchant_name(merchant: Column) -> Column:
    """Merchant name with every ``fraud_`` marker removed (case-sensitive)."""
    return F.replace(merchant, F.lit("fraud_"), F.lit(""))


def fact_rows(staged: DataFrame) -> DataFrame:
    """Latest versions with ``merchant_name`` added; all staged columns kept."""
    return latest_versions(staged).withColumn("merchant_name", clean_merchant_name(F.col("merchant")))
