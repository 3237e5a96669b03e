"""Tables that grow by appended folders, so that a small batch rewrites nothing old.

A log names the folders that make up a table.  Each is written before its log
entry, so a stopped run leaves only a folder that no reader looks at.  An entry
marked ``base`` stands for everything before it.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from cardrisk.plans.storage import append_log, read_if_exists

_LOG = T.StructType([T.StructField("entry", T.LongType()), T.StructField("folder", T.StringType()),
                     T.StructField("base", T.BooleanType()), T.StructField("rows", T.LongType())])


def new_folder() -> str:
    return f"part-{uuid.uuid4().hex[:12]}"


def entries(spark: SparkSession, root: str) -> list[Row]:
    """Log entries of the table from its newest base on, oldest first."""
    log = read_if_exists(spark, f"{root}/_log", _LOG)
    rows = log.orderBy("entry").collect() if log else []   # one row for each batch
    return rows[max((i for i, r in enumerate(rows) if r["base"]), default=0):]


def recorded(spark: SparkSession, root: str) -> DataFrame:
    """Every folder that was ever part of the table."""
    return spark.read.schema(_LOG).parquet(f"{root}/_log").select("folder")


def append(df: DataFrame, root: str, base: bool = False, folder: str | None = None) -> int:
    """Write ``df`` to a folder of its own and make it part of the table; return its rows."""
    spark, folder = df.sparkSession, folder or new_folder()
    df.write.parquet(f"{root}/{folder}")
    rows = spark.read.schema(df.schema).parquet(f"{root}/{folder}").count()
    known = entries(spark, root)
    append_log(spark, f"{root}/_log", [(known[-1]["entry"] + 1 if known else 0, folder, base, rows)], _LOG)
    return rows


def read(spark: SparkSession, root: str, parts: list[Row], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{root}/{r['folder']}" for r in parts])
