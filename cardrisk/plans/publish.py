"""Publishing several tables at once, so that readers never see a mix of versions.

Every version of a table is written to a folder of its own.  A version counts
from the moment its rows in the manifest are there; these are written last, as
one file for all tables.  A run that stops earlier leaves folders that no
reader looks at, and the former version stays in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.plans.storage import append_log, read_if_exists

MANIFEST_SCHEMA = T.StructType([T.StructField("version", T.StringType()), T.StructField("table_name", T.StringType()),
                                T.StructField("rows_loaded", T.LongType())])


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root}/_manifest", MANIFEST_SCHEMA)


def write_version(root: str, tables: dict[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
    """Write the tables as a new, unpublished version; return its name and the tables read back."""
    spark = next(iter(tables.values())).sparkSession
    manifest = _manifest(spark, root)
    latest = manifest.agg(F.max("version")).first()[0] if manifest else "v0-"
    version = f"v{int(latest[1:].split('-')[0]) + 1:010d}-{uuid.uuid4().hex[:8]}"
    written = {}
    for name, df in tables.items():
        path = f"{root}/{name}/version={version}"
        df.write.parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return version, written


def publish(root: str, version: str, tables: dict[str, DataFrame]) -> None:
    """Make a version that `write_version` wrote the current one."""
    spark = next(iter(tables.values())).sparkSession
    append_log(spark, f"{root}/_manifest", [(version, name, df.count()) for name, df in tables.items()], MANIFEST_SCHEMA)


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table of the current version: (table_name, rows_loaded)."""
    manifest = _manifest(spark, root)
    if manifest is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("table_name", "rows_loaded")
    latest = manifest.agg(F.max("version")).first()[0]
    return manifest.where(F.col("version") == latest).select("table_name", "rows_loaded")


def published(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named tables, all from the version that is current now."""
    manifest = _manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"nothing has been published below {root}")
    latest = manifest.agg(F.max("version")).first()[0]
    return [spark.read.parquet(f"{root}/{name}/version={latest}") for name in names]


def create_views(root: str, db: str, tables: dict[str, DataFrame]) -> None:
    """Create the namespace and a view for each table that follows the current version.

    All views read the same manifest, so they switch at the same moment; the
    version is a folder name, so only the current folder is scanned.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, df in tables.items():
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT {columns} FROM parquet.`{root}/{name}` "
                  f"WHERE version = (SELECT max(version) FROM parquet.`{root}/_manifest`)")
