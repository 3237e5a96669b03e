"""Loading the star schema and merging staged rows into the fact table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.operators import star
from cardrisk.plans import appended, publish
from cardrisk.plans.storage import read_if_exists
from cardrisk.sources.files import read_staging_csv, staged_rows
from cardrisk.sources.staging import FACT_COLUMNS, STAGED_SCHEMA, clean_merchant_name, fact_rows, newest_first


def create_staging(spark: SparkSession, table: str, root: str, replace: bool = False) -> None:
    """Create the typed staging table ``db.name`` when absent.

    With ``replace`` an empty table in a new folder takes the place of the old
    one, whose files stay where they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGED_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"LOCATION '{root}/staging-{uuid.uuid4().hex[:12]}'")


def load_csv_files(spark: SparkSession, paths: str | Sequence[str], table: str, root: str,
                   replace: bool = False) -> DataFrame:
    """Append comma-separated transaction files to a staging table; return (table_name, rows_loaded).

    Fields bind to the declared columns by position.  Nothing is removed:
    loading a file again repeats its rows, and labels of any number stay, for
    `quarantine_invalid` to judge.  A line that does not fit the layout stops
    the load before anything is appended.
    """
    create_staging(spark, table, root, replace)
    parsed = read_staging_csv(spark, paths, check_label=False)
    reject = F.raise_error(F.concat_ws(" ", F.lit("bad line:"), "src_file", F.col("line_no").cast("string"), "reason"))
    checked = parsed.withColumn("kind", F.when(F.col("kind") == "bad", reject.cast("string")).otherwise(F.col("kind")))
    staged_rows(checked).write.insertInto(table)
    return spark.table(table).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.lit(table).alias("table_name"), "rows_loaded")


def load_star_schema(staged: DataFrame, root: str, db: str = "card_risk") -> DataFrame:
    """Build, check and (only if every check passes) publish the star schema.

    The tables are written once, checked as written, and published together;
    a failed check leaves the current tables as they are.  Views in ``db``
    follow the published version.  Returns the eight constraint rows with
    ``written``; `publish.published_counts` reports the loaded rows.
    """
    merchants = star.build_merchants(staged).drop("categories_for_name")
    built = {"customers": star.build_customers(staged).drop("profiles_for_card"), "merchants": merchants,
             "transactions": star.build_transactions(staged, merchants)}
    return _publish_checked(built, root, db)


def _publish_checked(built: dict[str, DataFrame], root: str, db: str) -> DataFrame:
    version, tables = publish.write_version(root, built)
    checks = star.check_constraints(tables["customers"], tables["merchants"], tables["transactions"]).collect()
    ok = all(r["violations"] == 0 for r in checks)
    if ok:
        publish.publish(root, version, tables)
        publish.create_views(root, db, tables)
    schema = "constraint_name STRING, violations BIGINT, written BOOLEAN"
    return tables["customers"].sparkSession.createDataFrame(
        [(r["constraint_name"], r["violations"], ok) for r in checks], schema)


def load_clean_star(staged: DataFrame, root: str, db: str = "card_risk") -> DataFrame:
    """Load the star schema from dirty staging; return its transactions with their merchant and holder.

    Rows that break a rule only go to ``quarantine``, with the rules' names.
    What is left is settled so that all constraints hold: the latest version of
    each transaction, the holder's profile of a card's latest purchase, and the
    category that most of a merchant's transactions carry.  Cards and merchants
    that had to be settled are listed in ``conflicts``.  All five tables are
    published together, after the checks.
    """
    rejected, valid = star.split_staged(staged)
    # Written once, as every table is built from it.
    _, parts = publish.write_version(f"{root}/_work", {"facts": fact_rows(valid)})
    facts = parts["facts"]
    merchants = star.settled_merchants(facts)
    named = facts.join(merchants.select("merchant_id", "merchant_name"), "merchant_name")
    checks = _publish_checked({
        "customers": star.settled_customers(facts), "merchants": merchants,
        "transactions": named.select(*star.TRANSACTION_COLUMNS), "conflicts": star.conflicts(facts),
        "quarantine": rejected}, root, db)
    broken = [r["constraint_name"] for r in checks.where("NOT written AND violations > 0").collect()]
    if broken:
        raise ValueError(f"constraints do not hold: {', '.join(broken)}")
    return star.joined_star(*publish.published(staged.sparkSession, root, "customers", "merchants", "transactions"))


VERSION_COLUMNS = ["arrived_at", "src_file", "row_id"]
FACT_VERSION_SCHEMA = T.StructType([
    T.StructField("trans_num", T.StringType()), T.StructField("cc_num", T.LongType()),
    T.StructField("merchant_name", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("trans_date_trans_time", T.TimestampNTZType()),
    T.StructField("unix_time", T.LongType()), T.StructField("amt", T.DecimalType(10, 2)),
    T.StructField("merch_lat", T.DecimalType(9, 6)), T.StructField("merch_long", T.DecimalType(9, 6)),
    T.StructField("is_fraud", T.ByteType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("src_file", T.StringType()), T.StructField("row_id", T.IntegerType()),
])
FILES_LOG_SCHEMA = T.StructType([T.StructField("folder", T.StringType()), T.StructField("src_file", T.StringType())])


def fact_versions(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("merchant").isNotNull())
            .withColumn("merchant_name", clean_merchant_name(F.col("merchant")))
            .select(*[f.name for f in FACT_VERSION_SCHEMA.fields]))


def _newest(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("trans_num").orderBy(*newest_first())
    return rows.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def current_facts(spark: SparkSession, root: str, with_versions: bool = False) -> DataFrame | None:
    """The fact table under ``root`` (None before the first merge).

    Changes since the last compaction replace rows of the base.  They are few,
    so Spark can send them to the base's tasks instead of shuffling the base.
    """
    parts = appended.entries(spark, root)
    if not parts:
        return None
    df = appended.read(spark, root, parts[:1], FACT_VERSION_SCHEMA)
    if len(parts) > 1:
        changes = _newest(appended.read(spark, root, parts[1:], FACT_VERSION_SCHEMA))
        df = df.join(changes.select("trans_num"), "trans_num", "left_anti").unionByName(changes)
    return df if with_versions else df.select(*FACT_COLUMNS)


def merge_staged_into_facts(staged_batch: DataFrame, root: str, compact_share: float = 0.2,
                            compact_batches: int = 50) -> DataFrame:
    """Upsert one batch of staged rows into the fact table at ``root``; return the table.

    The newest version of each ``trans_num`` wins (arrival, then file, then
    line), so merging batches again or in any grouping gives the same table.
    Only rows newer than what the table holds are written, beside the old ones.
    The table is compacted once its changes exceed ``compact_share`` of the base
    or come from ``compact_batches`` merges.
    """
    spark = staged_batch.sparkSession
    incoming, current = _newest(fact_versions(staged_batch)), current_facts(spark, root, with_versions=True)
    if current is not None:
        version = F.struct(*VERSION_COLUMNS)
        held = current.join(incoming.select("trans_num"), "trans_num", "left_semi").select("trans_num", version.alias("_held"))
        incoming = incoming.join(held, "trans_num", "left").where(F.col("_held").isNull() | (version > F.col("_held"))).drop("_held")
    folder = appended.new_folder()
    files = staged_batch.select(F.lit(folder).alias("folder"), "src_file").distinct()
    files.write.mode("append").parquet(f"{root}/_files")
    appended.append(incoming.select(*FACT_VERSION_SCHEMA.names), root, base=current is None, folder=folder)
    base, *changes = appended.entries(spark, root)
    if sum(r["rows"] for r in changes) > compact_share * base["rows"] or len(changes) >= compact_batches:
        compact_facts(spark, root)
    return current_facts(spark, root)


def compact_facts(spark: SparkSession, root: str) -> None:
    """Write the fact table anew as one base; readers of the old folders are not disturbed."""
    appended.append(current_facts(spark, root, with_versions=True).select(*FACT_VERSION_SCHEMA.names), root, base=True)


def merged_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Which source files each recorded merge took in: (folder, src_file)."""
    files = read_if_exists(spark, f"{root}/_files", FILES_LOG_SCHEMA)
    return None if files is None else files.join(appended.recorded(spark, root), "folder", "left_semi")
