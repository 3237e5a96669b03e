"""Reviewed label corrections: preview, validation and a corrected snapshot.

Parquet files are immutable, so a correction never updates in place: the
corrected facts are written as a new snapshot and readers switch to it only
after the write has succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.layout import fact_table


def preview_label_corrections(facts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each correction of a known transaction with its current and proposed label."""
    cur = facts.select("trans_num", F.col("is_fraud").alias("old_is_fraud"))
    return fixes.join(cur, "trans_num").select(
        "fix_id", "trans_num", "old_is_fraud", F.col("is_fraud").alias("new_is_fraud"))


def classify_corrections(fixes: DataFrame) -> DataFrame:
    """Every correction with ``reason``: NULL if valid, else why it is rejected.

    A correction is valid when its label is 0 or 1 and it is the only
    correction of its transaction.
    """
    per_key = fixes.groupBy("trans_num").agg(F.count(F.lit(1)).alias("_n"))
    rows = fixes.join(per_key, "trans_num")
    reason = (F.when(F.col("_n") > 1, F.lit("duplicate_trans_num"))
              .when(F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1), F.lit("invalid_label")))
    return rows.withColumn("reason", reason).drop("_n")


def rejected_corrections(fixes: DataFrame) -> DataFrame:
    return classify_corrections(fixes).where(F.col("reason").isNotNull())


def corrected_rows(facts: DataFrame, fixes: DataFrame) -> DataFrame:
    """All columns of ``facts`` with valid corrections applied to ``is_fraud``.

    Valid corrections are one row per ``trans_num`` and few compared with the
    facts; the join leaves the fact side's partitioning to AQE (broadcast of
    the corrections when small).
    """
    valid = (classify_corrections(fixes).where(F.col("reason").isNull())
             .select("trans_num", F.col("is_fraud").alias("_new")))
    rows = facts.join(valid, "trans_num", "left")
    return rows.withColumn("is_fraud", F.coalesce(F.col("_new"), F.col("is_fraud")).cast("tinyint")) \
        .drop("_new").select(*facts.columns)


def apply_label_corrections(facts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fact rows with valid corrections applied; others unchanged, row count kept."""
    return fact_table(corrected_rows(facts, fixes))


def write_corrected_snapshot(facts: DataFrame, fixes: DataFrame, path: str,
                             rejected_path: str | None = None) -> DataFrame:
    """Write the corrected facts to a new ``path`` (inputs untouched) and read them back.

    Rejected corrections go to ``rejected_path`` with their reason.  The
    write refuses an existing path, so a published snapshot is never
    overwritten; readers switch to ``path`` once this returns.
    """
    apply_label_corrections(facts, fixes).write.mode("errorifexists").parquet(path)
    if rejected_path:
        rejected_corrections(fixes).write.mode("overwrite").parquet(rejected_path)
    return facts.sparkSession.read.parquet(path)
