"""Figures as known at a past moment beside the final ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import month_label

TS = "trans_date_trans_time"


def _sole_fixes(fixes: DataFrame) -> DataFrame:
    """Per transaction, the earliest correction and when a second one came.

    A correction holds while it is the only one, so these two say which label
    applied at any moment.
    """
    order = Window.partitionBy("trans_num").orderBy("reviewed_at", "fix_id")
    two = fixes.withColumn("_k", F.row_number().over(order)).where("_k <= 2")
    at = lambda k, name: F.max(F.when(F.col("_k") == k, F.col(name)))
    return two.groupBy("trans_num").agg(at(1, "is_fraud").alias("_label"), at(1, "reviewed_at").alias("_from"),
                                        at(2, "reviewed_at").alias("_until"))


def month_close_restatement(staged: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each month's volume, frauds and loss when it closed and by all that is known now.

    A month closes at midnight UTC after its last day.  A staged version shows
    in the closed figures of its own month if it had arrived by then and no
    newer one had; so each version is judged once, beside its successor, for
    all months together.
    """
    versions = Window.partitionBy("trans_num").orderBy("arrived_at", "src_file", "row_id")
    month = F.trunc(F.to_date(F.col(TS)), "month")
    closing = F.add_months(month, 1).cast("timestamp_ntz")
    utc = lambda c: F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(c).cast("timestamp_ntz"))
    rows = (staged.where(F.col("merchant").isNotNull())
            .select("trans_num", TS, "amt", "is_fraud", utc("arrived_at").alias("_arrived"),
                    F.lead(utc("arrived_at")).over(versions).alias("_next"))
            .where(F.col(TS).isNotNull()).withColumn("_closing", closing))
    before = lambda c: F.coalesce(F.col(c) < F.col("_closing"), F.lit(False))
    rows = rows.select("*", (before("_arrived") & ~before("_next")).alias("_closed"), F.col("_next").isNull().alias("_final"))
    sole = _sole_fixes(fixes).select("trans_num", "_label", utc("_from").alias("_from"), utc("_until").alias("_until"))
    rows = rows.where("_closed OR _final").join(sole, "trans_num", "left")
    label = lambda holds: F.when(holds & F.col("_label").isin(0, 1), F.col("_label")).otherwise(F.col("is_fraud"))
    views = {"closed": label(before("_from") & ~before("_until")),
             "final": label(F.col("_from").isNotNull() & F.col("_until").isNull())}

    def figures(view: str, own: Column) -> list[Column]:
        shown, fraud = F.col(f"_{view}"), F.col(f"_{view}") & F.coalesce(own == 1, F.lit(False))
        return [F.count_if(shown).alias(f"{view}_txns"), F.count_if(fraud).alias(f"{view}_fraud_txns"),
                F.coalesce(F.sum(F.when(fraud, F.col("amt"))), F.lit(0)).cast("decimal(20,2)").alias(f"{view}_fraud_loss")]

    return rows.groupBy(month_label(F.col(TS)).alias("txn_month")).agg(
        *[c for view, own in views.items() for c in figures(view, own)])
