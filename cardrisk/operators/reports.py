"""Parameterised reports and named views, callable from code and from SQL.

``register_report_functions`` defines SQL table/scalar functions over a
registered fact view, so SQL users call ``category_report(DATE'..', DATE'..')``
with typed parameters just as Python users call the functions here.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import fraud_loss, fraud_sum, rate_aggs, with_rate
from cardrisk.operators import entities, sequences

TS = "trans_date_trans_time"


def _as_date(value) -> F.Column:
    if isinstance(value, F.Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def category_report(facts: DataFrame, start_date="2019-01-01", end_date="2019-03-31") -> DataFrame:
    """Rate and loss per category for purchases from start 00:00 to the end of end_date."""
    lo = _as_date(start_date).cast("timestamp_ntz")
    hi = F.date_add(_as_date(end_date), 1).cast("timestamp_ntz")
    rows = facts.where((F.col(TS) >= lo) & (F.col(TS) < hi))
    out = rows.groupBy("category").agg(*rate_aggs(), fraud_loss().alias("fraud_loss"))
    return with_rate(out).select("category", "total_txns", "fraud_txns", "fraud_rate_pct", "fraud_loss")


def category_loss(facts: DataFrame, category: str = "shopping_net") -> DataFrame:
    """Total fraud loss of one category: 0.00 without fraud, NULL without rows."""
    rows = facts.where(F.col("category") == F.lit(category))
    agg = rows.agg(F.count(F.lit(1)).alias("_n"),
                   F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))).alias("_loss"))
    total = F.when(F.col("_n") > 0, F.coalesce(F.col("_loss"), F.lit(Decimal("0.00"))))
    return agg.select(total.cast("decimal(14,2)").alias("total_loss"))


def fraud_in_period(facts: DataFrame, start="2019-06-01", end="2019-06-30") -> DataFrame:
    """Fraud count and amount with purchase time in [start 00:00, end 00:00], both included.

    On a layout partitioned by ``is_fraud`` and ``txn_month`` the label and
    month conditions prune partitions; on plain facts they are ordinary filters.
    """
    lo_d, hi_d = _as_date(start), _as_date(end)
    lo, hi = lo_d.cast("timestamp_ntz"), hi_d.cast("timestamp_ntz")
    rows = facts.where(F.col("is_fraud") == 1)
    if "txn_month" in facts.columns:
        rows = rows.where((F.col("txn_month") >= F.trunc(lo_d, "month"))
                          & (F.col("txn_month") <= F.trunc(hi_d, "month")))
    rows = rows.where(F.col(TS).between(lo, hi))
    return rows.agg(F.count(F.lit(1)).alias("fraud_txns"),
                    F.sum("amt").cast("decimal(20,2)").alias("fraud_amt"))


def daily_summary(facts: DataFrame) -> DataFrame:
    return sequences.daily_summary(facts)


def high_risk_customers(facts: DataFrame) -> DataFrame:
    return entities.high_risk_customers(facts)


def register_views(spark: SparkSession, facts: DataFrame, prefix: str = "") -> list[str]:
    """Register the fact rows and the two standing views as temporary views."""
    names = {f"{prefix}txn_facts": facts,
             f"{prefix}daily_summary": daily_summary(facts),
             f"{prefix}high_risk_customers": high_risk_customers(facts)}
    for name, df in names.items():
        df.createOrReplaceTempView(name)
    return list(names)


def register_report_functions(spark: SparkSession, facts_view: str = "txn_facts") -> None:
    """Define SQL functions ``category_report(start, end)`` and ``category_loss(category)``.

    Both read ``facts_view``; SQL callers pass typed parameters, e.g.
    ``SELECT * FROM category_report(DATE'2019-01-01', DATE'2019-03-31')``.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION category_report(start_date DATE, end_date DATE)
        RETURNS TABLE (category STRING, total_txns BIGINT, fraud_txns BIGINT,
                       fraud_rate_pct DECIMAL(10,3), fraud_loss DECIMAL(20,2))
        RETURN
          SELECT category, total_txns, fraud_txns,
                 CAST(CAST(((200000 * fraud_txns + total_txns) div (2 * total_txns)) AS DECIMAL(38,0))
                      * 0.001 AS DECIMAL(10,3)) AS fraud_rate_pct,
                 fraud_loss
          FROM (SELECT category, COUNT(*) AS total_txns,
                       COALESCE(SUM(CAST(is_fraud AS BIGINT)), 0) AS fraud_txns,
                       CAST(COALESCE(SUM(CASE WHEN is_fraud = 1 THEN amt END), 0) AS DECIMAL(20,2)) AS fraud_loss
                FROM {facts_view}
                WHERE trans_date_trans_time >= CAST(start_date AS TIMESTAMP_NTZ)
                  AND trans_date_trans_time < CAST(date_add(end_date, 1) AS TIMESTAMP_NTZ)
                GROUP BY category)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION category_loss(cat STRING)
        RETURNS DECIMAL(14,2)
        RETURN (SELECT CAST(CASE WHEN COUNT(*) > 0
                                 THEN COALESCE(SUM(CASE WHEN is_fraud = 1 THEN amt END), 0) END
                            AS DECIMAL(14,2))
                FROM {facts_view} WHERE category = cat)
    """)


