"""Fraud rates by segment: category, demographics, calendar and amount.

Every function takes the latest-version fact rows (``sources.fact_rows``)
and returns one row per segment.  Rates share the measures of
``functions.rate_aggs``: ``total_txns`` (rows), ``fraud_txns`` (sum of the
label, NULL adding 0) and ``fraud_rate_pct`` (rounded half-up to 3 places).

All of them are a partial aggregate per input partition, one shuffle of the
(small) partial results, and a final aggregate.  Comparisons against a
portfolio-wide figure use scalar subqueries over the already-grouped rows, so
no window ever runs without a partition key over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import (
    age_band, amount_tier, avg_amount_half_up, distance_km, fraud_sum,
    half_up_ratio, month_label, rate_aggs, txn_type, weekday_name, with_rate,
)

TS = "trans_date_trans_time"


def rate_by(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows, fraud count and rate per value of ``keys`` (NULL is a group)."""
    return with_rate(facts.groupBy(*keys).agg(*rate_aggs()))


def portfolio_summary(facts: DataFrame) -> DataFrame:
    """One row even for empty input; the only rate rounded to 4 places."""
    agg = facts.agg(F.count(F.lit(1)).alias("total_txns"),
                    F.sum(F.col("is_fraud").cast("long")).alias("total_frauds"))
    return agg.withColumn("fraud_rate_pct",
                          half_up_ratio(F.col("total_frauds"), F.col("total_txns"), 4))


def rate_by_category(facts: DataFrame) -> DataFrame:
    return rate_by(facts, "category")


def rate_by_gender(facts: DataFrame) -> DataFrame:
    return rate_by(facts, "gender")


def rate_by_job(facts: DataFrame, more_than: int = 500) -> DataFrame:
    """Occupations (as stored) with strictly more than ``more_than`` rows."""
    return rate_by(facts, "job").where(F.col("total_txns") > more_than)


def states_by_fraud_count(facts: DataFrame) -> DataFrame:
    return rate_by(facts, "state")


def states_by_fraud_rate(facts: DataFrame) -> DataFrame:
    """Same figures as ``states_by_fraud_count``; the rate is NULL-safe on 0 rows."""
    return rate_by(facts, "state").select("state", "total_txns", "fraud_txns", "fraud_rate_pct")


def rate_by_age_band(facts: DataFrame, edges: tuple[int, int, int] = (30, 45, 60)) -> DataFrame:
    return rate_by(facts, age_band(F.col("dob"), F.col(TS), edges).alias("age_band"))


def rate_by_hour(facts: DataFrame) -> DataFrame:
    return rate_by(facts, F.hour(TS).cast("int").alias("txn_hour"))


def rate_by_weekday(facts: DataFrame) -> DataFrame:
    day_no = F.dayofweek(F.to_date(F.col(TS))).cast("int")
    out = rate_by(facts, day_no.alias("day_no"))
    return out.select(weekday_name(F.col("day_no")).alias("weekday"), "day_no",
                      "total_txns", "fraud_txns", "fraud_rate_pct")


def rate_by_month(facts: DataFrame) -> DataFrame:
    return rate_by(facts, month_label(F.col(TS)).alias("ym"))


def rate_by_amount_tier(facts: DataFrame,
                        edges: tuple[int, int, int, int] = (10, 50, 200, 1000)) -> DataFrame:
    return rate_by(facts, amount_tier(F.col("amt"), edges).alias("amount_tier"))


def _pooled_rate_exceeded(rate: Column, fraud_total: Column, rows_total: Column) -> Column:
    """``rate > 100 * fraud_total / rows_total`` compared exactly, without dividing."""
    return rate.cast("decimal(38,3)") * rows_total.cast("decimal(38,0)") > \
        fraud_total.cast("decimal(38,0)") * 100


def categories_above_portfolio(facts: DataFrame) -> DataFrame:
    """Categories whose *rounded* rate beats the *unrounded* pooled rate."""
    cats = rate_by_category(facts)
    pooled = cats.agg(F.sum("fraud_txns").alias("f"), F.sum("total_txns").alias("n"))
    f_all = pooled.select("f").scalar()
    n_all = pooled.select("n").scalar()
    return (cats.where(_pooled_rate_exceeded(F.col("fraud_rate_pct"), f_all, n_all))
            .select("category", "fraud_rate_pct"))


def categories_above_mean_rate(facts: DataFrame) -> DataFrame:
    """Categories whose unrounded rate beats the plain mean of category rates."""
    cats = facts.groupBy("category").agg(*rate_aggs()).withColumn(
        "_rate", F.col("fraud_txns").cast("double") * 100 / F.col("total_txns"))
    mean_rate = cats.agg(F.avg("_rate")).scalar()
    return with_rate(cats.where(F.col("_rate") > mean_rate)).select(
        "category", "total_txns", "fraud_txns", "fraud_rate_pct")


def category_fraud_share(facts: DataFrame) -> DataFrame:
    """Each category's share of all fraud, NULL when there is no fraud at all."""
    cats = facts.groupBy("category").agg(fraud_sum().alias("fraud_txns"))
    total = cats.agg(F.sum("fraud_txns")).scalar()
    return cats.withColumn("pct_of_all_fraud", half_up_ratio(F.col("fraud_txns"), total, 2))


def category_quarter_pivot(facts: DataFrame) -> DataFrame:
    """Fraud per category and calendar quarter as fixed columns (one shuffle)."""
    q = F.quarter(TS)
    return facts.groupBy("category").agg(*[
        fraud_sum(F.when(q == i, F.col("is_fraud"))).alias(f"q{i}_fraud") for i in range(1, 5)])


def gender_amount_pivot(facts: DataFrame) -> DataFrame:
    """Row counts per gender and amount tier; NULL amounts count only in ``total``."""
    amt = F.col("amt")
    return facts.groupBy("gender").agg(
        F.count_if(amt < 50).alias("tier_under_50"),
        F.count_if((amt >= 50) & (amt < 200)).alias("tier_50_199"),
        F.count_if(amt >= 200).alias("tier_200_plus"),
        F.count(F.lit(1)).alias("total"))


def amount_by_label(facts: DataFrame) -> DataFrame:
    """Amount statistics per raw label value; a NULL label is a second 'Legitimate'."""
    agg = facts.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").alias("_sum"), F.count("amt").alias("_n"),
        F.max("amt").alias("max_amount"), F.min("amt").alias("min_amount"))
    return agg.select("is_fraud", txn_type().alias("txn_type"), "txns",
                      avg_amount_half_up(F.col("_sum"), F.col("_n")).alias("avg_amount"),
                      "max_amount", "min_amount")


def distance_by_label(facts: DataFrame) -> DataFrame:
    """Home-to-merchant distance per raw label value."""
    d = distance_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    agg = facts.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("txns"),
                                        F.avg(d).alias("_avg"), F.max(d).alias("_max"))
    return agg.select("is_fraud", txn_type().alias("txn_type"), "txns",
                      F.round("_avg", 2).alias("avg_distance_km"),
                      F.round("_max", 2).alias("max_distance_km"))


def fraud_by_cohort(facts: DataFrame) -> DataFrame:
    """Fraud rate by month of each card's first purchase, over whole histories.

    Two aggregates: per card (partial + final, skew-safe for hot cards), then
    per cohort over the much smaller per-card rows.
    """
    cards = (facts.where(F.col("cc_num").isNotNull())
             .groupBy("cc_num")
             .agg(F.min(TS).alias("_first"), F.count(F.lit(1)).alias("_rows"),
                  fraud_sum().alias("_fraud")))
    cohorts = cards.groupBy(month_label(F.col("_first")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("_fraud").alias("fraud_txns"), F.sum("_rows").alias("_rows"))
    return cohorts.select("cohort_month", "cohort_size", "fraud_txns",
                          half_up_ratio(F.col("fraud_txns"), F.col("_rows"), 3).alias("fraud_rate_pct"))
