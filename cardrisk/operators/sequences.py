"""Ordered per-card sequences and day-level time series.

Per-card neighbours (previous amount, next purchase) are computed inside
(card, purchase day) partitions, so one busy card is spread over as many
tasks as it has active days.  Only the first (or last) row of each day
needs a value from another day; those come from a small per-(card, day)
summary whose per-card window holds one row per active day.

Day series (running loss, moving averages, calendars) aggregate to one row
per day first; their windows then run over days, a count bounded by the
calendar span rather than by the data volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import fraud_loss, fraud_sum, half_up_ratio, rate_aggs, with_rate

TS = "trans_date_trans_time"


def with_neighbour(rows: DataFrame, values: list[str], direction: int, key: str = "cc_num") -> DataFrame:
    """Add ``_nb_<v>`` holding ``v`` of the previous (-1) or next (+1) row of the card.

    ``key`` may name another column than the card's.  Order within a card: time ascending with NULL first, then ``trans_num``.
    """
    day = F.to_date(F.col(TS))
    rows = rows.withColumn("_day", day)
    w = Window.partitionBy(key, "_day").orderBy(F.col(TS).asc_nulls_first(), F.col("trans_num"))
    fn = F.lag if direction < 0 else F.lead
    rows = rows.withColumn("_edge", fn(F.lit(1)).over(w).isNull())
    for v in values:
        rows = rows.withColumn(f"_in_{v}", fn(F.col(v)).over(w))
    # The row of each (card, day) that borders the neighbouring day.
    edge_row = F.struct(F.col(TS).alias("_t"), F.col("trans_num").alias("_k"), *[F.col(v) for v in values])
    edge = F.max(edge_row) if direction < 0 else F.min(edge_row)
    days = rows.groupBy(key, "_day").agg(edge.alias("_e"))
    dw = Window.partitionBy(key).orderBy(F.col("_day").asc_nulls_first())
    days = days.withColumn("_across", fn(F.col("_e")).over(dw)).select(
        F.col(key).alias("_c"), F.col("_day").alias("_d"), "_across")
    joined = rows.join(days, (rows[key] == days["_c"]) & rows["_day"].eqNullSafe(days["_d"]), "left")
    for v in values:
        joined = joined.withColumn(
            f"_nb_{v}", F.when(F.col("_edge"), F.col(f"_across.{v}")).otherwise(F.col(f"_in_{v}")))
    return joined.drop("_day", "_edge", "_c", "_d", "_across", *[f"_in_{v}" for v in values])


def amount_changes(facts: DataFrame, cc_num: int | None = None) -> DataFrame:
    """Previous amount of the same card and the change from it."""
    rows = facts.where(F.col("cc_num").isNotNull())
    if cc_num is not None:
        rows = rows.where(F.col("cc_num") == F.lit(cc_num).cast("long"))
    rows = with_neighbour(rows.select("trans_num", "cc_num", TS, "amt"), ["amt"], -1)
    return rows.select("trans_num", "cc_num", TS, "amt", F.col("_nb_amt").alias("prev_amt"),
                       (F.col("amt") - F.col("_nb_amt")).cast("decimal(11,2)").alias("amt_change"))


def time_to_next(facts: DataFrame, cc_num: int | None = None) -> DataFrame:
    """Time of the card's next purchase and the completed minutes until it."""
    rows = facts.where(F.col("cc_num").isNotNull())
    if cc_num is not None:
        rows = rows.where(F.col("cc_num") == F.lit(cc_num).cast("long"))
    rows = with_neighbour(rows.select("trans_num", "cc_num", TS), [TS], +1)
    nxt = F.col(f"_nb_{TS}")
    return rows.select("trans_num", "cc_num", TS, nxt.alias("next_txn_time"),
                       F.timestamp_diff("MINUTE", F.col(TS), nxt).alias("mins_to_next"))


def _daily(facts: DataFrame, *aggs) -> DataFrame:
    return (facts.where(F.col(TS).isNotNull())
            .groupBy(F.to_date(F.col(TS)).alias("txn_date")).agg(*aggs))


def cumulative_loss(facts: DataFrame) -> DataFrame:
    """Daily fraud loss and its running total (one row per active day)."""
    daily = _daily(facts, fraud_loss().alias("daily_fraud_amt"))
    w = Window.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_fraud_amt",
                            F.sum("daily_fraud_amt").over(w).cast("decimal(30,2)"))


def fraud_moving_average(facts: DataFrame, rows: int = 7) -> DataFrame:
    """Daily fraud count and its mean over this and the previous ``rows - 1`` active days."""
    daily = _daily(facts, fraud_sum().alias("daily_fraud_cnt"))
    w = Window.orderBy("txn_date").rowsBetween(-(rows - 1), 0)
    return daily.select("txn_date", "daily_fraud_cnt", half_up_ratio(
        F.sum("daily_fraud_cnt").over(w), F.count(F.lit(1)).over(w), 2, factor=1).alias("moving_avg_7d"))


def _calendar(facts: DataFrame) -> DataFrame:
    """Every date from the first to the last purchase date; one NULL row if none."""
    span = facts.agg(F.min(F.to_date(F.col(TS))).alias("lo"), F.max(F.to_date(F.col(TS))).alias("hi"))
    return span.select(F.explode_outer(F.sequence("lo", "hi")).alias("calendar_date"))


def daily_fraud_calendar(facts: DataFrame) -> DataFrame:
    """Fraud count for every day of the purchase span, 0 on days without fraud."""
    daily = _daily(facts, fraud_sum().alias("_f"))
    cal = _calendar(facts)
    return (cal.join(daily, cal["calendar_date"] == daily["txn_date"], "left")
            .select("calendar_date", F.coalesce("_f", F.lit(0).cast("long")).alias("fraud_cnt")))


def daily_summary(facts: DataFrame) -> DataFrame:
    """Per purchase date: volume, fraud rate and loss (NULL times form a NULL date)."""
    daily = facts.groupBy(F.to_date(F.col(TS)).alias("txn_date")).agg(
        *rate_aggs(), fraud_loss().alias("fraud_loss"))
    return with_rate(daily).select("txn_date", "total_txns", "fraud_txns", "fraud_rate_pct", "fraud_loss")


def daily_risk_dashboard(facts: DataFrame) -> DataFrame:
    """One row per calendar day: volume, fraud, loss, running loss, 7-day fraud mean.

    Days without rows are present with zeros; the 7-day mean covers calendar
    days inside the span (early frames are short).
    """
    daily = _daily(facts, *rate_aggs(), fraud_loss().alias("fraud_loss"))
    cal = _calendar(facts).where(F.col("calendar_date").isNotNull())
    days = (cal.join(daily, cal["calendar_date"] == daily["txn_date"], "left")
            .select("calendar_date",
                    F.coalesce("total_txns", F.lit(0).cast("long")).alias("total_txns"),
                    F.coalesce("fraud_txns", F.lit(0).cast("long")).alias("fraud_txns"),
                    F.coalesce("fraud_loss", F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("fraud_loss")))
    run = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    return days.select("*",
                       F.sum("fraud_loss").over(run).cast("decimal(30,2)").alias("cumulative_loss"),
                       F.avg(F.col("fraud_txns").cast("double")).over(week).alias("fraud_avg_7d"))


def arrival_lateness(staged: DataFrame) -> DataFrame:
    """How late staged rows land after purchase, per purchase date (repeats included)."""
    from cardrisk.functions import ntz_epoch_seconds
    rows = staged.where(F.col(TS).isNotNull())
    late_s = F.unix_micros(F.col("arrived_at")) / 1_000_000 - ntz_epoch_seconds(F.col(TS))
    rows = rows.select(F.to_date(F.col(TS)).alias("txn_date"), late_s.alias("_late"))
    return rows.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > 86400).alias("late_1d"),
        F.count_if(F.col("_late") > 7 * 86400).alias("late_7d"),
        (F.max("_late") / 3600).cast("double").alias("max_late_hours"))
