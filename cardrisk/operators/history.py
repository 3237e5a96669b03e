"""What a card did before a moment, and what its frauds have in common.

Time windows over a card's purchases are cut by day, so that one busy card is
spread over as many tasks as it has active days.  What a window needs from
other days comes from copies of single days and from one summary row for each
card and day; only these small rows are ordered along a card's whole life.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import half_up_ratio
from cardrisk.operators.sequences import TS, with_neighbour

_SECOND = 1_000_000
_HOUR, _DAY = 3600 * _SECOND, 86400 * _SECOND


def _micros(time: Column) -> Column:
    """Microseconds from 1970-01-01 to a zone-less time."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), time)


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("cc_num").isNotNull() & F.col(TS).isNotNull())


def point_in_time_features(facts: DataFrame) -> DataFrame:
    """What each purchase's card had done strictly before it, for training without leaks.

    A day's partition holds the day's purchases, those of the day before (for
    the last 24 hours), and those of 30 days ago, moved to this day, of which
    the ones not before a purchase still lie in its 30 days.
    """
    rows = _dated(facts).select("trans_num", "cc_num", TS, "amt", "merchant", _micros(F.col(TS)).alias("_at"))
    rows = rows.withColumn("_day", F.floor(F.col("_at") / _DAY))
    first = rows.groupBy("cc_num", "merchant").agg(F.min(TS).alias("_first"))
    judged = rows.join(first, ["cc_num", "merchant"]).withColumn("new_merchant", F.col(TS) == F.col("_first"))
    copy = lambda days, moved: F.struct(F.lit(days).alias("ago"), (F.col("_day") + days).alias("day"),
                                        (F.col("_at") + moved * _DAY).alias("at"))
    spread = judged.select("*", F.inline(F.array(copy(0, 0), copy(1, 0), copy(30, 30))))
    # Copies only count, so they are shuffled without the purchase's identity.
    spread = spread.withColumns({c: F.when(F.col("ago") == 0, F.col(c)) for c in ("trans_num", TS)})
    by_day = Window.partitionBy("cc_num", "day").orderBy("at")
    before, since = by_day.rangeBetween(Window.unboundedPreceding, -1), lambda span: by_day.rangeBetween(-span, -1)
    today, recent = F.col("ago") == 0, F.col("ago") <= 1
    counted = lambda which: F.when(which, F.lit(1))
    # Of 30 days ago, the purchases at the same time of day or later.
    tail = by_day.rangeBetween(0, Window.unboundedFollowing)
    last_month = F.when(F.col("ago") == 30, F.col("amt"))
    spread = spread.select(
        "trans_num", "cc_num", TS, "new_merchant", "ago", "day",
        F.count(counted(today)).over(before).alias("_n"), F.count(counted(recent)).over(since(_HOUR)).alias("_1h"),
        F.count(counted(recent)).over(since(_DAY)).alias("_24h"),
        F.sum(F.when(today, F.col("amt"))).over(before).alias("_amt"),
        F.count(F.when(today, F.col("amt"))).over(before).alias("_amts"),
        F.sum(last_month).over(tail).alias("_tail_amt"), F.count(last_month).over(tail).alias("_tail_amts"),
        F.max(F.when(today, F.col(TS))).over(before).alias("_last"))

    days = rows.groupBy("cc_num", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"), F.count("amt").alias("amts"), F.max(TS).alias("last"))
    life = Window.partitionBy("cc_num").orderBy("day")
    earlier, month = life.rangeBetween(Window.unboundedPreceding, -1), life.rangeBetween(-29, -1)
    days = days.select("cc_num", "day", F.sum("n").over(earlier).alias("_days_n"), F.sum("amt").over(month).alias("_days_amt"),
                       F.sum("amts").over(month).alias("_days_amts"), F.max("last").over(earlier).alias("_days_last"))

    total = lambda *names: sum((F.coalesce(F.col(n), F.lit(0)) for n in names), F.lit(0))
    amounts = total("_amts", "_tail_amts", "_days_amts")
    return (spread.where(today).join(days, ["cc_num", "day"]).select(
        "trans_num", "cc_num", TS, total("_n", "_days_n").cast("long").alias("prior_txns"),
        F.col("_1h").alias("prior_txns_1h"), F.col("_24h").alias("prior_txns_24h"),
        F.when(amounts > 0, total("_amt", "_tail_amt", "_days_amt").cast("double") / amounts).alias("prior_avg_amt_30d"),
        F.timestamp_diff("MINUTE", F.coalesce("_last", "_days_last"), F.col(TS)).alias("mins_since_last"),
        "new_merchant"))


def fraud_episodes(facts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Each card's frauds in episodes, and the loss after the first fraud of each.

    A fraud more than ``gap_hours`` after the card's previous one opens an
    episode.  Episodes are numbered by counting openings: within a day, plus
    those of all earlier days.
    """
    frauds = _dated(facts).where(F.col("is_fraud") == 1).select("trans_num", "cc_num", TS, "amt")
    gap = _micros(F.col(TS)) - _micros(F.col(f"_nb_{TS}"))
    frauds = with_neighbour(frauds, [TS], -1).withColumn(
        "_opens", F.when(gap <= gap_hours * _HOUR, 0).otherwise(1)).withColumn("_day", F.to_date(TS))
    inside = Window.partitionBy("cc_num", "_day").orderBy(TS, "trans_num").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("cc_num").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = frauds.groupBy("cc_num", "_day").agg(F.sum("_opens").alias("_opened")).select(
        "cc_num", "_day", F.coalesce(F.sum("_opened").over(earlier), F.lit(0)).alias("_before"))
    numbered = frauds.withColumn("_opened", F.sum("_opens").over(inside)).join(days, ["cc_num", "_day"])
    amount = F.coalesce("amt", F.lit(0).cast("decimal(10,2)"))
    episodes = numbered.groupBy("cc_num", (F.col("_before") + F.col("_opened")).cast("int").alias("episode_no")).agg(
        F.min(TS).alias("started_at"), F.max(TS).alias("ended_at"), F.count(F.lit(1)).alias("fraud_txns"),
        F.sum(amount).cast("decimal(20,2)").alias("fraud_loss"), F.min(F.struct(TS, "trans_num", amount.alias("amt"))).alias("_first"))
    return episodes.select("cc_num", "episode_no", "started_at", "ended_at", "fraud_txns", "fraud_loss",
                           (F.col("fraud_loss") - F.col("_first.amt")).cast("decimal(20,2)").alias("loss_after_first"))


def compromise_points(facts: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, the cards that bought there shortly before their first fraud.

    Purchases shrink to one row for each merchant and card before merchants
    are counted, so the busiest merchant is spread by its cards.
    """
    rows = _dated(facts).select("cc_num", "merchant_name", TS, "is_fraud")
    first = rows.where(F.col("is_fraud") == 1).groupBy("cc_num").agg(F.min(TS).alias("_fraud"))
    lead = _micros(F.col("_fraud")) - _micros(F.col(TS))
    exposed = F.coalesce((lead > 0) & (lead <= days * _DAY), F.lit(False))
    visits = rows.join(first, "cc_num", "left").groupBy("merchant_name", "cc_num").agg(F.max(exposed).alias("_exposed"))
    found = visits.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("cards"), F.count_if("_exposed").alias("exposed_cards"))
    return found.withColumn("exposed_pct", half_up_ratio(F.col("exposed_cards"), F.col("cards"), 3))
