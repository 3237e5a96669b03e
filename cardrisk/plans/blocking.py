"""Replay of a card-blocking policy over past purchases.

Which purchases may start a block depends on the purchases alone: those that
end a burst.  After a block the card starts afresh, so each such purchase has
one successor: the first burst that begins once the block is over.  The blocks
of a card are the chain from its first burst.  Chains are followed by doubling,
for all cards at once, so no card's purchases are replayed in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import ntz_epoch_seconds
from cardrisk.operators.sequences import TS

_HOUR = 3_600_000_000


def _bursts(rows: DataFrame, at_least: int) -> DataFrame:
    """Purchases that end ``at_least`` purchases within an hour, with the time ``begun`` of the first of these.

    Each purchase also counts in the clock hour after its own, so every span
    of an hour lies inside one partition.
    """
    copies = F.explode(F.array(F.lit(0), F.lit(1))).alias("_ago")
    spread = rows.select("cc_num", "trans_num", "at", copies).withColumn("_hour", F.floor(F.col("at") / _HOUR) + F.col("_ago"))
    w = Window.partitionBy("cc_num", "_hour").orderBy("at", "trans_num")
    return (spread.withColumn("begun", F.lag("at", at_least - 1).over(w))
            .where((F.col("_ago") == 0) & (F.col("at") - F.col("begun") <= _HOUR)).select("cc_num", "trans_num", "at", "begun"))


def _successors(bursts: DataFrame, pause: int) -> DataFrame:
    """(trans_num, next): the card's first burst that begins ``pause`` or more after a burst's end.

    Found within (card, day) partitions; one row for each day tells the first burst of later days.
    """
    found = F.struct("at", "trans_num")
    events = bursts.select("cc_num", F.col("begun").alias("pos"), found.alias("burst"), F.lit(None).cast("string").alias("asks")).unionAll(
        bursts.select("cc_num", F.col("at") + pause, F.lit(None).cast("struct<at:bigint,trans_num:string>"), "trans_num"))
    events = events.withColumn("day", F.floor(F.col("pos") / (24 * _HOUR)))
    here = F.min("burst").over(Window.partitionBy("cc_num", "day").orderBy(F.desc("pos")))
    later = Window.partitionBy("cc_num").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("cc_num", "day").agg(F.min("burst").alias("first")).select(
        "cc_num", "day", F.min("first").over(later).alias("later"))
    return events.withColumn("here", here).where("asks IS NOT NULL").join(days, ["cc_num", "day"]).select(
        F.col("asks").alias("trans_num"), F.coalesce("here", "later")["trans_num"].alias("next")).where("next IS NOT NULL")


def card_block_simulation(facts: DataFrame, root: str, at_least: int = 3, block_hours: float = 24) -> DataFrame:
    """One row per block, with the purchases that it would have refused.

    A card is blocked for ``block_hours``, which must exceed one, once it made
    ``at_least`` approved purchases within 60 minutes.  Refused purchases count
    towards no further block.  Steps are written below ``root``.
    """
    if block_hours <= 1 or at_least < 1:
        raise ValueError("a block must last over an hour and follow at least one purchase")
    spark, pause = facts.sparkSession, round(block_hours * _HOUR)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    micros = ntz_epoch_seconds(F.col(TS)) * 1_000_000 + F.date_format(TS, "SSSSSS").cast("long")
    rows = written(facts.where(F.col("cc_num").isNotNull() & F.col(TS).isNotNull()).select(
        "trans_num", "cc_num", TS, "amt", "is_fraud", micros.alias("at")), "purchases")
    bursts = written(_bursts(rows, at_least), "bursts")
    jumps = written(_successors(bursts, pause), "jumps-0")
    blocks = bursts.groupBy("cc_num").agg(F.min(F.struct("at", "trans_num")).alias("_first")).select("_first.trans_num")
    for turn in itertools.count(1):   # the first 2, 4, 8, ... blocks of every card
        more = written(blocks.join(jumps, "trans_num").select(F.col("next").alias("trans_num")), f"more-{turn}")
        if more.isEmpty():
            break
        blocks = written(blocks.unionAll(more), f"blocks-{turn}")
        jumps = written(jumps.join(jumps.select(F.col("trans_num").alias("next"), F.col("next").alias("_far")), "next").select(
            "trans_num", F.col("_far").alias("next")), f"jumps-{turn}")

    day = lambda at: F.floor(at / (24 * _HOUR))
    blocks = rows.join(blocks, "trans_num").select("trans_num", "cc_num", F.col(TS).alias("blocked_at"), "at", F.explode(
        F.sequence(day(F.col("at")), day(F.col("at") + pause))).alias("day"))
    tried = rows.select(F.col("cc_num").alias("_card"), day(F.col("at")).alias("_day"), F.col("at").alias("_at"),
                        F.col("trans_num").alias("_num"), "amt", F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("fraud"))
    refused = ((F.col("cc_num") == F.col("_card")) & (F.col("day") == F.col("_day")) & (F.col("_at") < F.col("at") + pause)
               & (F.struct("_at", "_num") > F.struct("at", "trans_num")))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("amt"))), F.lit(0)).cast("decimal(20,2)")
    return blocks.join(tried, refused, "left").groupBy("trans_num", "cc_num", "blocked_at").agg(
        F.count("_num").alias("refused_txns"), F.count_if("fraud").alias("refused_frauds"),
        total(F.col("fraud")).alias("loss_prevented"), total(~F.col("fraud")).alias("sales_refused"))
