"""Fraud campaigns: frauds that hang together by shared cards or merchants.

Among the frauds of one card or merchant only neighbours in time are linked; two
frauds close in time are then joined through all those between them.  Links
therefore number at most two for each fraud.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.sequences import TS, with_neighbour


def fraud_links(frauds: DataFrame, hours: float) -> DataFrame:
    """Pairs (a, b) of frauds at most ``hours`` apart that follow each other at a card or a merchant."""
    near = F.timestamp_diff("MICROSECOND", F.col(f"_nb_{TS}"), F.col(TS)) <= hours * 3_600_000_000
    pairs = [with_neighbour(frauds.select("trans_num", key, TS), ["trans_num", TS], -1, key).where(near)
             .select(F.col("trans_num").alias("a"), F.col("_nb_trans_num").alias("b"))
             for key in ("cc_num", "merchant_name")]
    return pairs[0].unionAll(pairs[1])


def connected(links: DataFrame, root: str) -> DataFrame:
    """(node, group) for every linked node, by local contraction.

    In each round every node moves onto the first of itself and its neighbours
    in a random order that changes with the round.  This leaves a fraction of
    the nodes, however long a chain they form, so the rounds grow with the
    logarithm of their number.  Rounds are written below ``root``.
    """
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    moves, links = [], written(links.where("a <> b").distinct(), "links")
    for turn in itertools.count(1):
        if links.isEmpty():
            break
        placed = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("place"), node.alias("node"))
        both = links.unionAll(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(placed(F.col("b"))).alias("near"))
        moves.append(written(first.select(
            F.col("a").alias("node"), F.least(placed(F.col("a")), "near")["node"].alias("group")), f"moves-{turn}"))
        for end in ("a", "b"):
            links = links.join(moves[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("group", f"_{end}")
        links = written(links.where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                        .distinct(), f"links-{turn}")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    found = moves.pop()
    while moves:   # from the few nodes of the last rounds back to all
        later = found.select(F.col("node").alias("group"), F.col("group").alias("_last"))
        found = moves.pop().join(later, "group", "left").select("node", F.coalesce("_last", "group").alias("group"))
    return found


def fraud_campaigns(facts: DataFrame, root: str, hours: float = 72) -> DataFrame:
    """One row per campaign; the frauds of each are written to ``root``/members as (campaign_id, trans_num).

    A campaign is named after its lowest ``trans_num``.  A fraud that shares
    nothing with others within ``hours`` is a campaign of its own; frauds
    without card or time are left out.
    """
    frauds = facts.where((F.col("is_fraud") == 1) & F.col("cc_num").isNotNull() & F.col(TS).isNotNull()).select(
        "trans_num", "cc_num", "merchant_name", TS, "amt")
    frauds.write.parquet(f"{root}/frauds")
    frauds = facts.sparkSession.read.schema(frauds.schema).parquet(f"{root}/frauds")
    groups = connected(fraud_links(frauds, hours), f"{root}/rounds").withColumnRenamed("node", "trans_num")
    grouped = frauds.select("trans_num").join(groups, "trans_num", "left").withColumn("group", F.coalesce("group", "trans_num"))
    names = grouped.groupBy("group").agg(F.min("trans_num").alias("campaign_id"))
    grouped.join(names, "group").select("campaign_id", "trans_num").write.parquet(f"{root}/members")
    members = facts.sparkSession.read.schema("campaign_id string, trans_num string").parquet(f"{root}/members")
    return frauds.join(members, "trans_num").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("fraud_txns"), F.count_distinct("cc_num").alias("cards"),
        F.count_distinct("merchant_name").alias("merchants"), F.min(TS).alias("started_at"), F.max(TS).alias("ended_at"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(20,2)").alias("fraud_loss"))
