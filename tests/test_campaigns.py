"""Campaigns against a plain search, on frauds that form long chains."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cardrisk.plans.campaigns import connected, fraud_campaigns

FACTS = "trans_num string, cc_num long, merchant_name string, trans_date_trans_time timestamp_ntz, amt double, is_fraud int"


def test_campaigns_equal_a_search_over_all_pairs(spark, tmp_path):
    rng, start = random.Random(7), dt.datetime(2020, 1, 1)
    rows = [(f"{rng.getrandbits(40):010x}", rng.randrange(25), f"m{rng.randrange(25)}",
             start + dt.timedelta(hours=rng.choice([0, 71, 72, 73, 500]) + rng.randrange(2000)),
             rng.choice([None, 2.5]), 1) for _ in range(300)]
    rows += [("zz", 1, "m1", start, 1.0, 0), ("zy", None, "m1", start, 1.0, 1), ("zx", 1, "m1", None, 1.0, 1)]
    facts = spark.createDataFrame(rows, FACTS).withColumn("amt", F.col("amt").cast("decimal(10,2)"))
    campaigns = {r.campaign_id: r for r in fraud_campaigns(facts, str(tmp_path / "run")).collect()}
    members = {}
    for r in spark.read.parquet(str(tmp_path / "run" / "members")).collect():
        members.setdefault(r.campaign_id, set()).add(r.trans_num)

    left, expected = {r[0]: r for r in rows[:300]}, {}
    while left:
        found = [left.pop(min(left))]
        for a in found:
            near = [n for n, b in left.items() if (a[1] == b[1] or a[2] == b[2]) and abs(a[3] - b[3]) <= dt.timedelta(hours=72)]
            found += [left.pop(n) for n in near]
        expected[min(r[0] for r in found)] = found
    assert members == {name: {r[0] for r in found} for name, found in expected.items()}
    for name, found in expected.items():
        r = campaigns[name]
        assert tuple(r)[1:] == (len(found), len({x[1] for x in found}), len({x[2] for x in found}), min(x[3] for x in found),
                                max(x[3] for x in found), sum(x[4] or 0 for x in found))


def test_a_long_chain_shrinks_quickly(spark, tmp_path):
    links = spark.range(5000).select(F.format_string("%06d", "id").alias("a"), F.format_string("%06d", F.col("id") + 1).alias("b"))
    found = connected(links, str(tmp_path / "chain"))
    assert found.count() == 5001
    assert found.select("group").distinct().count() == 1
    assert len(list((tmp_path / "chain").glob("moves-*"))) < 25


def test_no_frauds_make_no_campaigns(spark, tmp_path):
    assert fraud_campaigns(spark.createDataFrame([], FACTS), str(tmp_path / "none")).collect() == []
