"""Histories, episodes and restated months on small made-up purchases, against plain loops."""

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import history, locations, restatement

TS = "trans_date_trans_time"
FACTS = f"trans_num string, cc_num long, merchant string, merchant_name string, {TS} timestamp_ntz, amt decimal(10,2), is_fraud tinyint"


def made_up(rng, n, cards=2):
    """Purchases crowded around midnights, month ends and exact window edges."""
    start = dt.datetime(2020, 1, 30, 23, 59, 59)
    steps = [0, 0, 1, 3599, 3600, 3601, 86399, 86400, 86401, 30 * 86400, 30 * 86400 + 1]
    times = [start]
    while len(times) < n:
        times.append(rng.choice(times) + dt.timedelta(seconds=rng.choice(steps)))
    return [(f"t{i:04d}", rng.randrange(cards), m := rng.choice("ABC"), m, t,
             rng.choice([None, 1, 2.5, 10]), rng.choice([0, 1, None])) for i, t in enumerate(times)]


def frame(spark, rows):
    loose = FACTS.replace("decimal(10,2)", "double").replace("tinyint", "int")
    rows = [(*r[:5], None if r[5] is None else float(r[5]), r[6]) for r in rows]
    return spark.createDataFrame(rows, loose).withColumn("amt", F.col("amt").cast("decimal(10,2)"))


def test_features_equal_looking_back_from_each_purchase(spark):
    rows = made_up(random.Random(1), 250)
    got = {r.trans_num: r for r in history.point_in_time_features(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for num, card, merchant, _, t, _, _ in rows:
        past = [r for r in rows if r[1] == card and r[4] < t]
        within = lambda hours: [r for r in past if t - r[4] <= dt.timedelta(hours=hours)]
        amounts = [r[5] for r in within(720) if r[5] is not None]
        r = got[num]
        assert (r.prior_txns, r.prior_txns_1h, r.prior_txns_24h) == (len(past), len(within(1)), len(within(24)))
        assert r.prior_avg_amt_30d == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)
        assert r.mins_since_last == (int((t - max(p[4] for p in past)).total_seconds() // 60) if past else None)
        assert r.new_merchant == (merchant not in {p[2] for p in past})


@pytest.mark.parametrize("gap", [1, 24])
def test_episodes_cross_days_and_months(spark, gap):
    rows = made_up(random.Random(2), 400, cards=3)
    want = []
    for card in range(3):
        frauds = sorted((r[4], r[0], r[5] or 0) for r in rows if r[1] == card and r[6] == 1)
        episodes = []
        for fraud in frauds:
            if not episodes or fraud[0] - episodes[-1][-1][0] > dt.timedelta(hours=gap):
                episodes.append([])
            episodes[-1].append(fraud)
        want += [(card, k, e[0][0], e[-1][0], len(e), sum(f[2] for f in e), sum(f[2] for f in e[1:]))
                 for k, e in enumerate(episodes, start=1)]
    got = [tuple(r) for r in history.fraud_episodes(frame(spark, rows), gap).collect()]
    assert sorted(got) == want
    assert any(e[2].date() != e[3].date() for e in want)


def test_compromise_points_at_the_edges(spark):
    fraud = dt.datetime(2020, 3, 1, 12)
    ago = lambda **d: fraud - dt.timedelta(**d)
    rows = [("f", 1, "X", "X", fraud, 5, 1), ("a", 1, "A", "A", ago(days=30), 5, 0), ("b", 1, "B", "B", ago(days=30, seconds=1), 5, 0),
            ("c", 1, "C", "C", fraud, 5, 0), ("d", 2, "A", "A", fraud, 5, 0), ("e", 3, "A", "A", ago(days=1), 5, None)]
    got = {r.merchant_name: (r.cards, r.exposed_cards, float(r.exposed_pct))
           for r in history.compromise_points(frame(spark, rows)).collect()}
    assert got == {"X": (1, 0, 0.0), "A": (3, 1, 33.333), "B": (1, 0, 0.0), "C": (1, 0, 0.0)}


def test_closed_months_keep_what_was_known(spark):
    at = dt.datetime
    rows = [("t1", "M", at(2020, 1, 5), 10.0, 0, "a", 1, at(2020, 1, 6)),       # re-sent after closing
            ("t1", "M", at(2020, 1, 5), 30.0, 1, "b", 1, at(2020, 2, 2)),
            ("t2", "M", at(2020, 1, 31), 7.0, 1, "a", 2, at(2020, 2, 1)),       # arrived at the closing itself
            ("t3", "M", at(2020, 1, 9), 4.0, 0, "a", 3, at(2020, 1, 9)),        # moved to the next month
            ("t3", "M", at(2020, 2, 9), 4.0, 0, "b", 3, at(2020, 1, 31, 23)),
            ("t4", "M", at(2020, 1, 9), 5.0, 0, "a", 4, at(2020, 1, 9)), ("t5", None, at(2020, 1, 9), 5.0, 1, "a", 5, at(2020, 1, 9))]
    staged = spark.createDataFrame(rows, f"trans_num string, merchant string, {TS} timestamp_ntz, amt double, is_fraud int, "
                                         "src_file string, row_id int, arrived_at timestamp")
    fixes = spark.createDataFrame([(1, "t4", 1, at(2020, 1, 20)), (2, "t4", 0, at(2020, 3, 1))],
                                  "fix_id long, trans_num string, is_fraud int, reviewed_at timestamp")
    got = sorted(tuple(float(v) if i else v for i, v in enumerate(r))
                 for r in restatement.month_close_restatement(staged, fixes).collect())
    assert got == [("2020-01", 2, 1, 5, 3, 2, 37), ("2020-02", 1, 0, 0, 1, 0, 0)]


def test_medians_are_exact(spark):
    rng = random.Random(5)
    rows = [(name, f"{rng.choice([-0.05, 0, 33.3, 33.39]) + rng.randrange(5) / 1e6:.6f}", f"{rng.uniform(-180, 180):.6f}")
            for name, n in (("odd", 41), ("even", 40), ("one", 1)) for _ in range(n)]
    df = spark.createDataFrame(rows, "merchant_name string, a string, b string").select(
        "merchant_name", F.col("a").cast("decimal(9,6)").alias("merch_lat"), F.col("b").cast("decimal(9,6)").alias("merch_long"))
    for r in locations.median_points(df).collect():
        own = [x for x in rows if x[0] == r.merchant_name]
        assert r.median_lat == pytest.approx(median(float(x[1]) for x in own), abs=1e-9)
        assert r.median_long == pytest.approx(median(float(x[2]) for x in own), abs=1e-9)


def test_far_rows_are_written(spark, tmp_path):
    rows = [("t1", "M", 40.0, -100.0), ("t2", "M", 40.0, -100.0), ("t3", "M", 45.0, -100.0), ("t4", "M", None, -100.0)]
    facts = spark.createDataFrame(rows, "trans_num string, merchant_name string, a double, b double").select(
        "trans_num", "merchant_name", F.col("a").cast("decimal(9,6)").alias("merch_lat"), F.col("b").cast("decimal(9,6)").alias("merch_long"))
    r = locations.merchant_location_spread(facts, str(tmp_path / "far")).first()
    assert (r.txns, r.located_txns, r.far_txns, r.max_distance_km) == (4, 3, 1, 555.97)
    far = spark.read.parquet(str(tmp_path / "far")).collect()
    assert [(x.trans_num, x.merchant_name, round(x.distance_km, 2)) for x in far] == [("t3", "M", 555.97)]


def test_copies_of_purchases_are_moved_without_merchants(spark):
    facts = frame(spark, made_up(random.Random(1), 9))
    plan = history.point_in_time_features(facts)._jdf.queryExecution().executedPlan().toString().splitlines()
    moved = [below for at, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(cc_num" in at and " day#" in at and "ago#" in below]
    assert moved and not any(" merchant#" in line for line in moved)
