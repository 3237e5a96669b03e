"""Approximate jobs stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from cardrisk.operators import entities
from cardrisk.sources.staging import fact_rows, read_staged


def _facts(spark, path):
    return fact_rows(read_staged(spark, path))


def test_approx_spend_deciles_rank_within_one_percent(spark, sf001):
    facts = _facts(spark, sf001)
    approx = entities.approx_spend_deciles(facts).collect()
    spend = {}
    for r in facts.where(F.col("cc_num").isNotNull() & F.col("amt").isNotNull()) \
            .select("cc_num", "amt").collect():
        spend[r["cc_num"]] = spend.get(r["cc_num"], 0) + r["amt"]
    n = len(spend)
    assert sorted(r["cc_num"] for r in approx) == sorted(spend)
    ahead = {c: sum(1 for v in spend.values() if v > s) for c, s in spend.items()}
    by_bucket = {}
    for r in approx:
        assert r["total_spend"] == spend[r["cc_num"]]
        assert 1 <= r["spend_decile"] <= 10
        by_bucket.setdefault(r["spend_decile"], []).append(ahead[r["cc_num"]])
    for bucket, ranks in by_bucket.items():
        lo, hi = (bucket - 1) * n / 10, bucket * n / 10
        for r in ranks:
            assert lo - 0.01 * n <= r <= hi + 0.01 * n, (bucket, r, n)


def test_approx_spend_deciles_hand_built(spark):
    # Made-up cards: one card with many rows, a card without amounts and a null card.
    rows = [(c, float(c)) for c in range(1, 101)] + [(7, 1000.0)] * 50 + [(500, None), (None, 5.0)]
    df = spark.createDataFrame(rows, "cc_num long, amt double") \
        .withColumn("amt", F.col("amt").cast("decimal(10,2)"))
    out = {r["cc_num"]: r["spend_decile"] for r in entities.approx_spend_deciles(df).collect()}
    assert len(out) == 100 and 500 not in out and None not in out
    assert out[7] == 1
    assert out[100] == 1 and out[1] == 10
