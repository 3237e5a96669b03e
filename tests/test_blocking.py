"""Blocks against a plain replay, purchase by purchase."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardrisk.plans.blocking import card_block_simulation

FACTS = "trans_num string, cc_num long, trans_date_trans_time timestamp_ntz, amt double, is_fraud int"


def replay(rows, at_least, hours):
    out, state = {}, {}
    for num, card, t, amt, fraud in sorted((r for r in rows if r[1] is not None and r[2]), key=lambda r: (r[2], r[0])):
        approved, block = state.setdefault(card, ([], [None, None]))
        if block[0] and t - block[0] < dt.timedelta(hours=hours):
            row = out[block[1]]
            row[2] += 1
            row[3] += fraud == 1
            row[4 if fraud == 1 else 5] += amt or 0
            continue
        approved.append(t)
        if sum(t - a <= dt.timedelta(hours=1) for a in approved) >= at_least:
            block[:] = t, num
            out[num] = [card, t, 0, 0, 0, 0]
    return out


@pytest.mark.parametrize("at_least, hours", [(3, 24), (1, 2), (2, 1.5), (4, 100)])
def test_blocks_equal_a_replay(spark, tmp_path, at_least, hours):
    rng, t, rows = random.Random(at_least), dt.datetime(2020, 2, 28, 22), []
    for i in range(900):
        t += dt.timedelta(seconds=rng.choice([0, 1, 600, 1800, 3600, 5400, 40000]), microseconds=rng.choice([0, 0, 1]))
        rows.append((f"{rng.getrandbits(40):010x}", rng.choice([1, 1, 1, 2, None]), t, rng.choice([None, 2.5]), rng.choice([0, 1, None])))
    rows.append(("late", 1, None, 1.0, 1))
    facts = spark.createDataFrame(rows, FACTS).withColumn("amt", F.col("amt").cast("decimal(10,2)"))
    got = {r[0]: list(r)[1:] for r in card_block_simulation(facts, str(tmp_path / "run"), at_least, hours).collect()}
    assert got == replay(rows, at_least, hours)


def test_short_blocks_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        card_block_simulation(spark.createDataFrame([], FACTS), str(tmp_path / "run"), block_hours=1)
