"""Streams over files that land in any order, stopped and started again, against the batch reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from cardrisk.session import scratch_path
from cardrisk.sources import fact_rows, read_staged
from cardrisk.streaming import daily_totals, facts, sums, velocity, versions


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merged_sums_count_every_batch_once(spark, tmp_path):
    root, schema = str(tmp_path / "sums"), daily_totals.TOTALS_SCHEMA
    day = [dt.date(2020, 1, 1), None]
    of = lambda n: spark.createDataFrame([(day[n % 2], n, 1, Decimal("0.50"))], schema)
    totals = lambda: {r.txn_date: (r.total_txns, r.fraud_txns, r.fraud_loss) for r in daily_totals.daily_totals(spark, root).collect()}
    for n in range(1, 6):
        sums.write_sums(of(n), root, n)
    sums.write_sums(of(5), root, 5)   # run again after a stop
    expected = {day[0]: (6, 2, Decimal("1.00")), day[1]: (9, 3, Decimal("1.50"))}
    assert totals() == expected
    for last in (3, 4, 4):
        sums.merge_sums(spark, root, schema, ["txn_date"], last)
        assert totals() == expected
    assert sums.read_sums(spark, root, schema).count() == 3


def test_a_batch_changes_only_what_it_has_newer_versions_of(spark, sf0001):
    # Made up: the first transactions sent again, unchanged, older and with another amount.
    first = fact_rows(read_staged(spark, sf0001)).orderBy("trans_num").limit(3).drop("merchant_name").localCheckpoint()
    ids = [r.trans_num for r in first.orderBy("trans_num").collect()]
    logged = versions.version_changes(first, None)
    at = F.col("arrived_at") + F.when(F.col("trans_num") == ids[1], F.expr("INTERVAL '-1' DAY")).when(
        F.col("trans_num") == ids[2], F.expr("INTERVAL '1' DAY")).otherwise(F.expr("INTERVAL '0' DAY"))
    again = first.withColumn("arrived_at", at).withColumn("amt", (F.col("amt") + 1).cast("decimal(10,2)"))
    changes = versions.version_changes(again, logged)
    held = first.where(F.col("trans_num") == ids[2]).first().amt
    assert sorted((r.trans_num, r.sign, r.amt) for r in changes.collect()) == [(ids[2], -1, held), (ids[2], 1, held + 1)]


def test_a_backlog_of_files_is_one_batch(spark, sf0001):
    staged, root = read_staged(spark, sf0001), scratch_path(spark, "stream-test")
    staged.repartition(5).write.parquet(f"{root}/landed")
    versions.start_version_log(versions.staged_stream(spark, f"{root}/landed"), f"{root}/log", f"{root}/progress").awaitTermination()
    assert spark.read.parquet(f"{root}/log/batches").count() == 1
    assert same(facts.current_facts(spark, f"{root}/log"), fact_rows(staged))


def test_an_alert_ends_when_a_newer_version_leaves_its_hour(spark, sf0001):
    # Made up: three purchases of one card in an hour, one of which is corrected to the next day.
    row, root = read_staged(spark, sf0001).where("merchant IS NOT NULL AND cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL").limit(1), scratch_path(spark, "stream-test")
    three = row.drop("trans_num").join(spark.range(3).select(F.col("id").cast("string").alias("trans_num"))).select(row.columns).localCheckpoint()
    moved = three.where("trans_num = '0'").withColumn("arrived_at", F.expr("arrived_at + INTERVAL '1' DAY")).withColumn(
        "trans_date_trans_time", F.expr("trans_date_trans_time + INTERVAL '1' DAY"))
    found = []
    for rows in (three, moved):
        rows.write.mode("append").parquet(f"{root}/landed")
        versions.start_version_log(versions.staged_stream(spark, f"{root}/landed"), f"{root}/log", f"{root}/progress/log").awaitTermination()
        velocity.start_hourly_counts(versions.change_log_stream(spark, f"{root}/log"), f"{root}/hours", f"{root}/progress/hours").awaitTermination()
        found.append([r.txns_in_hour for r in velocity.velocity_alerts(spark, f"{root}/hours").collect()])
    assert found == [[3], []]
