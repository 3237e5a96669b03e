"""Loading jobs: exactly-once CSV loads, idempotent fact merges and the checked star load."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from cardrisk.plans import appended, load, publish, versions
from cardrisk.sources.staging import FACT_COLUMNS, STAGED_SCHEMA, fact_rows, read_staged


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_staged_into_facts_any_batching(spark, sf0001, tmp_path):
    staged = read_staged(spark, sf0001)
    part = F.abs(F.hash("src_file")) % 2
    root = _fresh(tmp_path, "facts")
    load.merge_staged_into_facts(staged.where(part == 0), root)
    load.merge_staged_into_facts(staged.where(part == 1), root)
    once = _rows(load.current_facts(spark, root), FACT_COLUMNS)
    load.merge_staged_into_facts(staged.where(part == 0), root)   # re-sent batch changes nothing
    again = _rows(load.current_facts(spark, root), FACT_COLUMNS)
    expected = _rows(fact_rows(staged), FACT_COLUMNS)
    assert once == expected
    assert again == expected


def test_small_merges_leave_old_facts_alone(spark, sf0001, tmp_path):
    staged = read_staged(spark, sf0001)
    root = _fresh(tmp_path, "small-merges")
    load.merge_staged_into_facts(staged, root)
    base = appended.entries(spark, root)
    some = [r[0] for r in staged.where("merchant IS NOT NULL").select("trans_num").distinct().orderBy("trans_num").limit(3).collect()]
    resent = staged.where(F.col("trans_num").isin(some)).withColumn("arrived_at", F.lit(dt.datetime(2030, 1, 1))).withColumn(
        "amt", F.lit(1).cast("decimal(10,2)"))
    load.merge_staged_into_facts(resent, root)
    load.merge_staged_into_facts(resent, root)   # nothing is newer now
    parts = appended.entries(spark, root)
    assert parts[0] == base[0] and [r["rows"] for r in parts[1:]] == [3, 0]
    expected = _rows(fact_rows(staged.unionByName(resent)), FACT_COLUMNS)
    assert _rows(load.current_facts(spark, root), FACT_COLUMNS) == expected
    load.compact_facts(spark, root)
    assert len(appended.entries(spark, root)) == 1
    assert _rows(load.current_facts(spark, root), FACT_COLUMNS) == expected
    files = {r[0] for r in staged.select("src_file").distinct().collect()}
    assert {r["src_file"] for r in load.merged_files(spark, root).collect()} == files


def test_versions_do_not_depend_on_batches(spark, sf0001, tmp_path):
    staged = read_staged(spark, sf0001)
    whole, parts = _fresh(tmp_path, "versions"), _fresh(tmp_path, "versions")
    total = versions.record_versions(staged, whole)
    times = sorted(r[0] for r in staged.select("arrived_at").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    batches = [staged.where(F.col("arrived_at") < cuts[0]),
               staged.where((F.col("arrived_at") >= cuts[0]) & (F.col("arrived_at") < cuts[1])),
               staged.where(F.col("arrived_at") >= cuts[1])]
    assert sum(versions.record_versions(b, parts) for b in batches) == total
    assert versions.record_versions(batches[1], parts) == versions.record_versions(staged, parts) == 0
    key = lambda root: sorted(map(str, versions.transaction_versions(spark, root).collect()))
    assert key(parts) == key(whole)
    for instant in cuts:
        known = fact_rows(staged.where(F.col("arrived_at") <= instant))
        assert _rows(versions.facts_known_at(spark, parts, instant), FACT_COLUMNS) == _rows(known, FACT_COLUMNS)


def _staged_row(trans_num, cc_num, merchant, category, first="Ann", row_id=1):
    # Made-up staged transaction for the test.
    return (row_id, dt.datetime(2020, 1, 1, 10, 0), cc_num, merchant, category, 10.5, first, "Lee", "F",
            "1 Main St", "Town", "PA", "00701", 34.5, -100.25, 2000, "Clerk", dt.date(1980, 2, 3),
            trans_num, 1577872800, 34.6, -100.3, 0, "a.csv", dt.datetime(2020, 1, 2, 0, 0))


def _staged(spark, rows):
    df = spark.createDataFrame(rows, ",".join(f"{f.name} {'double' if f.dataType.typeName() == 'decimal' else f.dataType.simpleString()}"
                                              for f in STAGED_SCHEMA.fields))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STAGED_SCHEMA.fields])


def test_load_star_schema_writes_only_clean_input(spark, tmp_path):
    db = f"load_test_{uuid.uuid4().hex[:8]}"
    root = _fresh(tmp_path, "warehouse")
    clean = _staged(spark, [_staged_row("t1", 1, "fraud_Shop A", "grocery_pos"),
                            _staged_row("t2", 2, "Shop B", "travel", row_id=2),
                            _staged_row("t3", 1, "Shop A", "grocery_pos", row_id=3)])
    result = load.load_star_schema(clean, root, db)
    assert {r["written"] for r in result.collect()} == {True}
    assert result.count() == 8
    assert spark.table(f"{db}.customers").count() == 2
    assert sorted(r[0] for r in spark.table(f"{db}.merchants").select("merchant_name").collect()) == \
        ["Shop A", "Shop B"]
    assert spark.table(f"{db}.transactions").count() == 3

    # A second profile for card 1 breaks the customer key: nothing is replaced.
    broken = clean.unionByName(_staged(spark, [_staged_row("t4", 1, "Shop B", "travel", first="Bo", row_id=4)]))
    result = {r["constraint_name"]: r for r in load.load_star_schema(broken, root, db).collect()}
    assert result["customers_pk"]["violations"] == 2
    assert not any(r["written"] for r in result.values())
    assert spark.table(f"{db}.transactions").count() == 3


def test_tables_are_published_together(spark, tmp_path, monkeypatch):
    db, root = f"publish_{uuid.uuid4().hex[:8]}", _fresh(tmp_path, "star")
    first = _staged(spark, [_staged_row("t1", 1, "fraud_Shop", "travel")])
    more = first.unionByName(_staged(spark, [_staged_row("t2", 2, "Store", "home", row_id=2)]))
    load.load_star_schema(first, root, db)
    count = lambda: [spark.table(f"{db}.{t}").count() for t in ("customers", "merchants", "transactions")]
    assert count() == [1, 1, 1]

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "publish", stop)   # all tables are written by then
    with pytest.raises(RuntimeError):
        load.load_star_schema(more, root, db)
    assert count() == [1, 1, 1]
    assert publish.published(spark, root, "transactions")[0].count() == 1
    monkeypatch.undo()
    load.load_star_schema(more, root, db)
    assert count() == [2, 2, 2]
    assert {tuple(r) for r in publish.published_counts(spark, root).collect()} == {
        ("customers", 2), ("merchants", 2), ("transactions", 2)}


def test_clean_star_settles_conflicts(spark, tmp_path):
    rows = [_staged_row("t1", 1, "fraud_Shop", "travel"), _staged_row("t2", 1, "Shop", "home", row_id=2),
            _staged_row("t3", 1, "Shop", None, first="Bo", row_id=3), _staged_row("t4", 1, "Shop", None, row_id=4),
            _staged_row("t5", 1, "Shop", None, row_id=5), _staged_row("t6", None, "Lost", "home", row_id=6),
            _staged_row("t7", 2, "Store", None, row_id=7)]
    db, root = f"clean_{uuid.uuid4().hex[:8]}", _fresh(tmp_path, "clean")
    got = load.load_clean_star(_staged(spark, rows), root, db)
    columns = ["trans_num", "merchant_id", "merchant_name", "category", "first"]
    want = [(f"t{k}", 1, "Shop", "home", "Ann") for k in range(1, 6)] + [("t7", 2, "Store", None, "Ann")]
    assert _rows(got, columns) == want
    assert _rows(load.load_clean_star(_staged(spark, rows), root, db), columns) == want   # a rerun changes nothing
    assert _rows(spark.table(f"{db}.conflicts"), ["kind", "name", "variants"]) == [
        ("card_profiles", "1", 2), ("merchant_categories", "Shop", 3)]
    assert _rows(spark.table(f"{db}.quarantine"), ["trans_num", "failed_rules"]) == [("t6", ["null_cc_num"])]
