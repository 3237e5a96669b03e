"""The scheduled nightly refresh, resumable after a failure.

Steps, in order:

1. ``incremental_csv_load``   -- load newly landed CSV files into staging
2. ``merge_staged_into_facts`` -- upsert staged rows into the fact table
3. ``apply_label_corrections`` -- write a corrected fact snapshot
4. ``write_clustered_layout``  -- rewrite the snapshot in the read layout
5. ``daily_summary``           -- refresh the daily view (corrected labels)
6. ``high_risk_customers``     -- refresh the high-risk view (corrected labels)

Every attempt at a step writes to a folder of its own, which the log names,
with the step's row count, once it is complete.  A rerun with the same date
skips recorded steps and resumes at the first unfinished one, whatever a
stopped attempt left behind; a failing step stops the run before anything
later.  The views are refreshed only after the corrected facts are written.

Lines loaded from files are newer than any row staged otherwise; among them
the greatest file name, then the greatest line number wins.

Run it as ``python -m cardrisk.plans.nightly --data-dir D --state-dir S --run-date YYYY-MM-DD``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.operators import corrections, layout, reports
from cardrisk.plans import ingest, load
from cardrisk.plans.storage import append_log, read_if_exists
from cardrisk.sources.staging import fact_rows, read_label_fixes, read_staged, read_table

STEPS = ["incremental_csv_load", "merge_staged_into_facts", "apply_label_corrections",
         "write_clustered_layout", "daily_summary", "high_risk_customers"]
LOG_SCHEMA = T.StructType([T.StructField("run_date", T.StringType()),
                           T.StructField("step", T.StringType()),
                           T.StructField("rows_out", T.LongType()),
                           T.StructField("path", T.StringType())])
# Arrival of loaded lines in the order of versions: after every staged row.
LOADED = "9999-12-31 00:00:00"


def _all_rows(spark: SparkSession, data_dir: str, csv_root: str) -> DataFrame:
    """Staged rows and the lines loaded from files, each able to replace an older version."""
    loaded = ingest.staged_from_csv(spark, csv_root).where(F.col("trans_num").isNotNull())
    loaded = loaded.withColumn("row_id", F.col("line_no")).withColumn("arrived_at", F.lit(LOADED).cast("timestamp"))
    return read_staged(spark, data_dir).unionByName(loaded.drop("line_no"))


def _run_step(spark: SparkSession, step: str, data_dir: str, root: str, path: str, done: dict[str, str]) -> DataFrame:
    """Write one step's result, using the paths of the steps ``done`` before it."""
    csv_root = f"{root}/csv"
    if step == "incremental_csv_load":
        return ingest.incremental_csv_load(read_table(spark, data_dir, "card_txn_csv"), csv_root)
    rows, fixes = _all_rows(spark, data_dir, csv_root), read_label_fixes(spark, data_dir)
    if step == "merge_staged_into_facts":
        return load.merge_staged_into_facts(rows, f"{root}/facts")
    if step == "apply_label_corrections":
        return corrections.write_corrected_snapshot(load.current_facts(spark, f"{root}/facts"), fixes,
                                                    path, f"{path}-rejected")
    if step == "write_clustered_layout":
        return layout.write_clustered_layout(spark.read.parquet(done["apply_label_corrections"]), path)
    if step == "daily_summary":
        facts = spark.read.parquet(done["apply_label_corrections"])
    else:
        # Holder profiles are not in the fact table: take the latest versions with the corrected labels.
        facts = corrections.corrected_rows(fact_rows(rows), fixes)
    getattr(reports, step)(facts).write.parquet(path)
    view = spark.read.parquet(path)
    view.createOrReplaceTempView(step)
    return view


def nightly_refresh(spark: SparkSession, data_dir: str, state_dir: str, run_date: str,
                    stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the refresh for ``run_date``; return ``step, rows_out`` so far.

    ``stop_after`` ends the run after the named step, as an interruption would.
    """
    root = state_dir.rstrip("/")
    log_path = f"{root}/_steps"
    log = read_if_exists(spark, log_path, LOG_SCHEMA)
    done = {} if log is None else {
        r["step"]: r["path"] for r in log.where(F.col("run_date") == run_date).collect()}   # one row per step
    for step in STEPS:
        if step not in done:
            path = f"{root}/{step}/run={run_date}/{uuid.uuid4().hex[:12]}"
            rows_out = _run_step(spark, step, data_dir, root, path, done).count()
            append_log(spark, log_path, [(run_date, step, rows_out, path)], LOG_SCHEMA)
            done[step] = path
        if step == stop_after:
            break
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("run_date") == run_date)
    return log.select("step", "rows_out")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Nightly card-risk refresh")
    parser.add_argument("--data-dir", required=True, help="folder of the landed tables")
    parser.add_argument("--state-dir", required=True, help="shared folder for outputs and progress")
    parser.add_argument("--run-date", default=dt.date.today().isoformat())
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardrisk-nightly").getOrCreate()
    from cardrisk.session import configure
    configure(spark)
    nightly_refresh(spark, args.data_dir, args.state_dir, args.run_date).show(truncate=False)


if __name__ == "__main__":
    main()
