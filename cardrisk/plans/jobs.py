"""Entry points taking ``(spark, data_dir)``: read the landed tables, run one job.

``data_dir`` holds ``card_txn_staged.parquet``, ``card_txn_csv.parquet``,
``label_fixes.parquet`` and ``report_requests.parquet``.  Each function
returns a lazy DataFrame; jobs that must write (layouts, snapshots, loads)
write below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import (anomalies, corrections, entities, history, layout, locations, reports,
                                restatement, segments, sequences, star)
from cardrisk.plans import cleaning, layouts, publish
from cardrisk.plans import requests as request_plans
from cardrisk.session import scratch_path
from cardrisk.sources.staging import (fact_rows, read_label_fixes, read_report_requests,
                                      read_staged, read_table)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(read_staged(spark, data_dir))


def _lowest_card(facts: DataFrame):
    return facts.agg(F.min("cc_num")).scalar()


# Loading and checking -------------------------------------------------------

def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the good lines of landed files to staging, and the bad ones to quarantine."""
    root = scratch_path(spark, "csv-files")
    return cleaning.ingest_lines(read_table(spark, data_dir, "card_txn_csv"), root)


def validate_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows that break a rule."""
    return cleaning.quarantine_invalid(read_staged(spark, data_dir), scratch_path(spark, "invalid-rows"))


def dedupe_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging without exact repeats, and the conflicting versions to quarantine."""
    return cleaning.deduplicate(read_staged(spark, data_dir), scratch_path(spark, "deduplicated"))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_customers(read_staged(spark, data_dir))


def build_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_merchants(read_staged(spark, data_dir))


def build_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_staged(spark, data_dir)
    return star.build_transactions(staged, star.build_merchants(staged))


def _star(spark: SparkSession, data_dir: str):
    staged = read_staged(spark, data_dir)
    merchants = star.build_merchants(staged)
    customers = star.build_customers(staged).drop("profiles_for_card")
    transactions = star.build_transactions(staged, merchants)
    return staged, customers, merchants.drop("categories_for_name"), transactions


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each table once, and check what was written."""
    _, customers, merchants, transactions = _star(spark, data_dir)
    _, tables = publish.write_version(scratch_path(spark, "built-star"), {
        "customers": customers, "merchants": merchants, "transactions": transactions})
    return star.check_constraints(**tables)


def merchant_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.merchant_category_conflicts(read_staged(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, customers, merchants, transactions = _star(spark, data_dir)
    return star.load_counts(staged, customers, merchants, transactions)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.orphan_transactions(read_staged(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.arrival_lateness(read_staged(spark, data_dir))


# Segments ----------------------------------------------------------------------

def portfolio_summary(spark, data_dir):
    return segments.portfolio_summary(_facts(spark, data_dir))


def rate_by_category(spark, data_dir):
    return segments.rate_by_category(_facts(spark, data_dir))


def categories_above_portfolio(spark, data_dir):
    return segments.categories_above_portfolio(_facts(spark, data_dir))


def amount_by_label(spark, data_dir):
    return segments.amount_by_label(_facts(spark, data_dir))


def rate_by_gender(spark, data_dir):
    return segments.rate_by_gender(_facts(spark, data_dir))


def rate_by_job(spark, data_dir):
    return segments.rate_by_job(_facts(spark, data_dir))


def states_by_fraud_count(spark, data_dir):
    return segments.states_by_fraud_count(_facts(spark, data_dir))


def states_by_fraud_rate(spark, data_dir):
    return segments.states_by_fraud_rate(_facts(spark, data_dir))


def categories_above_mean_rate(spark, data_dir):
    return segments.categories_above_mean_rate(_facts(spark, data_dir))


def category_fraud_share(spark, data_dir):
    return segments.category_fraud_share(_facts(spark, data_dir))


def rate_by_age_band(spark, data_dir):
    return segments.rate_by_age_band(_facts(spark, data_dir))


def rate_by_hour(spark, data_dir):
    return segments.rate_by_hour(_facts(spark, data_dir))


def rate_by_weekday(spark, data_dir):
    return segments.rate_by_weekday(_facts(spark, data_dir))


def rate_by_month(spark, data_dir):
    return segments.rate_by_month(_facts(spark, data_dir))


def rate_by_amount_tier(spark, data_dir):
    return segments.rate_by_amount_tier(_facts(spark, data_dir))


def category_quarter_pivot(spark, data_dir):
    return segments.category_quarter_pivot(_facts(spark, data_dir))


def gender_amount_pivot(spark, data_dir):
    return segments.gender_amount_pivot(_facts(spark, data_dir))


def distance_by_label(spark, data_dir):
    return segments.distance_by_label(_facts(spark, data_dir))


def fraud_by_cohort(spark, data_dir):
    return segments.fraud_by_cohort(_facts(spark, data_dir))


# Entities ---------------------------------------------------------------------

def largest_transactions(spark, data_dir):
    return entities.largest_transactions(_facts(spark, data_dir))


def fraud_cases(spark, data_dir):
    return entities.fraud_cases(_facts(spark, data_dir))


def idle_merchants(spark, data_dir):
    staged = read_staged(spark, data_dir)
    return entities.idle_merchants(star.build_merchants(staged), fact_rows(staged))


def local_peer_comparison(spark, data_dir):
    return entities.local_peer_comparison(_facts(spark, data_dir))


def card_first_fraud_lag(spark, data_dir):
    return entities.card_first_fraud_lag(_facts(spark, data_dir))


def card_profile_changes(spark, data_dir):
    return entities.card_profile_changes(_facts(spark, data_dir))


def customer_directory(spark, data_dir):
    return entities.customer_directory(_facts(spark, data_dir))


def merchant_labels(spark, data_dir):
    merchants = star.build_merchants(read_staged(spark, data_dir))
    return merchants.select("merchant_id", "merchant_name",
                            F.upper("merchant_name").alias("display_name"),
                            F.left(F.col("merchant_name"), F.lit(10)).alias("short_name"))


def customer_jobs(spark, data_dir):
    return entities.customer_jobs(_facts(spark, data_dir))


def customer_fraud_counts(spark, data_dir):
    return entities.customer_fraud_counts(_facts(spark, data_dir))


def top_spenders(spark, data_dir):
    return entities.top_spenders(_facts(spark, data_dir))


def repeat_victims(spark, data_dir):
    return entities.repeat_victims(_facts(spark, data_dir))


def customer_risk_profile(spark, data_dir):
    return entities.customer_risk_profile(_facts(spark, data_dir))


def latest_transaction(spark, data_dir):
    return entities.latest_transaction(_facts(spark, data_dir))


def first_and_latest_amount(spark, data_dir):
    return entities.first_and_latest_amount(_facts(spark, data_dir))


def merchant_fraud_ranks(spark, data_dir):
    return entities.merchant_fraud_ranks(_facts(spark, data_dir))


def spend_deciles(spark, data_dir):
    return entities.spend_deciles(_facts(spark, data_dir))


def approx_spend_deciles(spark, data_dir):
    return entities.approx_spend_deciles(_facts(spark, data_dir))


# Sequences ----------------------------------------------------------------------

def amount_changes(spark, data_dir):
    return sequences.amount_changes(_facts(spark, data_dir))


def time_to_next(spark, data_dir):
    return sequences.time_to_next(_facts(spark, data_dir))


def cumulative_loss(spark, data_dir):
    return sequences.cumulative_loss(_facts(spark, data_dir))


def fraud_moving_average(spark, data_dir):
    return sequences.fraud_moving_average(_facts(spark, data_dir))


def daily_fraud_calendar(spark, data_dir):
    return sequences.daily_fraud_calendar(_facts(spark, data_dir))


def daily_risk_dashboard(spark, data_dir):
    """Write the dashboard as a table of its own for each run."""
    path = scratch_path(spark, "daily-risk-dashboard")
    sequences.daily_risk_dashboard(_facts(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Anomalies ----------------------------------------------------------------------

def above_global_average(spark, data_dir):
    return anomalies.above_global_average(_facts(spark, data_dir))


def fraud_above_own_average(spark, data_dir):
    return anomalies.fraud_above_own_average(_facts(spark, data_dir))


def merchants_above_category(spark, data_dir):
    return anomalies.merchants_above_category(_facts(spark, data_dir))


def amount_outliers(spark, data_dir):
    return anomalies.amount_outliers(_facts(spark, data_dir))


def velocity_bursts(spark, data_dir):
    return anomalies.velocity_bursts(_facts(spark, data_dir))


def rolling_hour_velocity(spark, data_dir):
    return anomalies.rolling_hour_velocity(_facts(spark, data_dir))


def point_in_time_features(spark, data_dir):
    return history.point_in_time_features(_facts(spark, data_dir))


def fraud_episodes(spark, data_dir):
    return history.fraud_episodes(_facts(spark, data_dir))


def compromise_points(spark, data_dir):
    return history.compromise_points(_facts(spark, data_dir))


def merchant_location_spread(spark, data_dir):
    """Measure every merchant, and write the rows far from its median point as a table."""
    return locations.merchant_location_spread(_facts(spark, data_dir), scratch_path(spark, "far-rows"))


def month_close_restatement(spark, data_dir):
    return restatement.month_close_restatement(read_staged(spark, data_dir), read_label_fixes(spark, data_dir))


# Reports ------------------------------------------------------------------------

def category_report(spark, data_dir):
    return reports.category_report(_facts(spark, data_dir))


def category_loss(spark, data_dir):
    return reports.category_loss(_facts(spark, data_dir))


def daily_summary(spark, data_dir):
    facts = _facts(spark, data_dir)
    view = reports.daily_summary(facts)
    view.createOrReplaceTempView("daily_summary")
    return view


def high_risk_customers(spark, data_dir):
    view = reports.high_risk_customers(_facts(spark, data_dir))
    view.createOrReplaceTempView("high_risk_customers")
    return view


def category_report_requests(spark, data_dir):
    return request_plans.category_report_requests(_facts(spark, data_dir),
                                                  read_report_requests(spark, data_dir))


def category_loss_requests(spark, data_dir):
    return request_plans.category_loss_requests(_facts(spark, data_dir),
                                                read_report_requests(spark, data_dir))


def fraud_in_period_requests(spark, data_dir):
    return request_plans.fraud_in_period_requests(_facts(spark, data_dir),
                                                  read_report_requests(spark, data_dir))


# Corrections and layout ---------------------------------------------------------

def preview_label_corrections(spark, data_dir):
    return corrections.preview_label_corrections(_facts(spark, data_dir),
                                                 read_label_fixes(spark, data_dir))


def apply_label_corrections(spark, data_dir):
    """Write the corrected facts as a new snapshot and the rejected corrections beside it."""
    root = scratch_path(spark, "label-corrections")
    return corrections.write_corrected_snapshot(_facts(spark, data_dir), read_label_fixes(spark, data_dir),
                                                f"{root}/facts", f"{root}/rejected")


def write_clustered_layout(spark, data_dir):
    """Write the layout and publish it for the lookups below."""
    return layouts.write_layout(spark, data_dir)


def card_history(spark, data_dir):
    """History of the lowest card number present (a data-derived, stable choice)."""
    facts = _facts(spark, data_dir)
    return layout.fact_table(facts).where(F.col("cc_num") == _lowest_card(facts))


def card_history_clustered(spark, data_dir):
    """History of the lowest card number, from the published layout."""
    path, card = layouts.published_layout(spark, data_dir)
    return layout.card_history_clustered(spark, path, card)


def fraud_in_period(spark, data_dir):
    """Frauds of a month, from the published layout's folders for that label and month."""
    path, _ = layouts.published_layout(spark, data_dir)
    return reports.fraud_in_period(layout.read_clustered_layout(spark, path))


def key_cardinality(spark, data_dir):
    return layout.key_cardinality(_facts(spark, data_dir))


def approx_key_cardinality(spark, data_dir):
    return layout.approx_key_cardinality(_facts(spark, data_dir))


def impossible_travel(spark, data_dir):
    return anomalies.impossible_travel(_facts(spark, data_dir))


def alert_rule_backtest(spark, data_dir):
    return anomalies.alert_rule_backtest(_facts(spark, data_dir))


def card_block_simulation(spark, data_dir):
    """What blocking a card for a day after three purchases within an hour would have refused."""
    from cardrisk.plans import blocking
    return blocking.card_block_simulation(_facts(spark, data_dir), scratch_path(spark, "blocks"))


def fraud_campaigns(spark, data_dir):
    """Frauds joined into campaigns, whose members are written beside the result."""
    from cardrisk.plans import campaigns
    return campaigns.fraud_campaigns(_facts(spark, data_dir), scratch_path(spark, "campaigns"))


# Combined views ---------------------------------------------------------------

def card_risk_features(spark, data_dir):
    from cardrisk.plans import dashboards
    return dashboards.card_risk_features(_facts(spark, data_dir))


def merchant_risk_scorecard(spark, data_dir):
    from cardrisk.plans import dashboards
    return dashboards.merchant_risk_scorecard(_facts(spark, data_dir))


# Loading jobs that write --------------------------------------------------------

def load_star_schema(spark, data_dir):
    from cardrisk.plans import load
    return load.load_star_schema(read_staged(spark, data_dir), scratch_path(spark, "warehouse"))


def load_clean_star(spark, data_dir):
    from cardrisk.plans import load
    return load.load_clean_star(read_staged(spark, data_dir), scratch_path(spark, "clean-star"))


def merge_staged_into_facts(spark, data_dir):
    from cardrisk.plans import load
    return load.merge_staged_into_facts(read_staged(spark, data_dir), scratch_path(spark, "facts"))


def transaction_versions(spark, data_dir):
    """Record the versions of all staged rows, and return each with its period."""
    from cardrisk.plans import versions
    root = scratch_path(spark, "versions")
    versions.record_versions(read_staged(spark, data_dir), root)
    return versions.transaction_versions(spark, root)


def incremental_csv_load(spark, data_dir):
    from cardrisk.plans import ingest
    return ingest.incremental_csv_load(read_table(spark, data_dir, "card_txn_csv"),
                                       scratch_path(spark, "csv-load"))


# Streaming jobs, run to the end of the landed rows --------------------------------

def _staged_changes(spark, data_dir, run_root):
    from cardrisk.streaming import versions
    staged = versions.staged_stream(spark, f"{data_dir.rstrip('/')}/card_txn_staged*.parquet")
    log = f"{run_root}/changes"
    versions.start_version_log(staged, log, f"{run_root}/_checkpoints/changes").awaitTermination()
    return log


def stream_staged_to_facts(spark, data_dir):
    from cardrisk.streaming import facts
    root = scratch_path(spark, "stream-facts")
    return facts.current_facts(spark, _staged_changes(spark, data_dir, root))


def stream_daily_fraud_totals(spark, data_dir):
    from cardrisk.streaming import daily_totals, versions
    root = scratch_path(spark, "stream-daily")
    log = _staged_changes(spark, data_dir, root)
    daily_totals.start_daily_totals(versions.change_log_stream(spark, log), f"{root}/totals",
                                    f"{root}/_checkpoints/totals").awaitTermination()
    return daily_totals.daily_totals(spark, f"{root}/totals")


def stream_velocity_alerts(spark, data_dir):
    from cardrisk.streaming import velocity, versions
    root = scratch_path(spark, "stream-velocity")
    log = _staged_changes(spark, data_dir, root)
    velocity.start_hourly_counts(versions.change_log_stream(spark, log), f"{root}/hours",
                                 f"{root}/_checkpoints/hours").awaitTermination()
    velocity.velocity_alerts(spark, f"{root}/hours").write.parquet(f"{root}/alerts")
    return spark.read.parquet(f"{root}/alerts")


# Batches, refresh and model --------------------------------------------------------

def report_request_batch(spark, data_dir):
    from cardrisk.plans import report_batch
    return report_batch.report_request_batch(_facts(spark, data_dir), read_report_requests(spark, data_dir),
                                             scratch_path(spark, "reports"))


def nightly_refresh(spark, data_dir):
    import datetime as dt
    from cardrisk.plans import nightly
    return nightly.nightly_refresh(spark, data_dir, scratch_path(spark, "nightly"), dt.date.today().isoformat())


def fraud_risk_model(spark, data_dir):
    from cardrisk.plans import model
    root = scratch_path(spark, "risk-model")
    return model.fraud_risk_model(_facts(spark, data_dir), f"{root}/model", f"{root}/scores")
