"""Report request batches and the resumable nightly refresh."""

import uuid

import pytest

from cardrisk.operators import reports
from cardrisk.plans import jobs, layouts, nightly
from cardrisk.sources.staging import fact_rows


def _steps(df):
    return {r["step"]: r["rows_out"] for r in df.collect()}


def _scanned(df) -> int:
    """Rows that the scans of a finished plan put out."""
    df.collect()
    plan, total = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            node = node.executedPlan()
        if node.nodeName().startswith("Scan"):
            total += node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            plan.append(node.plan())
        plan += [node.children().apply(i) for i in range(node.children().length())]
    return total


def test_lookups_share_one_layout_and_prune_it(spark, sf001, monkeypatch):
    written = []
    write = layouts.write_layout
    monkeypatch.setattr(layouts, "write_layout", lambda *a: written.append(a) or write(*a))
    total = jobs.write_clustered_layout(spark, sf001).count()
    period, history = jobs.fraud_in_period(spark, sf001), jobs.card_history_clustered(spark, sf001)
    assert len(written) == 1
    assert _scanned(period) < total / 100
    assert _scanned(history) < total / 2   # small files: each month's one page is read whole


def test_daily_view_reads_the_corrected_facts(spark, sf0001, tmp_path, monkeypatch):
    state = str(tmp_path / "nightly")
    nightly.nightly_refresh(spark, sf0001, state, "2021-02-10", stop_after="apply_label_corrections")

    def resolve_again(rows):
        raise AssertionError("versions are resolved again")

    monkeypatch.setattr(nightly, "fact_rows", resolve_again)
    nightly.nightly_refresh(spark, sf0001, state, "2021-02-10", stop_after="daily_summary")
    path = spark.read.parquet(f"{state}/_steps").where("step = 'apply_label_corrections'").first().path
    facts = spark.read.parquet(path)
    view = spark.table("daily_summary")
    assert view.count() > 0 and view.exceptAll(reports.daily_summary(facts)).isEmpty()
