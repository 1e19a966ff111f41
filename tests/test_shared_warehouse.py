"""Tests that jobs sharing one input and output directory preserve each other's records."""

from datetime import date

import pytest

from shopmill.plans.daily import daily_merge_run, daily_run
from shopmill.plans.ingest import ingest_transactions
from shopmill.plans.publishing import publish_metrics
from shopmill.plans.upserts import (
    backfill_transactions,
    compact_transaction_history,
    upsert_transactions,
)
from shopmill.reports.metrics import view_stats
from tests.support import assert_same_rows, at, transaction, user, write_datasets

RUN_DATE = date(2024, 5, 8)


@pytest.fixture
def folder(tmp_path):
    """Write a history with one duplicated record, plus two new documents for the current week."""
    existing = transaction(
        doc_id="old", access_day="2024-03-01", last_updated=at("03-01 00:00")
    )
    docs = [transaction(doc_id="a"), transaction(doc_id="b")]
    return write_datasets(
        tmp_path,
        transaction_history=[existing, existing],
        transaction_docs=docs,
        user_docs=[user()],
    )


@pytest.fixture
def run(spark, folder):
    return lambda job, *args: job(spark, folder, *args, output_dir=folder)


def page_views(report_df):
    return report_df.groupBy().sum("page_views").first()[0]


def test_report_reads_full_history_after_ingest(spark, folder, run):
    run(ingest_transactions)
    assert_same_rows(
        view_stats(spark, folder).select("stamp", "page_views"), [("2024-03-01", 2)]
    )


def test_compaction_preserves_merged_records(spark, folder, run):
    run(daily_merge_run)
    run(compact_transaction_history)
    current_df = spark.read.parquet(f"{folder}/current_transaction").select("doc_id")
    assert_same_rows(current_df, [("old",), ("a",), ("b",)])


def test_upsert_merges_history_into_backfilled_table(run):
    run(backfill_transactions, RUN_DATE, RUN_DATE)
    outcomes_df = run(upsert_transactions).select("doc_id", "outcome")
    assert_same_rows(outcomes_df, [("old", "kept"), ("a", "kept"), ("b", "kept")])
    row_counts_df = run(backfill_transactions, RUN_DATE, date(2024, 5, 9)).select(
        "table_rows"
    )
    assert_same_rows(row_counts_df, [(2,), (3,)])


def test_metrics_are_isolated_between_jobs(run):
    assert page_views(run(publish_metrics, [RUN_DATE])) == 2
    assert [
        page_views(run(job)) for job in (daily_run, daily_merge_run, daily_run)
    ] == [4, 3, 4]
