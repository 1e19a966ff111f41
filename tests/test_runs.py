"""Tests for failure recovery and idempotency of daily runs and backfills."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from shopmill.plans.daily import (
    MERGE,
    daily_flow_to_export,
    daily_merge_run,
    daily_run,
    run_day,
)
from shopmill.plans.publishing import completed_runs, read_published_metrics
from shopmill.plans.upserts import backfill, compact_history, upsert_users
from shopmill.sources.datasets import (
    datasets_at,
    read_facts,
    read_history,
    read_profiles,
)
from shopmill.sources.merging import Merge
from shopmill.sources.staging import StagingArea
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    stop_at,
    transaction,
    user,
    write_datasets,
    write_rows,
)

RUN_DATE = date(2024, 5, 8)


@pytest.fixture
def documents(spark):
    transactions = [
        transaction(),
        transaction(action="purchase"),
        transaction(user_id=""),
    ]
    return {
        "transaction": create_df(spark, "transaction_docs", transactions),
        "user": create_df(spark, "user_docs", [user(country="vn"), user(age=None)]),
    }


def test_daily_run_resumes_after_failure_without_duplicate_loads(warehouse, documents):
    def run():
        run_day(documents, RUN_DATE, warehouse.staging(), warehouse)

    for table_name in ("user", "conversion_stats"):
        with stop_at(table_name):
            run()
        assert completed_runs(warehouse) == []
        assert read_published_metrics(warehouse).isEmpty()
    run()
    run()

    row_counts = {
        "transaction": 2,
        "transaction_quarantine": 1,
        "user": 1,
        "user_quarantine": 1,
    }
    assert {name: warehouse.read(name).count() for name in row_counts} == row_counts
    assert_same_rows(
        warehouse.read("view_stats"), [("2024-05-02", 1, 1, 2, 2.0, RUN_DATE)]
    )
    assert_same_rows(warehouse.read("conversion_stats"), [("Vietnam", 1, 1, RUN_DATE)])
    assert completed_runs(warehouse) == ["2024-05-08"]


def test_merge_runs_deduplicate_across_overlapping_windows(warehouse, documents):
    run = partial(run_day, staging=warehouse.staging(), warehouse=warehouse, mode=MERGE)
    with stop_at("current_user"):
        run(documents, RUN_DATE)
    run_dates = [RUN_DATE, date(2024, 5, 9)]
    for run_date in run_dates:
        run(documents, run_date)
    views_df = warehouse.read("view_stats").select("run_date", "page_views")
    assert_same_rows(views_df, [(run_date, 2) for run_date in run_dates])


@pytest.mark.parametrize(
    "run, prefix, rows", [(daily_run, "", 2), (daily_merge_run, "current_", 1)]
)
def test_initial_load_without_history_writes_readable_tables(
    spark, tmp_path, run, prefix, rows
):
    write_rows(
        tmp_path / "transaction_docs.parquet", "transaction_docs", [transaction()] * 2
    )
    write_rows(tmp_path / "user_docs.parquet", "user_docs", [user(), user()])
    root = str(tmp_path)
    run(spark, root, output_dir=root)
    base_path = f"{root}/{prefix}"
    with datasets_at(
        transaction_history=f"{base_path}transaction", user_history=f"{base_path}user"
    ):
        counts = [
            read(spark, root).count()
            for read in (read_history, read_facts, read_profiles)
        ]
    assert counts == [rows, 1, 1]


def test_daily_flow_resumes_after_failure_in_any_phase(spark, tmp_path, warehouse):
    data_dir = write_datasets(
        tmp_path / "data",
        source_configs=[
            (1, "nightly", ["transaction", "website"]),
            (2, "sources", ["user"]),
        ],
        transaction_history=[transaction()],
        transaction_docs=[transaction(action="purchase"), transaction(user_id=None)],
        user_docs=[user()],
        mixed_docs=[("m1", "website", at("05-02 10:00"), "{}")],
    )
    destinations = {"output_dir": warehouse.root, "address": f"{tmp_path}/target"}
    run = partial(
        daily_flow_to_export, spark, data_dir, config_name="nightly", **destinations
    )
    with patch.object(StagingArea, "write", side_effect=OSError), pytest.raises(
        OSError
    ):
        run()
    for table_name in (
        "transaction_quarantine",
        "warehouse/product_stats",
        "target/view_stats",
    ):
        with stop_at(table_name):
            run()
    expected = [
        ("staged", "transaction", 2, None, None),
        ("staged", "website", 1, None, None),
        ("loaded", "transaction", 2, None, None),
        ("loaded", "user", 0, None, None),
        ("exported", "view_stats", None, 2, None),
        ("exported", "conversion_stats", None, None, 1),
    ]
    for _ in range(2):
        report_df = run().select(
            "phase", "name", "records", "page_views", "total_purchase"
        )
        assert_same_rows(report_df, expected)


def test_nothing_is_loaded_until_every_source_is_staged(warehouse, documents):
    documents["user"] = documents["user"].where(
        "age is null or raise_error('store is down')"
    )
    with pytest.raises(Exception, match="store is down"):
        run_day(documents, RUN_DATE, warehouse.staging(), warehouse)
    assert warehouse.staging().find("transaction", RUN_DATE)
    with pytest.raises(FileNotFoundError):
        warehouse.read("transaction")


def test_backfill_resumes_from_first_incomplete_run(spark, warehouse):
    versions = [
        transaction(doc_id="old", last_updated=at("04-29 00:00")),
        transaction(doc_id="edited", last_updated=at("05-05 00:00")),
        transaction(
            doc_id="edited", last_updated=at("05-06 00:00"), access_day="2024-05-06"
        ),
        transaction(doc_id="edited", last_updated=at("05-07 00:00"), user_id=None),
        transaction(doc_id="new", last_updated=at("05-07 00:00")),
    ]
    docs_df = create_df(spark, "transaction_docs", versions)
    with stop_at("current_transaction", after_writes=1):
        backfill(docs_df, date(2024, 5, 6), RUN_DATE, warehouse)
    assert_same_rows(
        backfill(docs_df, date(2024, 5, 6), RUN_DATE, warehouse),
        [
            (date(2024, 5, 6), 2, 2, 0, 0, 2),
            (date(2024, 5, 7), 1, 0, 1, 0, 2),
            (date(2024, 5, 8), 2, 1, 0, 1, 3),
        ],
    )
    assert_same_rows(
        warehouse.read("current_transaction").select("doc_id", "access_day"),
        [("old", "2024-05-02"), ("edited", "2024-05-06"), ("new", "2024-05-02")],
    )


def test_backfill_merges_each_row_once_across_overlapping_windows(spark, warehouse):
    docs = [transaction(last_updated=at(f"05-0{day} 00:00")) for day in range(1, 8)]
    incoming_counts = []

    def merge_spy(records, incoming, version):
        incoming_counts.append(incoming.count())
        return Merge(records, incoming, version)

    with patch("shopmill.plans.upserts.Merge", merge_spy):
        runs_df = backfill(
            create_df(spark, "transaction_docs", docs),
            date(2024, 5, 7),
            RUN_DATE,
            warehouse,
        )
    assert_same_rows(runs_df.drop("run_date"), [(6, 6, 0, 0, 6), (7, 1, 0, 6, 7)])
    assert incoming_counts == [6, 1]


def test_backfill_counts_and_quarantines_over_full_window_of_each_run(spark, warehouse):
    duplicate = transaction(action=None)
    original = transaction()
    update = original | {"last_updated": at("05-06 00:00")}
    invalid = [
        transaction(doc_id=None),
        transaction(user_id=""),
        transaction(last_updated=None),
    ]
    df = create_df(
        spark,
        "transaction_docs",
        [duplicate, duplicate, original, update, update, *invalid],
    )
    runs_df = backfill(df, date(2024, 5, 6), RUN_DATE, warehouse)
    assert_same_rows(
        runs_df.drop("run_date"), [(2, 2, 0, 0, 2), (2, 0, 1, 1, 2), (2, 0, 0, 2, 2)]
    )
    quarantine_df = warehouse.read("current_transaction_quarantine").select(
        "missing_columns"
    )
    assert_same_rows(quarantine_df, [("doc_id",), ("user_id",)] * 3)


def test_resumed_backfill_loads_late_arriving_documents(spark, warehouse):
    first_run = date(2024, 5, 7)
    docs = [transaction(), transaction()]
    backfill(
        create_df(spark, "transaction_docs", docs[:1]), first_run, first_run, warehouse
    )
    runs_df = backfill(
        create_df(spark, "transaction_docs", docs), first_run, RUN_DATE, warehouse
    )
    assert_same_rows(runs_df, [(first_run, 1, 1, 0, 0, 1), (RUN_DATE, 2, 1, 0, 1, 2)])


def test_compaction_preserves_data_on_failure_and_is_idempotent(spark, warehouse):
    original = transaction()
    update = original | {"access_day": "2024-05-03", "last_updated": at("05-03 00:00")}
    history_df = create_df(spark, "transaction_history", [original, original, update])
    report_df = compact_history(history_df, warehouse)
    assert_same_rows(
        report_df, [("2024-05-02", 2, 1, 1, 0), ("2024-05-03", 1, 0, 0, 1)]
    )
    with stop_at("compacted_transaction"):
        compact_history(history_df, warehouse)
    rerun_df = compact_history(warehouse.read("compacted_transaction"), warehouse)
    assert_same_rows(rerun_df, [("2024-05-03", 1, 0, 0, 1)])


def test_repeated_upsert_quarantines_only_new_invalid_rows(spark, warehouse, tmp_path):
    existing = user()
    update = user(last_updated=at("05-03 00:00"), country="china")
    incoming = [update, user(age=None)]

    def run_upsert():
        data_dir = write_datasets(
            tmp_path / "data", user_history=[existing], user_docs=incoming
        )
        return upsert_users(spark, data_dir, warehouse.root).select(
            "country", "outcome"
        )

    assert_same_rows(run_upsert(), [("China", "updated")])
    incoming.append(user(country=None))
    assert_same_rows(run_upsert(), [("China", "kept")])
    quarantine_df = warehouse.read("current_user_quarantine").select("missing_columns")
    assert_same_rows(quarantine_df, [("age",), ("country",)])
