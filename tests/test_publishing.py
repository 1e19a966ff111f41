"""Test publishing, refreshing and exporting the marketing tables."""

from contextlib import nullcontext
from datetime import date
from unittest.mock import MagicMock, patch

import pytest

from shopmill.plans import publishing
from shopmill.plans.upserts import CURRENT_TRANSACTIONS
from shopmill.reports.metrics import compute_daily_traffic
from shopmill.schemas import load_schema
from shopmill.sources.destinations import JdbcDestination, open_destination
from tests.support import assert_same_rows, at, create_df, transaction, user

FIRST, SECOND, THIRD = (date(2024, 5, day) for day in (8, 9, 10))


def build_metrics(spark, *days):
    views_df = create_df(
        spark, "transaction_history", [transaction(access_day=day) for day in days]
    )
    return publishing.compute_metrics(
        views_df, create_df(spark, "user_history", [user()]), FIRST
    )


def test_rerun_overwrites_its_metrics_unless_appending(spark, warehouse):
    def read_published():
        return warehouse.read("view_stats").select("run_date", "stamp")

    publishing.publish(build_metrics(spark, "mon"), FIRST, warehouse)
    publishing.publish(build_metrics(spark, "mon", "tue"), SECOND, warehouse)
    publishing.publish(build_metrics(spark, "wed"), SECOND, warehouse)
    assert_same_rows(read_published(), [(FIRST, "mon"), (SECOND, "wed")])
    publishing.publish(build_metrics(spark, "wed"), SECOND, warehouse, append=True)
    assert_same_rows(
        read_published(), [(FIRST, "mon"), (SECOND, "wed"), (SECOND, "wed")]
    )


def test_refresh_rewrites_changed_partitions_and_drops_empty_ones(spark, warehouse):
    initial_rows = [transaction(access_day=day) for day in ("mon", "tue", "wed")]
    CURRENT_TRANSACTIONS.start(
        create_df(spark, "transaction_history", initial_rows), warehouse
    )
    fact_table = CURRENT_TRANSACTIONS.table(warehouse)
    daily_table = warehouse.table("daily", load_schema("view_stats"), "stamp")
    publishing.refresh_daily_traffic(fact_table, daily_table)
    unchanged_files = daily_table.partition_files()["wed"]

    moved_row = initial_rows[0] | {
        "access_day": "tue",
        "last_updated": at("05-03 00:00"),
    }
    CURRENT_TRANSACTIONS.offer(
        create_df(spark, "transaction_history", [moved_row]), warehouse
    ).apply()
    assert publishing.refresh_daily_traffic(fact_table, daily_table) == {"mon", "tue"}
    assert publishing.refresh_daily_traffic(fact_table, daily_table) == set()
    assert (
        daily_table.partitions() == {"tue", "wed"}
        and daily_table.partition_files()["wed"] == unchanged_files
    )
    assert_same_rows(daily_table.read(), compute_daily_traffic(fact_table.read()))


def test_export_writes_only_new_and_changed_rows(spark, tmp_path):
    destination = open_destination(spark, str(tmp_path))
    updated_metrics = build_metrics(spark, "mon", "tue", "tue", "wed")
    publishing.export(build_metrics(spark, "sun", "mon", "tue"), FIRST, destination)
    publishing.export(updated_metrics, SECOND, destination)
    publishing.export(updated_metrics, THIRD, destination)

    def read_exported(table_name):
        return destination.read(table_name, publishing.get_export_schema(table_name))

    assert_same_rows(
        read_exported("view_stats").select("stamp", "page_views", "exported_on"),
        [("sun", 1, FIRST), ("mon", 1, FIRST), ("tue", 2, SECOND), ("wed", 1, SECOND)],
    )
    assert_same_rows(read_exported("conversion_stats"), [("Korea", 1, 0, FIRST)])


@pytest.mark.parametrize("insert, first_ending", [(2, "commit"), (OSError, "rollback")])
def test_jdbc_upsert_commits_on_success_and_rolls_back_on_failure(
    spark, insert, first_ending
):
    # A mock connection records the calls; no database is involved.
    connection = MagicMock()
    connection.getMetaData().getIdentifierQuoteString.return_value = '"'
    mock_execute = connection.createStatement().executeUpdate
    mock_execute.side_effect = [1, insert, 0]
    destination = open_destination(spark, "jdbc:example")
    with patch.multiple(
        JdbcDestination, _connect=lambda _: connection, _write=MagicMock()
    ):
        with pytest.raises(OSError) if insert is OSError else nullcontext():
            destination.upsert("stats", spark.range(2), ["id"])

    sql_commands = [call.args[0].split()[0] for call in mock_execute.call_args_list]
    transaction_calls = [
        name for name, *_ in connection.method_calls if name in ("commit", "rollback")
    ]
    assert (
        sql_commands == ["DELETE", "INSERT", "DROP"]
        and transaction_calls[0] == first_ending
    )


def test_failed_jdbc_write_drops_staging_table(spark):
    # A mock connection records the calls; no database is involved.
    connection = MagicMock()
    mock_write = MagicMock(side_effect=[None, OSError])
    with patch.multiple(
        JdbcDestination, _connect=lambda _: connection, _write=mock_write
    ):
        with pytest.raises(OSError):
            open_destination(spark, "jdbc:example").upsert(
                "stats", spark.range(2), ["id"]
            )
    (call,) = connection.createStatement().executeUpdate.call_args_list
    assert call.args[0] == f"DROP TABLE {mock_write.call_args.args[0]}"
