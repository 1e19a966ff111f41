"""Test that upserts avoid redundant scans and writes."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shopmill.plans.upserts import upsert_transactions
from shopmill.sources.merging import KeyedTable, Merge, seed
from tests.support import assert_same_rows, at, create_df, transaction, write_datasets

# Synthetic value too long for a directory name, so its rows go to the null partition.
OVERSIZED_DAY = "2024" * 20


def list_scanned_files(df: DataFrame) -> list[str]:
    """Return the Parquet files in the physical plan of `df`, listed once per scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    return [path for scan in scans for path in scan.relation().inputFiles()]


@pytest.fixture(scope="module")
def upsert(spark, tmp_path_factory):
    """Upsert edge-case rows and return the result and the files scanned by its writes."""
    unchanged, moved, new = (
        transaction(doc_id=doc_id) for doc_id in ("same", "moved", "new")
    )
    data_dir = write_datasets(
        tmp_path_factory.mktemp("upsert"),
        transaction_history=[
            unchanged,
            unchanged,
            moved,
            *[transaction(doc_id=None)] * 2,
        ],
        transaction_docs=[
            unchanged,
            new,
            new,
            moved | {"access_day": "2024-05-03", "last_updated": at("05-03 00:00")},
            transaction(doc_id="beside", access_day="2024-05-03"),
            transaction(doc_id="alone", access_day="2024-05-04"),
            transaction(doc_id="odd", access_day=OVERSIZED_DAY),
            transaction(doc_id="incomplete", access_day=""),
            transaction(doc_id=None),
        ],
    )
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        merged_df = upsert_transactions(spark, data_dir)
    written_dfs = [call.args[0]._df for call in write_spy.call_args_list]
    return merged_df, [path for df in written_dfs for path in list_scanned_files(df)]


def test_upsert_reports_outcomes_for_edge_case_rows(upsert):
    merged_df, _ = upsert
    inserted = [(doc_id, "inserted") for doc_id in ("new", "beside", "alone", "odd")]
    expected = [(None, "kept"), ("same", "kept"), ("moved", "updated"), *inserted]
    assert_same_rows(merged_df.select("doc_id", "outcome"), expected)


def test_history_is_deduplicated_only_once(upsert):
    _, scanned_files = upsert
    # Four scans: duplicate IDs, their rows, and the remaining rows twice (table and key index).
    assert sum("transaction_history" in path for path in scanned_files) == 4


def test_partition_with_single_outcome_is_scanned_once(upsert):
    merged_df, _ = upsert
    assert (
        sum("access_day=2024-05-04" in path for path in list_scanned_files(merged_df))
        == 1
    )


def test_merge_counts_unchanged_rows_without_writing_them(spark, warehouse):
    schema = "id string, day string, version bigint"
    table = KeyedTable(warehouse.table("records", schema, "day"), "id")
    seed(
        table, create_df(spark, schema, [("a", "mon", 1), ("b", None, 1)]), ["version"]
    )
    merge = Merge(
        table, create_df(spark, schema, [("a", "mon", 1), ("b", "tue", 2)]), ["version"]
    )
    assert merge.outcomes == {"unchanged": 1, "updated": 1}
    assert merge.touched == {None, "tue"}
    assert spark.read.parquet(*merge.winners().inputFiles()).count() == 1
