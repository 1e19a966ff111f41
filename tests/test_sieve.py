"""Tests that merges shuffle full rows for partitioned writes, and by key only on key conflicts."""

import random
from pathlib import Path

import pytest

from shopmill.defaults import RUN_DATE
from shopmill.operators import sieve
from shopmill.plans.daily import daily_merge_run
from shopmill.plans.upserts import (
    compact_history,
    compact_transaction_history,
    upsert_transactions,
)
from shopmill.reports.metrics import compute_traffic_by_product_group
from shopmill.sources import merging
from shopmill.sources.datasets import read_history
from tests.support import assert_same_rows, at, create_df, transaction, write_datasets

NUM_ROWS = 1_000
ROW_BYTES = 2_000


@pytest.fixture
def shuffled_bytes(spark):
    """Measure the test's shuffle bytes, with auto-broadcast disabled to simulate large tables."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def ranked(monkeypatch):
    """Record how many rows merges rank to find the latest version of each key."""
    row_counts, original_latest = [], merging.latest

    def latest_spy(df, keys, version):
        row_counts.append(df.count())
        return original_latest(df, keys, version)

    monkeypatch.setattr(merging, "latest", latest_spy)
    return row_counts


@pytest.fixture
def wide_dir(tmp_path):
    """Write wide rows for an existing day and a new day, plus an update moving one between them."""
    rng = random.Random(1)

    def generate_day_rows(day):
        # Use synthetic random user agents so that the rows do not compress.
        user_agents = [
            rng.randbytes(ROW_BYTES // 2).hex() for _ in range(NUM_ROWS // 2)
        ]
        return [transaction(access_day=day, user_agent=agent) for agent in user_agents]

    existing = generate_day_rows("2024-05-01")
    new = generate_day_rows("2024-05-02")
    update = existing[0] | {
        "access_day": "2024-05-02",
        "last_updated": at("05-03 00:00"),
    }
    return write_datasets(
        tmp_path, transaction_history=existing, transaction_docs=[*new, update]
    )


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_bloom_filter_finds_all_duplicate_keys_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    duplicate_keys = [None, "", *(f"r{i}" for i in range(40))]
    keys = [(key,) for key in [*duplicate_keys, *duplicate_keys, *map(str, range(300))]]
    df = create_df(spark, "id string", keys)
    matched_df, unmatched_df = sieve.KeyBloomFilter(df, "id", repeated=True).split(df)
    unmatched_keys = {row.id for row in unmatched_df.collect()}
    assert unmatched_keys and unmatched_keys.isdisjoint(duplicate_keys)
    assert_same_rows(matched_df.union(unmatched_df), keys)


def test_bloom_filter_false_positive_rate_is_low_at_five_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 256)
    matched_df, _ = sieve.KeyBloomFilter(spark.range(5 * 256), "id").split(
        spark.range(-20_000, 0)
    )
    assert matched_df.count() < 20_000 / 40


def test_upsert_shuffles_each_row_once_per_write(
    spark, wide_dir, shuffled_bytes, ranked
):
    merged_df = upsert_transactions(spark, wide_dir)
    outcomes = merged_df.toPandas().outcome.value_counts().to_dict()
    # The existing half is written twice because a record moves out of its partition.
    assert shuffled_bytes() < 2 * NUM_ROWS * ROW_BYTES
    assert 1 <= sum(ranked) < NUM_ROWS / 100
    assert outcomes == {
        "inserted": NUM_ROWS // 2,
        "updated": 1,
        "kept": NUM_ROWS // 2 - 1,
    }


def test_daily_merge_shuffles_each_row_once_per_write(
    spark, wide_dir, shuffled_bytes, ranked
):
    views_df = daily_merge_run(spark, wide_dir).where("metric_table = 'view_stats'")
    assert shuffled_bytes() < 2 * NUM_ROWS * ROW_BYTES
    assert 1 <= sum(ranked) < NUM_ROWS / 100
    expected = [("2024-05-01", NUM_ROWS // 2 - 1), ("2024-05-02", NUM_ROWS // 2 + 1)]
    assert_same_rows(views_df.select("stamp", "page_views"), expected)


def test_compaction_shuffles_rows_with_unique_keys_once(
    spark, wide_dir, shuffled_bytes
):
    report_df = compact_transaction_history(spark, wide_dir)
    assert_same_rows(report_df, [("2024-05-01", NUM_ROWS // 2, 0, 0, NUM_ROWS // 2)])
    assert shuffled_bytes() < 1.5 * (NUM_ROWS // 2) * ROW_BYTES


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_compaction_edge_case_counts_match_at_any_filter_size(
    spark, warehouse, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    original = transaction(access_day="left")
    rows = [
        *[transaction(access_day="twice") for _ in range(40)] * 2,
        *[transaction(access_day="once") for _ in range(40)],
        *[transaction(access_day="untimed", last_updated=None) for _ in range(40)],
        *[transaction(access_day="no id", doc_id=None)] * 2,
        transaction(access_day=None),
        original,
        original | {"access_day": "", "last_updated": at("05-03 00:00")},
    ]
    # Rows with a null ID or timestamp are not versions; a null day never joins to the new table.
    expected = [
        ("twice", 80, 40, 0, 40),
        ("once", 40, 0, 0, 40),
        ("untimed", 40, 40, -40, 40),
        ("no id", 2, 2, -1, 1),
        (None, 1, 0, 1, 0),
        ("left", 1, 0, 1, 0),
        ("", 1, 0, 0, 1),
    ]
    assert_same_rows(
        compact_history(create_df(spark, "transaction_history", rows), warehouse),
        expected,
    )
    assert warehouse.read("compacted_transaction").count() == 123


def test_visitor_ids_are_not_reshuffled_per_product_group(
    spark, tmp_path, shuffled_bytes
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    rng = random.Random(1)
    # Use synthetic random IDs so that they do not compress.
    visitor_ids = [rng.randbytes(20_000).hex() for _ in range(10)]
    views = [
        transaction(long_term=visitor_id, main=str(group))
        for visitor_id in visitor_ids
        for group in range(20)
    ]
    history_df = read_history(
        spark, write_datasets(tmp_path, transaction_history=views)
    )
    stats_df = compute_traffic_by_product_group(history_df, RUN_DATE)
    assert_same_rows(
        stats_df.select("access_cnts", "access_users", "page_views"), [(1, 10, 10)] * 20
    )
    assert shuffled_bytes() < 2 * sum(map(len, visitor_ids))
