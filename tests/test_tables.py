"""Tests for warehouse tables, merges, and scratch directories."""

import itertools
import random
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopmill.sources import files
from shopmill.sources.merging import KeyedTable, Merge, fold_into, seed
from shopmill.sources.scratch import create_scratch_dir, scratch_scope, get_shared_dir
from shopmill.sources.table import NULL_PARTITION_NAME, CommitMarker, Table
from tests.support import assert_same_rows, create_df

SCHEMA = "id string, day string, version bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("things", SCHEMA, "day")
    table.append(rows(("a", "mon", 1), ("b", "tue", 1), ("c", "wed", 1)))
    return table


def test_table_creation_is_idempotent_and_definition_is_enforced(warehouse, table):
    assert warehouse.table("others", SCHEMA).read().count() == 0
    assert warehouse.table("things", SCHEMA, "day").read().count() == 3
    assert warehouse.read("things").columns == ["id", "day", "version"]
    with pytest.raises(ValueError, match="holds"):
        warehouse.table("things", SCHEMA)
    with pytest.raises(TypeError):
        table.append(table.read().withColumn("version", F.lit("one")))


def test_arbitrary_string_partition_values_round_trip(table, rows):
    partition_names = ["007", "7", "A", "a", "a/b=c", "..", "_x", "%41", "*[{}]", " é:"]
    values = [
        ("x", day, 1)
        for day in [*partition_names, "中" * 300, "a\0", NULL_PARTITION_NAME, "", None]
    ]
    table.overwrite(rows(*values))
    assert table.partitions() == {*partition_names, None}
    assert_same_rows(table.read(), values)


def test_table_is_plain_parquet_and_supports_partition_pruning(
    spark, table, rows, capsys
):
    table.replace(rows(("d", "tue", 2)), ["mon", "tue"], CommitMarker("run"))
    parquet_df = spark.read.parquet(table.path).select("id", "day", "version")
    assert_same_rows(parquet_df, [("d", "tue", 2), ("c", "wed", 1)])
    table.read().where("day = 'wed'").explain("formatted")
    assert re.search(r"PartitionFilters: .*day#\d+ = wed", capsys.readouterr().out)


def test_table_is_compressed_with_zstd(table):
    file_metadata = [
        pq.read_metadata(path) for path in Path(table.path).glob("day=*/*.parquet")
    ]
    assert {meta.row_group(0).column(0).compression for meta in file_metadata} == {
        "ZSTD"
    }


def test_write_with_commit_marker_is_idempotent(table, rows):
    for sequence in (0, 0, 1, 1):
        table.append(rows(("d", "mon", sequence)), CommitMarker("stream", sequence))
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(rows(("e", "mon", 0)), CommitMarker("stream", 0))
    assert table.read().count() == 5


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("id") == "c", F.raise_error("lost")).otherwise(
        F.col("version")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(table.read().withColumn("version", failing_expr))
    assert table.read().count() == 3


@pytest.mark.parametrize("moves_done", range(6))
def test_interrupted_commit_is_completed_by_next_job(
    warehouse, table, rows, moves_done
):
    move_entries = files.move_entries
    move_counter = itertools.count()

    def interrupting_move(spark, source_dir, target, names):
        for name in sorted(names):
            if next(move_counter) == moves_done:
                raise InterruptedError
            move_entries(spark, source_dir, target, [name])

    new_rows = [("a", "tue", 2), ("d", "wed", 1)]
    with patch.object(files, "move_entries", interrupting_move), pytest.raises(
        InterruptedError
    ):
        table.replace(rows(*new_rows), ["mon", "tue"], CommitMarker("run"))
    with pytest.raises(BlockingIOError):
        warehouse.read("things")
    assert warehouse.table("things", SCHEMA, "day").has(CommitMarker("run"))
    assert_same_rows(warehouse.read("things"), [*new_rows, ("c", "wed", 1)])


@pytest.fixture
def keyed(warehouse, rows):
    keyed = KeyedTable(warehouse.table("records", SCHEMA, "day"), "id")
    seed(keyed, rows(("a", "mon", 1), ("b", "tue", 1), ("c", "wed", 1)), ["version"])
    return keyed


def get_changes_since(table, before):
    after = table.partition_files()
    return {
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    }


def test_insert_only_merge_does_not_rewrite_files(keyed, rows):
    files_before = keyed.table.read().inputFiles()
    Merge(keyed, rows(("z", "mon", 1), ("z", "mon", 1)), ["version"]).apply()
    assert set(files_before) < set(keyed.table.read().inputFiles())
    assert keyed.table.read().count() == 4


def test_merge_rewrites_only_changed_partitions(keyed, rows):
    table = keyed.table
    files_before = keyed.table.partition_files()
    incoming_df = rows(
        ("a", "thu", 3), ("a", "fri", 2), ("b", "sat", 1), ("z", "thu", 0)
    )
    merge = Merge(keyed, incoming_df, ["version"])
    assert merge.outcomes == {"updated": 1, "unchanged": 1, "inserted": 1}
    merge.apply()
    assert get_changes_since(table, files_before) == merge.touched == {"mon", "thu"}
    assert "mon" not in table.partitions()
    assert_same_rows(
        table.read(),
        [("a", "thu", 3), ("b", "tue", 1), ("c", "wed", 1), ("z", "thu", 0)],
    )

    files_after_merge = table.partition_files()
    Merge(keyed, incoming_df, ["version"]).apply()
    assert get_changes_since(table, files_after_merge) == set()


@pytest.mark.parametrize("partition_by", ["day", "id"])
def test_single_update_with_random_ids_touches_one_partition(
    warehouse, rows, partition_by
):
    rng = random.Random(1)
    seed_rows = [(f"{rng.getrandbits(64):x}", f"day {i % 9}", 1) for i in range(300)]
    table = warehouse.table(
        "records", SCHEMA, partition_by, bucketed=partition_by == "id"
    )
    seed(KeyedTable(table, "id"), rows(*seed_rows), ["version"])
    files_before = table.partition_files()
    updated_row = (*seed_rows[0][:2], 2)
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        Merge(KeyedTable(table, "id"), rows(updated_row), ["version"]).apply()
    assert {len(call.args[1]) for call in read_spy.call_args_list} == {1}
    assert len(files_before) > 3 and len(get_changes_since(table, files_before)) == 1
    assert_same_rows(table.read(), [updated_row, *seed_rows[1:]])


def test_fold_into_aggregates_and_filters_rows(table, rows):
    changes_df = rows(("a", "mon", 4), ("b", "tue", -1), ("n", None, 2))
    fold_into(table, changes_df, {"version": F.sum}, keep=F.col("version") > 0)
    assert_same_rows(table.read(), [("a", "mon", 5), ("c", "wed", 1), ("n", None, 2)])


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "marker")
    files.write_text_atomic(spark, path, "first", str(tmp_path))
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, path, "second", str(tmp_path))
    assert Path(path).read_text() == "first"


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    outer_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        inner_dir = create_scratch_dir(spark, "test")
    assert inner_dir.startswith(get_shared_dir(spark))
    assert files.exists(spark, outer_dir) and not files.exists(spark, inner_dir)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///work"
