"""Test CSV ingestion from the landing directory using synthetic valid and invalid records."""

import pytest

from shopmill.operators.validation import validate_records
from shopmill.plans.loading import FileLoad
from shopmill.sources.csv_files import (
    write_csv_files,
    parse_numbered_records,
    read_numbered_records,
    read_records,
)
from tests.support import assert_same_rows, create_df, stop_at

VALID_RECORD = 'u1,"two\nlines, ""quoted""\\",F,30,Korea,,TRUE,39:00.0,59:41.7'
INVALID_RECORDS = {
    VALID_RECORD.replace("30", "30.0"): "age is no bigint",
    VALID_RECORD.replace("Korea", '""'): "country is missing",
    VALID_RECORD.replace("TRUE", "yes"): "membership is no boolean",
    "u1,F": "not 9 fields",
    "0," + VALID_RECORD: "not 9 fields",
}


@pytest.fixture
def load(warehouse):
    return FileLoad(warehouse, "user")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(landing_dir, file_name, *lines):
    (landing_dir / file_name).write_text(
        "".join(f"{line}\n" for line in ["header", *lines])
    )


def run_whole_file_load(spark, loader, landing_dir):
    return loader.take_good_files(
        read_numbered_records(spark, str(landing_dir), loader.layout)
    )


def test_loads_valid_records_and_quarantines_invalid_with_reason(
    spark, warehouse, load, landing
):
    write_landing_file(
        landing, "a+b %.csv", VALID_RECORD, *INVALID_RECORDS, VALID_RECORD
    )
    records_df = read_records(spark, str(landing), load.layout)
    load.take_good_records(validate_records(records_df, load.layout))
    expected_row = (
        "u1",
        'two\nlines, "quoted"\\',
        "F",
        30,
        "Korea",
        None,
        True,
        "39:00.0",
        "59:41.7",
    )
    assert_same_rows(load.table.read(), [(*expected_row, "a+b %.csv")] * 2)
    reasons_df = warehouse.read("user_file_quarantine").select("reason")
    assert_same_rows(reasons_df, [(reason,) for reason in INVALID_RECORDS.values()])


def test_splitting_into_part_files_preserves_record_numbers(spark, load, landing):
    lines = ["header", *[VALID_RECORD.replace("u1", f"u{i}") for i in range(10)]]
    rows = [
        ("user/a=1.csv", record_no, line) for record_no, line in enumerate(lines, 1)
    ]
    lines_df = create_df(
        spark, "file_name string, record_no bigint, csv_text string", rows[::-1]
    )
    write_csv_files(lines_df, str(landing), records_per_part=3)
    assert len(list(landing.glob("*/*/part-*"))) == 4
    assert_same_rows(
        read_numbered_records(spark, str(landing), load.layout).where("record_no > 1"),
        parse_numbered_records(lines_df, load.layout).where("record_no > 1"),
    )


def test_file_load_is_all_or_nothing_idempotent_and_retryable(spark, load, landing):
    write_landing_file(landing, "good.csv", VALID_RECORD, VALID_RECORD)
    write_landing_file(landing, "bad.csv", VALID_RECORD, *INVALID_RECORDS)
    write_landing_file(landing, "empty.csv")
    loaded_entries = [
        ("good.csv", 2, 0, None, "loaded"),
        ("empty.csv", 0, 0, None, "loaded"),
    ]
    ledger_df = run_whole_file_load(spark, load, landing)
    assert_same_rows(ledger_df, [*loaded_entries, ("bad.csv", 6, 5, 3, "failed")])
    assert load.table.read().count() == 2

    write_landing_file(landing, "bad.csv", VALID_RECORD)
    ledger_df = run_whole_file_load(spark, load, landing)
    assert_same_rows(ledger_df, [*loaded_entries, ("bad.csv", 1, 0, None, "loaded")])
    assert load.table.read().count() == 3


def test_failure_before_ledger_write_does_not_load_file_twice(spark, load, landing):
    write_landing_file(landing, "good.csv", VALID_RECORD)
    with stop_at("user_file_ledger"):
        run_whole_file_load(spark, load, landing)
    assert_same_rows(
        run_whole_file_load(spark, load, landing), [("good.csv", 1, 0, None, "loaded")]
    )
    assert load.table.read().count() == 1
