"""Tests for staging sources as CSV and partitioning the mixed export by source."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StringType, StructField, StructType

from shopmill.plans.ingest import stage_source
from shopmill.plans.staging import split_sources, stage_schemaless
from shopmill.sources.registry import get_registered_sources
from tests.support import assert_same_rows, at, details, create_df, transaction

RUN, NEXT_RUN = date(2024, 5, 8), date(2024, 5, 9)

# Synthetic strings that commonly break CSV handling.
EDGE_CASE_STRINGS = [
    ' a, "b" ',
    '"',
    '""',
    "\\",
    '\\"',
    '\\",',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\t",
    " ",
    "#x",
    "\ufeffx",
    "a\x00b",
    "null",
    "中😀 ",
    "long " * 50_000,
]


@pytest.fixture
def staging(warehouse):
    return warehouse.staging()


def read_staged_files(staging, source_name):
    for path in Path(staging.find(source_name, RUN)).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


@pytest.mark.parametrize(
    "source_name", ["../any source*", "中" * 99], ids=["awkward", "long"]
)
def test_csv_round_trip_preserves_values(spark, staging, source_name):
    timestamp = at("11-03 04:15:00.000001")
    rows = [
        (text, timestamp, 0.1 + 0.2, -(2**63), True, text) for text in EDGE_CASE_STRINGS
    ]
    rows += [("x", timestamp.replace(year=1900), 1e-300, None, None, None), (None,) * 6]
    df = create_df(
        spark, "a string, b timestamp, c double, d bigint, e boolean, f string", rows
    )
    staging.write(df, source_name, RUN)
    assert_same_rows(staging.read(source_name, RUN, df.schema), rows, tolerance=0)


def test_reads_csv_exceeding_spark_default_max_columns(spark, staging):
    columns = [f"field_{i}" for i in range(20_500)]
    attempt_dir = Path(f"{staging.root}/source_name=wide/run_date={RUN}/attempt=0001")
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-0.csv").write_text(
        f"{','.join(columns)}\n{','.join(columns).upper()}\n"
    )
    (attempt_dir / "_SUCCESS").touch()
    schema = StructType([StructField(name, StringType()) for name in columns])
    assert_same_rows(
        staging.read("wide", RUN, schema).select(columns[-1]), [("FIELD_20499",)]
    )


def test_rerun_replaces_only_its_own_files(spark, staging):
    for source_name, run_date, count in [
        ("a", RUN, 5),
        ("b", RUN, 2),
        ("a", NEXT_RUN, 3),
    ]:
        staging.write(spark.range(count), source_name, run_date)
    staging.write(spark.range(1), "a", RUN)
    schema = spark.range(0).schema
    runs = [("a", RUN), ("b", RUN), ("a", NEXT_RUN)]
    assert [staging.read(*run, schema).count() for run in runs] == [1, 2, 3]
    assert staging.find("a", RUN).endswith("attempt=0002")


def test_read_ignores_incomplete_attempts(spark, staging):
    def run_failing_write():
        with pytest.raises(Exception, match="lost"):
            staging.write(
                spark.range(9).where("id < 8 or raise_error('lost')"), "a", RUN
            )

    run_failing_write()
    with pytest.raises(FileNotFoundError):
        staging.read("a", RUN, spark.range(0).schema)
    staging.write(spark.range(2), "a", RUN)
    run_failing_write()
    assert staging.read("a", RUN, spark.range(0).schema).count() == 2


def test_staging_transactions_reports_unparseable_prices(spark, staging):
    prices = [("N/A", "12"), ("$5.00", "free"), (None, "$5.00")]
    docs = [
        transaction(details=details(original_price=a, special_price=b))
        for a, b in prices
    ]
    metrics = stage_source(
        create_df(spark, "transaction_docs", docs), "transaction", RUN, staging
    )
    assert metrics == {"unreadable_prices": 3}
    assert all(
        lines[0][0] == "doc_id" for lines in read_staged_files(staging, "transaction")
    )


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, staging):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    docs = [transaction(details=details(special_price="free")) for _ in range(50)]
    df = create_df(spark, "transaction_docs", docs).coalesce(2)
    metrics = stage_source(
        df.mapInArrow(fail_first_attempt, df.schema), "transaction", RUN, staging
    )
    assert metrics == {"unreadable_prices": 50}
    staged_ids = [
        line[0]
        for lines in read_staged_files(staging, "transaction")
        for line in lines[1:]
    ]
    assert sorted(staged_ids) == [doc["doc_id"] for doc in docs]


def test_schemaless_source_is_staged_with_one_column_per_field(spark, staging):
    bodies = [
        json.dumps({"a": 1, "A": {"x": [1]}}),
        json.dumps({"a.b, `c`": "", "a": None}),
        "{",
    ]
    rows = [(f"d{i}", "web", at("05-02 10:00"), body) for i, body in enumerate(bodies)]
    report_df = stage_schemaless(
        create_df(spark, "mixed_docs", rows), "web", RUN, staging
    )
    fill_counts = {"doc_id": 2, "last_updated": 2, "A": 1, "a": 1, "a.b, `c`": 0}
    assert_same_rows(
        report_df, [("web", name, 2, count) for name, count in fill_counts.items()]
    )

    staged_files = [lines for lines in read_staged_files(staging, "web") if lines]
    assert all(lines[0] == list(fill_counts) for lines in staged_files)
    assert sorted(line for lines in staged_files for line in lines[1:]) == [
        ["d0", "2024-05-02T10:00:00.000000Z", '{"x":[1]}', "1", ""],
        ["d1", "2024-05-02T10:00:00.000000Z", "", "", ""],
    ]
    quarantine_files = read_staged_files(staging.quarantine(), "web")
    assert [line[0] for lines in quarantine_files for line in lines[1:]] == ["d2"]
    assert staging.find("web_quarantine", RUN) is None


def test_write_with_custom_header_respects_records_per_file(
    spark, staging, monkeypatch
):
    monkeypatch.setattr("shopmill.sources.staging.RECORDS_PER_FILE", 4)
    staging.write(
        spark.range(0, 10, 1, 1).selectExpr("string(id)"), "web", RUN, header=["a.b"]
    )
    files = sorted(read_staged_files(staging, "web"), key=len)
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        (["a.b"], n) for n in (2, 4, 4)
    ]


def test_reading_one_source_scans_only_its_partition(spark, warehouse):
    source_names = ["web", "web", "log", "", None]
    mixed_df = create_df(spark, "mixed_docs", [("d", name) for name in source_names])
    split_sources(mixed_df, warehouse)
    table = split_sources(mixed_df, warehouse)
    counts = {name: table.read([name]).count() for name in table.partitions()}
    assert counts == {"web": 2, "log": 1, "unassigned": 2}
    assert all("=web/" in path for path in table.read(["web"]).inputFiles())


@pytest.mark.parametrize(
    "configs, expected",
    [
        (
            [
                (2, "sources", ["b", None, "a", "b"]),
                (1, "sources", ["c"]),
                (3, None, []),
            ],
            ["a", "b"],
        ),
        ([(1, "sources", ["a"]), (2, "sources", None)], []),
        ([(1, "Sources", ["a"])], []),
    ],
)
def test_registered_sources_use_latest_config(spark, configs, expected):
    assert (
        get_registered_sources(create_df(spark, "source_configs", configs)) == expected
    )
