"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from shopmill import cli
from shopmill.sources.datasets import read_dataset
from shopmill.sources.registry import get_source_dataset
from tests.support import (
    assert_same_rows,
    at,
    transaction,
    user,
    write_datasets,
    write_rows,
)


@pytest.fixture
def shopmill(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_run_accepts_query_parameters_as_options(spark, shopmill, warehouse, tmp_path):
    users = [user(user_id="may"), user(user_id="june", last_updated=at("06-01 00:00"))]
    command = [
        "run",
        "ingest_users",
        "--data",
        write_datasets(tmp_path, user_docs=users),
    ]
    assert "may" in shopmill(*command)

    result_path = tmp_path / "result"
    shopmill(
        *command,
        "--run-date",
        "2024-06-02",
        "--output-dir",
        warehouse.root,
        "--save",
        result_path,
    )
    assert warehouse.read("user").first().user_id == "june"
    assert spark.read.parquet(str(result_path)).count() == 1


def test_import_converts_json_exports_to_datasets(spark, shopmill, tmp_path):
    def import_documents(source, *documents):
        export_path = tmp_path / f"{source}.json"
        export_path.write_text(
            "".join(f"{json.dumps(document)}\n\n" for document in documents)
        )
        shopmill("import", source, "--export", export_path, "--data", tmp_path)
        return read_dataset(spark, str(tmp_path), get_source_dataset(source))

    base_doc = {
        "_id": {"$oid": "a1"},
        "last_updated": {"$date": "2024-05-02T10:00:00.250Z"},
    }
    transactions = import_documents(
        "transaction", base_doc | {"details": {"main": "a", "box": {"ml": 5}}}
    )
    assert_same_rows(
        transactions.select("doc_id", "last_updated", "details", "ip"),
        [("a1", at("05-02 10:00:00.250"), '{"main":"a","box":{"ml":5}}', None)],
    )
    number_long_fields = {
        "age": {"$numberLong": "70"},
        "register_date": {"$date": {"$numberLong": "-1000"}},
    }
    users = import_documents(
        "user",
        base_doc | number_long_fields,
        {"_id": "b", "age": "old", "membership": True},
    )
    assert_same_rows(
        users.select("doc_id", "age", "membership", "register_date"),
        [
            ("a1", 70, None, at("12-31 23:59:59").replace(year=1969)),
            ("b", None, True, None),
        ],
    )
    page_doc = base_doc | {"url": "/home"}
    expected = [("a1", "website", at("05-02 10:00:00.250"), json.dumps(page_doc))]
    assert_same_rows(import_documents("website", page_doc), expected)
    with pytest.raises(Exception, match="not a document"):
        import_documents("user", ["no", "object"])


def test_dataset_option_overrides_input_with_warehouse_table(
    shopmill, warehouse, tmp_path
):
    data_dir = write_datasets(tmp_path, transaction_docs=[transaction()])
    shopmill(
        "run", "ingest_transactions", "--data", data_dir, "--output-dir", warehouse.root
    )
    report_command = ["run", "view_stats", "--data", data_dir]
    table_path = f"{warehouse.root}/transaction"
    assert "2024-05-02" not in shopmill(*report_command)
    assert "2024-05-02" in shopmill(
        *report_command, "--dataset", "transaction_history", table_path
    )


def test_load_ingests_landing_files_and_prints_ledger(shopmill, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "users.csv").write_text("header\r\nu1,,F,30,Korea,,true,a,b\r\n")
    ledger_output = shopmill(
        "load", "user", "--landing", landing_dir, "--warehouse", warehouse.root
    )
    assert "users.csv" in ledger_output and "loaded" in ledger_output
    assert warehouse.read("user_file").first().last_updated == "b"


def test_load_accepts_custom_schema(shopmill, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    schema_path = tmp_path / "schema.json"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("header\nu1,1990-02-03\n")
    schema_path.write_text(
        '[{"name": "id", "type": "STRING"}, {"name": "born", "type": "DATE"}]'
    )
    path_args = ["--landing", landing_dir, "--warehouse", warehouse.root]
    shopmill("load", "user", "--schema", schema_path, *path_args)
    assert_same_rows(warehouse.read("user_file"), [("u1", date(1990, 2, 3), "a.csv")])


def test_watch_processes_new_files_incrementally(shopmill, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for filename in ("a.parquet", "b.parquet"):
        write_rows(landing_dir / filename, "transaction_docs", [transaction()])
        shopmill(
            "watch", "traffic", "--landing", landing_dir, "--warehouse", warehouse.root
        )
    assert warehouse.read("live_view_stats").first().page_views == 2


def test_conversion_stream_requires_user_history(shopmill, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_rows(landing_dir / "a.parquet", "transaction_docs", [transaction()])
    command = [
        "watch",
        "conversion",
        "--landing",
        landing_dir,
        "--warehouse",
        warehouse.root,
    ]
    with pytest.raises(SystemExit, match="--data"):
        shopmill(*command)
    shopmill(
        *command, "--data", write_datasets(tmp_path / "data", user_history=[user()])
    )
    assert_same_rows(warehouse.read("live_conversion_stats"), [("Korea", 1, 0)])


def test_rejects_unknown_query_before_starting_spark():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["run", "no_such_query", "--data", "anywhere"])
