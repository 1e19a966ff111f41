"""Test helpers for building small inputs and comparing results regardless of row order."""

import itertools
import json
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopmill.sources.datasets import DATASET_SCHEMAS, get_dataset_path
from shopmill.sources.table import Table

_id_counter = itertools.count()


def at(text: str) -> datetime:
    """Parse a string such as `05-01 10:30` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}+00:00")


def transaction(**overrides) -> dict:
    """Build a valid page-view transaction with a unique ID, applying `overrides`."""
    return {
        "doc_id": f"{next(_id_counter):024x}",
        "user_id": "u1",
        "short_term": "s1",
        "long_term": "v1",
        "access_day": "2024-05-02",
        "action": "view",
        "last_updated": at("05-02 10:00"),
    } | overrides


def user(**overrides) -> dict:
    """Build a valid user document with a unique ID, applying `overrides`."""
    return {
        "doc_id": f"{next(_id_counter):024x}",
        "user_id": "u1",
        "age": 30,
        "country": "Korea",
        "membership": True,
        "register_date": at("01-01 00:00"),
        "last_updated": at("05-02 10:00"),
    } | overrides


def details(**fields) -> str:
    """Serialize transaction detail fields to a JSON string."""
    return json.dumps(fields)


def _to_arrow_table(schema: StructType | str, rows: Iterable[dict | tuple]) -> pa.Table:
    if isinstance(schema, str):
        schema = DATASET_SCHEMAS.get(schema, schema)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in schema]
    )
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a StructType, DDL string or dataset name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_rows(
    path: Path, schema: StructType | str, rows: Iterable[dict | tuple]
) -> None:
    """Write `rows` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_datasets(data_dir: Path, **datasets: list) -> str:
    """Write all datasets to `data_dir` and return its path. Omitted datasets are written empty."""
    for name in DATASET_SCHEMAS:
        write_rows(
            Path(get_dataset_path(str(data_dir), name)), name, datasets.get(name, [])
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run `query` in DuckDB against the datasets in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            connection.read_parquet(get_dataset_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dictionaries."""
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as a list of tuples."""
    if isinstance(rows, DataFrame | pa.Table):
        return [tuple(record.values()) for record in records(rows)]
    return list(rows)


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = ["float" if isinstance(value, float) else value for value in row]
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in exact_values
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by `tolerance`."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in itertools.zip_longest(
        actual, expected, fillvalue=()
    ):
        approx_row = tuple(
            (
                pytest.approx(value, rel=tolerance, abs=tolerance)
                if type(value) is float
                else value
            )
            for value in expected_row
        )
        assert (
            actual_row == approx_row
        ), f"{actual_row} should be {expected_row} ({len(actual)} rows for {len(expected)})"


@contextmanager
def stop_at(table_name: str, after_writes: int = 0):
    """Inject a failure just before a write to `table_name` and assert that the block raises it.

    The first `after_writes` writes to the table are allowed to succeed.
    """
    original_replace = Table.replace
    write_counter = itertools.count()

    def failing_replace(table: Table, *args, **kwargs) -> None:
        if (
            table.path.endswith(f"/{table_name}")
            and next(write_counter) >= after_writes
        ):
            raise InterruptedError("stopped by the test")
        original_replace(table, *args, **kwargs)

    with patch.object(Table, "replace", failing_replace):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
