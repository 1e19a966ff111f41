"""Input datasets, each stored as a `<name>.parquet` file or directory in the data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmill.operators.versions import get_latest_profiles, get_latest_records
from shopmill.schemas import load_schema

RAW_TRANSACTION_COLUMNS = """
    doc_id string, user_id string, short_term string, long_term string, access_day string,
    action string, device string, user_agent string, source string, ip string,
    last_updated timestamp, details string"""

DATASET_SCHEMAS = {
    "transaction_history": load_schema("transaction"),
    "user_history": load_schema("user"),
    "transaction_docs": RAW_TRANSACTION_COLUMNS,
    "transaction_feed": f"delivery_id bigint, arrived_at timestamp, {RAW_TRANSACTION_COLUMNS}",
    "user_docs": load_schema("user"),
    "product_docs": """
        doc_id string, product_id string, product_name string, main string, category string,
        product_type string, brand string, original_price double, special_price double,
        last_updated timestamp""",
    "ab_test_docs": """
        doc_id string, user_id string, experiment string, variant string, last_updated timestamp""",
    "mixed_docs": "doc_id string, source_name string, last_updated timestamp, body string",
    "staged_records": """
        record_id bigint, source_name string, file_name string, record_no bigint,
        csv_text string""",
    "source_configs": "inserted_at bigint, name string, sources array<string>",
    "store_export": "line_id bigint, source_name string, json_text string",
}

_path_overrides: ContextVar[dict[str, str]] = ContextVar("dataset_paths", default={})


def get_dataset_schema(name: str) -> StructType:
    """Return the schema of the dataset `name`."""
    schema = DATASET_SCHEMAS[name]
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@contextmanager
def datasets_at(**paths: str) -> Iterator[None]:
    """Temporarily override the paths of the named datasets, e.g. to read warehouse tables."""
    if unknown := paths.keys() - DATASET_SCHEMAS.keys():
        raise ValueError(f"there are no datasets {sorted(unknown)}")
    token = _path_overrides.set(_path_overrides.get() | paths)
    try:
        yield
    finally:
        _path_overrides.reset(token)


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset `name`, applying any active override."""
    return _path_overrides.get().get(name, f"{data_dir}/{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset `name` from `data_dir` with its declared schema."""
    schema = get_dataset_schema(name)
    return (
        spark.read.schema(schema)
        .parquet(get_dataset_path(data_dir, name))
        .select(schema.names)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loaded transaction rows, including duplicates and superseded versions."""
    return read_dataset(spark, data_dir, "transaction_history")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions, deduplicated to the latest version of each."""
    return get_latest_records(read_history(spark, data_dir))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loaded user rows, including duplicates and superseded versions."""
    return read_dataset(spark, data_dir, "user_history")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest profile for each known user."""
    return get_latest_profiles(read_users(spark, data_dir))
