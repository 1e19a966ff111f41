"""Staging jobs for all sources, including schemaless sources in the mixed dataset."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopmill.defaults import RUN_DATE
from shopmill.functions.text import empty_to_null
from shopmill.operators.cleaning import (
    DETAIL_FIELDS,
    clean_source,
    clean_transactions,
    filter_run_window,
    with_json_details,
)
from shopmill.operators.documents import flatten_json, with_json_fields
from shopmill.operators.validation import split_by_required
from shopmill.parallel import run_in_parallel
from shopmill.plans.ingest import stage_source
from shopmill.schemas import load_schema, extend_schema
from shopmill.sources.datasets import read_dataset
from shopmill.sources.registry import (
    CONFIG_NAME,
    MIXED_DATASET,
    SOURCE_DATASETS,
    get_registered_sources,
)
from shopmill.sources.scratch import materialize
from shopmill.sources.staging import STAGED_CSV_OPTIONS, StagingArea
from shopmill.sources.table import Table, create_empty_df
from shopmill.sources.warehouse import Warehouse

SCHEMALESS_SOURCES = ("website", "private_info", "access_log")
FIXED_COLUMNS = ("doc_id", "last_updated")
WIDE_SOURCE = "transaction_wide"


def split_sources(mixed_df: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the processed zone with `mixed_df`, partitioned by source."""
    source_name = F.coalesce(empty_to_null(F.col("source_name")), F.lit("unassigned"))
    return warehouse.save(
        "processed", mixed_df.withColumn("source_name", source_name), "source_name"
    )


def _extract_windows_by_source(
    mixed_df: DataFrame, source_names: Sequence[str], run_date: date
) -> dict[str, DataFrame]:
    """Extract each source's run window in a single scan of the mixed dataset."""
    source_col = F.col("source_name")
    filtered_df = filter_run_window(mixed_df, run_date).where(
        source_col.isin(list(source_names))
    )
    window_df = materialize(filtered_df.sortWithinPartitions(source_col))
    return {
        source: window_df.where(source_col == source).drop(source_col)
        for source in source_names
    }


def read_registered_documents(
    spark: SparkSession, data_dir: str, run_date: date, config_name: str = CONFIG_NAME
) -> dict[str, DataFrame]:
    """Return the run window of each configured source, keyed by source name."""
    source_names = get_registered_sources(
        read_dataset(spark, data_dir, "source_configs"), config_name
    )
    source_dfs = {
        name: filter_run_window(
            read_dataset(spark, data_dir, SOURCE_DATASETS[name]), run_date
        )
        for name in source_names
        if name in SOURCE_DATASETS
    }
    if mixed_sources := [name for name in source_names if name not in source_dfs]:
        source_dfs |= _extract_windows_by_source(
            read_dataset(spark, data_dir, MIXED_DATASET), mixed_sources, run_date
        )
    return source_dfs


def read_staged(
    documents: DataFrame, source_name: str, run_date: date, staging: StagingArea
) -> DataFrame:
    """Read the records that `stage_source` wrote for `documents`."""
    return staging.read(
        source_name, run_date, clean_source(documents, source_name).schema
    )


def stage_and_count(
    documents: DataFrame, source_name: str, run_date: date, staging: StagingArea
) -> DataFrame:
    """Stage a source and return one row with its run window and staged row counts."""
    stage_source(documents, source_name, run_date, staging)
    return read_staged(documents, source_name, run_date, staging).agg(
        F.lit(source_name).alias("source_name"),
        F.lit(run_date).alias("run_date"),
        filter_run_window(documents, run_date)
        .agg(F.count("*"))
        .scalar()
        .alias("rows_read"),
        F.count("*").alias("rows_staged"),
    )


def _stage_with_fields(
    df: DataFrame, source_name: str, run_date: date, staging: StagingArea
) -> tuple[list[str], DataFrame]:
    """Stage `df` with one string column per key in its `fields` map, then read it back.

    Returns the CSV header and the staged DataFrame. The DataFrame's field columns are named by
    index because keys may differ only in case, which Spark does not allow in column names.
    Keys that collide with an existing column are dropped.
    """
    fixed_schema = df.drop("fields").schema
    key_rows = df.select(F.explode(F.map_keys("fields"))).distinct().collect()
    field_names = sorted({name for (name,) in key_rows}.difference(fixed_schema.names))
    field_cols = {
        f"field_{index}": F.col("fields")[name]
        for index, name in enumerate(field_names)
    }
    string_cols = {
        name: F.col(name).cast("string") for name in fixed_schema.names
    } | field_cols
    string_cols["last_updated"] = F.to_csv(F.struct("last_updated"), STAGED_CSV_OPTIONS)
    output_df = df.select(
        [empty_to_null(column).alias(name) for name, column in string_cols.items()]
    )
    header = [*fixed_schema.names, *field_names]
    staging.write(output_df, source_name, run_date, header)
    schema = extend_schema(fixed_schema, **dict.fromkeys(field_cols, StringType()))
    return header, staging.read(source_name, run_date, schema)


def stage_schemaless(
    documents: DataFrame, source_name: str, run_date: date, staging: StagingArea
) -> DataFrame:
    """Stage documents as CSV with one column per top-level field in their JSON bodies.

    Documents whose bodies cannot be parsed are quarantined. Returns the record count and each
    column's non-null count, computed from the staged files.
    """
    parsed_df = materialize(with_json_fields(documents, "body"))
    is_valid = F.col("fields").isNotNull()
    staging.quarantine().write(
        parsed_df.where(~is_valid).drop("fields"), source_name, run_date
    )
    valid_df = parsed_df.where(is_valid).select(*FIXED_COLUMNS, "fields")
    header, staged_df = _stage_with_fields(valid_df, source_name, run_date, staging)
    non_null_counts = F.map_from_arrays(
        F.lit(header), F.array([F.count(name) for name in staged_df.columns])
    )
    return (
        staged_df.agg(F.count("*").alias("records"), non_null_counts.alias("columns"))
        .where(F.col("records") > 0)
        .select("records", F.explode("columns").alias("column_name", "filled"))
        .select(
            F.lit(source_name).alias("source_name"), "column_name", "records", "filled"
        )
    )


def _extract_undeclared_fields(
    df: DataFrame, reserved_names: Sequence[str]
) -> DataFrame:
    """Collect the undeclared leaf values in `details` into a `fields` map per `row` that has any."""
    path = F.col("path")
    field_name = F.when(
        path.isin(list(reserved_names)), F.concat(F.lit("details."), path)
    ).otherwise(path)
    return (
        flatten_json(df, "details", ["row"])
        .where(~path.isin(*DETAIL_FIELDS))
        .groupBy("row", field_name.alias("name"))
        .agg(F.min(empty_to_null(F.col("text"))).alias("text"))
        .groupBy("row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "text"))).alias("fields")
        )
    )


def stage_wide(documents: DataFrame, run_date: date, staging: StagingArea) -> DataFrame:
    """Stage a run's valid transactions, flattening undeclared fields into dot-separated columns.

    Uses the separate source name `transaction_wide` so that loads that map columns by position
    never read these files.
    """
    schema = load_schema("transaction")
    window_df = filter_run_window(documents, run_date).withColumn(
        "raw", F.col("details")
    )
    cleaned_df = clean_transactions(window_df, keep=["raw"]).withColumnRenamed(
        "raw", "details"
    )
    indexed_df = with_json_details(cleaned_df).withColumn(
        "row", F.monotonically_increasing_id()
    )
    valid_df, invalid_df = split_by_required(materialize(indexed_df), schema)
    staging.quarantine().write(invalid_df.drop("row"), WIDE_SOURCE, run_date)

    fields_df = materialize(_extract_undeclared_fields(valid_df, documents.columns))
    wide_df = valid_df.join(fields_df, "row", "left").select(*schema.names, "fields")
    header, staged_df = _stage_with_fields(wide_df, WIDE_SOURCE, run_date, staging)
    added_names = header[len(schema) :]
    added_cols = staged_df.columns[len(schema) :]
    entries = F.arrays_zip(
        F.lit(added_names).cast("array<string>").alias("name"),
        F.array(added_cols).cast("array<string>").alias("text"),
    )
    return staged_df.withColumn(
        "added", F.filter(entries, lambda entry: entry["text"].isNotNull())
    ).select(
        *schema.names,
        F.col("added.name").alias("added_names"),
        F.col("added.text").alias("added_values"),
        F.lit(len(added_names)).cast("bigint").alias("added_columns"),
    )


def split_by_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the mixed dataset by source so that each source can be read independently.

    Returns all rows of the written table. Documents without a source name go to the `unassigned`
    partition. Rerunning the job overwrites its previous output.
    """
    mixed_df = read_dataset(spark, data_dir, MIXED_DATASET)
    return split_sources(mixed_df, Warehouse(spark, output_dir)).read()


def stage_registered_sources(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    config_name: str = CONFIG_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage each configured source as CSV for the week before `run_date`.

    Users and transactions are cleaned, but nothing is quarantined at this step. Returns one row
    per source with its run window and staged row counts.
    """
    staging = Warehouse(spark, output_dir).staging()
    source_dfs = read_registered_documents(spark, data_dir, run_date, config_name)
    jobs = [
        partial(stage_and_count, source_dfs[name], name, run_date, staging)
        for name in source_dfs
    ]
    schema_ddl = (
        "source_name string, run_date date, rows_read bigint, rows_staged bigint"
    )
    empty_df = create_empty_df(spark, StructType.fromDDL(schema_ddl))
    return reduce(DataFrame.union, run_in_parallel(spark, jobs), empty_df)


def stage_schemaless_sources(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    source_names: Sequence[str] = SCHEMALESS_SOURCES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage schemaless sources as CSV with one column per field found in the week's documents.

    Returns one row per source and column with its non-null count. Nested values remain JSON
    strings, and bodies that are not JSON objects are quarantined.
    """
    staging = Warehouse(spark, output_dir).staging()
    source_dfs = _extract_windows_by_source(
        read_dataset(spark, data_dir, MIXED_DATASET), source_names, run_date
    )
    jobs = [
        partial(stage_schemaless, source_dfs[name], name, run_date, staging)
        for name in source_dfs
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, jobs))


def stage_wide_transactions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the week's cleaned transactions with a column for every field found in `details`.

    Nested field names are dot-separated, and names that collide with an existing column are
    prefixed with `details.`. Returns one row per staged record, with its non-null extra fields in
    `added_names` and `added_values`.
    """
    documents = read_dataset(spark, data_dir, "transaction_docs")
    return stage_wide(documents, run_date, Warehouse(spark, output_dir).staging())
