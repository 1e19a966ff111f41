"""Append-only ingestion: extract a week of documents, then clean, stage as CSV and append them."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shopmill.defaults import RUN_DATE
from shopmill.operators.cleaning import (
    clean_source,
    clean_transactions,
    filter_run_window,
)
from shopmill.operators.validation import split_by_required
from shopmill.parallel import run_in_parallel
from shopmill.schemas import load_schema, extend_schema
from shopmill.sources.datasets import read_dataset
from shopmill.sources.registry import SOURCE_DATASETS
from shopmill.sources.staging import StagingArea
from shopmill.sources.table import CommitMarker, Table
from shopmill.sources.warehouse import Warehouse

LOADED_SOURCES = ("transaction", "user")
OVERLAPPING_RUNS = tuple(RUN_DATE - timedelta(days=offset) for offset in (2, 1, 0))

log = logging.getLogger(__name__)


def history_table(warehouse: Warehouse, source_name: str) -> Table:
    """Return a source's append-only table, partitioned by `run_date` (null for backfilled rows)."""
    schema = extend_schema(load_schema(source_name), run_date=DateType())
    return warehouse.table(source_name, schema, "run_date")


def copy_history(data_dir: str, source_name: str, warehouse: Warehouse) -> None:
    """Idempotently append the source's history in `data_dir` to its table."""
    history = read_dataset(warehouse.spark, data_dir, f"{source_name}_history")
    backfill_df = history.withColumn("run_date", F.lit(None).cast("date"))
    history_table(warehouse, source_name).append(backfill_df, CommitMarker("history"))


def stage_source(
    documents: DataFrame, source_name: str, run_date: date, staging: StagingArea
) -> dict[str, int]:
    """Clean and stage a source's run window, then log and return any data quality metrics."""
    window_df = filter_run_window(documents, run_date)
    if source_name == "transaction":
        observation = Observation()
        staging.write(clean_transactions(window_df, observation), source_name, run_date)
        quality_metrics = observation.get
    else:
        staging.write(clean_source(window_df, source_name), source_name, run_date)
        quality_metrics = {}
    log.info("staged %s for %s %s", source_name, run_date, quality_metrics)
    return quality_metrics


def append_rows(
    cleaned_df: DataFrame,
    source_name: str,
    run_date: date | None,
    warehouse: Warehouse,
    commit_marker: CommitMarker,
) -> None:
    """Idempotently append rows to the source's table, quarantining any missing required values."""
    batch_df = cleaned_df.withColumn("run_date", F.lit(run_date).cast("date"))
    valid_df, invalid_df = split_by_required(batch_df, load_schema(source_name))
    append_task = partial(
        history_table(warehouse, source_name).append, valid_df, commit_marker
    )
    quarantine_task = partial(
        warehouse.quarantine, source_name, invalid_df, commit_marker
    )
    run_in_parallel(warehouse.spark, [append_task, quarantine_task])


def load_source(
    source_name: str, run_date: date, staging: StagingArea, warehouse: Warehouse
) -> None:
    """Idempotently append a run's staged rows to the source's table; quarantine incomplete rows."""
    staged_df = staging.read(source_name, run_date, load_schema(source_name))
    append_rows(
        staged_df, source_name, run_date, warehouse, CommitMarker(f"run {run_date}")
    )


def _ingest(
    data_dir: str, source_name: str, run_dates: Sequence[date], warehouse: Warehouse
) -> DataFrame:
    """Stage the runs in parallel, load them sequentially, and return the resulting table."""
    documents = read_dataset(warehouse.spark, data_dir, SOURCE_DATASETS[source_name])
    staging = warehouse.staging()
    stage_tasks = [
        partial(stage_source, documents, source_name, day, staging) for day in run_dates
    ]
    run_in_parallel(warehouse.spark, stage_tasks)
    for run_date in run_dates:
        load_source(source_name, run_date, staging, warehouse)
    return history_table(warehouse, source_name).read()


def ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean, stage and append the raw transactions from the week before `run_date`.

    Returns the table. Duplicates and all record versions are loaded. Rows missing a user, session,
    visitor or day go to `transaction_quarantine`. The number of unparseable prices is logged.
    """
    warehouse = Warehouse(spark, output_dir)
    return _ingest(data_dir, "transaction", [run_date], warehouse).drop("run_date")


def ingest_users(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean, stage and append the raw users from the week before `run_date`.

    Returns the table. Every row in the window is either loaded or written to `user_quarantine`
    with the names of its missing columns.
    """
    warehouse = Warehouse(spark, output_dir)
    return _ingest(data_dir, "user", [run_date], warehouse).drop("run_date")


def append_daily_windows(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = OVERLAPPING_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append several runs and count how often their overlapping windows loaded each record.

    Returns one row per source and record version, with its `copies` and the first and last run
    that loaded it. This is the duplication that `daily_merge_run` avoids.
    """
    warehouse = Warehouse(spark, output_dir)

    def ingest_and_count_copies(source_name: str) -> DataFrame:
        return (
            _ingest(data_dir, source_name, run_dates, warehouse)
            .groupBy(F.lit(source_name).alias("source_name"), "doc_id", "last_updated")
            .agg(
                F.count("*").alias("copies"),
                F.min("run_date").alias("first_run"),
                F.max("run_date").alias("last_run"),
            )
        )

    tasks = [
        partial(ingest_and_count_copies, source_name) for source_name in LOADED_SOURCES
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, tasks))
