"""Streaming ingestion into the warehouse from incoming CSV files or captured documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopmill.functions.actions import is_purchase
from shopmill.operators.cleaning import clean_transactions
from shopmill.operators.validation import validate_records
from shopmill.plans.loading import FileLoad, read_staged_records
from shopmill.plans.upserts import CURRENT_TRANSACTIONS
from shopmill.sources.csv_files import write_csv_files, read_records_stream
from shopmill.sources.scratch import create_scratch_dir, scratch_scope
from shopmill.sources.table import CommitMarker
from shopmill.sources.warehouse import Warehouse
from shopmill.streaming.runner import (
    NUM_REPLAY_BATCHES,
    run_batches_sequentially,
    for_each_batch,
    replay_dataset,
)


def load_arriving_files(
    landing: str, source_name: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Append valid records from each CSV file in `landing` exactly once and quarantine the rest."""
    file_load = FileLoad(warehouse, source_name)
    validated = validate_records(
        read_records_stream(warehouse.spark, landing, file_load.layout),
        file_load.layout,
    )
    return for_each_batch(
        validated, warehouse, f"{source_name}_file", file_load.take_good_records
    )


def keep_current_transactions(
    documents: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Clean documents and merge them into `current_transaction`; an older version never wins."""

    def upsert_batch(batch: DataFrame, commit_marker: CommitMarker) -> None:
        CURRENT_TRANSACTIONS.offer(batch, warehouse, commit_marker).apply(commit_marker)

    return for_each_batch(
        clean_transactions(documents), warehouse, "current_transaction", upsert_batch
    )


def stream_staged_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged transaction files in batches through `load_arriving_files`.

    Returns the loaded table's row, session and purchase counts per file and day.
    """
    warehouse = Warehouse(spark)
    build_writer = partial(
        load_arriving_files, source_name="transaction", warehouse=warehouse
    )
    batch_number = F.pmod(
        F.crc32(F.col("file_name").cast("binary")), F.lit(NUM_REPLAY_BATCHES)
    )
    with scratch_scope():
        staging_dir = create_scratch_dir(spark, "deliveries")
        write_csv_files(
            read_staged_records(spark, data_dir, "transaction"),
            staging_dir,
            subfolder=batch_number,
        )
        run_batches_sequentially(spark, staging_dir, build_writer)
    return (
        FileLoad(warehouse, "transaction")
        .table.read()
        .groupBy("file_name", "access_day")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("short_term").alias("sessions"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions through `keep_current_transactions` and return its table.

    One row per record: its newest version that was neither dropped nor quarantined.
    """
    warehouse = replay_dataset(spark, data_dir, keep_current_transactions)
    return CURRENT_TRANSACTIONS.table(warehouse).read()
