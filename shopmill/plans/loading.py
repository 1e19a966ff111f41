"""Load incoming CSV files against their declared schema, per record or all-or-nothing per file.

The files have no document IDs and their timestamps are unvalidated strings, so they are loaded
into separate tables, `transaction_file` and `user_file`, named after their schemas.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopmill.operators.validation import validate_records, with_declared_types
from shopmill.parallel import run_in_parallel
from shopmill.plans.ingest import LOADED_SOURCES
from shopmill.schemas import load_schema, extend_schema
from shopmill.sources.csv_files import (
    HEADER_RECORD_NO,
    write_csv_files,
    parse_numbered_records,
    read_records,
)
from shopmill.sources.datasets import read_dataset
from shopmill.sources.scratch import materialize, create_scratch_dir
from shopmill.sources.staging import CSV_DIALECT
from shopmill.sources.table import CommitMarker
from shopmill.sources.warehouse import Warehouse

LEDGER_COLUMNS = """file_name string, records bigint, bad_records bigint, first_bad_record bigint,
    status string"""


class FileLoad:
    """Loads a source's incoming files into the table `<source_name>_file`."""

    def __init__(
        self, warehouse: Warehouse, source_name: str, layout: StructType | None = None
    ):
        self._warehouse = warehouse
        self._name = f"{source_name}_file"
        self.layout = layout or load_schema(self._name)
        self.table = warehouse.table(
            self._name, extend_schema(self.layout, file_name=StringType())
        )

    def take_good_records(
        self, validated_df: DataFrame, commit_marker: CommitMarker | None = None
    ) -> None:
        """Append valid records and quarantine invalid ones with their rejection reason."""
        is_valid = F.col("reason").isNull()
        record_text = F.coalesce(
            "misshapen", F.to_csv(F.struct(*self.layout.names), CSV_DIALECT)
        )
        valid_df = with_declared_types(validated_df.where(is_valid), self.layout)
        invalid_df = validated_df.where(~is_valid).select(
            "file_name", record_text.alias("record"), "reason"
        )
        append_task = partial(self.table.append, valid_df, commit_marker)
        quarantine_task = partial(
            self._warehouse.quarantine, self._name, invalid_df, commit_marker
        )
        run_in_parallel(self._warehouse.spark, [append_task, quarantine_task])

    def take_good_files(self, numbered_records: DataFrame) -> DataFrame:
        """Append files that have no invalid records and are not yet loaded; return the ledger.

        A failed file can be retried once fixed. If a load stops between the append and the ledger
        update, checking the file names already in the table prevents duplicate rows on retry.
        """
        ledger = self._warehouse.table(f"{self._name}_ledger", LEDGER_COLUMNS)
        loaded_files = ledger.read().where(F.col("status") == "loaded")
        pending_records = numbered_records.join(loaded_files, "file_name", "left_anti")
        validated_df = materialize(validate_records(pending_records, self.layout))

        is_data = F.col("record_no") > HEADER_RECORD_NO
        is_invalid = is_data & F.col("reason").isNotNull()
        file_results = materialize(
            validated_df.groupBy("file_name").agg(
                F.count_if(is_data).alias("records"),
                F.count_if(is_invalid).alias("bad_records"),
                F.min(F.when(is_invalid, F.col("record_no"))).alias("first_bad_record"),
                F.when(F.bool_or(is_invalid), "failed")
                .otherwise("loaded")
                .alias("status"),
            )
        )
        existing_files = self.table.read().select("file_name").distinct()
        files_to_load = file_results.where(F.col("status") == "loaded").join(
            existing_files, "file_name", "left_anti"
        )
        records_to_load = validated_df.where(is_data).join(
            files_to_load, "file_name", "left_semi"
        )
        self.table.append(with_declared_types(records_to_load, self.layout))
        ledger.overwrite(
            ledger.read()
            .join(file_results, "file_name", "left_anti")
            .union(file_results)
        )
        return ledger.read()


def read_staged_records(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    """Read a source's staged files as one row per CSV record."""
    records = read_dataset(spark, data_dir, "staged_records")
    return records.where(F.col("source_name") == source_name)


def _load_staged(data_dir: str, source_name: str, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    landing_dir = create_scratch_dir(spark, "landing")
    write_csv_files(read_staged_records(spark, data_dir, source_name), landing_dir)
    loader = FileLoad(warehouse, source_name)
    validated_df = validate_records(
        read_records(spark, landing_dir, loader.layout), loader.layout
    )
    loader.take_good_records(materialize(validated_df))
    return loader.table.read().drop("file_name")


def load_staged_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid records from staged transaction files to `transaction_file`.

    Fields are matched by position. A record with the wrong number of fields, an empty required
    field or an unparseable number is quarantined with the reason. Returns the table.
    """
    return _load_staged(data_dir, "transaction", Warehouse(spark, output_dir))


def load_staged_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid records from staged user files to `user_file`.

    Fields are matched by position, regardless of the header. A record that does not match the
    declared schema is quarantined with the reason. Returns the table.
    """
    return _load_staged(data_dir, "user", Warehouse(spark, output_dir))


def load_whole_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only staged files with no invalid records, so that no file is partially loaded.

    Returns the ledger with each file's `status`, total and invalid record counts, first invalid
    record number and loaded row count. Files that are already loaded are skipped.
    """
    warehouse = Warehouse(spark, output_dir)

    def load_source(source_name: str) -> DataFrame:
        loader = FileLoad(warehouse, source_name)
        records = read_staged_records(spark, data_dir, source_name)
        ledger = loader.take_good_files(parse_numbered_records(records, loader.layout))
        row_counts = loader.table.read().groupBy("file_name").count()
        return ledger.join(row_counts, "file_name", "left").select(
            "file_name",
            F.lit(source_name).alias("source_name"),
            *ledger.columns[1:],
            F.coalesce("count", F.lit(0)).alias("rows_loaded"),
        )

    tasks = [partial(load_source, source_name) for source_name in LOADED_SOURCES]
    return reduce(DataFrame.union, run_in_parallel(spark, tasks))
