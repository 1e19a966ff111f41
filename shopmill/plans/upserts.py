"""Upsert, backfill and compaction jobs that keep only the latest version of each record."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import start_of_day
from shopmill.operators.cleaning import (
    WINDOW_DAYS,
    clean_source,
    clean_transactions,
    filter_run_window,
)
from shopmill.operators.sieve import KeyBloomFilter
from shopmill.operators.validation import is_missing_required, split_by_required
from shopmill.operators.versions import get_latest_records
from shopmill.parallel import run_in_parallel
from shopmill.schemas import load_schema
from shopmill.sources.datasets import read_dataset, read_history
from shopmill.sources.merging import KeyedTable, Merge, seed
from shopmill.sources.registry import SOURCE_DATASETS
from shopmill.sources.scratch import materialize, scratch_scope
from shopmill.sources.staging import StagingArea
from shopmill.sources.table import CommitMarker, Table
from shopmill.sources.warehouse import Warehouse

RUN_METRICS = ("offered", "inserted", "updated", "unchanged", "table_rows")


def _build_run_marker(run_date: date, **figures: int) -> CommitMarker:
    return CommitMarker(f"run {run_date}", figures=figures)


@dataclass(frozen=True)
class CurrentTableSpec:
    """Key, version and partition columns of the `current_<source_name>` table."""

    source_name: str
    key: str
    version: tuple[str, ...]
    partition_by: str

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table, creating it empty if missing. Partitioning by key uses hash buckets."""
        name = f"current_{self.source_name}"
        schema = load_schema(self.source_name)
        return warehouse.table(
            name, schema, self.partition_by, self.partition_by == self.key
        )

    def start(self, history_df: DataFrame, warehouse: Warehouse) -> None:
        """Seed the table once with the latest version of each record in an append-only history."""
        seed(KeyedTable(self.table(warehouse), self.key), history_df, self.version)

    def offer(
        self,
        cleaned_df: DataFrame,
        warehouse: Warehouse,
        marker: CommitMarker | None = None,
    ) -> Merge:
        """Quarantine rows missing required values and return an unapplied merge of the rest."""
        table = self.table(warehouse)
        valid_df, invalid_df = split_by_required(cleaned_df, table.schema)
        plan_merge = partial(Merge, KeyedTable(table, self.key), valid_df, self.version)
        quarantine_invalid = partial(
            warehouse.quarantine, f"current_{self.source_name}", invalid_df, marker
        )
        merge, _ = run_in_parallel(warehouse.spark, [plan_merge, quarantine_invalid])
        return merge

    def merge_run(
        self,
        cleaned_df: DataFrame,
        run_date: date,
        warehouse: Warehouse,
        merged_until: date | None = None,
    ) -> None:
        """Merge a run's rows unless the run is already committed.

        `merged_until` is a high-water mark: the caller guarantees that rows updated before that
        date are already merged. They cannot change the table, so they are only counted, or
        quarantined if required values are missing. Run metrics are committed together with the
        data, so an interruption cannot leave the two inconsistent.
        """
        table = self.table(warehouse)
        if table.has(run_marker := _build_run_marker(run_date)):
            return
        with scratch_scope():
            if merged_until is None:
                merge = self.offer(cleaned_df, warehouse, run_marker)
                input_count = merge.outcomes.total()
            else:
                is_new = F.col("last_updated") >= start_of_day(merged_until)
                pending_df = materialize(
                    cleaned_df.where(is_new | is_missing_required(table.schema))
                )
                merge = self.offer(pending_df, warehouse, run_marker)
                valid_df, _ = split_by_required(cleaned_df, table.schema)
                input_count = valid_df.select(self.key).distinct().count()
            change_counts = {
                name: merge.outcomes[name] for name in ("inserted", "updated")
            }
            totals = {
                "offered": input_count,
                "unchanged": input_count - sum(change_counts.values()),
            }
            merge.apply(
                _build_run_marker(
                    run_date, **change_counts, **totals, table_rows=merge.rows_after()
                )
            )


CURRENT_TRANSACTIONS = CurrentTableSpec(
    "transaction", "doc_id", ("last_updated",), "access_day"
)
CURRENT_USERS = CurrentTableSpec(
    "user", "user_id", ("last_updated", "doc_id"), "user_id"
)
CURRENT_TABLE_SPECS = {"transaction": CURRENT_TRANSACTIONS, "user": CURRENT_USERS}


def current_table(warehouse: Warehouse, source_name: str) -> Table:
    """Return the source's current table, which holds the latest version of each record."""
    return CURRENT_TABLE_SPECS[source_name].table(warehouse)


def merge_history(data_dir: str, source_name: str, warehouse: Warehouse) -> None:
    """Seed the source's current table from its history in `data_dir`, unless already seeded."""
    history_df = read_dataset(warehouse.spark, data_dir, f"{source_name}_history")
    CURRENT_TABLE_SPECS[source_name].start(history_df, warehouse)


def merge_source(
    source_name: str, run_date: date, staging: StagingArea, warehouse: Warehouse
) -> None:
    """Merge a run's staged rows into the source's current table, unless already committed."""
    if not current_table(warehouse, source_name).has(_build_run_marker(run_date)):
        with scratch_scope():
            staged_df = materialize(
                staging.read(source_name, run_date, load_schema(source_name))
            )
            CURRENT_TABLE_SPECS[source_name].merge_run(staged_df, run_date, warehouse)


def _merge_runs(
    documents: DataFrame, run_dates: Sequence[date], warehouse: Warehouse
) -> None:
    """Merge overlapping run windows in order, cleaning and merging each row only once.

    The first run merges its full window to pick up documents that arrived after earlier runs.
    """
    total_days = (run_dates[-1] - run_dates[0]).days + WINDOW_DAYS
    with scratch_scope():
        cleaned_df = materialize(
            clean_transactions(filter_run_window(documents, run_dates[-1], total_days))
        )
        for previous_date, run_date in pairwise([None, *run_dates]):
            window_df = filter_run_window(cleaned_df, run_date)
            CURRENT_TRANSACTIONS.merge_run(
                window_df, run_date, warehouse, merged_until=previous_date
            )


def backfill(
    documents: DataFrame, first_run: date, last_run: date, warehouse: Warehouse
) -> DataFrame:
    """Merge the uncommitted daily runs of a date range in order and return metrics for all runs."""
    table = CURRENT_TRANSACTIONS.table(warehouse)
    run_dates = [
        first_run + timedelta(days=offset)
        for offset in range((last_run - first_run).days + 1)
    ]
    if pending_dates := [
        run_date for run_date in run_dates if not table.has(_build_run_marker(run_date))
    ]:
        _merge_runs(documents, pending_dates, warehouse)
    run_metrics = [
        table.receipt(_build_run_marker(run_date).writer).figures
        for run_date in run_dates
    ]
    report = {"run_date": pa.array(run_dates, pa.date32())} | {
        name: pa.array([metrics.get(name, 0) for metrics in run_metrics], pa.int64())
        for name in RUN_METRICS
    }
    return warehouse.spark.createDataFrame(pa.table(report))


def _count_versions_by_day(
    history_df: DataFrame, duplicate_filter: KeyBloomFilter
) -> DataFrame:
    """Count rows and distinct versions per day, deduplicating only IDs the Bloom filter matches."""
    maybe_duplicate = F.col("contested")
    version_cols = ("doc_id", "last_updated")
    candidate_version_count = F.count_distinct(
        *[F.when(maybe_duplicate, F.col(name)) for name in version_cols]
    )
    unique_count = F.count_if(
        ~maybe_duplicate & F.isnotnull("doc_id") & F.isnotnull("last_updated")
    )
    return (
        duplicate_filter.mark(history_df, "contested")
        .groupBy("access_day")
        .agg(
            F.count("*").alias("rows_before"),
            (candidate_version_count + unique_count).alias("versions"),
        )
    )


def compact_history(history_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate `history_df` into `compacted_transaction` and count the rows removed per day.

    No other table is modified, so an interrupted run or stale history cannot cause data loss.
    Only rows with a possibly duplicated `doc_id` are shuffled by that key; the rest are written
    directly to their day's partition.
    """
    duplicate_filter = KeyBloomFilter(history_df, "doc_id", repeated=True)
    counts_before_df = materialize(_count_versions_by_day(history_df, duplicate_filter))
    candidates_df, unique_df = duplicate_filter.split(history_df)
    latest_df = unique_df.unionByName(get_latest_records(candidates_df))
    compacted_table = warehouse.save("compacted_transaction", latest_df, "access_day")
    counts_after_df = compacted_table.read().groupBy("access_day").count()
    rows_after = F.coalesce("count", F.lit(0))
    return counts_before_df.join(counts_after_df, "access_day", "left").select(
        "access_day",
        "rows_before",
        (F.col("rows_before") - F.col("versions")).alias("repeats"),
        (F.col("versions") - rows_after).alias("superseded"),
        rows_after.alias("rows_after"),
    )


def _upsert(data_dir: str, spec: CurrentTableSpec, warehouse: Warehouse) -> DataFrame:
    """Seed the table from history, upsert all documents and return each row with its outcome."""
    spark = warehouse.spark
    source_name = spec.source_name
    documents = read_dataset(spark, data_dir, SOURCE_DATASETS[source_name])
    seed_table = partial(merge_history, data_dir, source_name, warehouse)
    clean_documents = partial(materialize, clean_source(documents, source_name))
    _, cleaned_df = run_in_parallel(spark, [seed_table, clean_documents])
    merge = spec.offer(cleaned_df, warehouse)
    table = spec.table(warehouse)
    new_partitions = merge.touched - table.partitions() - {None}
    merge.apply()
    # Only rows whose outcome differs from their partition's default need a join to look it up.
    default_outcome = F.when(
        table.partition().isin(*new_partitions), "inserted"
    ).otherwise("kept")
    overrides_df = (
        merge.winners()
        .where(F.col("outcome") != default_outcome)
        .select(spec.key, "outcome")
    )
    mixed_partitions = merge.with_updates | (merge.with_inserts - new_partitions)
    candidates_df, unmatched_df = KeyBloomFilter(overrides_df, spec.key).split(
        table.read(mixed_partitions)
    )
    default_outcome_df = table.read(table.partitions() - mixed_partitions)
    return (
        candidates_df.join(overrides_df, spec.key, "left")
        .unionByName(unmatched_df.union(default_outcome_df), allowMissingColumns=True)
        .select(
            *table.schema.names, F.coalesce("outcome", default_outcome).alias("outcome")
        )
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all cleaned transaction documents into `current_transaction`, by `doc_id`.

    The history is merged in first, once. The later version wins, and on a tie the stored one.
    Returns the table, with each row's `outcome`: inserted, updated or kept.
    """
    return _upsert(data_dir, CURRENT_TRANSACTIONS, Warehouse(spark, output_dir))


def upsert_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all cleaned user documents into `current_user` by `user_id`.

    The table is first seeded from history if needed. The latest row wins; ties go to the highest
    `doc_id`. Returns the table with each row's `outcome`: inserted, updated or kept.
    """
    return _upsert(data_dir, CURRENT_USERS, Warehouse(spark, output_dir))


def backfill_transactions(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 5, 6),
    last_run: date = date(2024, 5, 10),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill missed daily runs in two passes, the second resuming where the first stopped.

    Returns one row per run with its input, inserted, updated and unchanged record counts, and the
    resulting row count of `current_transaction`.
    """
    warehouse = Warehouse(spark, output_dir)
    documents = read_dataset(spark, data_dir, "transaction_docs")
    backfill(documents, first_run, first_run + (last_run - first_run) // 2, warehouse)
    return backfill(documents, first_run, last_run, warehouse)


def compact_transaction_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each record in the history to `compacted_transaction`.

    Returns one row per day that breaks the original row count down into duplicates (`repeats`),
    `superseded` versions and rows retained in the new table.
    """
    return compact_history(read_history(spark, data_dir), Warehouse(spark, output_dir))
