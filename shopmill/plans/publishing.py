"""Publish, refresh and export the warehouse's marketing metric tables."""

import zlib
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shopmill.defaults import HISTORY_END
from shopmill.operators.cleaning import filter_written_before, filter_written_since
from shopmill.operators.validation import enforce_schema
from shopmill.parallel import run_in_parallel
from shopmill.reports.metrics import (
    PRODUCT_LEVELS,
    compute_conversion_by_country,
    compute_daily_traffic,
    compute_traffic_by_product_group,
)
from shopmill.schemas import load_schema, extend_schema
from shopmill.sources import files
from shopmill.sources.datasets import read_history, read_users
from shopmill.sources.destinations import Destination, open_destination
from shopmill.sources.merging import KeyedTable, Merge, seed, null_safe_anti_join
from shopmill.sources.scratch import materialize, create_scratch_dir
from shopmill.sources.table import Partition, Table
from shopmill.sources.warehouse import Warehouse

METRIC_KEYS = {
    "view_stats": ("stamp",),
    "product_stats": ("stamp", *PRODUCT_LEVELS),
    "conversion_stats": ("country",),
}
METRIC_VALUE_COLUMNS = (
    "access_cnts",
    "access_users",
    "page_views",
    "pv_per_user",
    "total_access_cnts",
    "total_purchase",
)
RUN_DATES_WITH_RERUN = (date(2024, 4, 1), HISTORY_END, HISTORY_END)
TRAFFIC_FACT_COLUMNS = (
    "doc_id",
    "last_updated",
    "access_day",
    "short_term",
    "long_term",
)


def compute_metrics(
    transactions: DataFrame, users: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Return the three metric tables by name, each validated against its declared schema."""
    metrics = {
        "view_stats": compute_daily_traffic(transactions),
        "product_stats": compute_traffic_by_product_group(transactions, run_date),
        "conversion_stats": compute_conversion_by_country(transactions, users),
    }
    return {name: enforce_schema(df, load_schema(name)) for name, df in metrics.items()}


def _get_metric_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(
        name, extend_schema(load_schema(name), run_date=DateType()), "run_date"
    )


def completed_runs(warehouse: Warehouse) -> list[str]:
    """Return the dates of the runs that have published all three tables."""
    return files.list_dir(warehouse.spark, f"{warehouse.root}/completed_runs")


def is_published(warehouse: Warehouse, run_date: date, job: str) -> bool:
    """Return whether a run is complete and all its metrics were last published by `job`."""
    commit_markers = [
        _get_metric_table(warehouse, name).receipt(f"run {run_date}")
        for name in METRIC_KEYS
    ]
    is_same_job = all(
        marker and marker.figures["job"] == job for marker in commit_markers
    )
    return is_same_job and run_date.isoformat() in completed_runs(warehouse)


def publish(
    metrics: Mapping[str, DataFrame],
    run_date: date,
    warehouse: Warehouse,
    append: bool = False,
    job: str = "history",
) -> None:
    """Write a run's metrics, marking the run complete only after every table is written.

    Overwrites the partition for `run_date` unless `append` is set. Each table's commit marker
    records which `job` wrote the metrics.
    """
    run_id = run_date.isoformat()

    def write_table(name: str) -> None:
        table = _get_metric_table(warehouse, name)
        df = metrics[name].withColumn("run_date", F.lit(run_date))
        table.replace(
            df,
            [] if append else [run_id],
            table.next_receipt(f"run {run_id}", {"job": job}),
        )

    run_in_parallel(
        warehouse.spark, [partial(write_table, name) for name in METRIC_KEYS]
    )
    if run_id not in completed_runs(warehouse):
        marker_path = f"{warehouse.root}/completed_runs/{run_id}"
        files.write_text_atomic(
            warehouse.spark, marker_path, "\n".join(METRIC_KEYS), warehouse.root
        )


def union_metric_tables(
    tables: Mapping[str, DataFrame], *leading_columns: str
) -> DataFrame:
    """Union the three metric tables, recording each row's source table in `metric_table`."""
    labelled_dfs = [
        df.withColumn("metric_table", F.lit(name)) for name, df in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    ).select(
        "metric_table",
        *leading_columns,
        "stamp",
        "country",
        *PRODUCT_LEVELS,
        *METRIC_VALUE_COLUMNS,
    )


def read_published_run(warehouse: Warehouse, run_date: date) -> dict[str, DataFrame]:
    """Return one run's metrics, keyed by table name."""
    partitions = [run_date.isoformat()]
    return {
        name: _get_metric_table(warehouse, name).read(partitions).drop("run_date")
        for name in METRIC_KEYS
    }


def read_published_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the union of the metrics from all completed runs."""
    runs = completed_runs(warehouse)
    tables = {
        name: _get_metric_table(warehouse, name).read(runs) for name in METRIC_KEYS
    }
    return union_metric_tables(tables, "run_date")


def refresh_daily_traffic(fact_table: Table, daily_table: Table) -> set[Partition]:
    """Recompute and return the `daily_table` partitions whose facts changed since the last refresh.

    Distinct counts cannot be updated incrementally, so each changed day is recomputed in full.
    Changes are detected from each partition's file names, so the next refresh covers a missed one.
    """
    last_refresh = daily_table.receipt("refresh")
    old_checksums = last_refresh.figures if last_refresh else {}
    partition_files = fact_table.partition_files().items()
    new_checksums = {
        day or "": zlib.crc32("".join(names).encode()) for day, names in partition_files
    }
    changed_days = {
        day or None
        for day in old_checksums.keys() | new_checksums.keys()
        if old_checksums.get(day) != new_checksums.get(day)
    }
    daily_table.replace(
        compute_daily_traffic(fact_table.read(changed_days)),
        changed_days,
        daily_table.next_receipt("refresh", new_checksums),
    )
    return changed_days


def get_export_schema(name: str) -> StructType:
    """Return a metric table's schema plus `exported_on`, the date each row was exported."""
    return extend_schema(load_schema(name), exported_on=DateType())


def export(
    metrics: Mapping[str, DataFrame], export_date: date, destination: Destination
) -> None:
    """Upsert new and changed rows into `destination`, leaving other rows untouched."""

    def export_table(name: str) -> None:
        df = metrics[name]
        changed_df = null_safe_anti_join(
            df, destination.read(name, get_export_schema(name)), df.columns
        )
        changed_df = materialize(
            changed_df.withColumn("exported_on", F.lit(export_date))
        )
        destination.upsert(name, changed_df, METRIC_KEYS[name])

    run_in_parallel(
        destination.spark, [partial(export_table, name) for name in METRIC_KEYS]
    )


def _compute_metrics_as_of(
    spark: SparkSession, data_dir: str, as_of: date
) -> dict[str, DataFrame]:
    transactions = filter_written_before(read_history(spark, data_dir), as_of)
    users = filter_written_before(read_users(spark, data_dir), as_of)
    return compute_metrics(transactions, users, as_of)


def publish_metrics(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = RUN_DATES_WITH_RERUN,
    append: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the metric tables as of each run date.

    Reruns are idempotent unless `append` is set.
    """
    warehouse = Warehouse(spark, output_dir)
    for run_date in run_dates:
        publish(
            _compute_metrics_as_of(spark, data_dir, run_date),
            run_date,
            warehouse,
            append,
        )
    return read_published_metrics(warehouse)


def append_metrics(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = RUN_DATES_WITH_RERUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the metrics as of each run date without overwriting existing rows.

    Rerunning a date therefore duplicates its rows.
    """
    return publish_metrics(
        spark, data_dir, run_dates, append=True, output_dir=output_dir
    )


def refresh_view_stats(
    spark: SparkSession,
    data_dir: str,
    load_date: date = date(2024, 4, 24),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily traffic as of `load_date`, merge later rows, and refresh the affected days.

    Each record is counted once. Returns one row per day that still has records; `refreshed` flags
    the days that gained or lost a record. The metrics match those of a full recomputation.
    """
    warehouse = Warehouse(spark, output_dir)
    history = read_history(spark, data_dir).select(*TRAFFIC_FACT_COLUMNS)
    facts = KeyedTable(
        warehouse.table("traffic_facts", history.schema, "access_day"), "doc_id"
    )
    daily_table = warehouse.table(
        "current_view_stats", load_schema("view_stats"), "stamp"
    )
    seed(facts, filter_written_before(history, load_date), ["last_updated"])
    refresh_daily_traffic(facts.table, daily_table)
    merge = Merge(facts, filter_written_since(history, load_date), ["last_updated"])
    merge.apply()
    refresh_daily_traffic(facts.table, daily_table)
    refreshed_days = (
        merge.touched_values().toDF("stamp").withColumn("refreshed", F.lit(True))
    )
    return (
        daily_table.read()
        .join(refreshed_days, "stamp", "left")
        .fillna({"refreshed": False})
    )


def export_metrics(
    spark: SparkSession,
    data_dir: str,
    export_dates: Sequence[date] = (date(2024, 4, 15), HISTORY_END),
    address: str | None = None,
) -> DataFrame:
    """Export the metric tables as of each date to `address`, a JDBC URL or directory.

    Only new and changed rows are written. Returns the daily traffic read back from the destination;
    `exported_on` is the date of the export that last wrote each row.
    """
    destination = open_destination(
        spark, address or create_scratch_dir(spark, "export")
    )
    for export_date in export_dates:
        export(
            _compute_metrics_as_of(spark, data_dir, export_date),
            export_date,
            destination,
        )
    return destination.read("view_stats", get_export_schema("view_stats"))
