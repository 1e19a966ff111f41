"""Daily pipeline entry points: stage, load, publish and export."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import RUN_DATE
from shopmill.parallel import run_in_parallel
from shopmill.plans import ingest, publishing, upserts
from shopmill.plans.ingest import LOADED_SOURCES, stage_source
from shopmill.plans.staging import read_staged, read_registered_documents
from shopmill.sources import files
from shopmill.sources.datasets import get_dataset_path, read_dataset
from shopmill.sources.destinations import open_destination
from shopmill.sources.registry import CONFIG_NAME, SOURCE_DATASETS
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.staging import StagingArea
from shopmill.sources.table import Table
from shopmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadMode:
    """A load strategy: a source's target table and how to load its history and staged rows."""

    name: str
    table: Callable[[Warehouse, str], Table]
    seed: Callable[[str, str, Warehouse], None]
    load: Callable[[str, date, StagingArea, Warehouse], None]


APPEND = LoadMode(
    "append", ingest.history_table, ingest.copy_history, ingest.load_source
)
MERGE = LoadMode(
    "merge", upserts.current_table, upserts.merge_history, upserts.merge_source
)


def run_day(
    documents: Mapping[str, DataFrame],
    run_date: date,
    staging: StagingArea,
    warehouse: Warehouse,
    mode: LoadMode = APPEND,
    preparations: Sequence[Callable[[], None]] = (),
) -> None:
    """Stage each source's raw documents, load users and transactions, and publish metrics.

    A phase starts only after the previous one succeeds for every source; `preparations` run in
    parallel with staging. Each step tracks its own completion and is skipped if already done, so
    the same call resumes an interrupted run, and other jobs in the warehouse cannot cause a skip.
    """
    unstaged_sources = [name for name in documents if not staging.find(name, run_date)]
    stage_tasks = [
        partial(stage_source, documents[name], name, run_date, staging)
        for name in unstaged_sources
    ]
    run_in_parallel(warehouse.spark, [*preparations, *stage_tasks])
    sources_to_load = [name for name in LOADED_SOURCES if name in documents]
    load_tasks = [
        partial(mode.load, name, run_date, staging, warehouse)
        for name in sources_to_load
    ]
    run_in_parallel(warehouse.spark, load_tasks)
    if not publishing.is_published(warehouse, run_date, mode.name):
        transactions, users = (
            mode.table(warehouse, name).read() for name in LOADED_SOURCES
        )
        metrics = publishing.compute_metrics(transactions, users, run_date)
        publishing.publish(metrics, run_date, warehouse, job=mode.name)


def _run_on_history(
    documents: Mapping[str, DataFrame],
    data_dir: str,
    run_date: date,
    staging: StagingArea,
    warehouse: Warehouse,
    mode: LoadMode,
) -> dict[str, DataFrame]:
    """Run the daily pipeline on top of any history in `data_dir`; return the published tables."""
    seed_tasks = [
        partial(mode.seed, data_dir, name, warehouse)
        for name in LOADED_SOURCES
        if files.exists(warehouse.spark, get_dataset_path(data_dir, f"{name}_history"))
    ]
    run_day(documents, run_date, staging, warehouse, mode, seed_tasks)
    return publishing.read_published_run(warehouse, run_date)


def _run_two_sources(
    data_dir: str,
    run_date: date,
    staging_dir: str | None,
    warehouse: Warehouse,
    mode: LoadMode,
) -> DataFrame:
    spark = warehouse.spark
    staging = warehouse.staging(staging_dir)
    documents = {
        name: read_dataset(spark, data_dir, SOURCE_DATASETS[name])
        for name in LOADED_SOURCES
    }
    return publishing.union_metric_tables(
        _run_on_history(documents, data_dir, run_date, staging, warehouse, mode)
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline in append mode and return the union of the three published tables.

    The week's rows are appended to the history, so the metrics include duplicates. The first run
    copies the history into the warehouse.
    """
    return _run_two_sources(
        data_dir, run_date, staging_dir, Warehouse(spark, output_dir), APPEND
    )


def daily_merge_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline in merge mode, storing and counting each record and user once.

    The week's rows are upserted by key, so overlapping windows do not inflate the metrics. The
    first run also merges the history into the warehouse.
    """
    return _run_two_sources(
        data_dir, run_date, staging_dir, Warehouse(spark, output_dir), MERGE
    )


def daily_flow_to_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    config_name: str = CONFIG_NAME,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Stage every configured source, load, publish, and export the run's tables to `address`.

    Returns a report by `phase` and `name`: the `staged` record count of each source, the row counts
    of the two `loaded` tables, and every `exported` row as read back from the destination.
    Rerunning, or resuming after an interruption in any phase, returns the same rows.
    """
    warehouse = Warehouse(spark, output_dir)
    staging = warehouse.staging(staging_dir)
    destination = open_destination(
        spark, address or create_scratch_dir(spark, "export")
    )
    sources = read_registered_documents(spark, data_dir, run_date, config_name)
    published_tables = _run_on_history(
        sources, data_dir, run_date, staging, warehouse, APPEND
    )
    publishing.export(published_tables, run_date, destination)

    def count_records(phase: str, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(phase), F.lit(name), F.count("*")).toDF(
            "phase", "name", "records"
        )

    exported_tables = {
        name: destination.read(name, publishing.get_export_schema(name))
        for name in published_tables
    }
    exported_df = publishing.union_metric_tables(exported_tables).withColumnRenamed(
        "metric_table", "name"
    )
    staged_sources = {
        name: read_staged(df, name, run_date, staging) for name, df in sources.items()
    }
    reports = [
        *(count_records("staged", name, df) for name, df in staged_sources.items()),
        *(
            count_records("loaded", name, APPEND.table(warehouse, name).read())
            for name in LOADED_SOURCES
        ),
        exported_df.withColumn("phase", F.lit("exported")),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
