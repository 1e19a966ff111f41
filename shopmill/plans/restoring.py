"""Backfill the warehouse from a raw document store export, regardless of its date range."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.operators.cleaning import clean_source
from shopmill.parallel import run_in_parallel
from shopmill.plans.ingest import append_rows, history_table
from shopmill.sources import files
from shopmill.sources.datasets import read_dataset
from shopmill.sources.exports import parse_documents_strict
from shopmill.sources.scratch import materialize, create_scratch_dir, scratch_scope
from shopmill.sources.table import CommitMarker
from shopmill.sources.warehouse import Warehouse

COMMON_COLUMNS = ("source_name", "doc_id", "user_id", "last_updated")


def load_export_files(
    path: str, source_name: str, export_name: str, warehouse: Warehouse
) -> None:
    """Append the documents in the JSON Lines files at `path`, once per `export_name`.

    Malformed lines go to `<source>_lines_quarantine` with a reason. Rows missing required values
    go to `<source>_quarantine`, as in a daily load.
    """
    commit_marker = CommitMarker(f"export {export_name}")
    with scratch_scope():
        documents = materialize(
            parse_documents_strict(warehouse.spark.read.text(path), source_name)
        )
        malformed_lines = documents.where(F.isnotnull("reason")).select(
            "line", "reason"
        )
        warehouse.quarantine(f"{source_name}_lines", malformed_lines, commit_marker)
        cleaned_df = clean_source(documents.where(F.isnull("reason")), source_name)
        append_rows(cleaned_df, source_name, None, warehouse, commit_marker)


def load_store_export(
    spark: SparkSession,
    data_dir: str,
    export_name: str = "full",
    output_dir: str | None = None,
) -> DataFrame:
    """Clean and append all users and transactions from the document store's JSON Lines export.

    Returns both tables, labelled by `source_name`. Duplicates and all record versions are loaded.
    Values of the wrong JSON type are treated as missing. Each `export_name` is loaded only once.
    """
    warehouse = Warehouse(spark, output_dir)
    landing_dir = create_scratch_dir(spark, "export")
    lines = read_dataset(spark, data_dir, "store_export").select(
        "source_name", "json_text"
    )
    sources = ["user", "transaction"]
    source_lines = lines.where(F.col("source_name").isin(sources))
    source_lines.write.mode("append").partitionBy("source_name").text(landing_dir)

    def load_source(source_name: str) -> DataFrame:
        partition_dir = f"{landing_dir}/source_name={source_name}"
        files.make_dir(spark, partition_dir)
        load_export_files(partition_dir, source_name, export_name, warehouse)
        loaded_df = history_table(warehouse, source_name).read().drop("run_date")
        return loaded_df.withColumn("source_name", F.lit(source_name))

    users, transactions = run_in_parallel(
        spark, [partial(load_source, name) for name in sources]
    )
    combined_df = users.unionByName(transactions, allowMissingColumns=True)
    return combined_df.select(
        *COMMON_COLUMNS, *combined_df.drop(*COMMON_COLUMNS).columns
    )
