"""Helpers for reading corpus tables and selecting the `doc_id` and `text` columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.sources.datasets import get_dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(get_dataset_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` (empty if null) to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
