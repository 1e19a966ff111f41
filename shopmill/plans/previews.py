"""Run individual ingestion steps on raw documents to preview a rule's effect before loading."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import RUN_DATE
from shopmill.functions.network import INTERNAL_NETWORKS
from shopmill.operators import cleaning
from shopmill.operators.documents import lift_fields
from shopmill.sources.datasets import read_dataset

VERSION_KEY = ("doc_id", "last_updated")


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "transaction_docs")


def extract_window(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw transactions in the run's extraction window."""
    return cleaning.filter_run_window(_read_raw_transactions(spark, data_dir), run_date)


def drop_ip_literal(
    spark: SparkSession, data_dir: str, entries: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Drop transactions whose IP matches one of `entries` as a string, as ingestion does."""
    filtered_df = cleaning.drop_listed_ips(
        _read_raw_transactions(spark, data_dir), entries
    )
    return filtered_df.select(*VERSION_KEY, "user_id", "ip")


def filter_internal_networks(
    spark: SparkSession, data_dir: str, networks: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Drop transactions whose IP falls within one of the internal CIDR blocks.

    Only well-formed IPv4 addresses can match, so null, IPv6 and malformed addresses are kept.
    """
    filtered_df = cleaning.drop_networks(
        _read_raw_transactions(spark, data_dir), networks
    )
    return filtered_df.select(*VERSION_KEY, "user_id", "ip")


def null_empty_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's details, set to null for page views without a product."""
    documents = cleaning.null_empty_view_details(
        _read_raw_transactions(spark, data_dir)
    )
    return documents.select(*VERSION_KEY, "action", "details")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw price strings alongside the parsed amounts."""
    raw_prices = lift_fields(
        _read_raw_transactions(spark, data_dir), "details", cleaning.PRICE_COLUMNS
    )
    return cleaning.with_parsed_prices(raw_prices).select(
        *VERSION_KEY,
        "original_price_text",
        "special_price_text",
        *cleaning.PRICE_COLUMNS
    )


def correct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's list price before and after correction."""
    parsed_df = parse_prices(spark, data_dir).withColumn(
        "entered_price", F.col("original_price")
    )
    corrected_df = cleaning.with_corrected_prices(parsed_df)
    return corrected_df.select(*VERSION_KEY, "entered_price", *cleaning.PRICE_COLUMNS)


def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every cleaning step to all raw transactions, without validating required values."""
    return cleaning.clean_transactions(_read_raw_transactions(spark, data_dir))


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw users with gender and country normalized to the warehouse's values."""
    return cleaning.clean_users(read_dataset(spark, data_dir, "user_docs"))
