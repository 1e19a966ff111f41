"""Data quality reports: missing values, schema drift, bad prices, late data and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import utc_date
from shopmill.functions.money import corrected_list_price, is_in_cents
from shopmill.operators.cleaning import (
    DETAIL_FIELDS,
    PRICE_COLUMNS,
    is_unparseable_price,
    with_access_date,
    with_parsed_prices,
)
from shopmill.operators.documents import flatten_json, lift_fields
from shopmill.operators.versions import get_latest_records, get_earliest_records
from shopmill.sources.datasets import read_dataset, read_history


def audit_price_text(documents: DataFrame) -> DataFrame:
    """Count records per product with a price that is missing, unparseable or converted from cents."""
    original, special = (F.col(name) for name in PRICE_COLUMNS)
    list_price = corrected_list_price(original, special)
    is_missing = (
        F.col("original_price_text").isNull() | F.col("special_price_text").isNull()
    )
    return (
        lift_fields(documents, "details", ["product_id", *PRICE_COLUMNS])
        .where(F.col("product_id").isNotNull())
        .transform(with_parsed_prices)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_missing).alias("missing"),
            F.count_if(
                is_unparseable_price(PRICE_COLUMNS[0])
                | is_unparseable_price(PRICE_COLUMNS[1])
            ).alias("unreadable"),
            F.count_if(is_in_cents(original, special)).alias("corrected"),
            F.min(list_price).alias("min_original"),
            F.max(list_price).alias("max_original"),
        )
    )


def extract_typed_detail_leaves(documents: DataFrame) -> DataFrame:
    """Flatten each document version's `details` to one row per leaf, with typed value columns."""
    version_keys = ["doc_id", "last_updated"]
    json_type = F.col("json_type")
    text = F.col("text")
    versions = documents.select(*version_keys, "details").distinct()
    return flatten_json(versions, "details", version_keys).select(
        *version_keys,
        "path",
        json_type,
        F.when(json_type.isin("string", "boolean"), text).alias("text_value"),
        F.when(json_type == "number", text.try_cast("double")).alias("number_value"),
        F.when(json_type == "array", F.from_json(text, "array<string>")).alias(
            "list_values"
        ),
    )


def profile_detail_fields(documents: DataFrame) -> DataFrame:
    """Profile the paths and types in `details`, with schema status and first and last seen times."""
    path = F.col("path")
    status = (
        F.when(path.isin(*DETAIL_FIELDS), "declared")
        .when(path.isin(documents.columns), "collides")
        .otherwise("unknown")
    )
    return (
        flatten_json(documents, "details", ["doc_id", "last_updated"])
        .groupBy(path, "json_type")
        .agg(
            status.alias("status"),
            F.count_distinct("doc_id").alias("documents"),
            F.min("last_updated").alias("first_seen"),
            F.max("last_updated").alias("last_seen"),
        )
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in one scan: null, empty and distinct counts, max length and mode."""
    value, count = F.col("value"), F.col("count")
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    frequencies = unpivoted.groupBy("column_name", value).count()
    placeholder_rows = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("records"),
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(value == "").alias("empty_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def compute_arrival_lags(history: DataFrame) -> DataFrame:
    """Count records by access date and days until first write, with cumulative completeness."""
    arrivals = (
        get_earliest_records(history, ["doc_id"], ["last_updated"])
        .groupBy("access_day", utc_date(F.col("last_updated")).alias("written_on"))
        .agg(F.count("*").alias("records"))
    )
    lag_days = F.date_diff("written_on", "access_date")
    day_window = Window.partitionBy("access_date")
    cumulative_records = F.sum("records").over(day_window.orderBy("lag_days"))
    return (
        with_access_date(arrivals)
        .select("access_date", lag_days.alias("lag_days"), "records")
        .withColumn(
            "complete_share", cumulative_records / F.sum("records").over(day_window)
        )
    )


def reconcile(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each document's latest version in the source and warehouse, summarized by day."""
    compared_fields = F.struct("user_id", "access_day", "action")

    def get_latest_versions(df: DataFrame, side: str) -> DataFrame:
        return get_latest_records(df.where(F.col("last_updated").isNotNull())).select(
            "doc_id",
            compared_fields.alias(side),
            F.col("last_updated").alias(f"{side}_time"),
        )

    source, stored = F.col("source"), F.col("stored")
    access_day = F.coalesce(stored, source)["access_day"]
    status = (
        F.when(stored.isNull(), "source_only")
        .when(source.isNull(), "warehouse_only")
        .when(F.col("source_time") > F.col("stored_time"), "source_newer")
        .when(F.col("source_time") < F.col("stored_time"), "warehouse_newer")
        .otherwise("same_time")
    )
    return (
        get_latest_versions(documents, "source")
        .join(get_latest_versions(history, "stored"), "doc_id", "full")
        .groupBy(access_day.alias("access_day"), status.alias("status"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(source != stored).alias("differing"),
        )
    )


def audit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a missing, unparseable or corrected price for each product.

    The min and max corrected list prices show whether the correction made them consistent.
    """
    return audit_price_text(read_dataset(spark, data_dir, "transaction_docs"))


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each version's `details` to one row per value at any depth, with its dotted `path`.

    Values go in `text_value`, `number_value` or `list_values` depending on type. Unlike ingestion,
    this keeps fields that are not declared in any schema.
    """
    return extract_typed_detail_leaves(
        read_dataset(spark, data_dir, "transaction_docs")
    )


def details_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the paths and types in `details` to detect schema drift from the capture service.

    One row per path and type, with its document count and first and last seen times. `status` is
    `declared`, `unknown`, or `collides` if the path matches a top-level column name.
    """
    return profile_detail_fields(read_dataset(spark, data_dir, "transaction_docs"))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the plain string columns of the raw transactions and users to check incoming data.

    One row per column, with null, empty and distinct counts, max length and most frequent value.
    """

    def profile_source(source_name: str) -> DataFrame:
        df = read_dataset(spark, data_dir, f"{source_name}_docs").drop(
            "doc_id", "details"
        )
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        return profile_text_columns(df, string_columns).select(
            F.lit(source_name).alias("source_name"), "*"
        )

    return profile_source("transaction").unionByName(profile_source("user"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's records by arrival lag: the number of days until they were first written.

    `complete_share` is the cumulative fraction received, showing when a day's metrics stabilize.
    """
    return compute_arrival_lags(read_history(spark, data_dir))


def reconcile_source_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document's latest version between source and warehouse, summarized by day.

    `status` shows whether a document exists on only one side, or which side is newer. `differing`
    counts documents whose user, day or action does not match.
    """
    documents = read_dataset(spark, data_dir, "transaction_docs")
    return reconcile(documents, read_history(spark, data_dir))
