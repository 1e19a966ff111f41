"""Clean raw user and transaction documents into warehouse rows. No step requires a shuffle."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopmill.functions.actions import is_view
from shopmill.functions.costly import once
from shopmill.functions.dates import calendar_day, start_of_day
from shopmill.functions.labels import country_label, gender_label
from shopmill.functions.money import corrected_list_price, parse_price
from shopmill.functions.network import INTERNAL_NETWORKS, in_networks
from shopmill.functions.text import empty_to_null, to_integer
from shopmill.operators.documents import lift_fields
from shopmill.schemas import load_schema

WINDOW_DAYS = 7
PRICE_COLUMNS = ("original_price", "special_price")
PRODUCT_FIELDS = ("product_id", "product_name", "main", "category", "product_type")
DETAIL_FIELDS = (*PRODUCT_FIELDS, *PRICE_COLUMNS, "quantity")


def filter_run_window(
    documents: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return documents last updated in the `days` days before `run_date` (exclusive)."""
    last_updated = F.col("last_updated")
    start = run_date - timedelta(days=days)
    return documents.where(
        (last_updated >= start_of_day(start)) & (last_updated < start_of_day(run_date))
    )


def filter_written_before(rows: DataFrame, day: date) -> DataFrame:
    """Return rows last updated before `day`, i.e. those visible to a run on that day."""
    return rows.where(F.col("last_updated") < start_of_day(day))


def filter_written_since(rows: DataFrame, day: date) -> DataFrame:
    """Return rows last updated on or after `day`."""
    return rows.where(F.col("last_updated") >= start_of_day(day))


def null_empty_text(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, as CSV cannot distinguish them."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {name: empty_to_null(F.col(name)) for name in string_columns}
    )


def with_json_details(documents: DataFrame) -> DataFrame:
    """Serialize `details` to a JSON string if the connector returns it as a struct or map."""
    if dict(documents.dtypes)["details"] == "string":
        return documents
    return documents.withColumn("details", F.to_json("details"))


def null_empty_view_details(documents: DataFrame) -> DataFrame:
    """Set `details` to null for non-product page views, where it is an empty JSON object."""
    is_empty = F.col("details").rlike(r"\A\s*\{\s*\}\s*\z")
    return documents.withColumn(
        "details", F.when(~(is_view() & is_empty), F.col("details"))
    )


def drop_listed_ips(
    rows: DataFrame, entries: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Drop rows whose `ip` exactly matches a string in `entries`. Null IPs are kept."""
    return rows.where(F.col("ip").isNull() | ~F.col("ip").isin(*entries))


def drop_networks(
    rows: DataFrame, networks: Sequence[str] = INTERNAL_NETWORKS
) -> DataFrame:
    """Drop rows whose `ip` is an IPv4 address in any of `networks`. All other rows are kept."""
    return rows.where(~in_networks(F.col("ip"), networks))


def with_parsed_prices(rows: DataFrame) -> DataFrame:
    """Parse both price columns as numbers, keeping the raw strings in `<price>_text`."""
    raw_prices = {f"{name}_text": F.col(name) for name in PRICE_COLUMNS}
    return rows.withColumns(
        raw_prices | {name: parse_price(F.col(name)) for name in PRICE_COLUMNS}
    )


def is_unparseable_price(price_column: str) -> Column:
    """Check whether a non-null price failed to parse. Use after `with_parsed_prices`."""
    return F.col(f"{price_column}_text").isNotNull() & F.col(price_column).isNull()


def with_corrected_prices(rows: DataFrame) -> DataFrame:
    """Convert list prices that were entered in cents to dollars."""
    corrected = corrected_list_price(F.col("original_price"), F.col("special_price"))
    return rows.withColumn("original_price", corrected)


def clean_transactions(
    documents: DataFrame, report: Observation | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean raw transaction documents into the warehouse schema, followed by the `keep` columns.

    Drops blocklisted IPs, flattens `details` and parses its numeric fields. Unparseable values
    become null instead of failing the batch. The first action on the result records the number of
    unparseable prices in `report` as the `unreadable_prices` metric.
    """
    parsed_df = (
        documents.transform(with_json_details)
        .transform(null_empty_view_details)
        .transform(drop_listed_ips)
        .transform(lift_fields, "details", DETAIL_FIELDS)
        .transform(with_parsed_prices)
    )
    if report is not None:
        unparseable_count = sum(
            F.count_if(is_unparseable_price(name)) for name in PRICE_COLUMNS
        )
        parsed_df = parsed_df.observe(
            report, unparseable_count.alias("unreadable_prices")
        )
    return (
        parsed_df.transform(with_corrected_prices)
        .withColumn("quantity", to_integer(F.col("quantity")))
        .select(*load_schema("transaction").names, *keep)
        .transform(null_empty_text)
    )


def clean_users(documents: DataFrame) -> DataFrame:
    """Clean raw user documents into the warehouse schema, normalizing gender and country."""
    labels = {
        "gender": gender_label(F.col("gender")),
        "country": country_label(F.col("country")),
    }
    return null_empty_text(
        documents.withColumns(labels).select(load_schema("user").names)
    )


def clean_source(documents: DataFrame, source_name: str) -> DataFrame:
    """Apply the source's cleaning function. Sources without one pass through unchanged."""
    clean_fn = {"transaction": clean_transactions, "user": clean_users}.get(source_name)
    return clean_fn(documents) if clean_fn else documents


def with_access_date(transactions: DataFrame) -> DataFrame:
    """Parse `access_day` into `access_date`, dropping rows without a valid date."""
    parsed_df = transactions.withColumn(
        "access_date", once(calendar_day(F.col("access_day")))
    )
    return parsed_df.where(F.col("access_date").isNotNull())
