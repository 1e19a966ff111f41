"""Extracts for downstream consumers: profile history, dashboard purchases and a visitor sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase
from shopmill.functions.dates import format_year_month, utc_date
from shopmill.functions.money import purchase_revenue_cents
from shopmill.operators.sequences import (
    with_running_aggregates,
    join_as_of,
    with_lag_and_lead,
    default_time_bucket,
)
from shopmill.operators.versions import latest
from shopmill.sources.datasets import read_dataset, read_facts, read_history, read_users
from shopmill.sources.scratch import materialize
from shopmill.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("country", "membership", "credit_card")


def build_profile_periods(users: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 periods for each user's country, membership and card status."""
    versions = latest(users, ["user_id", "last_updated"], ["doc_id"]).select(
        "user_id",
        F.col("last_updated").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    changes = (
        with_lag_and_lead(versions, ["user_id"], ["valid_from"], "state")
        .where(~F.col("state").eqNullSafe(F.col("previous")))
        .select("user_id", "valid_from", "state.*", F.lit(1).alias("version"))
    )
    numbered_changes = with_running_aggregates(
        changes,
        ["user_id"],
        default_time_bucket(F.col("valid_from")),
        ["valid_from"],
        {"version": F.sum},
    )
    return with_lag_and_lead(
        numbered_changes, ["user_id"], ["valid_from"], "valid_from"
    ).select(
        "user_id",
        F.col("version").cast("int"),
        *TRACKED_COLUMNS,
        "valid_from",
        F.col("following").alias("valid_to"),
    )


def enrich_purchases(
    facts: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per purchase with the point-in-time buyer profile and latest product brand."""
    purchases = facts.where(is_purchase()).select(
        "doc_id",
        "user_id",
        "source",
        "product_id",
        "main",
        "last_updated",
        format_year_month(utc_date(F.col("last_updated"))).alias("purchase_month"),
        purchase_revenue_cents().alias("revenue_cents"),
    )
    profiles = users.select(
        "user_id", "last_updated", "doc_id", "country", "gender", "membership"
    )
    product_versions = catalog.dropna(subset=["product_id", "last_updated"])
    products = latest(product_versions, ["product_id"], ["last_updated", "doc_id"])
    return (
        join_as_of(purchases, profiles, ["user_id"])
        .join(materialize(products.select("product_id", "brand")), "product_id", "left")
        .select(
            *purchases.columns,
            "match.country",
            "match.gender",
            "match.membership",
            "brand",
        )
        .withColumnRenamed("last_updated", "purchased_at")
    )


def sample_visitors(
    transactions: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return all rows for about `fraction` of visitors, chosen only by hashing ID and `seed`."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "long_term"), 32) / 2**32
    )
    return transactions.where(normalized_hash < fraction)


def user_profile_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `user_periods`, the SCD Type 2 history of user country, membership and card status.

    One row per period, numbered by `version`. `valid_to` is exclusive, and null for the current
    period. Changes to untracked columns do not start a new period.
    """
    periods = build_profile_periods(read_users(spark, data_dir))
    return Warehouse(spark, output_dir).save("user_periods", periods).read()


def dashboard_purchase_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `dashboard_purchases`, partitioned by month and denormalized to avoid dashboard joins.

    One row per purchase with its revenue, the buyer's country, gender and membership at purchase
    time, and the product's brand. Unknown values are null.
    """
    purchases = enrich_purchases(
        read_facts(spark, data_dir),
        read_users(spark, data_dir),
        read_dataset(spark, data_dir, "product_docs"),
    )
    warehouse = Warehouse(spark, output_dir)
    return warehouse.save("dashboard_purchases", purchases, "purchase_month").read()


def sample_whole_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `visitor_sample` with all rows for about 10% of visitors, for use on a single machine.

    Sessions and funnels stay intact, and the same visitors are sampled on every run.
    """
    sample_df = sample_visitors(read_history(spark, data_dir))
    saved_df = Warehouse(spark, output_dir).save("visitor_sample", sample_df).read()
    return saved_df.select(
        "doc_id",
        "long_term",
        "short_term",
        "user_id",
        "action",
        "product_id",
        "last_updated",
    )
