"""Customer master table for marketing, combining five sources into one row per user."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase
from shopmill.functions.money import purchase_revenue_cents
from shopmill.operators.documents import cast_variant, with_json_fields
from shopmill.operators.versions import latest, get_top_n_per_key
from shopmill.sources.datasets import read_dataset, read_facts, read_profiles
from shopmill.sources.warehouse import Warehouse

LATEST_ORDER_COLUMNS = ("last_updated", "doc_id")


def _aggregate_user_activity(facts: DataFrame) -> DataFrame:
    sessions = facts.groupBy("user_id", "short_term").agg(
        F.max("last_updated").alias("ended_at"),
        F.bool_or(is_purchase()).alias("bought"),
        F.sum(purchase_revenue_cents()).alias("worth"),
    )
    return sessions.groupBy("user_id").agg(
        F.max("ended_at").alias("last_seen"),
        F.count("*").alias("sessions"),
        F.count_if("bought").alias("orders"),
        F.sum("worth").alias("revenue_cents"),
    )


def _get_latest_consents(mixed_docs: DataFrame) -> DataFrame:
    private_info = mixed_docs.where(F.col("source_name") == "private_info")
    consents = with_json_fields(private_info, "body", "variant").select(
        cast_variant(F.col("fields")["user_id"], "string").alias("user_id"),
        cast_variant(F.col("fields")["newsletter"], "boolean").alias("newsletter"),
        *LATEST_ORDER_COLUMNS,
    )
    return latest(
        consents.dropna(subset=["user_id"]), ["user_id"], LATEST_ORDER_COLUMNS
    ).drop(*LATEST_ORDER_COLUMNS)


def _get_favourite_brands(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    brands = (
        latest(catalog, ["product_id"], LATEST_ORDER_COLUMNS)
        .select("product_id", "brand")
        .dropna()
    )
    purchase_counts = (
        facts.where(is_purchase()).groupBy("user_id", "product_id").count()
    )
    brand_counts = (
        purchase_counts.join(brands, "product_id")
        .groupBy("user_id", "brand")
        .sum("count")
    )
    favourites = get_top_n_per_key(
        brand_counts, ["user_id"], [F.desc("sum(count)"), "brand"], 1
    )
    return favourites.select("user_id", F.col("brand").alias("favourite_brand"))


def build_customer_master(
    facts: DataFrame,
    profiles: DataFrame,
    mixed_docs: DataFrame,
    exposures: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return one row for each user with a profile or any activity.

    Each source is reduced to one row per user before joining, so resellers do not cause join skew.
    """
    experiments = F.sort_array(F.collect_set("experiment")).alias("experiments")
    attribute_dfs = _get_latest_consents(mixed_docs), exposures.groupBy("user_id").agg(
        experiments
    )
    all_users = profiles.join(_aggregate_user_activity(facts), "user_id", "full")
    joined_df = reduce(
        lambda acc, df: acc.join(df, "user_id", "left"),
        [*attribute_dfs, _get_favourite_brands(facts, catalog)],
        all_users,
    )
    metric_columns = ["sessions", "orders", "revenue_cents"]
    return joined_df.fillna(0, metric_columns).select(
        "user_id",
        "email",
        "country",
        "membership",
        "newsletter",
        F.coalesce("experiments", F.array()).alias("experiments"),
        "last_seen",
        *metric_columns,
        "favourite_brand",
    )


def customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `customers`: each user's profile, newsletter consent, experiments, activity and spend.

    Uses the latest version of each profile, consent and transaction. The favourite brand is the
    most frequently purchased one, with ties broken by brand name in ascending order.
    """
    sources = [
        read_dataset(spark, data_dir, f"{name}_docs") for name in ("mixed", "ab_test")
    ]
    customers = build_customer_master(
        read_facts(spark, data_dir),
        read_profiles(spark, data_dir),
        *sources,
        read_dataset(spark, data_dir, "product_docs"),
    )
    return Warehouse(spark, output_dir).save("customers", customers).read()
