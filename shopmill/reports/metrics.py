"""The three marketing tables that every run publishes: traffic, products and conversion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import RUN_DATE
from shopmill.functions.actions import is_purchase
from shopmill.functions.bits import WORD_BITS, bit_mask
from shopmill.functions.dates import format_year_month
from shopmill.schemas import load_schema
from shopmill.sources.datasets import read_history, read_users
from shopmill.sources.scratch import materialize

PRODUCT_LEVELS = ("main", "category", "product_type")


def views_per_visitor() -> Column:
    """Return `page_views` per visitor, or null if there are no visitors."""
    return F.try_divide("page_views", "access_users")


def count_traffic(transactions: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute distinct sessions, distinct visitors, row count and rows per visitor for each group.

    Spark shuffles distinct counts by group key and ID, which spreads hot keys across partitions.
    """
    return (
        transactions.groupBy(*keys)
        .agg(
            F.count_distinct("short_term").alias("access_cnts"),
            F.count_distinct("long_term").alias("access_users"),
            F.count("*").alias("page_views"),
        )
        .withColumn("pv_per_user", views_per_visitor())
    )


def count_traffic_with_bitmaps(
    transactions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the `count_traffic` metrics with a smaller shuffle when visitors span many groups.

    Groups are indexed by descending traffic, and each maps to one bit of a bitmap. A session or
    visitor is then stored and shuffled once per nonzero bitmap word instead of once per group.
    """
    group_sizes = transactions.groupBy(*keys).agg(F.count("*").alias("page_views"))
    ranked = group_sizes.orderBy(F.desc("page_views"))
    groups = materialize(ranked.withColumn("number", F.monotonically_increasing_id()))
    group_id = F.col("number")
    is_session = F.col("kind") == 0
    bitmap_words = (
        transactions.join(
            groups, [transactions[key].eqNullSafe(groups[key]) for key in keys]
        )
        .select(
            group_id,
            F.posexplode(F.array("short_term", "long_term")).alias("kind", "id"),
        )
        .where(F.col("id").isNotNull())
        .groupBy("kind", "id", (group_id - group_id % WORD_BITS).alias("first"))
        .agg(F.bit_or(bit_mask(group_id)).alias("bits"))
    )
    distinct_counts = (
        bitmap_words.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
        )
        .where(F.getbit("bits", "place") == 1)
        .groupBy((F.col("first") + F.col("place")).alias("number"))
        .agg(
            F.count_if(is_session).alias("access_cnts"),
            F.count_if(~is_session).alias("access_users"),
        )
    )
    return (
        groups.join(distinct_counts, "number", "left")
        .fillna({"access_cnts": 0, "access_users": 0})
        .select(*keys, "access_cnts", "access_users", "page_views")
        .withColumn("pv_per_user", views_per_visitor())
    )


def compute_daily_traffic(transactions: DataFrame) -> DataFrame:
    """Aggregate traffic by `access_day`, as `stamp`. Each malformed date forms its own group."""
    daily = count_traffic(transactions, [F.col("access_day").alias("stamp")])
    return daily.select(load_schema("view_stats").names)


def compute_traffic_by_product_group(
    transactions: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate product page traffic by product group, with the run month as `stamp`."""
    product_pages = transactions.where(F.col("main").isNotNull())
    run_month = format_year_month(F.lit(run_date))
    return count_traffic_with_bitmaps(product_pages, PRODUCT_LEVELS).withColumn(
        "stamp", run_month
    )


def flag_buyers(transactions: DataFrame) -> DataFrame:
    """Return one row per user, with `bought` indicating whether they ever made a purchase."""
    return transactions.groupBy("user_id").agg(F.bool_or(is_purchase()).alias("bought"))


def compute_conversion_by_country(
    transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Count active users and buyers by country; unknown users have a null country.

    A user is counted once per row in `users`. Those rows are pre-aggregated to avoid join fan-out.
    Pass `get_latest_profiles(users)` to count each user once.
    """
    profile_counts = users.groupBy("user_id", "country").agg(
        F.count("*").alias("listings")
    )
    weight = F.coalesce("listings", F.lit(1))
    return (
        flag_buyers(transactions)
        .join(profile_counts, "user_id", "left")
        .groupBy("country")
        .agg(
            F.sum(weight * F.col("user_id").isNotNull().cast("int")).alias(
                "total_access_cnts"
            ),
            F.sum(weight * F.col("bought").cast("int")).alias("total_purchase"),
        )
    )


def view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily visitors, sessions and page views, sorted by day.

    All loaded rows are counted, regardless of action. `stamp` is the raw `access_day` string.
    """
    return compute_daily_traffic(read_history(spark, data_dir)).orderBy("stamp")


def product_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return sessions, visitors and page views by main group, category and product type.

    Counts all rows in the full history with a non-null `main`. `stamp` is the run month.
    """
    return compute_traffic_by_product_group(read_history(spark, data_dir), run_date)


def conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with any transaction and users with a purchase, by country.

    Guests and unknown users have a null country. A user is counted once per loaded profile row.
    """
    return compute_conversion_by_country(
        read_history(spark, data_dir), read_users(spark, data_dir)
    )


def purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each account or guest has ever made a purchase."""
    return flag_buyers(read_history(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions and visitors per action type."""
    return count_traffic(read_history(spark, data_dir), ["action"])
