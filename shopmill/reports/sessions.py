"""Session and visit reports.

Sessions are summarised with aggregates that combine map-side, never by sorting a session's rows in
one task, because a crawler session can be arbitrarily large.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.functions.actions import is_cart, is_purchase, is_view
from shopmill.functions.dates import time_bucket
from shopmill.functions.money import purchase_revenue_cents
from shopmill.operators.sequences import (
    number_visits,
    with_lag_and_lead,
    default_time_bucket,
)
from shopmill.sources.datasets import read_facts
from shopmill.sources.scratch import materialize
from shopmill.sources.warehouse import Warehouse

ROW_ORDER = ("last_updated", "doc_id")
INACTIVITY_TIMEOUT = timedelta(minutes=30)


def build_row_order_struct(*columns: str) -> Column:
    """Build a struct of `ROW_ORDER` and `columns`, so `min`/`max` select the first/last row."""
    return F.struct(*ROW_ORDER, *columns)


def summarize_sessions(facts: DataFrame) -> DataFrame:
    """Return one row per session with its entry attributes, final user ID and activity totals."""
    sessions = facts.groupBy("short_term").agg(
        F.min(build_row_order_struct("long_term", "source", "device")).alias("first"),
        F.max(build_row_order_struct("user_id")).alias("last"),
        F.count("*").alias("records"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(is_purchase()).alias("purchases"),
        F.sum(purchase_revenue_cents()).alias("revenue_cents"),
    )
    return sessions.select(
        "short_term",
        "first.long_term",
        "last.user_id",
        "first.source",
        "first.device",
        F.col("first.last_updated").alias("started_at"),
        F.col("last.last_updated").alias("ended_at"),
        "records",
        "products",
        "purchases",
        "revenue_cents",
    )


def compare_channels(sessions: DataFrame) -> DataFrame:
    """Aggregate session traffic, bounce rate, conversion and revenue by channel and device."""
    return sessions.groupBy("source", "device").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("long_term").alias("visitors"),
        (F.count_if(F.col("records") == 1) / F.count("*")).alias("bounce_rate"),
        (F.count_if(F.col("purchases") > 0) / F.count("*")).alias("conversion_rate"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )


def sessionize_visits(
    facts: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Split each user's events into visits at gaps longer than `timeout`, numbered in time order.

    Rows in one `timeout`-wide time bucket always share a visit, so only buckets need sorting.
    """
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    bucket = time_bucket(F.col("last_updated"), timeout).alias("slice")
    bucket_stats = materialize(
        facts.groupBy("user_id", bucket, "short_term").agg(
            F.min("last_updated").alias("started_at"),
            F.max("last_updated").alias("ended_at"),
            F.count("*").alias("records"),
        )
    )
    numbered = number_visits(
        bucket_stats.groupBy("user_id", "slice").agg(*time_bounds), ["user_id"], timeout
    )
    return (
        bucket_stats.join(
            numbered.select("user_id", "slice", "visit_no"), ["user_id", "slice"]
        )
        .groupBy("user_id", "visit_no")
        .agg(
            *time_bounds,
            F.sum("records").alias("records"),
            F.count_distinct("short_term").alias("sessions"),
        )
    )


def compute_funnel_by_category(facts: DataFrame) -> DataFrame:
    """Count products viewed, then added to cart, then purchased within a session, by category.

    The earliest cart event after the first view is either in the view's time bucket or the first
    cart event of a later one, so each bucket is pre-aggregated before grouping by session and
    product. Rows with the same timestamp are merged first, so a bulk import cannot skew a bucket.
    """
    funnel_keys = ["short_term", "product_id"]
    event_time = F.col("last_updated")
    has_cart = F.col("carts")
    viewed_at = F.min("view.last_updated").over(
        Window.partitionBy(*funnel_keys, "slice")
    )
    bucket_stats = (
        facts.where(
            F.col("product_id").isNotNull() & (is_view() | is_cart() | is_purchase())
        )
        .groupBy(*funnel_keys, event_time)
        .agg(
            F.min(F.when(is_view(), build_row_order_struct("main", "category"))).alias(
                "view"
            ),
            F.bool_or(is_cart()).alias("carts"),
            F.bool_or(is_purchase()).alias("buys"),
        )
        .withColumn("slice", default_time_bucket(event_time))
        .withColumn("viewed_at", viewed_at)
        .groupBy(*funnel_keys, "slice")
        .agg(
            F.min("view").alias("view"),
            F.min(F.when(has_cart, event_time)).alias("cart"),
            F.min(
                F.when(has_cart & (event_time >= F.col("viewed_at")), event_time)
            ).alias("cart_after_view"),
            F.max(F.when(F.col("buys"), event_time)).alias("purchase"),
        )
    )
    is_after_view = F.col("cart") >= F.col("view.last_updated")
    carted_at = F.when(is_after_view, F.col("cart")).otherwise(F.col("cart_after_view"))
    session_products = (
        bucket_stats.withColumn(
            "view", F.min("view").over(Window.partitionBy(*funnel_keys))
        )
        .where(F.col("view").isNotNull())
        .groupBy(*funnel_keys, "view.main", "view.category")
        .agg(F.min(carted_at).alias("cart"), F.max("purchase").alias("purchase"))
    )
    return (
        session_products.groupBy("main", "category")
        .agg(
            F.count("*").alias("viewed"),
            F.count("cart").alias("carted"),
            F.count_if(F.col("purchase") >= F.col("cart")).alias("purchased"),
        )
        .withColumn("cart_rate", F.col("carted") / F.col("viewed"))
        .withColumn("checkout_rate", F.try_divide("purchased", "carted"))
    )


def count_category_transitions(facts: DataFrame) -> DataFrame:
    """Count category transitions between consecutive views; null marks session entry or exit."""
    views = facts.where(is_view() & F.col("category").isNotNull())
    step_counts = (
        with_lag_and_lead(views, ["short_term"], ROW_ORDER, "category")
        .groupBy("previous", "category", F.col("following").isNull().alias("is_last"))
        .count()
    )

    def build_transition(origin: Column, target: Column) -> Column:
        return F.struct(origin.alias("from_category"), target.alias("to_category"))

    inbound_transition = build_transition(F.col("previous"), F.col("category"))
    exit_transition = F.when(
        F.col("is_last"), build_transition(F.col("category"), F.lit(None))
    )
    outbound_total = F.sum("moves").over(Window.partitionBy("from_category"))
    return (
        step_counts.select(
            F.inline(F.array_compact(F.array(inbound_transition, exit_transition))),
            "count",
        )
        .groupBy("from_category", "to_category")
        .agg(F.sum("count").alias("moves"))
        .withColumn("share", F.col("moves") / outbound_total)
    )


def session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `sessions`: one row per session with its time range, activity counts and revenue.

    Visitor, channel and device come from the first row. The user comes from the last row, because
    a guest may sign in mid-session.
    """
    sessions = summarize_sessions(read_facts(spark, data_dir))
    return Warehouse(spark, output_dir).save("sessions", sessions).read()


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, visitors and revenue by each session's initial channel and device.

    `bounce_rate` is the share of sessions with a single row, and `conversion_rate` is the share
    with a purchase.
    """
    return compare_channels(summarize_sessions(read_facts(spark, data_dir)))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's cross-device activity into visits with a 30-minute inactivity timeout.

    Returns one row per visit, numbered in time order, with its time range, row and session counts.
    """
    return sessionize_visits(read_facts(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the within-session view, cart and purchase funnel by category.

    A product counts once per session, and its steps must occur in that order. `cart_rate` and
    `checkout_rate` are the conversion rates between consecutive steps.
    """
    return compute_funnel_by_category(read_facts(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category transition counts between consecutive views within a session.

    A null `from_category` marks a session entry and a null `to_category` marks an exit. `share` is
    the fraction of all transitions out of `from_category`.
    """
    return count_category_transitions(read_facts(spark, data_dir))
