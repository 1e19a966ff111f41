"""Customer reports: conversion, retention, RFM, cart abandonment, repurchases and identities."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.defaults import HISTORY_END
from shopmill.functions.actions import is_cart, is_purchase
from shopmill.functions.dates import (
    start_of_day,
    month_index,
    format_year_month,
    shift_timestamp,
    utc_date,
)
from shopmill.functions.labels import age_band
from shopmill.functions.money import purchase_revenue_cents
from shopmill.operators.cleaning import with_access_date
from shopmill.operators.graphs import connected_components
from shopmill.operators.sequences import (
    with_running_aggregates,
    join_as_of,
    log_scale_bucket,
)
from shopmill.reports.metrics import flag_buyers
from shopmill.sources.datasets import read_facts, read_history, read_profiles
from shopmill.sources.scratch import materialize

SEGMENT_DIMENSIONS = ("country", "gender", "age_band", "membership")


def compute_conversion_by_segment(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute users, buyers and conversion rate for every combination of segment dimensions.

    `rolled_up` is the grouping ID: one bit per rolled-up dimension, with country as the highest.
    """
    segment_counts = (
        flag_buyers(history)
        .join(
            profiles.withColumn("age_band", age_band(F.col("age"))), "user_id", "left"
        )
        .groupBy(*SEGMENT_DIMENSIONS)
        .agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers"))
    )
    return (
        segment_counts.cube(*SEGMENT_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("users").alias("users"),
            F.sum("buyers").alias("buyers"),
        )
        .select("rolled_up", *SEGMENT_DIMENSIONS, "users", "buyers")
        .withColumn("conversion_rate", F.col("buyers") / F.col("users"))
    )


def compute_cohort_retention(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute monthly active users, buyers and retention for each registration cohort."""
    signup_date = utc_date(F.col("register_date"))
    user_cohorts = profiles.select(
        "user_id",
        format_year_month(signup_date).alias("cohort"),
        month_index(signup_date).alias("joined"),
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_users")
    )
    daily_activity = history.groupBy("user_id", "access_day").agg(
        F.bool_or(is_purchase()).alias("bought")
    )
    return (
        with_access_date(daily_activity)
        .repartition("user_id")
        .groupBy("user_id", month_index(F.col("access_date")).alias("month"))
        .agg(F.bool_or("bought").alias("bought"))
        .join(user_cohorts, "user_id")
        .where(F.col("month") >= F.col("joined"))
        .groupBy("cohort", (F.col("month") - F.col("joined")).alias("months_since"))
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
        .join(cohort_sizes, "cohort")
        .select("cohort", "months_since", "cohort_users", "active_users", "buyers")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_rfm_scores(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores. Ties get the same score.

    Buyers are ranked using a histogram of each measure to avoid a single-partition sort.
    """
    buyers = materialize(
        facts.where(is_purchase())
        .groupBy("user_id")
        .agg(
            F.date_diff(F.lit(as_of), utc_date(F.max("last_updated"))).alias(
                "recency_days"
            ),
            F.count_distinct("short_term").alias("orders"),
            F.sum(purchase_revenue_cents()).alias("revenue_cents"),
        )
    )
    ranking_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue_cents"),
    }
    histogram = (
        buyers.withColumns(ranking_exprs)
        .unpivot([], list(ranking_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("equal"), F.count("*").alias("no_better"))
    )
    ranked = with_running_aggregates(
        histogram,
        ["measure"],
        log_scale_bucket(F.col("merit")),
        ["merit"],
        {"no_better": F.sum},
    )
    count_below = F.col("no_better") - F.col("equal")
    score = (
        F.call_function("div", count_below * 5, buyers.agg(F.count("*")).scalar()) + 1
    )
    scores = materialize(
        ranked.select("measure", "merit", score.cast("int").alias("score"))
    )
    for name, ranking_expr in ranking_exprs.items():
        score_lookup = scores.where(F.col("measure") == name).select(
            "merit", F.col("score").alias(name)
        )
        buyers = (
            buyers.withColumn("merit", ranking_expr)
            .join(score_lookup, "merit")
            .drop("merit")
        )
    return buyers


def find_abandoned_carts(
    facts: DataFrame, as_of: date, conversion_window: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find cart additions that the user did not buy within `conversion_window`, in any session.

    Carts whose window is still open at the start of `as_of` are excluded.
    """
    join_keys = ["user_id", "product_id"]
    events = materialize(
        facts.where(
            F.col("product_id").isNotNull() & (is_cart() | is_purchase())
        ).select("doc_id", *join_keys, "action", "quantity", "last_updated")
    )
    deadline = shift_timestamp(F.col("last_updated"), conversion_window)
    carts = events.where(is_cart() & (deadline < start_of_day(as_of))).drop("action")
    purchases = events.where(is_purchase()).select(*join_keys, "last_updated")
    purchased_at = F.col("match.last_updated")
    return (
        join_as_of(carts, purchases, join_keys, forward=True)
        .where(purchased_at.isNull() | (purchased_at > deadline))
        .select(
            "doc_id",
            *join_keys,
            "quantity",
            F.col("last_updated").alias("carted_at"),
            purchased_at.alias("bought_later_at"),
        )
    )


def compute_repurchase_intervals(facts: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of days between a user's purchases, per category."""
    group_keys = ["main", "category"]
    purchase_window = Window.partitionBy("user_id", *group_keys).orderBy("access_date")
    histogram = (
        with_access_date(facts.where(is_purchase()).dropna(subset=group_keys))
        .select("user_id", *group_keys, "access_date")
        .distinct()
        .withColumn(
            "days",
            F.date_diff("access_date", F.lag("access_date").over(purchase_window)),
        )
        .withColumn("is_first_gap", F.row_number().over(purchase_window) == 2)
        .where(F.col("days").isNotNull())
        .groupBy(*group_keys, "days")
        .agg(F.count("*").alias("gaps"), F.count_if("is_first_gap").alias("buyers"))
    )
    category_window = Window.partitionBy(*group_keys)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return (
        histogram.withColumn(
            "up_to", F.sum("gaps").over(category_window.orderBy("days"))
        )
        .withColumn("total", F.sum("gaps").over(category_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("buyers").alias("repeat_buyers"),
            F.sum("gaps").alias("gaps"),
            (F.sum(F.col("gaps") * F.col("days")) / F.sum("gaps")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def stitch_identities(history: DataFrame) -> DataFrame:
    """Cluster users linked by shared browsers, using the minimum user ID as the cluster ID.

    Each browser is represented by its minimum user ID, so a kiosk with n users adds n edges
    instead of n^2.
    """
    user_browsers = materialize(history.select("user_id", "long_term").distinct())
    browser_owners = materialize(
        user_browsers.groupBy("long_term").agg(F.min("user_id").alias("owner"))
    )
    edges = (
        user_browsers.join(browser_owners, "long_term")
        .select("user_id", "owner")
        .toDF("src", "dst")
    )
    members = materialize(
        user_browsers.select("user_id", F.lit(0).alias("browsers"))
        .union(browser_owners.select("owner", F.lit(1)))
        .groupBy("user_id")
        .agg(F.sum("browsers").alias("browsers"))
        .join(
            connected_components(edges).toDF("user_id", "component"), "user_id", "left"
        )
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        F.count("*").alias("cluster_users"),
        F.sum("browsers").alias("cluster_visitors"),
    )
    return members.join(materialize(clusters), "component").drop(
        "component", "browsers"
    )


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each user, deduplicated across loads."""
    return read_profiles(spark, data_dir)


def segment_conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, buyers and conversion rate cubed by country, gender, age band and membership.

    Each user is counted once, using their latest profile. `rolled_up` is a bitmask of the rolled-up
    dimensions (8, 4, 2 and 1, respectively), which distinguishes subtotals from unknown values.
    """
    return compute_conversion_by_segment(
        read_history(spark, data_dir), read_profiles(spark, data_dir)
    )


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users and buyers by registration month and months since registration.

    `retention` is active users divided by cohort size, which includes users with no activity.
    """
    return compute_cohort_retention(
        read_history(spark, data_dir), read_profiles(spark, data_dir)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = HISTORY_END
) -> DataFrame:
    """Return each buyer's recency in days, order count and spend, with quintile scores (5 is best).

    An order is a session with a purchase. Buyers with equal values get equal scores.
    """
    return compute_rfm_scores(read_facts(spark, data_dir), run_date)


def abandoned_carts(
    spark: SparkSession, data_dir: str, run_date: date = HISTORY_END
) -> DataFrame:
    """Return cart additions that the user did not buy within 24 hours, for sending reminders.

    One row per cart addition; `bought_later_at` is set if the user bought the product later. Carts
    from the day before `run_date` are excluded because their conversion window is still open.
    """
    return find_abandoned_carts(read_facts(spark, data_dir), run_date)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between a user's purchases by category, to estimate replenishment cycles.

    Purchases on the same day count once. The median and the 90th percentile are exact.
    """
    return compute_repurchase_intervals(read_facts(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user ID to its cluster of IDs linked by shared browsers.

    A cluster represents a person or household and is identified by its minimum user ID. Each row
    includes the cluster's user and visitor counts.
    """
    return stitch_identities(read_history(spark, data_dir))
