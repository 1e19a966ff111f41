"""Predict each user's purchase propensity and churn risk for the next month.

Both models train on features as of one month before the cutoff, labelled with that month's
outcome, and then score the features as of the cutoff.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import TRAINING_END
from shopmill.functions.actions import is_cart, is_purchase
from shopmill.functions.dates import utc_date
from shopmill.operators.cleaning import filter_written_before, filter_written_since
from shopmill.operators.regression import fit_probability_model
from shopmill.operators.versions import get_latest_profiles
from shopmill.reports.metrics import flag_buyers
from shopmill.sources.datasets import read_history, read_users

HALF_LIFE_DAYS = 45
FEATURES = (
    "visits",
    "carts",
    "purchases",
    "absence",
    "has_profile",
    "membership",
    "credit_card",
)


def _month_start(day: date, month_offset: int) -> date:
    """Return the first day of the previous (-1) or next (1) month relative to `day`."""
    return (day.replace(day=15) + timedelta(days=30 * month_offset)).replace(day=1)


def build_user_features(
    history: DataFrame, users: DataFrame, cutoff: date
) -> DataFrame:
    """Build `FEATURES` and `last_day` for every user who was active before `cutoff`.

    Activity is counted in distinct days, which ignores duplicates and limits the influence of very
    heavy users.
    """
    age_days = F.date_diff(F.lit(cutoff), "day")

    def log_decayed_day_count(condition: Column) -> Column:
        return F.log1p(
            F.sum(
                F.when(condition, F.pow(0.5, age_days / HALF_LIFE_DAYS)).otherwise(0.0)
            )
        )

    profiles = get_latest_profiles(filter_written_before(users, cutoff)).select(
        "user_id", F.lit(True).alias("has_profile"), "membership", "credit_card"
    )
    return (
        filter_written_before(history, cutoff)
        .groupBy("user_id", utc_date(F.col("last_updated")).alias("day"))
        .agg(
            F.bool_or(is_cart()).alias("carted"),
            F.bool_or(is_purchase()).alias("bought"),
        )
        .groupBy("user_id")
        .agg(
            log_decayed_day_count(F.lit(True)).alias("visits"),
            log_decayed_day_count(F.col("carted")).alias("carts"),
            log_decayed_day_count(F.col("bought")).alias("purchases"),
            F.log1p(F.min(age_days)).alias("absence"),
            F.max("day").alias("last_day"),
        )
        .join(profiles, "user_id", "left")
        .fillna(False)
    )


def _with_outcome_labels(
    features: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Add each user's `bought` and `churned` labels for the month starting at `cutoff`."""
    month_history = filter_written_before(
        filter_written_since(history, cutoff), _month_start(cutoff, 1)
    )
    joined = features.join(flag_buyers(month_history), "user_id", "left")
    return joined.withColumn("churned", F.col("bought").isNull()).fillna(
        {"bought": False}
    )


def _predict(
    history: DataFrame,
    users: DataFrame,
    cutoff: date,
    label_col: str,
    is_eligible: Callable[[date], Column],
) -> DataFrame:
    """Return the predicted probability (`chance`) and true label for users eligible at `cutoff`."""
    if cutoff.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {cutoff}")

    def build_dataset(as_of: date) -> DataFrame:
        features = build_user_features(history, users, as_of).where(is_eligible(as_of))
        return _with_outcome_labels(features, history, as_of)

    probability = fit_probability_model(
        build_dataset(_month_start(cutoff, -1)), FEATURES, label_col
    )
    return build_dataset(cutoff).select(
        "user_id", probability.alias("chance"), label_col
    )


def score_propensity(history: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Return each known user's purchase probability and true label for the month from `cutoff`."""
    scored = _predict(history, users, cutoff, "bought", lambda as_of: F.lit(True))
    return scored.withColumnRenamed("chance", "score")


def score_churn(history: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Score churn risk in the month from `cutoff` for account holders active the month before."""

    def is_active_account(as_of: date) -> Column:
        return F.col("has_profile") & (F.col("last_day") >= _month_start(as_of, -1))

    scored = _predict(history, users, cutoff, "churned", is_active_account)
    return scored.withColumnRenamed("chance", "risk")


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Predict next month's purchase probability for every user seen before `cutoff`.

    `bought` is the actual outcome, as far as the history covers it, for evaluating `score`.
    """
    return score_propensity(
        read_history(spark, data_dir), read_users(spark, data_dir), cutoff
    )


def churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Predict next month's inactivity risk for account holders active in the month before `cutoff`.

    `churned` is the actual outcome, as far as the history covers it, for evaluating `risk`.
    """
    return score_churn(
        read_history(spark, data_dir), read_users(spark, data_dir), cutoff
    )
