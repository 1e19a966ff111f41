"""Detect crawlers that spoof browser user agents by behavioural similarity to declared crawlers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import TRAINING_END
from shopmill.functions.actions import is_cart, is_purchase, is_view
from shopmill.functions.dates import start_of_day, time_bucket
from shopmill.functions.network import names_crawler
from shopmill.operators.regression import fit_probability_model
from shopmill.sources.datasets import read_facts
from shopmill.sources.scratch import materialize

FEATURES = ("length", "pace", "density", "peak", "view_share", "shops")


def build_session_features(facts: DataFrame) -> DataFrame:
    """Build each session's label and `FEATURES`. Features use only timestamps and actions.

    Request rate is measured within active minutes, which excludes idle time and avoids sorting
    each session.
    """
    event_time = F.col("last_updated")
    total_records = F.sum("records")
    minute_stats = facts.groupBy(
        "short_term", time_bucket(event_time, timedelta(minutes=1))
    ).agg(
        F.count("*").alias("records"),
        F.count_if(is_view()).alias("views"),
        F.bool_or(is_cart() | is_purchase()).alias("shops"),
        F.bool_or(names_crawler(F.col("user_agent"))).alias("declared"),
        F.min(event_time).alias("started_at"),
        (F.unix_seconds(F.max(event_time)) - F.unix_seconds(F.min(event_time))).alias(
            "seconds"
        ),
    )
    mean_gap_seconds = F.try_divide(F.sum("seconds"), total_records - F.count("*"))
    return minute_stats.groupBy("short_term").agg(
        total_records.alias("records"),
        F.bool_or("declared").alias("declared"),
        F.min("started_at").alias("started_at"),
        F.log(total_records).alias("length"),
        F.log1p(F.coalesce(mean_gap_seconds, F.lit(60))).alias("pace"),
        F.log(total_records / F.count("*")).alias("density"),
        F.log1p(F.max("views")).alias("peak"),
        (F.sum("views") / total_records).alias("view_share"),
        F.bool_or("shops").alias("shops"),
    )


def score_sessions(facts: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions that started before `cutoff` and score the remaining sessions."""
    sessions = materialize(build_session_features(facts))
    is_training = F.col("started_at") < start_of_day(cutoff)
    score = fit_probability_model(
        sessions.where(is_training), FEATURES, "declared"
    ).alias("score")
    return sessions.where(~is_training).select(
        "short_term", "records", "declared", score
    )


def crawler_session_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Return a crawler score from 0 to 1 for each session starting on or after `cutoff`.

    A high `score` on a session that is not `declared` suggests a crawler with a spoofed user agent.
    """
    return score_sessions(read_facts(spark, data_dir), cutoff)
