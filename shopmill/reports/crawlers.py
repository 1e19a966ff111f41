"""Bot traffic detection by user agent and request rate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.network import inside_crawler_token, names_crawler
from shopmill.operators.sequences import trailing_counts
from shopmill.operators.versions import get_top_n_per_key
from shopmill.sources.datasets import read_dataset, read_facts
from shopmill.sources.scratch import materialize


def compute_traffic_by_agent(documents: DataFrame) -> DataFrame:
    """Aggregate traffic by user agent, evaluating both crawler flags once per agent, not per row."""
    user_agent = F.col("user_agent")
    return documents.groupBy(user_agent).agg(
        names_crawler(user_agent).alias("contains_token"),
        inside_crawler_token(user_agent).alias("inside_token"),
        F.count_distinct("doc_id").alias("documents"),
        F.count_distinct("long_term").alias("visitors"),
    )


def compute_daily_crawler_traffic(documents: DataFrame) -> DataFrame:
    """Compute daily counts of all records and of crawler records, sessions and IP addresses."""
    is_crawler = F.col("crawls")
    return (
        documents.withColumn("crawls", names_crawler(F.col("user_agent")))
        .groupBy("access_day")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_crawler).alias("crawler_records"),
            F.count_distinct(F.when(is_crawler, F.col("short_term"))).alias(
                "crawler_sessions"
            ),
            F.count_distinct(F.when(is_crawler, F.col("ip"))).alias(
                "crawler_addresses"
            ),
        )
        .withColumn("crawler_share", F.col("crawler_records") / F.col("records"))
    )


def find_bursts(
    facts_df: DataFrame,
    window_duration: timedelta = timedelta(seconds=60),
    min_records: int = 10,
) -> DataFrame:
    """Return IPs with at least `min_records` records in a sliding window, with their first peak."""
    requests_df = materialize(
        facts_df.dropna(subset="ip").select("ip", "last_updated", "long_term")
    )
    bursts_df = (
        trailing_counts(requests_df, ["ip"], "last_updated", window_duration)
        .where(F.col("recent") >= min_records)
        .select(
            "ip",
            F.col("recent").alias("peak_records"),
            F.col("last_updated").alias("peak_at"),
        )
    )
    peaks_df = get_top_n_per_key(
        bursts_df, ["ip"], [F.desc("peak_records"), "peak_at"], 1
    ).drop("place")
    totals_df = requests_df.groupBy("ip").agg(
        F.count("*").alias("records"), F.count_distinct("long_term").alias("visitors")
    )
    return peaks_df.join(totals_df, "ip")


def flag_crawler_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and visitor counts per user agent, for reviewing the crawler tokens.

    `contains_token` flags a self-identified crawler. `inside_token` checks the reverse, whether a
    token contains the user agent, so it also matches short and empty user agents.
    """
    return compute_traffic_by_agent(read_dataset(spark, data_dir, "transaction_docs"))


def crawler_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume and share of traffic from self-identified crawlers.

    All raw rows are counted, so the result reflects the ingestion load caused by crawlers.
    """
    return compute_daily_crawler_traffic(
        read_dataset(spark, data_dir, "transaction_docs")
    )


def burst_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with ten or more records in 60 seconds, which suggests bot traffic.

    Returns one row per address with its peak record count, when it was first reached, and totals.
    """
    return find_bursts(read_facts(spark, data_dir))
