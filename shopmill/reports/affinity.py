"""Product affinity reports based on views and purchases."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase, is_view
from shopmill.operators.cooccurrence import (
    count_cooccurrences,
    find_frequent_itemsets,
    count_groups_per_item,
)
from shopmill.operators.graphs import pagerank
from shopmill.operators.sequences import with_lag_and_lead
from shopmill.operators.versions import get_top_n_per_key
from shopmill.reports.sessions import ROW_ORDER
from shopmill.sources.datasets import read_facts, read_history
from shopmill.sources.scratch import materialize


def _get_distinct_products_by(transactions_df: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct non-null pairs of `group_col` and product ID."""
    pairs_df = transactions_df.select(
        F.col(group_col).alias("group"), F.col("product_id").alias("item")
    )
    return materialize(pairs_df.dropna().distinct())


def find_related_products(
    history_df: DataFrame, places: int = 5, min_shared_sessions: int = 2
) -> DataFrame:
    """Return each product's top `places` co-viewed products by shared sessions, with their lift."""
    views_df = _get_distinct_products_by(history_df.where(is_view()), "short_term")
    products_df = count_groups_per_item(views_df).where(
        F.col("groups") >= min_shared_sessions
    )
    pairs_df = count_cooccurrences(
        views_df, products_df.withColumn("least", F.lit(min_shared_sessions))
    )
    session_count = views_df.agg(F.count_distinct("group")).scalar()
    lift = (
        F.col("shared") / F.col("item_groups") * session_count / F.col("partner_groups")
    )
    return get_top_n_per_key(
        pairs_df, ["item"], [F.desc("shared"), "partner"], places
    ).select(
        F.col("item").alias("product_id"),
        "place",
        F.col("partner").alias("related_id"),
        F.col("shared").alias("shared_sessions"),
        lift.alias("lift"),
    )


def find_similar_products(
    history_df: DataFrame, min_similarity: float = 0.15, min_visitors: int = 5
) -> DataFrame:
    """Return all product pairs whose visitor sets have Jaccard similarity >= `min_similarity`.

    The union is at least as large as either visitor set, which gives a minimum overlap for each
    product. This allows prefix filtering: a product's most active visitors are excluded from
    candidate generation and looked up only for pairs that could still reach the threshold.
    """
    visits_df = _get_distinct_products_by(history_df, "long_term")
    visitor_count = F.col("groups")
    min_overlap = F.greatest(
        visitor_count * min_similarity,
        (visitor_count + min_visitors) * min_similarity / (1 + min_similarity),
    )
    products_df = count_groups_per_item(visits_df).where(visitor_count >= min_visitors)
    thresholds_df = products_df.withColumn("least", F.ceil(F.round(min_overlap, 3)))
    union_size = F.col("item_groups") + F.col("partner_groups") - F.col("shared")
    return (
        count_cooccurrences(visits_df, thresholds_df, least_similarity=min_similarity)
        .select(
            F.col("item").alias("product_a"),
            F.col("partner").alias("product_b"),
            F.col("shared").alias("shared_visitors"),
            (F.col("shared") / union_size).alias("similarity"),
        )
        .where(F.col("product_a") < F.col("product_b"))
    )


def find_frequent_bundles(
    history_df: DataFrame, least_support: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Return all itemsets purchased in at least two sessions with support >= `least_support`."""
    purchases_df = _get_distinct_products_by(
        history_df.where(is_purchase()), "short_term"
    )
    basket_count = purchases_df.select("group").distinct().count()
    return find_frequent_itemsets(
        purchases_df, max(2, math.ceil(least_support * basket_count))
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("groups").alias("baskets"),
        (F.col("groups") / basket_count).alias("support"),
    )


def compute_product_pagerank(facts_df: DataFrame) -> DataFrame:
    """Compute product PageRank from transitions between consecutive views in a session."""
    views_df = facts_df.where(is_view() & F.col("product_id").isNotNull())
    src_product = F.nullif("previous", "product_id")
    transitions_df = materialize(
        with_lag_and_lead(views_df, ["short_term"], ROW_ORDER, "product_id")
        .groupBy(src_product.alias("src"), F.col("product_id").alias("dst"))
        .agg(F.count(src_product).alias("weight"))
    )
    products_df = transitions_df.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    ranked_df = pagerank(products_df, transitions_df.where(F.col("src").isNotNull()))
    return ranked_df.select(F.col("node").alias("product_id"), "score", "moves_in")


def viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-viewed products, for related-product recommendations.

    A pair must share at least two sessions. `lift` is the ratio of observed co-occurrence to that
    expected by chance.
    """
    return find_related_products(read_history(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely substitutes: product pairs with a visitor Jaccard similarity of 15% or more.

    Each product needs at least five visitors. Counts are exact, and no qualifying pair is missed.
    """
    return find_similar_products(read_history(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate bundles: itemsets of any size frequently purchased in the same session.

    An itemset must appear in at least two baskets and at least 0.05% of all baskets. `products`
    holds its comma-separated product IDs.
    """
    return find_frequent_bundles(read_history(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each viewed product in the product-to-product navigation graph.

    Scores sum to 1. A high score means that navigation frequently leads to the product.
    """
    return compute_product_pagerank(read_facts(spark, data_dir))
