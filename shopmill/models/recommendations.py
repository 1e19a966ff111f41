"""Recommend products based on each user's category affinity and popularity within categories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import TRAINING_END
from shopmill.functions.actions import is_purchase
from shopmill.operators.cleaning import filter_written_before
from shopmill.operators.sequences import with_running_aggregates, log_scale_bucket
from shopmill.operators.versions import get_top_n_per_key
from shopmill.sources.datasets import read_history
from shopmill.sources.scratch import materialize

SHOP_SCOPE = "shop"


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by user count (`audience`) in two scopes (`shelf`): category and shop-wide."""
    category = F.concat_ws(
        ":", F.lit("category"), F.mode("category", deterministic=True)
    )
    scoped_products = (
        interactions.groupBy("product_id")
        .agg(category.alias("category"), F.count("*").alias("audience"))
        .withColumn("shelf", F.explode(F.array("category", F.lit(SHOP_SCOPE))))
        .withColumn("rank", F.lit(1))
    )
    sort_cols = [-F.col("audience"), "product_id"]
    ranked = with_running_aggregates(
        scoped_products,
        ["shelf"],
        log_scale_bucket(sort_cols[0]),
        sort_cols,
        {"rank": F.sum},
    )
    return materialize(ranked)


def recommend_products(
    history: DataFrame, places: int = 10, prior_weight: float = 8.0
) -> DataFrame:
    """Recommend the top `places` products for each user, excluding those already purchased.

    The score is the probability that the user chooses the product's category, multiplied by the
    product's share of that category's interactions. The first factor smooths the user's history
    towards the shop-wide average, with `prior_weight` as the pseudocount in products.

    Within a ranking scope (`shelf`), the score decreases with rank. Limiting each scope's
    candidates to `places` plus the user's purchase count in that scope is therefore still exact.
    """
    interactions = materialize(
        history.where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.bool_or(is_purchase()).alias("bought"),
            F.max("category").alias("category"),
        )
    )
    rankings = _rank_by_popularity(interactions)
    products = rankings.where(F.col("shelf") == SHOP_SCOPE)
    user_scope_counts = materialize(
        interactions.drop("category")
        .join(products.select("product_id", "category"), "product_id")
        .withColumn("shelf", F.explode(F.array("category", F.lit(SHOP_SCOPE))))
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("seen"), F.count_if("bought").alias("owned"))
    )
    scope_totals = rankings.groupBy("shelf").agg(
        F.sum("audience").alias("shelf_audience")
    )
    total_interactions = interactions.agg(F.count("*")).scalar()
    affinity_scale = F.when(
        F.col("shelf") != SHOP_SCOPE, 1 / F.col("shelf_audience")
    ).otherwise(0)
    product_weights = materialize(
        rankings.join(scope_totals, "shelf").select(
            "shelf",
            "rank",
            "product_id",
            (F.col("audience") * prior_weight / total_interactions).alias("base"),
            (F.col("audience") * affinity_scale).alias("gain"),
        )
    )
    scope_candidates = (
        user_scope_counts.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("owned") + places))
        )
        .join(product_weights, ["shelf", "rank"])
        .withColumn("weight", F.col("base") + F.col("gain") * F.col("seen"))
    )
    candidates = (
        scope_candidates.unionByName(
            interactions.where("bought"), allowMissingColumns=True
        )
        # A user's products are spread across partitions, and each emits only its local top N.
        .groupBy("user_id", "product_id")
        .agg(F.max("weight").alias("weight"), F.count("bought").alias("purchases"))
        .where(F.col("purchases") == 0)
    )
    score = F.col("weight") / (F.col("seen") + prior_weight)
    return (
        get_top_n_per_key(
            candidates, ["user_id"], [F.desc("weight"), "product_id"], places
        )
        .join(user_scope_counts.where(F.col("shelf") == SHOP_SCOPE), "user_id")
        .select("user_id", "place", "product_id", score.alias("score"))
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Recommend the top ten unpurchased products for each user, ranked by descending score.

    Only views and purchases before `cutoff` are used for training.
    """
    return recommend_products(
        filter_written_before(read_history(spark, data_dir), cutoff)
    )
