"""Segment users by their visit, browsing and purchase activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase
from shopmill.parallel import run_in_parallel
from shopmill.sources.datasets import read_history
from shopmill.sources.scratch import materialize

FEATURES = ("sessions", "products", "orders")


def _fit_centroids(users: DataFrame, n_segments: int, n_init: int) -> list[list[float]]:
    """Return the centroids from the best of `n_init` k-means runs, least active first.

    Users with identical counts are collapsed into one weighted point, so iteration cost does not
    depend on the number of users. Runs with no empty clusters are preferred.
    """
    spark = users.sparkSession
    log_features = F.array(*[F.log1p(name) for name in FEATURES])
    points = materialize(users.groupBy(*FEATURES).count().orderBy(*FEATURES))
    if (
        len(first_points := points.select(log_features).take(n_segments + 1))
        <= n_segments
    ):
        return sorted((centroid for (centroid,) in first_points), key=sum) or [
            [0.0] * len(FEATURES)
        ]
    points = points.withColumn("features", array_to_vector(log_features))

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        kmeans = KMeans(
            k=n_segments, seed=seed, weightCol="count", initMode="random", maxIter=40
        )
        model = kmeans.fit(points)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            -n_nonempty,
            model.summary.trainingCost,
            [c.tolist() for c in model.clusterCenters()],
        )

    *_, centroids = min(
        run_in_parallel(spark, [partial(fit_kmeans, seed) for seed in range(n_init)])
    )
    return sorted(centroids, key=sum)


def segment_users(
    history: DataFrame, n_segments: int = 5, n_init: int = 4
) -> DataFrame:
    """Return each user's activity counts and `segment`, clustered on log1p-transformed counts."""
    users = materialize(
        history.withColumn("bought", is_purchase())
        .groupBy("user_id")
        .agg(
            F.count_distinct("short_term").alias("sessions"),
            F.count_distinct("product_id").alias("products"),
            F.expr("count(DISTINCT short_term) FILTER (WHERE bought)").alias("orders"),
        )
    )
    distances = [
        F.struct(
            sum(
                (F.log1p(name) - coord) ** 2 for name, coord in zip(FEATURES, centroid)
            ).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(_fit_centroids(users, n_segments, n_init))
    ]
    return users.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's sessions, products and orders, and assign one of five segments.

    Segments are numbered from least active (0) to most active (4).
    """
    return segment_users(read_history(spark, data_dir))
