"""Streaming marketing metrics: daily traffic, conversion, revenue and trending products."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopmill.functions.actions import is_purchase, is_view
from shopmill.functions.dates import utc_date
from shopmill.functions.money import cents, parse_price
from shopmill.functions.text import is_non_empty, to_integer
from shopmill.operators.cleaning import drop_listed_ips
from shopmill.operators.documents import lift_fields
from shopmill.operators.versions import get_latest_records, get_top_n_per_key
from shopmill.schemas import load_schema
from shopmill.sources.datasets import read_profiles
from shopmill.sources.merging import KeyedTable, fold_into
from shopmill.sources.scratch import materialize
from shopmill.sources.table import CommitMarker, Table
from shopmill.sources.warehouse import Warehouse
from shopmill.streaming.runner import for_each_batch, replay_dataset
from shopmill.streaming.state import for_each_deduplicated_batch

REVENUE_METRICS = ("purchases", "unpriced", "revenue_cents")


def get_traffic_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_daily_traffic`."""
    return warehouse.table("live_view_stats", load_schema("view_stats"))


def get_conversion_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_country_conversion`."""
    return warehouse.table("live_conversion_stats", load_schema("conversion_stats"))


def get_revenue_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_daily_revenue`."""
    schema = (
        "access_day string, purchases bigint, unpriced bigint, revenue_cents bigint"
    )
    return warehouse.table("live_revenue", schema)


def get_trending_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_trending_products`, partitioned by window start day."""
    schema = "window_start timestamp, place int, product_id string, visitors bigint, day date"
    return warehouse.table("live_trending", schema, "day")


def keep_daily_traffic(documents: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain exact daily visitor, session and page view counts, ignoring duplicate deliveries.

    All three are distinct counts, so each is incremented by the IDs not yet seen for that day.
    """
    id_by_metric = {
        "access_users": F.col("long_term"),
        "access_cnts": F.col("short_term"),
        "page_views": F.concat_ws("@", "doc_id", F.unix_micros("last_updated")),
    }
    metric_ids_df = (
        drop_listed_ips(documents)
        .where(F.col("last_updated").isNotNull() & is_non_empty(F.col("access_day")))
        .withColumns({"stamp": F.col("access_day"), **id_by_metric})
        .unpivot("stamp", list(id_by_metric), "figure", "id")
        .where(is_non_empty(F.col("id")))
    )
    traffic_table = get_traffic_table(warehouse)
    increments = [
        F.count_if(F.col("figure") == metric).alias(metric) for metric in id_by_metric
    ]
    views_per_user = F.try_divide(F.sum("page_views"), F.sum("access_users"))
    aggregates = dict.fromkeys(id_by_metric, F.sum) | {
        "pv_per_user": lambda _: views_per_user
    }

    def process_batch(new_df: DataFrame, marker: CommitMarker) -> None:
        fold_into(
            traffic_table, new_df.groupBy("stamp").agg(*increments), aggregates, marker
        )

    state_table = warehouse.table("live_view_stats_seen", metric_ids_df.schema, "stamp")
    return for_each_deduplicated_batch(
        metric_ids_df, state_table, warehouse, "live_view_stats", process_batch
    )


def keep_country_conversion(
    documents: DataFrame, warehouse: Warehouse, profiles: DataFrame
) -> DataStreamWriter:
    """Maintain distinct user and buyer counts by country. `profiles` must be unique by user."""
    countries = materialize(profiles.select("user_id", "country"))
    roles = F.array_compact(F.array(F.lit("user"), F.when(is_purchase(), "buyer")))
    user_roles_df = documents.where(is_non_empty(F.col("user_id"))).select(
        "user_id", F.explode(roles).alias("role")
    )
    conversion_table = get_conversion_table(warehouse)
    role_by_metric = {"total_access_cnts": "user", "total_purchase": "buyer"}
    increments = [
        F.count_if(F.col("role") == role).alias(name)
        for name, role in role_by_metric.items()
    ]

    def process_batch(new_df: DataFrame, marker: CommitMarker) -> None:
        counts_df = (
            new_df.join(countries, "user_id", "left")
            .groupBy("country")
            .agg(*increments)
        )
        fold_into(
            conversion_table, counts_df, dict.fromkeys(role_by_metric, F.sum), marker
        )

    state_table = warehouse.table(
        "live_conversion_stats_seen", user_roles_df.schema, "user_id", bucketed=True
    )
    return for_each_deduplicated_batch(
        user_roles_df, state_table, warehouse, "live_conversion_stats", process_batch
    )


def _compute_revenue_contributions(documents: DataFrame) -> DataFrame:
    """Compute each document version's contribution to daily revenue (zero for non-purchases)."""
    price = cents(parse_price(F.col("special_price")))
    amount = F.col("worth")
    return (
        documents.where(F.col("last_updated").isNotNull())
        .withColumn("details", F.when(is_purchase(), F.col("details")))
        .transform(lift_fields, "details", ["special_price", "quantity"])
        .withColumn("worth", price * to_integer(F.col("quantity")))
        .select(
            "doc_id",
            "last_updated",
            "access_day",
            is_purchase().cast("bigint").alias("purchases"),
            (is_purchase() & amount.isNull()).cast("bigint").alias("unpriced"),
            F.coalesce(amount, F.lit(0)).alias("revenue_cents"),
        )
    )


def _compute_revenue_deltas(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return deltas that add the newer versions in `latest_df` and retract those they supersede."""

    def build_delta(alias: str, sign: int) -> Column:
        metrics = [
            (F.col(f"{alias}.{name}") * sign).alias(name) for name in REVENUE_METRICS
        ]
        return F.struct(f"{alias}.access_day", *metrics)

    old_timestamp = F.col("old.last_updated")
    return (
        latest_df.alias("new")
        .join(get_latest_records(existing_df).alias("old"), "doc_id", "left")
        .where(old_timestamp.isNull() | (F.col("new.last_updated") > old_timestamp))
        .select(F.inline(F.array(build_delta("new", 1), build_delta("old", -1))))
    )


def keep_daily_revenue(documents: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily revenue, retracting a document's previous contribution when it is updated.

    Previous contributions are looked up in a bucketed, append-only ledger.
    """
    contributions = _compute_revenue_contributions(documents)
    ledger = warehouse.table(
        "live_revenue_ledger", contributions.schema, "doc_id", bucketed=True
    )
    revenue_table = get_revenue_table(warehouse)
    aggregates = dict.fromkeys(REVENUE_METRICS, F.sum)

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        latest_df = get_latest_records(batch_df)
        deltas_df = _compute_revenue_deltas(
            KeyedTable(ledger, "doc_id").stored(batch_df), latest_df
        )
        fold_into(
            revenue_table, deltas_df, aggregates, marker, keep=F.col("purchases") > 0
        )
        ledger.append(latest_df, marker)

    return for_each_batch(contributions, warehouse, "live_revenue", process_batch)


def keep_trending_products(
    documents: DataFrame,
    warehouse: Warehouse,
    length: str = "6 hours",
    slide: str = "2 hours",
    places: int = 5,
) -> DataStreamWriter:
    """Maintain the top `places` products in each sliding window, ranked by distinct viewers.

    Each micro-batch adds its new viewers to the stored counts and reranks only affected windows.
    """
    window_start = F.window("last_updated", length, slide)["start"].alias(
        "window_start"
    )
    views = (
        lift_fields(documents.where(is_view()), "details", ["product_id"])
        .dropna(subset=["last_updated", "long_term", "product_id"])
        .select(window_start, "product_id", "long_term")
        .withColumn("day", utc_date(F.col("window_start")))
    )
    trending_table = get_trending_table(warehouse)
    group_keys = ["day", "window_start", "product_id"]
    schema = "day date, window_start timestamp, product_id string, count bigint"
    counts_table = warehouse.table("live_trending_counts", schema, "day")

    def process_batch(new_df: DataFrame, marker: CommitMarker) -> None:
        counts_table.append(new_df.groupBy(group_keys).count(), marker)
        days = trending_table.partitions_of(new_df)
        windows = new_df.select("window_start").distinct()
        totals_df = (
            counts_table.read(days)
            .join(windows, "window_start", "left_semi")
            .groupBy(group_keys)
            .agg(F.sum("count").alias("visitors"))
        )
        top_products_df = get_top_n_per_key(
            totals_df, ["window_start"], [F.desc("visitors"), "product_id"], places
        )
        unaffected_df = trending_table.read(days).join(
            windows, "window_start", "left_anti"
        )
        trending_table.replace(unaffected_df.unionByName(top_products_df), days, marker)

    state_table = warehouse.table("live_trending_seen", views.schema, "day")
    return for_each_deduplicated_batch(
        views, state_table, warehouse, "live_trending", process_batch
    )


def stream_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions through `keep_daily_traffic` and return its table.

    One row per day with exact visitor, session and view counts. Each version is counted once.
    """
    return get_traffic_table(replay_dataset(spark, data_dir, keep_daily_traffic)).read()


def stream_conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions through `keep_country_conversion` and return its table.

    One row per country. Each user is counted once, under the country in their latest profile.
    """
    job = partial(keep_country_conversion, profiles=read_profiles(spark, data_dir))
    return get_conversion_table(replay_dataset(spark, data_dir, job)).read()


def stream_revenue_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions through `keep_daily_revenue` and return its table.

    One row per day with purchases, using the latest version of each purchase. `unpriced` counts
    purchases whose price or quantity is missing or cannot be parsed.
    """
    return get_revenue_table(replay_dataset(spark, data_dir, keep_daily_revenue)).read()


def stream_trending_products(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Replay the raw transactions through `keep_trending_products` and return the top products.

    Six-hour windows slide every two hours. Each lists its top `places` products by distinct viewers.
    """
    job = partial(keep_trending_products, places=places)
    return get_trending_table(replay_dataset(spark, data_dir, job)).read().drop("day")
