"""Approximate reports using mergeable sketches, which shuffle kilobytes per group, not every ID."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.defaults import RUN_DATE
from shopmill.functions.actions import is_purchase
from shopmill.functions.dates import format_year_month
from shopmill.functions.money import purchase_revenue_cents
from shopmill.operators.cleaning import with_access_date
from shopmill.reports.metrics import PRODUCT_LEVELS, views_per_visitor
from shopmill.sources.datasets import read_facts, read_history
from shopmill.sources.scratch import materialize
from shopmill.sources.warehouse import Warehouse

# HyperLogLog precision. 2^14 registers give about 0.8% relative error; overlaps subtract
# estimates, so they need higher precision.
COUNT_SKETCH_LG_K = 14
OVERLAP_SKETCH_LG_K = 16

# Each input task produces one sketch per group. Pre-merge them into this many buckets so that
# a group's final merge does not have to process a million sketches.
MERGE_BUCKETS = 512


def _lot() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("_lot")


def _build_id_sketches(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lg_k: int = COUNT_SKETCH_LG_K,
) -> DataFrame:
    """Count `records` and build an HLL sketch of the non-null IDs in each of `columns`, per group.

    IDs are hashed first because sketches ignore empty strings.
    """
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns
    }
    sketch_aggs = [F.hll_sketch_agg(hashes[name], lg_k).alias(name) for name in columns]
    merge_aggs = [F.hll_union_agg(name).alias(name) for name in columns]
    return (
        df.groupBy(*keys, _lot())
        .agg(F.count("*").alias("records"), *sketch_aggs)
        .groupBy(*keys)
        .agg(F.sum("records").alias("records"), *merge_aggs)
    )


def estimate_product_traffic(history: DataFrame, run_date: date) -> DataFrame:
    """Compute product statistics with approximate session and visitor counts."""
    product_pages = history.where(F.col("main").isNotNull())
    return (
        _build_id_sketches(product_pages, PRODUCT_LEVELS, ["short_term", "long_term"])
        .select(
            *PRODUCT_LEVELS,
            F.hll_sketch_estimate("short_term").alias("access_cnts"),
            F.hll_sketch_estimate("long_term").alias("access_users"),
            F.col("records").alias("page_views"),
        )
        .withColumns(
            {
                "pv_per_user": views_per_visitor(),
                "stamp": format_year_month(F.lit(run_date)),
            }
        )
    )


def build_daily_visitor_sketches(history: DataFrame) -> DataFrame:
    """Build one bounded-size visitor `sketch` per channel and date."""
    daily = with_access_date(
        _build_id_sketches(history, ["source", "access_day"], ["long_term"])
    )
    return daily.select("source", "access_date", F.col("long_term").alias("sketch"))


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per channel by day, week, month and all time.

    Duplicate sketches do not inflate the counts.
    """
    day = F.col("access_date")
    periods = F.map_from_arrays(
        F.lit(["day", "week", "month", "all"]),
        F.array(day, F.trunc(day, "week"), F.trunc(day, "month"), F.lit(None)),
    )
    return (
        sketches.select(
            "source", "sketch", F.explode(periods).alias("period", "period_start")
        )
        .groupBy("source", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"))
    )


def _estimate_overlap(left: Column, right: Column) -> Column:
    """Build the overlap result row from two structs of `category`, `sketch` and `size`."""
    union_size = F.hll_sketch_estimate(F.hll_union(left["sketch"], right["sketch"]))
    return F.struct(
        F.least(left["category"], right["category"]).alias("category_a"),
        F.greatest(left["category"], right["category"]).alias("category_b"),
        union_size.alias("either_visitors"),
        (left["size"] + right["size"]).alias("sizes"),
    )


def estimate_category_overlap(
    history: DataFrame, block_sketches: int = 16
) -> DataFrame:
    """Estimate visitor union and intersection sizes for each pair of categories.

    Each category has one sketch. Sketches are shuffled in blocks and paired within a row to avoid
    copying them for every pair.
    """
    category_pages = history.where(F.col("category").isNotNull())
    sketches = materialize(
        _build_id_sketches(
            category_pages, ["category"], ["long_term"], OVERLAP_SKETCH_LG_K
        )
    )
    block_id = F.pmod(
        F.xxhash64("category"), F.lit(sketches.count() // block_sketches + 1)
    )
    size = F.hll_sketch_estimate("long_term").alias("size")
    audience = F.struct("category", F.col("long_term").alias("sketch"), size)
    blocks = sketches.groupBy(block_id.alias("block")).agg(
        F.collect_list(audience).alias("own")
    )

    def estimate_pair_overlaps(left: Column) -> Column:
        is_cross_block = F.col("block") != F.col("other_block")
        candidates = F.filter(
            "others",
            lambda right: is_cross_block | (left["category"] < right["category"]),
        )
        return F.transform(candidates, lambda right: _estimate_overlap(left, right))

    union_size = F.col("either_visitors")
    intersection_size = F.least(
        F.greatest(F.col("sizes") - union_size, F.lit(0)), union_size
    )
    return (
        blocks.withColumn("other_block", F.explode(F.sequence(F.lit(0), "block")))
        .join(blocks.toDF("other_block", "others"), "other_block")
        .select(F.inline(F.flatten(F.transform("own", estimate_pair_overlaps))))
        .withColumn("shared_visitors", intersection_size)
        .drop("sizes")
    )


def estimate_order_value_quantiles(
    facts: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 order value per channel, with a rank error of 1/`accuracy`."""
    probabilities = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}
    quantiles = F.percentile_approx("value", list(probabilities.values()), accuracy)
    return (
        facts.where(is_purchase())
        .groupBy("source", "short_term")
        .agg(F.sum(purchase_revenue_cents()).alias("value"))
        .groupBy("source")
        .agg(
            F.count("*").alias("orders"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def estimate_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's frequent values: all with at least `min_share`, and none below half of it.

    A frequent-items sketch has a count error below 3.5 * rows / counters. It is sized to keep the
    share error under a tenth of `min_share`, and the threshold is midway between the two bounds.
    """
    num_candidates = F.lit(round(2 / min_share))
    num_counters = F.lit(round(40 / min_share))

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name), num_counters
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(name), num_counters)
        return F.call_function("approx_top_k_estimate", merged, num_candidates).alias(
            name
        )

    return (
        df.groupBy(_lot())
        .agg(F.count("*").alias("_rows"), *map(build_sketch, columns))
        # Group by a constant: a global aggregate would evaluate the sketch even on empty input.
        .groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("_rows"), *map(estimate_top_k, columns))
        .unpivot("_rows", list(columns), "column_name", "top")
        .select("_rows", "column_name", F.inline("top").alias("value", "records"))
        .where(F.col("value").isNotNull())
        .where(F.col("records") >= F.col("_rows") * min_share * 0.75)
        .drop("_rows")
    )


def approx_product_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return `product_stats` with approximate session and visitor counts, typically within 1%.

    Page views stay exact. No IDs are shuffled, which matters for very large histories.
    """
    return estimate_product_traffic(read_history(spark, data_dir), run_date)


def approx_visitor_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a daily visitor sketch per channel and estimate reach from the stored sketches.

    One row per channel and day, week, month or all time. A visitor counts once in each period.
    """
    sketches = build_daily_visitor_sketches(read_history(spark, data_dir))
    sketch_table = Warehouse(spark, output_dir).save("visitor_sketches", sketches)
    return estimate_reach_from_sketches(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate combined and shared visitor counts for each pair of categories.

    A large overlap suggests a cross-selling opportunity. Error is about 1% of `either_visitors`.
    """
    return estimate_category_overlap(read_history(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order value per channel.

    An order consists of all purchases made in one session through that channel.
    """
    return estimate_order_value_quantiles(read_facts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, IPs, user agents and products that each account for about 1% of rows or more.

    Uses one scan and bounded memory. Includes all values at or above 1% and none below 0.5%.
    """
    columns = ["user_id", "ip", "user_agent", "product_id"]
    return estimate_heavy_hitters(read_history(spark, data_dir), columns)
