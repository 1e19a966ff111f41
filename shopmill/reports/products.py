"""Product sales reports: categories, bestsellers, discounts and price mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.functions.actions import is_cart, is_purchase, is_view
from shopmill.functions.dates import month_index, format_year_month
from shopmill.functions.money import cents, purchase_revenue_cents
from shopmill.operators.cleaning import with_access_date
from shopmill.operators.sequences import (
    with_running_aggregates,
    join_as_of,
    log_scale_bucket,
)
from shopmill.operators.versions import get_top_n_per_key
from shopmill.reports.metrics import PRODUCT_LEVELS
from shopmill.sources.datasets import read_dataset, read_facts, read_profiles
from shopmill.sources.scratch import materialize

HIERARCHY_DEPTHS = range(len(PRODUCT_LEVELS) + 1)


def _flag_first_occurrences(visits: DataFrame) -> DataFrame:
    """Sum `rows` and `worth` by session or visitor `id` and product type; flag first occurrences.

    `first_<depth>` is true for one row per ID in each group at that depth. Counting flagged rows
    gives a distinct count without any task holding a group's IDs in memory.
    """
    id_window = Window.partitionBy("kind", "id").orderBy(*PRODUCT_LEVELS)

    def is_first(depth: int) -> Column:
        group_key = F.struct("kind", *PRODUCT_LEVELS[:depth])
        return F.col("id").isNotNull() & ~group_key.eqNullSafe(
            F.lag(group_key).over(id_window)
        )

    id_columns = ["short_term", "long_term"]
    return (
        visits.unpivot([*PRODUCT_LEVELS, "rows", "worth"], id_columns, "kind", "id")
        .groupBy("kind", "id", *PRODUCT_LEVELS)
        .agg(F.sum("rows").alias("rows"), F.sum("worth").alias("worth"))
        .withColumns({f"first_{depth}": is_first(depth) for depth in HIERARCHY_DEPTHS})
    )


def roll_up_hierarchy(facts: DataFrame) -> DataFrame:
    """Roll up traffic and revenue to every `depth` of the hierarchy, with exact distinct counts."""
    depth = sum(1 - F.grouping(level) for level in PRODUCT_LEVELS)
    is_session = F.col("kind") == "short_term"

    def count_distinct_ids(condition: Column) -> Column:
        return F.array(
            [F.count_if(condition & F.col(f"first_{i}")) for i in HIERARCHY_DEPTHS]
        )[depth]

    metrics = {
        "access_cnts": count_distinct_ids(is_session),
        "access_users": count_distinct_ids(~is_session),
        "page_views": F.sum(F.when(is_session, F.col("rows"))),
        "revenue_cents": F.sum(F.when(is_session, F.col("worth"))),
    }
    # Spark's rollup returns no rows on empty input, so a placeholder row guarantees a grand total.
    placeholder = facts.sparkSession.sql(
        "SELECT 'short_term' AS kind, 0 AS rows, 0 AS worth"
    )
    return (
        facts.where(F.col("main").isNotNull())
        # Pre-aggregate, since the rollup and its distinct counts multiply the input rows.
        .groupBy(*PRODUCT_LEVELS, "short_term", "long_term")
        .agg(F.count("*").alias("rows"), F.sum(purchase_revenue_cents()).alias("worth"))
        .transform(_flag_first_occurrences)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*PRODUCT_LEVELS)
        .agg(
            depth.alias("depth"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .where((F.col("depth") == 0) | F.col("main").isNotNull())
        .select("depth", *PRODUCT_LEVELS, *metrics)
    )


def compute_category_trends(facts: DataFrame) -> DataFrame:
    """Compute each category's monthly traffic, share of views and month-over-month growth."""
    month = F.col("month")
    month_total = F.sum("page_views").over(Window.partitionBy(month))
    prev_month_window = (
        Window.partitionBy("main", "category")
        .orderBy(month_index(month))
        .rangeBetween(-1, -1)
    )
    return (
        with_access_date(facts.where(F.col("main").isNotNull()))
        .groupBy(F.trunc("access_date", "month").alias("month"), "main", "category")
        .agg(
            F.count("*").alias("page_views"),
            F.count_distinct("long_term").alias("access_users"),
        )
        .select(
            format_year_month(month).alias("stamp"),
            "main",
            "category",
            "page_views",
            "access_users",
            (F.col("page_views") / month_total).alias("share"),
            F.coalesce(F.sum("page_views").over(prev_month_window), F.lit(0)).alias(
                "previous_views"
            ),
        )
        .withColumn("growth_ratio", F.try_divide("page_views", "previous_views"))
    )


def rank_products_by_country(
    facts: DataFrame, profiles: DataFrame, places: int = 10
) -> DataFrame:
    """Rank each country's top products by revenue; buyers without a profile have a null country."""
    sales = (
        facts.where(is_purchase() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.sum(purchase_revenue_cents()).alias("worth"))
        .join(profiles.select("user_id", "country"), "user_id", "left")
        .groupBy("country", "product_id")
        .agg(F.sum("worth").alias("revenue_cents"), F.count("*").alias("buyers"))
    )
    top_products = get_top_n_per_key(
        sales, ["country"], [F.desc("revenue_cents"), "product_id"], places
    )
    return top_products.select(
        "country", "place", "product_id", "revenue_cents", "buyers"
    )


def assign_abc_classes(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify products by revenue: A (first 80%), B (next 15%), C (the rest) or D (no revenue)."""
    revenue = F.col("revenue_cents")
    products = materialize(
        facts.where(is_purchase())
        .select(
            "product_id",
            F.lit(False).alias("listed"),
            purchase_revenue_cents().alias("worth"),
        )
        .union(catalog.select("product_id", F.lit(True), F.lit(0)))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.bool_or("listed").alias("listed"), F.sum("worth").alias("revenue_cents"))
        .withColumn("earns", revenue > 0)
    )
    products_with_revenue = products.where("earns").withColumn("so_far", revenue)
    total_revenue = products_with_revenue.agg(F.sum(revenue)).scalar()
    preceding_revenue_x100 = (F.col("so_far") - revenue).cast("decimal(19,0)") * 100
    ranked = with_running_aggregates(
        products_with_revenue,
        ["earns"],
        log_scale_bucket(-revenue),
        [-revenue, "product_id"],
        {"so_far": F.sum},
    )
    return (
        ranked.withColumn("total", total_revenue.cast("decimal(19,0)"))
        .withColumn("cumulative_share", F.col("so_far") / F.col("total").cast("double"))
        .withColumn(
            "abc_class",
            F.when(preceding_revenue_x100 < F.col("total") * 80, "A")
            .when(preceding_revenue_x100 < F.col("total") * 95, "B")
            .otherwise("C"),
        )
        .unionByName(
            products.where(~F.col("earns")).withColumn("abc_class", F.lit("D")),
            allowMissingColumns=True,
        )
        .drop("earns", "so_far", "total")
    )


def compare_discount_bands(facts: DataFrame) -> DataFrame:
    """Aggregate actions and revenue by discount band, in 10% increments.

    The band is null if the two prices do not give a discount between 0 and 100%.
    """
    original = F.col("original")
    special = F.col("special")
    is_valid_discount = (original > 0) & special.between(0, original)
    band = F.when(
        is_valid_discount,
        F.call_function("div", (original - special) * 10, original) * 10,
    )
    discount_cents = F.when(is_purchase(), (original - special) * F.col("quantity"))
    return (
        facts.where(F.col("main").isNotNull())
        .withColumn("original", cents(F.col("original_price")))
        .withColumn("special", cents(F.col("special_price")))
        .groupBy("main", band.cast("int").alias("discount_band"))
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_cart()).alias("carts"),
            F.count_if(is_purchase()).alias("purchases"),
            F.sum(purchase_revenue_cents()).alias("revenue_cents"),
            F.coalesce(F.sum(discount_cents), F.lit(0)).alias("discount_cents"),
        )
    )


def find_price_mismatches(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find purchases whose charged price differs from the catalog price at purchase time."""
    price = cents(F.col("special_price"))
    purchases = (
        facts.where(is_purchase())
        .dropna(subset=["product_id", "special_price"])
        .select("doc_id", "product_id", "last_updated", price.alias("charged_cents"))
    )
    listings = catalog.select(
        "product_id", "last_updated", "doc_id", price.alias("catalog_cents")
    )
    charged_price = F.col("charged_cents")
    catalog_price = F.col("match.catalog_cents")
    finding = (
        F.when(F.col("match").isNull(), "unlisted")
        .when(catalog_price.isNull(), "unpriced")
        .when(charged_price > catalog_price, "overcharged")
        .when(charged_price < catalog_price, "undercharged")
    )
    return (
        join_as_of(purchases, listings, ["product_id"])
        .withColumnRenamed("last_updated", "purchased_at")
        .select(
            "doc_id",
            "product_id",
            "purchased_at",
            charged_price,
            catalog_price,
            finding.alias("finding"),
        )
        .where(F.col("finding").isNotNull())
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, visitors, views and revenue overall and at each product hierarchy level.

    `depth` ranges from 0 (grand total) to 3 (product type). Session and visitor counts are
    non-additive: subtotals count each ID once, so they can be less than the sum of their children.
    """
    return roll_up_hierarchy(read_facts(spark, data_dir))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly views and visitors, with its `share` of that month's views.

    `growth_ratio` divides views by the previous calendar month's, and is null if those are zero.
    """
    return compute_category_trends(read_facts(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each country, with buyer counts.

    Purchases are attributed to the country in the buyer's latest profile, or null if there is none.
    """
    return rank_products_by_country(
        read_facts(spark, data_dir), read_profiles(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC class of every sold or listed product, for inventory prioritization.

    In descending revenue order, class A covers the first 80% of revenue, B the next 15% and C the
    rest. Products with no revenue are class D.
    """
    catalog = read_dataset(spark, data_dir, "product_docs")
    return assign_abc_classes(read_facts(spark, data_dir), catalog)


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, carts, purchases and revenue by main group and 10% discount band.

    `discount_cents` is the total discount on purchases relative to list price.
    """
    return compare_discount_bands(read_facts(spark, data_dir))


def catalog_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose price differs from the catalog version in effect at purchase time.

    `finding` is `overcharged` or `undercharged`, or `unlisted` or `unpriced` if the catalog had
    no price to compare against.
    """
    catalog = read_dataset(spark, data_dir, "product_docs")
    return find_price_mismatches(read_facts(spark, data_dir), catalog)
