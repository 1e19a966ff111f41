"""Estimate the effect of discounts on the add-to-cart probability of viewed products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.actions import is_cart, is_view
from shopmill.operators.regression import fit_logistic_by_group
from shopmill.reports.sessions import build_row_order_struct
from shopmill.sources.datasets import read_facts
from shopmill.sources.scratch import materialize

# Carted and uncarted discount ranges must overlap by more than this, or the fitted slope diverges.
MIN_OVERLAP = 0.001


def _count_carts_by_discount(facts: DataFrame) -> DataFrame:
    """Count views and cart conversions by category and discount `x`.

    Only the first validly priced view of each product in a session is counted.
    """
    original_price = F.col("original_price")
    special_price = F.col("special_price")
    has_valid_price = (original_price > 0) & special_price.between(0, original_price)
    is_valid_view = is_view() & F.col("category").isNotNull() & has_valid_price
    return (
        facts.where(F.col("product_id").isNotNull() & (is_valid_view | is_cart()))
        .withColumn("x", 1 - F.try_divide(special_price, original_price))
        .groupBy("short_term", "product_id")
        .agg(
            F.min(F.when(is_view(), build_row_order_struct("category", "x"))).alias(
                "view"
            ),
            F.bool_or(is_cart()).alias("carted"),
        )
        .where(F.col("view").isNotNull())
        .groupBy("view.category", "view.x")
        .agg(F.count("*").alias("trials"), F.count_if("carted").alias("successes"))
    )


def fit_discount_response(facts: DataFrame) -> DataFrame:
    """Fit a logistic regression of add-to-cart on discount per category; null if no fit exists."""
    cart_counts = materialize(_count_carts_by_discount(facts))
    carted_discount = F.when(F.col("successes") > 0, F.col("x"))
    uncarted_discount = F.when(F.col("successes") < F.col("trials"), F.col("x"))
    category_stats = cart_counts.groupBy("category").agg(
        F.sum("trials").alias("trials"),
        F.sum("successes").alias("successes"),
        (
            (F.max(carted_discount) - F.min(uncarted_discount) > MIN_OVERLAP)
            & (F.max(uncarted_discount) - F.min(carted_discount) > MIN_OVERLAP)
        ).alias("overlaps"),
    )
    coefficients = fit_logistic_by_group(
        cart_counts, category_stats.where("overlaps"), "category"
    )
    return category_stats.join(coefficients, "category", "left").select(
        "category",
        F.col("trials").alias("observations"),
        F.col("successes").alias("carted"),
        "intercept",
        "slope",
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-category logistic regression of add-to-cart on the viewed product's discount.

    The discount ranges from 0 to 1, so a `slope` of 2 means that ten more percentage points off
    raises the odds by about 20%. Both coefficients are null where no finite fit exists.
    """
    return fit_discount_response(read_facts(spark, data_dir))
