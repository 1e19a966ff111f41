"""Predicates on a transaction's action. Matching is exact: `Purchase` is not a purchase."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_view() -> Column:
    """Return whether the row is a page view."""
    return F.col("action").eqNullSafe("view")


def is_cart() -> Column:
    """Return whether the row is an add-to-cart event."""
    return F.col("action").eqNullSafe("add_cart")


def is_purchase() -> Column:
    """Return whether the row is a purchase line item."""
    return F.col("action").eqNullSafe("purchase")
