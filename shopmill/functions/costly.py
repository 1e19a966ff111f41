"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator to block predicate pushdown.

    Spark inlines a column's expression into every filter that references it and pushes those
    filters below aggregates, where there are more rows. It cannot push them past the generator.
    """
    return F.explode(F.array(expr))
