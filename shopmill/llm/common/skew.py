"""Helpers for sizing partitions and mitigating join skew with salting.

Rows are salted with a hash of the `spread_by` columns, and the other side of the join is replicated
once per salt value that occurs for its key. This spreads hot keys across many tasks without extra
replication for rare keys. Join keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
SALTS = 1024
SALT = "_salt"


def coalesce_by_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to the number of partitions `row_count` narrow rows need, to avoid small files."""
    return rows.coalesce(row_count // ROWS_PER_TASK + 1)


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **figures: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task."""
    salted_df = _with_salt(rows, spread_by)
    agg_df = salted_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in figures.items()),
        F.collect_set(SALT).alias(SALT),
    )
    return salted_df.join(agg_df.withColumn(SALT, F.explode(SALT)), [*keys, SALT]).drop(
        SALT
    )


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join `rows` to `lookup_df` with salting. `lookup_df` must have one row per join key."""
    salted_df = _with_salt(rows, spread_by)
    replicated_df = (
        salted_df.select(*join_keys, SALT).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, SALT], "left").drop(SALT)
