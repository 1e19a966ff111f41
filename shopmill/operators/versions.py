"""Deduplicate records by version and select the top N rows per key.

Spark plans a `row_number` filter as a group limit on both sides of the shuffle. Each map task
emits only its local top rows, so even a record with a billion duplicates shuffles just one row
per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= n)


def get_earliest_records(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, ordered by the `version` columns."""
    return get_top_n_per_key(
        rows, keys, [F.asc_nulls_last(name) for name in version], 1
    ).drop("place")


def latest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by the `version` columns."""
    return get_top_n_per_key(rows, keys, [F.desc(name) for name in version], 1).drop(
        "place"
    )


def get_latest_records(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id`, keeping the latest version."""
    return latest(documents, ["doc_id"], ["last_updated"])


def get_latest_profiles(users: DataFrame) -> DataFrame:
    """Return the latest row for each user, breaking ties by the highest `doc_id`."""
    return latest(users, ["user_id"], ["last_updated", "doc_id"])
