"""Pure Python helpers for verifying queries that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter

import pyarrow.parquet as pq

from shopmill.sources.datasets import get_dataset_path


def read_dataset_rows(data_dir: str, name: str = "transaction_history") -> list[dict]:
    """Return all rows of a dataset, sorted by `last_updated` and `doc_id`."""
    rows = pq.read_table(get_dataset_path(data_dir, name)).to_pylist()
    return sorted(rows, key=itemgetter("last_updated", "doc_id"))


def read_fact_rows(data_dir: str) -> list[dict]:
    """Return the latest version of each transaction, sorted by `last_updated` and `doc_id`."""
    latest_by_id = {row["doc_id"]: row for row in read_dataset_rows(data_dir)}
    return sorted(latest_by_id.values(), key=itemgetter("last_updated", "doc_id"))


def group_rows_by(rows: Iterable[dict], *columns: str) -> dict[object, list[dict]]:
    """Group rows by `columns`, preserving their order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return dict(groups)


def distinct(rows: Iterable[dict], column: str) -> set:
    """Return the distinct non-null values of a column."""
    return {row[column] for row in rows} - {None}


def filter_by_action(rows: Iterable[dict], action: str) -> list[dict]:
    """Return the rows with the given `action`."""
    return [row for row in rows if row["action"] == action]
