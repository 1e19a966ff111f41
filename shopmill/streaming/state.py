"""Stream deduplication across micro-batches, with no watermark or state expiry."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shopmill.sources.merging import null_safe_anti_join
from shopmill.sources.scratch import materialize
from shopmill.sources.table import CommitMarker, Table
from shopmill.sources.warehouse import Warehouse
from shopmill.streaming.runner import for_each_batch


def filter_unseen_rows(batch: DataFrame, seen_table: Table) -> DataFrame:
    """Return distinct rows of `batch` not in `seen_table`, reading only the batch's partitions."""
    seen_rows = seen_table.read(seen_table.partitions_of(batch))
    return materialize(null_safe_anti_join(batch.distinct(), seen_rows, batch.columns))


def for_each_deduplicated_batch(
    stream: DataFrame,
    seen_table: Table,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, CommitMarker], None],
) -> DataStreamWriter:
    """Return a writer that passes each distinct row to `process_batch` once, on first arrival.

    Rows are appended to `seen_table` after processing, so a retried batch has the same new rows.
    """

    def process_new_rows(batch: DataFrame, commit_marker: CommitMarker) -> None:
        new_rows = filter_unseen_rows(batch, seen_table)
        process_batch(new_rows, commit_marker)
        seen_table.append(new_rows, commit_marker)

    return for_each_batch(stream, warehouse, name, process_new_rows)
