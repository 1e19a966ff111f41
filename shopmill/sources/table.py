"""Warehouse tables stored as plain Parquet, readable by any tool and partitioned for pruning.

    <table>/access_day=2024-05-07/part-*.parquet

Each commit is fully staged in `<table>/_pending` and then renamed into place. A failure before
staging completes leaves the table unchanged; an interrupted commit is completed by the next job.
Nothing is deleted: replaced files move to `<table>/_replaced`, which no job reads and a retention
job may purge. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from shopmill.parallel import run_in_parallel
from shopmill.schemas import extend_schema
from shopmill.sources import files

# A partition value as a string, or None for the null partition or an unpartitioned table.
Partition = str | None

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
MAX_PARTITION_VALUE_LENGTH = 64

# This column is constant within a load, so partitioning by it needs no shuffle.
RUN_COLUMN = "run_date"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    nulls = [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(0).select(nulls).where(F.lit(False))


@dataclass(frozen=True)
class CommitMarker:
    """A marker file committed with a write to make that write idempotent.

    `writer` identifies a run or a stream. A stream uses its batch ID as the `sequence`.
    """

    writer: str
    sequence: int = 0
    figures: Mapping[str, int | str] = field(default_factory=dict)


def _get_marker_filename(writer: str) -> str:
    return f"_loaded-{quote(writer.replace(' ', '-'), safe='')}.json"


class Table:
    """A Parquet table at `path`, created empty from `schema` if it does not exist.

    Each value of `partition_by` has its own directory. Strings that are invalid in a directory name
    (such as empty or very long ones) go to the null partition and are preserved in the column
    `<partition_by>_text`. A `bucketed` table has one directory per hash bucket instead, with the
    bucket count taken from `spark.sql.shuffle.partitions` when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        bucketed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        expected_layout = {
            "columns": schema.simpleString(),
            "partition_by": partition_by,
        }
        if not self.exists(spark, path):
            num_buckets = (
                int(spark.conf.get("spark.sql.shuffle.partitions"))
                if bucketed
                else None
            )
            layout_json = json.dumps(expected_layout | {"buckets": num_buckets})
            files.write_text_atomic(spark, f"{path}/_layout.json", layout_json, path)
        layout = json.loads(files.read_text(spark, f"{path}/_layout.json"))
        self._buckets = layout.pop("buckets")
        if layout != expected_layout or bucketed != bool(self._buckets):
            raise ValueError(
                f"{path} holds {layout['columns']} by {layout['partition_by']}"
            )
        if files.exists(spark, f"{path}/_pending"):
            self._swap_in()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at `path`."""
        return files.exists(spark, f"{path}/_layout.json")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at `path` for reading. Raise if it has a pending commit."""
        if not cls.exists(spark, path):
            raise FileNotFoundError(f"there is no table at {path}")
        if files.exists(spark, f"{path}/_pending"):
            raise BlockingIOError(
                f"{path} is being changed; if its job has stopped, run it again"
            )
        layout = json.loads(files.read_text(spark, f"{path}/_layout.json"))
        schema = StructType.fromDDL(layout["columns"])
        return cls(spark, path, schema, layout["partition_by"], bool(layout["buckets"]))

    @property
    def _is_split_by_text(self) -> bool:
        column = self.partition_by
        return (
            bool(column)
            and not self._buckets
            and self.schema[column].dataType == StringType()
        )

    def partition(self, value: Column | None = None) -> Column:
        """Return an expression for the partition of a row, or of a partition column `value`."""
        if not self.partition_by:
            return F.lit(None).cast("string")
        value = F.col(self.partition_by) if value is None else value
        if self._buckets:
            return F.pmod(F.xxhash64(value), F.lit(self._buckets)).cast("string")
        text = value.cast("string")
        has_valid_length = F.octet_length(text).between(1, MAX_PARTITION_VALUE_LENGTH)
        return F.when(
            has_valid_length & (text != NULL_PARTITION_NAME) & ~text.contains("\0"),
            text,
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that `rows` belong to."""
        return {name for (name,) in rows.select(self.partition()).distinct().collect()}

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain files."""
        return set(self._entries().values())

    def partition_files(self) -> dict[Partition, list[str]]:
        """Return the file names in each partition. They change whenever its data changes."""
        return {
            partition: files.list_dir(self.spark, f"{self.path}/{name}")
            for name, partition in self._entries().items()
        }

    def receipt(self, writer: str) -> CommitMarker | None:
        """Return the latest commit marker for `writer`, or None if there is none."""
        path = f"{self.path}/{_get_marker_filename(writer)}"
        if files.exists(self.spark, path):
            return CommitMarker(**json.loads(files.read_text(self.spark, path)))
        return None

    def has(self, marker: CommitMarker | None) -> bool:
        """Return whether the write identified by `marker` has already been committed."""
        last_marker = marker and self.receipt(marker.writer)
        if last_marker and last_marker.sequence > marker.sequence:
            raise ValueError(
                f"{self.path} is ahead of {marker.writer}; was a checkpoint lost?"
            )
        return bool(last_marker) and last_marker.sequence == marker.sequence

    def next_receipt(
        self, writer: str, metadata: Mapping[str, int | str]
    ) -> CommitMarker:
        """Build a commit marker with the next sequence number for `writer`."""
        last_marker = self.receipt(writer)
        return CommitMarker(
            writer, last_marker.sequence + 1 if last_marker else 0, metadata
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read `partitions` (all by default). Consume the result before they are replaced."""
        if not (paths := [f"{self.path}/{name}" for name in self._entries(partitions)]):
            return create_empty_df(self.spark, self.schema)
        column, extra_fields = self.partition_by, {}
        if self._buckets:
            extra_fields = {f"{column}_bucket": IntegerType()}
        elif self._is_split_by_text:
            extra_fields = {f"{column}_text": StringType()}
        reader = self.spark.read.schema(extend_schema(self.schema, **extra_fields))
        rows = reader.option("basePath", self.path).parquet(*paths)
        if self._is_split_by_text and any(
            path.endswith(NULL_PARTITION_NAME) for path in paths
        ):
            restored_df = rows.where(F.isnull(column)).withColumn(
                column, F.col(f"{column}_text")
            )
            rows = rows.where(F.isnotnull(column)).union(restored_df)
        return rows.select(self.schema.names)

    def append(self, rows: DataFrame, marker: CommitMarker | None = None) -> None:
        """Append `rows` without modifying existing data."""
        self.replace(rows, (), marker)

    def overwrite(self, rows: DataFrame, marker: CommitMarker | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(rows, self.partitions(), marker)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        *markers: CommitMarker | None,
        prerequisites: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Truncate `partitions` and append `rows`, which may be derived from this table.

        This is a no-op if any of `markers` is already committed. `prerequisites` run in parallel
        with the write and must succeed before it is committed.
        """
        if any(map(self.has, markers)):
            return
        temp_dir = files.HadoopTemporaryDirectory(self.spark, self.path, "_draft")
        write = partial(
            self._write, rows.select(self.schema.names), f"{temp_dir.path}/new"
        )
        run_in_parallel(self.spark, [write, *prerequisites])
        old_entries = list(self._entries(partitions))
        for marker in filter(None, markers):
            name = _get_marker_filename(marker.writer)
            text = json.dumps(asdict(marker))
            files.write_bytes(self.spark, f"{temp_dir.path}/new/{name}", text.encode())
            if files.exists(self.spark, f"{self.path}/{name}"):
                old_entries.append(name)
        files.write_bytes(
            self.spark,
            f"{temp_dir.path}/leaving.json",
            json.dumps(old_entries).encode(),
        )
        temp_dir.keep_as(f"{self.path}/_pending")
        self._swap_in()

    def _entries(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[str, Partition]:
        """Map directory names (file names if unpartitioned) to `partitions` (all by default)."""
        if partitions is not None and not partitions:
            return {}
        entries = {}
        for name in files.list_dir(self.spark, self.path):
            value = unquote(name.partition("=")[2])
            partition = None if value in ("", NULL_PARTITION_NAME) else value
            if name[0] not in "_." and (partitions is None or partition in partitions):
                entries[name] = partition
        return entries

    def _write(self, rows: DataFrame, output_path: str) -> None:
        if rows.schema.simpleString() != self.schema.simpleString():
            raise TypeError(f"{self.path} cannot store {rows.schema.simpleString()}")
        partition_col = self.partition_by
        if self._buckets:
            partition_col = f"{partition_col}_bucket"
            rows = rows.withColumn(partition_col, self.partition())
        elif self._is_split_by_text:
            fallback_value = F.when(self.partition().isNull(), F.col(partition_col))
            rows = rows.withColumns(
                {
                    partition_col: self.partition(),
                    f"{partition_col}_text": fallback_value,
                }
            )
        if partition_col not in (None, RUN_COLUMN):
            # Rebalance to coalesce a small partition into one file and split a skewed one into many.
            rows = rows.hint("rebalance", partition_col)
        rows.write.parquet(output_path, partitionBy=partition_col, compression="zstd")

    def _swap_in(self) -> None:
        """Apply the pending commit, skipping any steps that have already completed."""
        spark = self.spark
        pending_dir = f"{self.path}/_pending"
        old_entries = set(
            json.loads(files.read_text(spark, f"{pending_dir}/leaving.json"))
        )
        archived_entries = files.list_dir(spark, f"{pending_dir}/old")
        files.move_entries(
            spark,
            self.path,
            f"{pending_dir}/old",
            old_entries.difference(archived_entries),
        )
        new_entries = set(files.list_dir(spark, f"{pending_dir}/new")) - {"_SUCCESS"}
        files.move_entries(spark, f"{pending_dir}/new", self.path, new_entries)
        files.move(spark, pending_dir, f"{self.path}/_replaced/{uuid4().hex}")
