"""Upsert into tables by key, reading and rewriting only the affected partitions."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopmill.operators.sieve import KeyBloomFilter
from shopmill.operators.versions import latest
from shopmill.schemas import extend_schema
from shopmill.sources.scratch import materialize
from shopmill.sources.table import Partition, CommitMarker, Table

# Writer name of the commit marker that tracks a table's row count across merges.
ROW_COUNT_COLUMN = "row count"

MERGE_OUTCOMES = ("inserted", "updated", "unchanged")


class KeyedTable:
    """A table with lookups by `key` that avoid a full scan. All writes must go through this class.

    If the table is bucketed by `key`, the partition is derived from the key. Otherwise a narrow,
    bucketed index table, `<name>_keys`, maps keys to partitions. The index is append-only and
    written first, so after a failure it may have extra entries but never misses one.
    """

    def __init__(self, table: Table, key: str):
        self.table, self.key = table, key
        self._index = None
        if table.partition_by != key:
            schema = extend_schema(StructType([table.schema[key]]), home=StringType())
            self._index = Table(
                table.spark, f"{table.path}_keys", schema, key, bucketed=True
            )

    @property
    def has_key_list(self) -> bool:
        """Whether the table has a `<name>_keys` index."""
        return self._index is not None

    def homes(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that may contain a key in `rows`."""
        if not self.table.partitions():
            return set()
        if self._index is None:
            return self.table.partitions_of(rows)
        index_df = self._matching(
            self._index.read(self._index.partitions_of(rows)), rows
        )
        return {
            partition for (partition,) in index_df.select("home").distinct().collect()
        }

    def stored(
        self, rows: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Return the stored rows matching a key in `rows`, optionally limited to `partitions`."""
        return self._matching(
            self.table.read(self.homes(rows) if partitions is None else partitions),
            rows,
        )

    def store(
        self,
        new_df: DataFrame,
        kept: DataFrame | None = None,
        partitions: Collection[Partition] = (),
        *markers: CommitMarker | None,
    ) -> None:
        """Rewrite `partitions` with only their `kept` rows, and add `new_df` to the table."""
        index_df = new_df.select(self.key, self.table.partition().alias("home"))
        index_writes = [partial(self._index.append, index_df)] if self._index else []
        rows = new_df if kept is None else kept.unionByName(new_df)
        self.table.replace(rows, partitions, *markers, prerequisites=index_writes)

    def _matching(self, candidates: DataFrame, rows: DataFrame) -> DataFrame:
        return candidates.join(rows.select(self.key).distinct(), self.key, "left_semi")


class Merge:
    """A planned upsert of `source_df` into a partitioned table with unique keys.

    The entire row with the highest `version` is kept. Ties keep the existing row, so the merge is
    idempotent. An update may move a row to another partition. Full rows are shuffled by key only
    if that key may already exist in the target or be duplicated in the source.
    """

    def __init__(
        self, target: KeyedTable, source_df: DataFrame, version: Sequence[str]
    ):
        self._records = target
        table, key = target.table, target.key
        existing_df = target.stored(source_df).select(
            key,
            F.struct(*version).alias("_stored"),
            F.col(table.partition_by).alias("_leaves"),
        )
        existing_df = materialize(existing_df)
        keys = source_df.select(key).union(existing_df.select(key))
        self._contested = KeyBloomFilter(keys, key, repeated=True)
        outcome = (
            F.when(F.col("_stored").isNull(), "inserted")
            .when(F.struct(*version) > F.col("_stored"), "updated")
            .otherwise("unchanged")
        )
        possible_duplicates_df, new_df = self._contested.split(source_df)
        merged_df = latest(possible_duplicates_df, [key], version).join(
            existing_df, key, "left"
        )
        merged_df = merged_df.unionByName(new_df, allowMissingColumns=True)
        merged_df = merged_df.withColumn("outcome", outcome).drop("_stored")

        # Observe the metrics in the same pass, so only changed rows need to be materialized.
        observation = Observation()
        is_changed = F.col("outcome") != "unchanged"
        move = F.struct("outcome", table.partition(F.col("_leaves")), table.partition())
        counts = [
            F.count_if(F.col("outcome") == name).alias(name) for name in MERGE_OUTCOMES
        ]
        merged_df = merged_df.observe(
            observation, F.collect_set(F.when(is_changed, move)).alias("moves"), *counts
        )
        self._winners = materialize(merged_df.where(is_changed))

        metrics = observation.get
        moves = metrics.pop("moves")
        self.outcomes = Counter(
            {name: count for name, count in metrics.items() if count}
        )
        self._losing = {
            old_partition for result, old_partition, _ in moves if result == "updated"
        }
        self.with_updates = {
            new_partition for result, _, new_partition in moves if result == "updated"
        }
        self.with_inserts = {
            new_partition for result, _, new_partition in moves if result == "inserted"
        }
        self.touched = self._losing | self.with_updates | self.with_inserts
        row_count_marker = table.receipt(ROW_COUNT_COLUMN)
        self._rows_before = (
            row_count_marker.figures["rows"] if row_count_marker else None
        )

    def winners(self) -> DataFrame:
        """Return the source rows to upsert, with an `outcome` of inserted or updated."""
        return self._winners.drop("_leaves")

    def touched_values(self) -> DataFrame:
        """Return the distinct partition column values, old and new, affected by the merge."""
        old_values_df = self._winners.where(F.col("outcome") == "updated").select(
            "_leaves"
        )
        return (
            self.winners()
            .select(self._records.table.partition_by)
            .union(old_values_df)
            .distinct()
        )

    def rows_after(self) -> int:
        """Return the post-merge row count, scanning at most once. Call this before `apply`."""
        if self._rows_before is None:
            self._rows_before = self._records.table.read().count()
        return self._rows_before + self.outcomes["inserted"]

    def apply(self, receipt: CommitMarker | None = None) -> None:
        """Apply the upsert in one commit, rewriting only the partitions with superseded rows."""
        table, markers = self._records.table, [receipt]
        if self._rows_before is not None:
            markers.append(
                table.next_receipt(ROW_COUNT_COLUMN, {"rows": self.rows_after()})
            )
        possible_matches_df, unaffected_df = self._contested.split(
            table.read(self._losing)
        )
        updates_df = self._winners.where(F.col("outcome") == "updated")
        retained_df = unaffected_df.unionByName(
            possible_matches_df.join(updates_df, self._records.key, "left_anti")
        )
        self._records.store(
            self.winners().drop("outcome"), retained_df, self._losing, *markers
        )


def seed(target: KeyedTable, history_df: DataFrame, version: Sequence[str]) -> None:
    """Backfill the table from `history_df` once, even if other jobs have already written to it."""
    table = target.table
    marker = CommitMarker("history")
    if table.has(marker):
        return
    if table.partitions() or table.receipt(ROW_COUNT_COLUMN):
        Merge(target, history_df, version).apply(marker)
    else:
        possible_duplicates_df, unique_df = KeyBloomFilter(
            history_df, target.key, repeated=True
        ).split(history_df)
        latest_df = latest(possible_duplicates_df, [target.key], version)
        if target.has_key_list:
            # The table and its key index are written separately; materialize to avoid ranking twice.
            latest_df = materialize(latest_df)
        target.store(unique_df.unionByName(latest_df), None, (), marker)


def fold_into(
    table: Table,
    rows: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
    receipt: CommitMarker | None = None,
    keep: Column | None = None,
    partitions: Collection[str] | None = None,
) -> None:
    """Aggregate `rows` into `table`, grouping by every column not in `aggregates`.

    Aggregated rows that fail the `keep` predicate are deleted. If `partitions` is given, only those
    partitions are rewritten, and all of `rows` must belong to them.
    """
    group_keys = [name for name in table.schema.names if name not in aggregates]
    affected_partitions = table.partitions() if partitions is None else partitions
    aggregated_df = (
        table.read(affected_partitions)
        .unionByName(rows, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
    )
    table.replace(
        aggregated_df if keep is None else aggregated_df.where(keep),
        affected_partitions,
        receipt,
    )


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the `rows` with no match in `other_df` on `columns`, treating nulls as equal."""
    join_conditions = [
        F.col(f"mine.{name}").eqNullSafe(F.col(f"theirs.{name}")) for name in columns
    ]
    return rows.alias("mine").join(
        other_df.alias("theirs"), join_conditions, "left_anti"
    )
