"""Access to the tables in the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmill.sources.merging import null_safe_anti_join
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.staging import StagingArea
from shopmill.sources.table import CommitMarker, Table


class Warehouse:
    """The tables under `root`, which defaults to a scratch directory for trial runs."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "warehouse")

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        bucketed: bool = False,
    ) -> Table:
        """Return the table `name`, creating it from `schema` (a StructType or DDL) if needed."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by, bucketed)

    def save(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Create or overwrite the table `name` with `rows`."""
        table = self.table(name, rows.schema, partition_by)
        table.overwrite(rows)
        return table

    def read(self, name: str) -> DataFrame:
        """Read the existing table `name`."""
        return Table.open(self.spark, f"{self.root}/{name}").read()

    def quarantine(
        self, name: str, rejected_df: DataFrame, marker: CommitMarker | None = None
    ) -> None:
        """Append rows rejected from the table `name` to `<name>_quarantine`.

        Retries are deduplicated by `marker` if given, or else against the rows already quarantined.
        """
        table = self.table(f"{name}_quarantine", rejected_df.schema)
        new_df = (
            rejected_df
            if marker
            else null_safe_anti_join(rejected_df, table.read(), rejected_df.columns)
        )
        table.append(new_df, marker)

    def staging(self, root: str | None = None) -> StagingArea:
        """Return the staging area under `root`, defaulting to the one inside the warehouse."""
        return StagingArea(self.spark, root or f"{self.root}/staging")
