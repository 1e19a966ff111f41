"""Destinations outside the warehouse for exported metrics."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.sources.merging import null_safe_anti_join
from shopmill.sources.table import Table, create_empty_df


class Destination(Protocol):
    """A set of tables that support upserts by key."""

    spark: SparkSession

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the table `name`, creating it from `schema` if it does not exist."""

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Atomically upsert `df` into the table `name`, matching rows on `key_cols`."""


class ParquetDestination:
    """Parquet tables under `root`, for use when no database is available."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str, schema: StructType) -> DataFrame:
        """See `Destination.read`."""
        return Table(self.spark, f"{self.root}/{name}", schema).read()

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """See `Destination.upsert`."""
        table = Table(self.spark, f"{self.root}/{name}", df.schema)
        table.overwrite(null_safe_anti_join(table.read(), df, key_cols).unionByName(df))


class JdbcDestination:
    """Tables in the relational database at a JDBC `url`.

    Each table has an extra `row_key` column, a hash of the key columns. Unlike those columns it is
    short and never null, so any database can compare and index it.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def read(self, name: str, schema: StructType) -> DataFrame:
        """See `Destination.read`."""
        self._write(name, create_empty_df(self.spark, schema), schema.names, "ignore")
        return self.spark.read.jdbc(self.url, name, properties=self.properties).select(
            schema.names
        )

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Write `df` to a temporary staging table, then upsert from it in one transaction.

        Staged rows are deduplicated, as a task retried after executor loss may write them twice.
        """
        staging_table = f"incoming_{uuid4().hex}"
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            row_key = f"{quote}row_key{quote}"
            execute = connection.createStatement().executeUpdate
            self._write(
                staging_table,
                create_empty_df(self.spark, df.schema),
                key_cols,
                "errorifexists",
            )
            try:
                self._write(staging_table, df, key_cols, "append")
                execute(
                    f"DELETE FROM {name} WHERE {row_key} IN (SELECT {row_key} FROM {staging_table})"
                )
                execute(f"INSERT INTO {name} SELECT DISTINCT * FROM {staging_table}")
                connection.commit()
            finally:
                connection.rollback()
                execute(f"DROP TABLE {staging_table}")
                connection.commit()

    def _write(
        self, name: str, df: DataFrame, key_cols: Sequence[str], mode: str
    ) -> None:
        keyed_df = df.withColumn("row_key", F.sha2(F.to_json(F.struct(*key_cols)), 256))
        writer = keyed_df.write.option("createTableColumnTypes", "row_key CHAR(64)")
        writer.jdbc(self.url, name, mode, self.properties)

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        return connection


def open_destination(spark: SparkSession, uri: str) -> Destination:
    """Return a JDBC destination for a `jdbc:` URI, or a Parquet destination otherwise."""
    destination_cls = JdbcDestination if uri.startswith("jdbc:") else ParquetDestination
    return destination_cls(spark, uri)
