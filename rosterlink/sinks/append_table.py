"""Append-only tables for the program records and the loader's own metadata."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlink.session import create_empty_df
from rosterlink.storage import exists


class AppendTable(Protocol):
    """A persistent table that supports fresh reads and appends, but not updates or deletes."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic: a failure may leave any subset of them written."""


@dataclass(frozen=True)
class ParquetTable:
    """An `AppendTable` backed by a folder of Parquet files."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current rows. A missing folder reads as empty; a corrupt file is an error."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("ignoreCorruptFiles", False)
        return reader.parquet(self.path)

    def added_since(self, snapshot_df: DataFrame) -> DataFrame:
        """Return the rows appended since `read` returned `snapshot_df`, scanning only new files."""
        new_files = set(self.read().inputFiles()) - set(snapshot_df.inputFiles())
        if not new_files:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(unquote, new_files))

    def append(self, df: DataFrame) -> None:
        """Append `df`, which must contain every column in the schema."""
        df.to(StructType.fromDDL(self.schema)).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class CatalogTable:
    """An `AppendTable` backed by an existing table in the session's catalog, in any format."""

    spark: SparkSession
    name: str
    schema: str

    def read(self) -> DataFrame:
        """Refresh the table and read its current rows, projected to the declared schema."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).to(StructType.fromDDL(self.schema))

    def append(self, df: DataFrame) -> None:
        """Append rows. Table columns outside the declared schema get their default values."""
        insert_sql = "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}"
        df.sparkSession.sql(insert_sql, {"name": self.name}, rows=df)


@dataclass(frozen=True)
class BucketedTable(CatalogTable):
    """A catalog table bucketed by `key`, so that grouping by that column needs no shuffle.

    Joins on `key` also avoid shuffling it if `buckets` is at least the shuffle partition count.
    """

    key: str
    buckets: int

    def create(self, df: DataFrame, path: str | None = None) -> None:
        """Create the table from `df`, at `path` or in the warehouse. It must not already exist."""
        writer = self._by_bucket(df.to(StructType.fromDDL(self.schema))).write
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.options(**({"path": path} if path else {})).saveAsTable(
            self.name, "parquet"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, writing at most one file per bucket."""
        super().append(self._by_bucket(df))

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, self.key)
