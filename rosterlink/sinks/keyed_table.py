"""A merge-on-read Parquet table with one row per key, stored as numbered batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators.joins import lookup
from rosterlink.operators.ranking import last_per_key
from rosterlink.storage import exists, list_directory

# The _SUCCESS marker distinguishes a committed partition from one left by a failed write.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table in which each write is one partition, `batch=<number>/holds=<changes or all>`.

    `combine` merges the rows of each key into one and must accept its own output as input. Without
    it, the latest row per key is kept. Partitions older than the latest full snapshot (`holds=all`)
    are no longer read and can be expired. The table assumes a single writer at a time, and no data
    columns named `batch` or `holds`.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(self._partitions(), default=None)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_numbered()[1]

    def read_numbered(self) -> tuple[int, DataFrame]:
        """Return the latest batch ID and the table's rows as of that batch."""
        partitions = self._partitions()
        if not partitions:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return max(partitions), self._reduced(partitions).drop("batch", "holds")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self._write(df, self._next_batch(), "all")

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows. Keys must be unique unless the table has a `combine` function.

        Streaming callers pass their `batch_id` so that replaying a batch is idempotent.
        """
        df = self.combine(df) if self.combine else df
        self._write(df, self._next_batch() if batch_id is None else batch_id, "changes")

    def compact(self) -> None:
        """Write a merged snapshot to speed up reads. Safe to run concurrently with the writer."""
        if len(self._partitions()) > 1:
            batch_id, df = self.read_numbered()
            self._write(df, batch_id, "all")

    def _next_batch(self) -> int:
        return (self.last_batch() or 0) + 1

    def _write(self, df: DataFrame, batch_id: int, batch_type: str) -> None:
        write_once(df, self._folder(batch_id, batch_type))

    def _folder(self, batch_id: int, batch_type: str) -> str:
        return f"{self.path}/batch={batch_id}/holds={batch_type}"

    def _partitions(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and later committed deltas, by batch ID."""
        split_names = (
            name.partition("batch=") for name in list_directory(self.spark, self.path)
        )
        partitions = {}
        for batch_id in sorted(
            (int(n) for _, _, n in split_names if n.isdigit()), reverse=True
        ):
            if is_written(self.spark, snapshot_path := self._folder(batch_id, "all")):
                return partitions | {batch_id: snapshot_path}
            if is_written(self.spark, delta_path := self._folder(batch_id, "changes")):
                partitions[batch_id] = delta_path
        return partitions

    def _reduced(self, partitions: dict[int, str]) -> DataFrame:
        df = self.spark.read.option("basePath", self.path).parquet(*partitions.values())
        if len(partitions) == 1:
            return df
        if self.combine:
            return self.combine(df.drop("batch", "holds"))
        # The base batch is usually most of the table, so avoid shuffling it when deltas are small.
        is_base = df["batch"] == min(partitions)
        base_df = df.filter(is_base)
        delta_df = df.filter(~is_base)
        unchanged_df = lookup(
            base_df, delta_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.union(last_per_key(delta_df, self.keys, ["batch"]))


def is_written(spark: SparkSession, folder: str) -> bool:
    """Return whether `write_once` has committed this folder."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_once(df: DataFrame, folder: str) -> None:
    """Write one Parquet partition idempotently. A retry only overwrites an incomplete write."""
    if not is_written(df.sparkSession, folder):
        df.write.options(**_SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(folder)
