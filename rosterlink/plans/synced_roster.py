"""A persisted roster kept in sync with inserts, updates and deletes in the student table.

The source has no change feed, so changes are detected with digests. A single shuffle-free scan sums
the row hashes, and the refresh ends early if that sum is unchanged. Otherwise hashes are summed per
student over a narrow projection, and only students whose digest changed are reranked and upserted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from rosterlink.functions.text import EXACT_COLLATION
from rosterlink.operators.joins import union_all
from rosterlink.plans.roster import (
    ROSTER_COLUMNS,
    ROSTER_SOURCE_COLUMNS,
    build_clean_roster,
    is_eligible,
    get_school_names,
)
from rosterlink.session import materialize_iteration
from rosterlink.sinks.keyed_table import KeyedTable, is_written, write_once
from rosterlink.storage import exists, create_directory

_DETAIL_COLUMNS = [column for column in ROSTER_COLUMNS if column != "id"]


class SyncedRoster:
    """Maintains the `students` table, `changes` log and `digests` markers under `base_dir`.

    A version is committed once its single `students` batch is written. The change log is derived
    from that batch, so a refresh interrupted between the two writes is completed by the next one.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, collation: str = EXACT_COLLATION
    ):
        self.spark = spark
        self.folder = base_dir
        self.collation = collation
        self.students = KeyedTable(spark, f"{base_dir}/students", ["id"])

    def read(self) -> DataFrame:
        """Return the roster as of the last refresh."""
        return self.students.read().filter("on_roster").select("id", "details.*")

    def changes(self) -> DataFrame:
        """Return the change log by `version`, where `change` is `added`, `changed` or `removed`.

        Removed students carry their last roster values; all others carry their new values.
        """
        change_log = self.spark.read.parquet(f"{self.folder}/changes")
        return change_log.select("version", "id", "change", *_DETAIL_COLUMNS)

    def refresh(
        self, stu: DataFrame, loc: DataFrame, version: int | None = None
    ) -> int:
        """Sync the roster with the source tables and return its resulting version.

        Changes are committed as `version`, which defaults to the next version. A version at or
        below the stored one is treated as already processed and skipped.
        """
        last_version = self.students.last_batch()
        version = (last_version or 0) + 1 if version is None else version
        if last_version is not None:
            self._complete_log(last_version)
            if version <= last_version:
                return last_version
        stu = stu.filter(is_eligible(self.collation)).select(*ROSTER_SOURCE_COLUMNS)
        # Compute digests before reading the rows, so a later refresh detects any edit in between.
        digest = f"{self.collation}_{_compute_tables_digest(stu, loc):016x}"
        if exists(self.spark, self._marker(last_version, digest)):
            return last_version

        stored = None if last_version is None else self.students.read()
        changed_ids = materialize_iteration(self._touched(stu, loc, stored))
        if stored is None or not changed_ids.isEmpty():
            updates = self._updates(stu, loc, changed_ids, stored)
            self.students.upsert(updates.withColumn("version", lit(version)), version)
            self._complete_log(version)
            last_version = version
        create_directory(self.spark, self._marker(last_version, digest))
        return last_version

    def _touched(
        self, stu: DataFrame, loc: DataFrame, stored: DataFrame | None
    ) -> DataFrame:
        """Return the `id` and new `digest` (null if no rows remain) of each changed student."""
        source = stu.join(get_school_names(loc), "sc", "left").withColumn(
            "order", lit(self.collation)
        )
        hash_sum = F.sum(_row_hash(source.columns).cast("decimal(28)"))
        digests = source.groupBy("id").agg(hash_sum.alias("digest"))
        if stored is None:
            return digests
        joined = digests.join(stored.selectExpr("id", "digest AS known"), "id", "full")
        return joined.filter("NOT digest <=> known").drop("known")

    def _updates(
        self,
        stu: DataFrame,
        loc: DataFrame,
        changed_ids: DataFrame,
        stored: DataFrame | None,
    ) -> DataFrame:
        source = stu if stored is None else stu.join(changed_ids, "id", "left_semi")
        roster = build_clean_roster(source, loc, self.collation)
        new_rows = roster.select("id", struct(*_DETAIL_COLUMNS).alias("new"))
        if stored is None:
            old_rows = new_rows.limit(0)
        else:
            old_rows = (
                stored.filter("on_roster")
                .join(changed_ids, "id", "left_semi")
                .select("id", "details")
            )
        change_type = """
            CASE WHEN new <=> old THEN NULL WHEN old IS NULL THEN 'added'
                 WHEN new IS NULL THEN 'removed' ELSE 'changed' END"""
        return (
            changed_ids.join(new_rows, "id", "left")
            .join(old_rows.toDF("id", "old"), "id", "left")
            .selectExpr(
                "id",
                "digest",
                "new IS NOT NULL AS on_roster",
                "coalesce(new, old) AS details",
                f"{change_type} AS change",
            )
        )

    def _complete_log(self, version: int) -> None:
        partition_path = f"{self.folder}/changes/version={version}"
        if not is_written(self.spark, partition_path):
            changed = self.students.read().filter(
                f"version = {version} AND change IS NOT NULL"
            )
            write_once(changed.select("id", "change", "details.*"), partition_path)

    def _marker(self, version: int | None, digest: str) -> str:
        return f"{self.folder}/digests/{version}_{digest}"


def _row_hash(columns: Sequence[str]) -> Column:
    return xxhash64(
        *(part for column in columns for part in (col(column), isnull(column)))
    )


def _compute_tables_digest(*tables: DataFrame) -> int:
    """Sum row hashes per partition and combine the sums on the driver to avoid a shuffle."""

    def sum_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(int(batch[0].to_numpy().sum()) for batch in batches)
        yield pa.record_batch({"total": [total % 2**63]})

    hashes = union_all(
        [table.select(_row_hash(table.columns).alias("hash")) for table in tables]
    )
    return (
        sum(row.total for row in hashes.mapInArrow(sum_hashes, "total long").collect())
        % 2**63
    )
