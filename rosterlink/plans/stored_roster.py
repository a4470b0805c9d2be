"""A persisted roster table, so jobs do not have to rebuild the roster on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.functions.text import EXACT_COLLATION
from rosterlink.operators.ranking import first_per_key
from rosterlink.plans.roster import build_ranked_roster
from rosterlink.sinks.keyed_table import KeyedTable


class StoredRoster:
    """A versioned roster table. Writes commit atomically, so readers never see a partial update."""

    def __init__(
        self, spark: SparkSession, path: str, collation: str = EXACT_COLLATION
    ):
        self.collation = collation
        self.table = KeyedTable(
            spark, path, ["id"], lambda df: first_per_key(df, ["id"], ["precedence"])
        )

    def rebuild(self, stu: DataFrame, loc: DataFrame) -> None:
        """Overwrite the roster with one built from the given student rows."""
        self.table.replace(build_ranked_roster(stu, loc, self.collation))

    def add(self, stu: DataFrame, loc: DataFrame) -> None:
        """Upsert student rows, replacing a stored row only if the new one takes precedence."""
        self.table.upsert(build_ranked_roster(stu, loc, self.collation))

    def read(self) -> DataFrame:
        """Return the latest roster."""
        return self.read_numbered()[1]

    def read_numbered(self) -> tuple[int, DataFrame]:
        """Return the latest version number (starting at 1) and its roster."""
        version, roster = self.table.read_numbered()
        return version, roster.drop("precedence")
