"""Deduplicate enrollment rows into identities so that each distinct child is processed once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rosterlink.functions.names import name_key
from rosterlink.operators.joins import salted_lookup
from rosterlink.operators.key_filters import prefilter_by_keys
from rosterlink.session import materialize, materialize_high_cardinality
from rosterlink.sources.schemas import ROW_KEY

# The only columns the matching cascade reads. Rows with equal values in them get the same link.
IDENTITY_COLUMNS = ("csv_fullname", "birthdate", "school_id", "course_location")


class Identities:
    """The distinct values of `columns` in prepared rows. `columns` must include `csv_fullname`.

    `table` holds them, materialized, with their `records` count and `name_key`. Duplicates
    are combined map-side, and the wide rows are shuffled only once, in `to_rows`.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS):
        self.rows = rows
        self.columns = list(columns)
        identity_counts = rows.groupBy(self.columns).agg(count("*").alias("records"))
        self.table = materialize_high_cardinality(
            identity_counts.withColumn("name_key", name_key(col("csv_fullname")))
        )

    def to_rows(
        self, results: DataFrame, *result_columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join `result_columns` from the per-identity `results` back to the original rows.

        An input column whose name collides with a result column gets the prefix `csv_`.
        """
        renames = {
            name: f"csv_{name}"
            for name in self.rows.columns
            if name.lower() in result_columns
        }
        return salted_lookup(
            self.rows.withColumnsRenamed(renames),
            results.selectExpr(*self.columns, *result_columns),
            self.table.select(*self.columns, "records"),
            ROW_KEY,
            how,
        )

    def to_few_rows(self, results: DataFrame, *result_columns: str) -> DataFrame:
        """Like `to_rows`, for `results` with few identities. Prefilters rows before the shuffle.

        `results` must include `records`, and the rows must not contain any of `result_columns`.
        """
        lookup_df = materialize(
            results.select(*self.columns, "records", *result_columns)
        )
        rows = prefilter_by_keys(self.rows, lookup_df, self.columns)
        return salted_lookup(
            rows,
            lookup_df.drop("records"),
            lookup_df.drop(*result_columns),
            ROW_KEY,
            "inner",
        )

    def to_row_keys(self, results: DataFrame, *result_columns: str) -> DataFrame:
        """Like `to_rows`, but return only the row key and `result_columns`."""
        return self.to_rows(results, *result_columns).select(*ROW_KEY, *result_columns)
