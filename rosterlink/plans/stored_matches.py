"""Persisted match results, updated incrementally when the roster changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from rosterlink.operators.key_filters import KeyFilter, as_key, filter_by_any_key
from rosterlink.plans.identities import IDENTITY_COLUMNS, Identities
from rosterlink.plans.matching import MATCH_TYPES, ROSTER_JOIN_KEYS, Matcher
from rosterlink.session import materialize_high_cardinality
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.schemas import ROW_KEY

_LINK_COLUMNS = ("match_type", "score", "notes", "id")


class StoredMatches:
    """Stores one result per enrollment row; `attempt` is the run that linked it, or null."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ROW_KEY)

    def load(self, enrollments: DataFrame, matcher: Matcher) -> None:
        """Run the initial match on prepared enrollment rows and overwrite the table."""
        self.table.replace(_run_match_attempt(enrollments, matcher, 1))

    def retry(self, matcher: Matcher, attempt: int) -> None:
        """Retry only the unmatched rows, leaving existing links unchanged."""
        unmatched = self.table.read().filter("id IS NULL")
        new_matches = _run_match_attempt(unmatched, matcher, attempt).filter(
            "id IS NOT NULL"
        )
        self.table.upsert(new_matches)

    def revise(self, changes: DataFrame, matcher: Matcher, attempt: int) -> None:
        """Rematch only the rows affected by `changes`, with the same links as a full rematch.

        `changes` holds the `SyncedRoster` change log entries since the rows were matched. A row is
        affected if its student changed, or if a changed student is now a candidate in the tier
        that linked it or an earlier one. Only rows whose link differs are upserted.
        """
        stored = self.table.read()
        upserts = changes.filter("change != 'removed'")
        key_filters = [(KeyFilter(changes.select("id")), col("id"))]
        for tier, (column, roster_column) in enumerate(ROSTER_JOIN_KEYS.items()):
            tier_key = when(col("match_type").isin(*MATCH_TYPES[tier:]), as_key(column))
            key_filters.append(
                (KeyFilter(upserts.select(as_key(roster_column))), tier_key)
            )
        # Compare each distinct link once, then join only the changed links back to their rows.
        prev_columns = {column: f"earlier_{column}" for column in _LINK_COLUMNS}
        affected = filter_by_any_key(stored, key_filters).withColumnsRenamed(
            prev_columns
        )
        links = Identities(affected, [*IDENTITY_COLUMNS, *prev_columns.values()])
        has_changed = " OR ".join(
            f"NOT {new} <=> {old}" for new, old in prev_columns.items()
        )
        revised = links.to_few_rows(
            matcher.link_in_full(links.table).filter(has_changed), *_LINK_COLUMNS
        )
        self.table.upsert(revised.select(_stored_columns(attempt)).distinct())

    def read(self) -> DataFrame:
        """Return the current link for each enrollment row."""
        return self.table.read().drop(*IDENTITY_COLUMNS)


def _run_match_attempt(df: DataFrame, matcher: Matcher, attempt: int) -> DataFrame:
    # Matching scans its input twice, so materialize it to parse the raw fields only once.
    matches = matcher.match(
        materialize_high_cardinality(df.select(*ROW_KEY, *IDENTITY_COLUMNS))
    )
    return matches.select(_stored_columns(attempt))


def _stored_columns(attempt: int) -> list[Column | str]:
    return [
        *ROW_KEY,
        *IDENTITY_COLUMNS,
        *_LINK_COLUMNS,
        when(isnotnull("id"), attempt).alias("attempt"),
    ]
