"""Match enrollment rows to students by name and birthdate, student number, or name and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    when,
)

from rosterlink.functions.names import (
    NAME_THRESHOLD,
    name_key,
    round_score,
    with_raw_score,
)
from rosterlink.functions.text import EXACT_COLLATION
from rosterlink.operators.joins import join_nullable_id, lookup, spread_lookup
from rosterlink.operators.key_filters import KeyFilter, as_key, filter_by_any_key
from rosterlink.operators.name_filters import get_sketch_columns, with_sketch
from rosterlink.operators.name_join import NameJoin
from rosterlink.plans.identities import Identities
from rosterlink.plans.synced_roster import SyncedRoster
from rosterlink.session import new_work_folder, materialize_high_cardinality
from rosterlink.sinks.append_table import AppendTable

# The values of `match_type`, in tier priority order.
BY_BIRTHDATE = "Fuzzy Name + Birthdate"
BY_NUMBER = "School ID"
BY_LOCATION = "Fuzzy Name + Location"
NO_MATCH = "No Match"
MATCH_TYPES = (BY_BIRTHDATE, BY_NUMBER, BY_LOCATION, NO_MATCH)

# Maps each join key of an enrollment row to the corresponding roster column.
ROSTER_JOIN_KEYS = {"birthdate": "bd", "school_id": "id", "course_location": "nm"}

# Roster columns aliased in match results to distinguish them from the provider's columns.
_MATCHED_COLUMN_ALIASES = {"fullname": "db_fullname", "gr": "db_gr"}


class Matcher:
    """Links prepared enrollment rows to a roster, which has one row per `id`.

    The roster is materialized once on construction, so a matcher can be reused across batches.
    A name matches when its rounded score is strictly above `threshold`.
    """

    def __init__(self, roster: DataFrame, threshold: int = NAME_THRESHOLD):
        self.spark = roster.sparkSession
        self.threshold = threshold
        keyed_roster = roster.withColumn("name_key", name_key(col("fullname")))
        self._sketched = materialize_high_cardinality(
            with_sketch(keyed_roster, "name_key")
        )
        self.students = self._sketched.drop(*get_sketch_columns("name_key"))
        self._details = self.students.drop("name_key").withColumnsRenamed(
            _MATCHED_COLUMN_ALIASES
        )

    def match(self, rows: DataFrame) -> DataFrame:
        """Return every row with its `match_type`, `score`, `notes` and linked student's columns.

        The first tier that matches is used, and the student's columns are null if none does.
        Rows are uniquely identified by `source_file` and `row_no`. An input column whose name
        collides with an added column gets the prefix `csv_`.
        """
        identities = Identities(rows)
        links = self.link_in_full(identities.table)
        added_columns = ["match_type", "score", "notes", *self._details.columns]
        return identities.to_rows(links, *added_columns, how="left")

    def link_in_full(self, identities: DataFrame) -> DataFrame:
        """Return the result of `link` with `notes` and the linked student's columns added."""
        links = join_nullable_id(self.link(identities), self._details, "id")
        return links.withColumn("notes", match_notes(self.threshold))

    def with_student_id(self, rows: DataFrame) -> DataFrame:
        """Like `match`, but add only the student `id`, which avoids a join with the roster."""
        identities = Identities(rows)
        return identities.to_rows(self.link(identities.table), "id", how="left")

    def link(self, identities: DataFrame) -> DataFrame:
        """Add `match_type`, `id`, `raw_score` and `score` to an `Identities.table`."""
        number_matches = self.with_numbered_student(identities)
        first_two_tiers = materialize_high_cardinality(
            lookup(
                number_matches,
                self.best(identities, "birthdate"),
                ["birthdate", "name_key"],
            ).select(
                *identities.columns,
                when(col("id").isNotNull(), BY_BIRTHDATE)
                .when(col("number_id").isNotNull(), BY_NUMBER)
                .alias("match_type"),
                coalesce("id", "number_id").alias("id"),
                coalesce("raw_score", "number_score").alias("raw_score"),
            )
        )
        # Location blocks are much larger than birthdate blocks, so search only unmatched rows.
        unmatched = first_two_tiers.filter("id IS NULL").select(identities.columns)
        location_tier = lookup(
            unmatched,
            self.best(unmatched, "course_location"),
            ["course_location", "name_key"],
        ).withColumn(
            "match_type", when(col("id").isNull(), NO_MATCH).otherwise(BY_LOCATION)
        )
        links = first_two_tiers.filter("id IS NOT NULL").unionByName(location_tier)
        return links.withColumn("score", round_score())

    def names_by(self, *blocking_keys: str) -> NameJoin:
        """Build a fuzzy name join against the roster, blocked on the given enrollment columns."""
        key_columns = {
            column: col(ROSTER_JOIN_KEYS[column]) for column in blocking_keys
        }
        sketched = self._sketched.withColumns(key_columns)
        students = sketched.drop(*get_sketch_columns("name_key"))
        return NameJoin(
            students, blocking_keys, fine_signatures=True, sketched=sketched
        )

    def best(self, probes: DataFrame, blocking_key: str) -> DataFrame:
        """Return the best match above the threshold per name key and `blocking_key` in `probes`."""
        return self.names_by(blocking_key).best(probes, self.threshold)

    def by_number(
        self, probes: DataFrame, *select_exprs: str, how: str = "inner"
    ) -> DataFrame:
        """Join materialized `probes` to students on `school_id`, adding the SQL `select_exprs`.

        The join is salted because a missing or placeholder number can be arbitrarily skewed.
        """
        students = self.students.filter("id IS NOT NULL").selectExpr(
            "id AS school_id", *select_exprs
        )
        return spread_lookup(probes, students, "school_id", probes.columns, how)

    def with_numbered_student(self, probes: DataFrame) -> DataFrame:
        """Look up the student by `school_id`, adding `number_id` and the name's `number_score`."""
        joined = self.by_number(
            probes, "id AS number_id", "name_key AS _number_key", how="left"
        )
        scored = with_raw_score(
            joined.fillna("", "_number_key"), "name_key", "_number_key", "number_score"
        )
        return scored.drop("_number_key")


class LiveMatcher:
    """A matcher for long-running jobs that links against the current student and school tables.

    Its `roster` is refreshed incrementally, re-ranking only the students that have changed.
    If `roster_dir` is set, the roster and its change log persist across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        stu: AppendTable,
        loc: AppendTable,
        threshold: int = NAME_THRESHOLD,
        collation: str = EXACT_COLLATION,
        roster_dir: str | None = None,
    ):
        self.spark = spark
        self.stu = stu
        self.loc = loc
        self.threshold = threshold
        self.roster = SyncedRoster(
            spark, roster_dir or new_work_folder(spark, "roster"), collation
        )

    def match(self, rows: DataFrame) -> DataFrame:
        """Run `Matcher.match` on materialized rows, prefiltering the roster to reduce shuffle."""
        self.roster.refresh(self.stu.read(), self.loc.read().distinct())
        return Matcher(
            prefilter_roster(self.roster.read(), rows), self.threshold
        ).match(rows)


def prefilter_roster(roster: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter the roster to students who share a birthdate, student number or school with a row.

    The result may include a few false positives.
    """
    key_filter = KeyFilter(rows.select(explode(array(*map(as_key, ROSTER_JOIN_KEYS)))))
    return filter_by_any_key(
        roster, [(key_filter, as_key(name)) for name in ROSTER_JOIN_KEYS.values()]
    )


def is_name_mismatch(threshold: int = NAME_THRESHOLD) -> Column:
    """Return whether a row was linked by student number although its name does not match."""
    return (col("match_type") == BY_NUMBER) & (col("score") <= threshold)


def match_notes(threshold: int = NAME_THRESHOLD) -> Column:
    """Build the note that describes match confidence for reviewers."""
    names = [coalesce(name, lit("")) for name in ("csv_fullname", "db_fullname")]
    mismatch_note = format_string(
        "Name mismatch (score: %d). CSV: '%s', DB: '%s'.", "score", *names
    )
    matched_by_name = col("match_type").isin(BY_BIRTHDATE, BY_LOCATION)
    return (
        when(matched_by_name, concat(lit("Name match score: "), "score", lit(".")))
        .when(is_name_mismatch(threshold), mismatch_note)
        .otherwise("")
    )
