"""Access to a district's input tables and the intermediate results that most jobs use."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterlink.functions.file_names import FileNameRule
from rosterlink.plans.identities import Identities
from rosterlink.plans.matching import Matcher
from rosterlink.plans.prepare import prepare
from rosterlink.plans.profiles import LookupTables
from rosterlink.plans.roster import build_clean_roster, filter_entered_before
from rosterlink.sources.csv_files import validate_table_files
from rosterlink.sources.tables import read_table, spread

# Default cutoff date at which the two-step jobs split the school year.
MIDYEAR = date(2026, 1, 1)


@dataclass(frozen=True)
class District:
    """A district's datasets, built lazily so that a job reads only the tables it needs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def lookups(self) -> LookupTables:
        """The lookup tables used to build student profiles."""
        return LookupTables(*map(self.table, ("loc", "tch", "sup", "cod")))

    @cached_property
    def roster(self) -> DataFrame:
        """The cleaned roster, with one row per student."""
        return build_clean_roster(self.table("stu"), self.table("loc"))

    @cached_property
    def rows(self) -> DataFrame:
        """The staged enrollment rows, prepared for linking."""
        return prepare(spread(self.table("enrollment_rows")))

    @cached_property
    def matcher(self) -> Matcher:
        """A matcher for the roster, using the default threshold."""
        return Matcher(self.roster)

    def matcher_as_of(self, cutoff: date) -> Matcher:
        """Build a matcher for the roster of students who entered before `cutoff`."""
        return Matcher(
            build_clean_roster(
                filter_entered_before(self.table("stu"), cutoff), self.table("loc")
            )
        )

    @cached_property
    def matches(self) -> DataFrame:
        """Every enrollment row with its link."""
        return self.matcher.match(self.rows)

    @cached_property
    def links(self) -> DataFrame:
        """Every distinct identity with its link; cheaper than `matches` for aggregates."""
        return self.matcher.link(Identities(self.rows).table)

    @cached_property
    def uploads(self) -> DataFrame:
        """The rows of `inbox_files` that pass the loader's file name filter."""
        return self.table("inbox_files").filter(FileNameRule.LOADER.accepts())

    @cached_property
    def upload_verdicts(self) -> DataFrame:
        """The validation result for each file in `uploads`: its usability and a content summary."""
        return validate_table_files(spread(self.uploads))
