"""Map a file's varying column headers to the fields needed for record linkage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    concat,
    lit,
    rlike,
    struct,
    transform,
    when,
)

from rosterlink.functions.constants import collection_literal


@dataclass(frozen=True)
class HeaderRule:
    """Rule for matching a field to a header: by `title` first, then by alias, then by `pattern`.

    Titles and aliases must match exactly. The pattern is a case-insensitive Java regular
    expression that can match anywhere in a header.
    """

    field: str
    title: str
    pattern: str | None = None
    aliases: tuple[str, ...] = ()
    required: bool = False


# The provider's headers. Delta files use the aliases.
ENROLLMENT_HEADERS = (
    HeaderRule(
        "first_name", "Contact: First Name", r"contact[:\s]*first\s*name", required=True
    ),
    HeaderRule(
        "last_name", "Contact: Last Name", r"contact[:\s]*last\s*name", required=True
    ),
    HeaderRule(
        "birthdate", "Contact: Birthdate", r"contact[:\s]*birthdate", required=True
    ),
    HeaderRule("school_id", "School ID", r"school\s*id", aliases=("Student ID",)),
    HeaderRule(
        "grade", "Grade", r"(?<![\pL\pN_])grade(?![\pL\pN_])", aliases=("Grade fx",)
    ),
    HeaderRule(
        "course_location", "Course Option Location", r"course\s*option\s*location"
    ),
    HeaderRule("start_date", "Enrollment Start Date", r"enrollment\s*start\s*date"),
)

ATTENDANCE_HEADERS = (
    HeaderRule("contact_id", "Contact ID", required=True),
    HeaderRule("session_date", "Session Date", required=True),
    HeaderRule("present", "Present", required=True),
)


def resolve_fields(header: Column, rules: Sequence[HeaderRule]) -> Column:
    """Resolve each `field` against a header array, returning the matching `rule` and `column_no`.

    Column numbers are 1-based. If several headers match in the same way, the leftmost is used.
    """

    def resolve_field(rule: Column) -> Column:
        def build_match(match_type: str, column_no: Column) -> Column:
            ordinal = column_no.cast("int").alias("column_no")
            return struct(
                rule["field"].alias("field"), lit(match_type).alias("rule"), ordinal
            )

        def find_first_match(match_type: str, predicate) -> Column:
            position = array_position(transform(header, predicate), True)
            return when(position > 0, build_match(match_type, position))

        ignore_case_pattern = concat(lit("(?iU)"), rule["pattern"])
        return coalesce(
            find_first_match("exact", lambda name: name == rule["title"]),
            find_first_match(
                "alias", lambda name: array_contains(rule["aliases"], name)
            ),
            find_first_match("pattern", lambda name: rlike(name, ignore_case_pattern)),
            build_match("absent", lit(None)),
        )

    schema = "array<struct<field string, title string, pattern string, aliases array<string>>>"
    return transform(
        collection_literal([asdict(rule) for rule in rules], schema), resolve_field
    )
