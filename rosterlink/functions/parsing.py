"""Lenient parsing of manually entered numbers, dates and grades. Invalid values become null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, regexp_replace, try_element_at, when

from rosterlink.functions.constants import collection_literal
from rosterlink.functions.text import trim_space

# The provider's grade codes: 0K is kindergarten and JK is junior kindergarten.
BASIC_GRADES = {
    "00JK": -1,
    "0K": 0,
    "1": 1,
    "2": 2,
    "3": 3,
    "4": 4,
    "5": 5,
    "6": 6,
    "7": 7,
    "8": 8,
    "9": 9,
}
EXTENDED_GRADES = BASIC_GRADES | {"-1": -1, "-1JK": -1, "0": 0, "10": 10}

# Two-digit years at or above the pivot map to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 69

_DECIMAL_NUMBER = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})?\z"
_ZERO = r"^[+-]?(0++\.?0*+|\.0++)([eE][+-]?\d++)?\z"
_INSIGNIFICANT_CHARS = r"^[+\-0.]+|(?<![0.])[0.]*+([eE].*)?\z|\."

_ISO_DATE = r"((?!0000)\d{4})-(\d\d)-(\d\d)"
_US_DATE = r"(\d\d?)/(\d\d?)/((?!0000)\d{4}|\d\d)"
_TIME = r"([ T]\d\d?:\d\d(?::\d\d)?)?"


def whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer written like `-7`, `007`, `7.0` or `7E+2`; return null otherwise."""
    text = trim_space(cell)
    rounded = text.try_cast("decimal(20,0)").try_cast("bigint")
    # Rounding is lossless if the significant digits are unchanged, however long the fraction is.
    is_integer = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return (
        when(text.rlike(r"^\d++\z"), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_DECIMAL_NUMBER), when(is_integer, rounded))
    )


def _significant_digits(number: Column) -> Column:
    return regexp_replace(number, _INSIGNIFICANT_CHARS, "")


def lenient_timestamp(cell: Column) -> Column:
    """Parse `yyyy-MM-dd`, `M/d/yyyy` or `M/d/yy`, each with an optional time and no time zone.

    A single regex validates the text and rewrites it in ISO order for casting. This is several
    times faster than trying each format in turn, which throws and catches an exception per failure.
    """
    date_or_catchall = rf"(?s)^(?:(?:{_ISO_DATE}|{_US_DATE}){_TIME}\z|.*)"
    iso = regexp_replace(trim_space(cell), date_or_catchall, "$1$6-$2$4-$3$5$7")
    year_digits = instr(iso, "-") - 1
    inferred_century = when(iso >= f"{CENTURY_PIVOT:02}", "19").otherwise("20")
    century_prefix = when(year_digits == 4, "").when(year_digits == 2, inferred_century)
    return concat(century_prefix, iso).try_cast("timestamp_ntz")


def parse_date_lenient(cell: Column) -> Column:
    """Parse a value with `lenient_timestamp` and cast it to a date."""
    return lenient_timestamp(cell).cast("date")


def grade_level(code: Column, grades: Mapping[str, int] = EXTENDED_GRADES) -> Column:
    """Look up a code's grade level by exact match; return null if it is not in `grades`."""
    return try_element_at(collection_literal(dict(grades), "map<string, bigint>"), code)
