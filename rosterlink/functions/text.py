"""Column expressions for cleaning raw text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    collate,
    concat,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from rosterlink.functions.constants import collection_literal

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The only letter whose full Unicode lowercase mapping is two characters: i and a combining dot.
DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

# Spark collations for comparing by code point, and for ignoring case and trailing spaces as many
# databases do. Every `collation` parameter also accepts any other Spark collation.
EXACT_COLLATION = "UTF8_BINARY"
DATABASE_COLLATION = "UTF8_LCASE_RTRIM"


def collate_text(text: Column, collation: str) -> Column:
    """Apply a collation to the text for comparisons, sorting and joins."""
    return text if collation == EXACT_COLLATION else collate(text, collation)


def trim_space(text: Column) -> Column:
    """Strip whitespace from both ends. Unlike `trim`, this covers tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_missing(cell: Column) -> Column:
    """Replace values that exactly match one of `MISSING_MARKERS` with null."""
    return when(
        ~array_contains(collection_literal(MISSING_MARKERS, "array<string>"), cell),
        cell,
    )


def full_name(first: Column, last: Column) -> Column:
    """Concatenate the first and last name with a space, or return null if either is null.

    Partial names must not be used: a surname alone would match every student with that surname.
    """
    return concat(first, lit(" "), last)


def title_case(text: Column) -> Column:
    """Capitalize every run of letters, so that `o'brien-LEE` becomes `O'Brien-Lee`."""
    # `initcap` only treats spaces as word boundaries, so other text must be split into runs first.
    normalized = regexp_replace(text, rf"(?<=\pL){DOTTED_I}", "i")
    runs = regexp_extract_all(normalized, lit(r"\pL+|\PL+"), 0)
    capitalized = transform(
        runs, lambda run: when(run.rlike(r"^\pL"), initcap(run)).otherwise(run)
    )
    fallback = array_join(capitalized, "")
    # Fast path: `initcap` is slow, and most names are already in title case.
    return (
        when(text.rlike(r"^(?:[A-Z][a-z]*+[ '-]++){0,8}+[A-Z][a-z]*+\z"), text)
        .when(text.rlike(r"^[a-zA-Z ]*+\z"), initcap(text))
        .otherwise(fallback)
    )
