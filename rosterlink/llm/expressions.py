"""Column expressions for processing long texts and arrays with built-in Spark functions."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive scan of an array of non-negative numbers in log(n) passes (Hillis-Steele)."""

    def scan_step(totals: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - offset), lit(0))),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (start, end, value), with code point offsets.

    Spark does not return match offsets, so they are computed as a running sum of the lengths of
    the matches and the gaps between them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(size(values) > 0, add_offsets(values)).otherwise(F.array()),
    )
