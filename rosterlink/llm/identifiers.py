"""Column expressions that detect PII: email addresses, IP addresses, card numbers and phone numbers.

The patterns use possessive quantifiers and never start in the middle of a character run, so they
take linear time and constant stack space on any input. This does not change what they match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlink.llm.expressions import let, matches


@dataclass(frozen=True)
class IdentifierType:
    """A PII entity type, defined by a Java regex `pattern` and a `valid` check on each match.

    Matches with the same `canonical` form are the same entity. `clue` is a prefilter: texts that
    fail it are not searched.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    clue: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted_digits = transform(
            reversed_digits, lambda digit, i: digit * (1 + i % 2)
        )
        checksum = aggregate(
            weighted_digits, lit(0), lambda acc, x: acc + x % 10 + (x > 9).cast("int")
        )
        return length(digits).between(16, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


STANDARD_IDENTIFIERS = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    IdentifierType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    IdentifierType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        _extract_digits,
        clue=lambda text: text.contains("+"),
    ),
)


def mentions(
    text: Column, identifiers: Sequence[IdentifierType] = STANDARD_IDENTIFIERS
) -> Column:
    """Return an array of (kind, start, end, entity), where `entity` is a hash of the canonical form.

    Each identifier type is searched independently, left to right. Invalid matches are dropped and
    their spans are not rescanned. Offsets are zero-based code points, and `end` is exclusive.
    """

    def find_mentions(identifier: IdentifierType) -> Column:
        kind = lit(identifier.kind)

        def to_mention(match: Column) -> Column:
            entity = xxhash64(kind, identifier.canonical(match.value))
            return struct(kind, match.start, match.end, entity)

        valid_matches = F.filter(
            matches(text, identifier.pattern), lambda m: identifier.valid(m.value)
        )
        return when(
            identifier.clue(text), transform(valid_matches, to_mention)
        ).otherwise(array())

    schema = "array<struct<kind: string, start: int, end: int, entity: long>>"
    return concat(
        *(find_mentions(identifier).cast(schema) for identifier in identifiers)
    )
