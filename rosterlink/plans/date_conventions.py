"""Parse dates using the convention inferred for each file.

The default parser accepts three fixed formats. This job also handles month names, dots and dashes,
the compact `20150307`, 12-hour times and spreadsheet serial dates. It uses a file's unambiguous
dates to infer whether `3/7/2015` is in March or in July.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    date_add,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from rosterlink.functions.text import null_if_missing, trim_space
from rosterlink.operators.joins import lookup
from rosterlink.session import materialize
from rosterlink.sources.schemas import ROW_KEY

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Spreadsheet serial dates are day offsets from this date.
_SERIAL_DATE_EPOCH = "1899-12-30"

# A two-digit year resolves to the latest year at most this many years after `received_at`.
_MAX_YEARS_AHEAD = {"birthdate": 0, "start_date": 5}

# Up to this fraction of a file's numeric dates can be day-first typos without making it day-first.
_MAX_TYPO_RATE = 0.05

_TIME_PATTERN = r"[ t](\d\d?):(\d\d)(?::(\d\d))?(?:\.\d+)? ?(?:([ap])\.?m\.?|z)?\z"
_DATE_NOISE_PATTERN = (
    r"^(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*|(?<=\d)(?:st|nd|rd|th)\b|\bof\b"
)

# Date formats, matched after separators are normalized to single spaces. Each is rewritten as
# "year month day"; in a numeric date, the month and day may still need to be swapped.
_DATE_PATTERNS = (
    ("numeric", r"^(\d\d?) (\d\d?) (\d{4}|\d\d)\z", "$3 $1 $2"),
    ("year_first", r"^(\d{4}) (\d\d?) (\d\d?)\z", "$1 $2 $3"),
    ("year_first", r"^((?:19|20)\d\d)(\d\d)(\d\d)\z", "$1 $2 $3"),
    ("month_name", r"^([a-z]{3,}) (\d\d?) (\d{4}|\d\d)\z", "$3 $1 $2"),
    ("month_name", r"^(\d\d?) ?([a-z]{3,}) ?(\d{4}|\d\d)\z", "$3 $2 $1"),
    ("month_name", r"^(\d{4}) ([a-z]{3,}) (\d\d?)\z", "$1 $2 $3"),
    ("serial", r"^([2-5]\d{4})(?: 0+)?\z", "$1"),
)


def parse_dates_by_file_convention(rows: DataFrame) -> DataFrame:
    """Return each raw row's `birthdate` and `start_ts`, their formats, and its file's `date_order`.

    A format is `month_first`, `day_first`, `year_first`, `month_name`, `serial`, `missing` or
    `unreadable`. A date that is invalid in the file's order is parsed in the other order, so its
    format differs from `date_order`. A file is month-first unless most of its unambiguous dates
    are day-first and they exceed the typo tolerance. Its start dates are parsed day-first only if
    the rows with a numeric start date agree, since a stray swapped birthdate is no evidence about
    them. A file with more `year_first` dates than numeric ones is reported as `year_first`,
    regardless of the order of its numeric dates.
    """
    parsed = with_file_dates(
        rows.select(*ROW_KEY, "received_at", *_MAX_YEARS_AHEAD), "dates"
    )
    return parsed.select(*ROW_KEY, "dates.*")


def with_file_dates(rows: DataFrame, output_col: str) -> DataFrame:
    """Add the `parse_dates_by_file_convention` result as a struct. `rows` must hold whole files."""
    candidates = rows.select(
        struct("*").alias("row"), "source_file", "received_at", *_MAX_YEARS_AHEAD
    )
    for field in _MAX_YEARS_AHEAD:
        candidates = _with_date_candidates(candidates, field)
    candidates = materialize(candidates)

    numeric_count, year_first_count = (
        sum(count_if(col(field)["shape"] == shape) for field in _MAX_YEARS_AHEAD)
        for shape in ("numeric", "year_first")
    )
    day_first_threshold = greatest(
        _count_unambiguous_dates("straight", "swapped"), numeric_count * _MAX_TYPO_RATE
    )
    has_numeric_start = "start_date.shape = 'numeric'"
    start_day_first_margin = _count_unambiguous_dates(
        "swapped", "straight", has_numeric_start
    )
    start_day_first_margin -= _count_unambiguous_dates(
        "straight", "swapped", has_numeric_start
    )
    file_conventions = candidates.groupBy("source_file").agg(
        (_count_unambiguous_dates("swapped", "straight") > day_first_threshold).alias(
            "is_day_first"
        ),
        (year_first_count > numeric_count).alias("is_year_first"),
        start_day_first_margin.alias("start_lead"),
    )
    is_day_first = col("is_day_first")
    date_order = when(col("is_year_first"), "year_first").when(
        is_day_first, "day_first"
    )
    birthdate, birthdate_format = _resolve_date("birthdate", is_day_first)
    start_ts, start_format = _resolve_date(
        "start_date", is_day_first & (col("start_lead") > 0)
    )
    dates = struct(
        date_order.otherwise("month_first").alias("date_order"),
        birthdate.cast("date").alias("birthdate"),
        birthdate_format.alias("birthdate_format"),
        start_ts.alias("start_ts"),
        start_format.alias("start_format"),
    )
    return lookup(candidates, file_conventions, "source_file").select(
        "row.*", dates.alias(output_col)
    )


def _with_date_candidates(df: DataFrame, field: str) -> DataFrame:
    """Replace `field` with its `shape` and two parses: `straight`, and day and month `swapped`."""
    text = lower(trim_space(null_if_missing(col(field))))
    date_text = regexp_replace("_text", f"{_TIME_PATTERN}|{_DATE_NOISE_PATTERN}", "")
    normalized = regexp_replace(date_text, r"[ ,./-]+", " ")
    canonical = coalesce(
        *(
            when(
                col("_words").rlike(pattern),
                regexp_replace("_words", pattern, f"{name} {replacement}"),
            )
            for name, pattern, replacement in _DATE_PATTERNS
        )
    )
    shape, year, month, day = (get("_parts", index) for index in range(4))
    max_year = F.year("received_at") + _MAX_YEARS_AHEAD[field]
    full_year = when(
        length(year) == 2, max_year - pmod(max_year - year.cast("int"), lit(100))
    )
    month_from_name = array_position(
        transform(lit(list(_MONTHS)), lambda name: name.startswith(month)), True
    )
    date_parts = {
        "_year": coalesce(full_year, year.cast("int")),
        "_month": when(shape == "month_name", month_from_name).otherwise(
            month.try_cast("int")
        ),
        "_day": day,
    }
    serial_date = date_add(lit(_SERIAL_DATE_EPOCH), "_year").cast("string")
    default_date = when(shape == "serial", serial_date).otherwise(
        _iso_date("_year", "_month", "_day")
    )
    swapped_date = when(shape == "numeric", _iso_date("_year", "_day", "_month"))
    candidates = struct(
        when(col("_text").isNull(), "missing").otherwise(shape).alias("shape"),
        concat(default_date, "_time").try_cast("timestamp_ntz").alias("straight"),
        concat(swapped_date, "_time").try_cast("timestamp_ntz").alias("swapped"),
    )
    return (
        df.withColumn("_text", text)
        .withColumns({"_words": trim(normalized), "_time": _iso_time(col("_text"))})
        .withColumn("_parts", split(canonical, " "))
        .withColumns(date_parts)
        .withColumn(field, candidates)
        .select(df.columns)
    )


def _iso_date(year: str, month: str, day: str) -> Column:
    return when(col(month).cast("int") <= 12, concat_ws("-", year, month, day))


def _iso_time(text: Column) -> Column:
    hour, minute, second, am_pm = (
        regexp_extract(text, _TIME_PATTERN, group) for group in range(1, 5)
    )
    hours = hour.try_cast("int")
    hours = when(am_pm == "", hours).otherwise(
        hours % 12 + (am_pm == "p").cast("int") * 12
    )
    time = concat(lit(" "), concat_ws(":", hours, minute, nullif(second, lit(""))))
    return when(text.rlike(_TIME_PATTERN), time).otherwise("")


def _count_unambiguous_dates(
    valid_order: str, invalid_order: str, row_filter: str = "true"
) -> Column:
    """Count numeric dates in rows matching `row_filter` that parse in one order but not the other."""
    predicate = (
        row_filter
        + " AND {0}.shape = 'numeric' AND {0}.{1} IS NOT NULL AND {0}.{2} IS NULL"
    )
    return sum(
        count_if(expr(predicate.format(field, valid_order, invalid_order)))
        for field in _MAX_YEARS_AHEAD
    )


def _resolve_date(field: str, prefer_day_first: Column) -> tuple[Column, Column]:
    shape, default_date, swapped_date = (
        col(field)[part] for part in ("shape", "straight", "swapped")
    )
    is_day_first = swapped_date.isNotNull() & (prefer_day_first | default_date.isNull())
    detected_format = (
        when(shape == "missing", shape)
        .when(is_day_first, "day_first")
        .when(default_date.isNull(), "unreadable")
        .when(shape == "numeric", "month_first")
        .otherwise(shape)
    )
    return when(is_day_first, swapped_date).otherwise(default_date), detected_format
