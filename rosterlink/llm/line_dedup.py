"""Remove boilerplate lines that occur on many distinct sites, without using Python UDFs.

Each line hash gets a HyperLogLog sketch of its sites. Sketches are merged by aggregation, so a line
that appears on every page costs one sketch per task, and sketches from several crawls can be
combined. Estimates far from the threshold are used directly; lines near it get an exact count.

The most frequent boilerplate hashes are inlined as a set that each task checks locally. Any
remaining boilerplate is joined to the documents as line positions to remove.

Lines are split on U+000A and trimmed before comparison. Blank lines and lines repeated within only
one site are always kept. The `min_sites` threshold is inclusive. Null sites are not counted, but
their documents are still cleaned. Null text stays null, and text that is entirely boilerplate
becomes empty. All rows are returned regardless of length, including duplicates and null ids. Empty
input returns an empty result. An existing `removed_lines` column is overwritten; other columns
pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rosterlink.llm.corpus import (
    join_as_struct,
    broadcast_if_small,
    skew_join_groups,
    row_key,
    unique_column_name,
)
from rosterlink.llm.expressions import let
from rosterlink.operators.joins import union_all
from rosterlink.session import materialize_iteration

MIN_SITES = 5

# A sketch has up to 2 ** SKETCH_PRECISION registers.
SKETCH_PRECISION = 12

# Trust an estimate only beyond this many standard errors (at least one site) from the threshold.
MARGIN_STD_ERRORS = 6

# Maximum number of frequent boilerplate hashes inlined into the expression sent to every task.
MAX_INLINED_LINES = 20_000

_TRIMMED_LINE_SQL = "btrim(line, ' \t\v\f\r')"


def line_occurrences(docs: DataFrame, site: str | Column = "source") -> DataFrame:
    """Return row_key, position, line_hash and a hash of `site` for each non-blank line."""
    site = (col(site) if isinstance(site, str) else site).cast("string")
    trimmed_line = expr(_TRIMMED_LINE_SQL)
    keyed_df = docs.select(
        row_key().alias("row_key"),
        when(site.isNotNull(), xxhash64(site)).alias("site"),
        "text",
    )
    lines_df = keyed_df.select(
        "*", posexplode(split("text", "\n")).alias("position", "line")
    )
    return lines_df.filter(trimmed_line != "").select(
        "row_key", "position", unhex(md5(trimmed_line)).alias("line_hash"), "site"
    )


def build_site_sketches(
    occurrences: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Aggregate a HyperLogLog `sketch` of sites and `n_occurrences` for each `line_hash`."""
    return occurrences.groupBy("line_hash").agg(
        hll_sketch_agg("site", precision).alias("sketch"),
        count("*").alias("n_occurrences"),
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge the `build_site_sketches` outputs for several parts of a corpus."""
    by_line = union_all(sketch_dfs).groupBy("line_hash")
    return by_line.agg(
        hll_union_agg("sketch").alias("sketch"),
        F.sum("n_occurrences").alias("n_occurrences"),
    )


def find_boilerplate_lines(
    sketches: DataFrame,
    occurrences: DataFrame,
    min_sites: int = MIN_SITES,
    precision: int = SKETCH_PRECISION,
) -> DataFrame:
    """Return the lines that occur on at least `min_sites` distinct sites.

    The output columns are line_hash, n_occurrences, n_sites and `exact` (false for estimates).
    """
    if min_sites < 2:
        raise ValueError("Boilerplate is what at least two sites share.")
    margin = math.ceil(MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites)
    line_cols = ["line_hash", "n_occurrences"]
    estimates_df = sketches.select(
        *line_cols, hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates_df = materialize_iteration(
        estimates_df.filter(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") > min_sites + margin
    exact_counts_df = (
        _join_line_occurrences(candidates_df.filter(~is_above_margin), occurrences)
        .groupBy(line_cols)
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates_df.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .union(exact_counts_df)
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    precision: int = SKETCH_PRECISION,
    listed_lines: int = MAX_INLINED_LINES,
) -> DataFrame:
    """Remove boilerplate lines from `text` and add their 0-based positions as `removed_lines`.

    For web pages, pass the host as the site: `F.try_parse_url("url", F.lit("HOST"))`.
    """
    occurrences = materialize_iteration(line_occurrences(docs, site))
    sketches = build_site_sketches(occurrences, precision)
    boilerplate_df = materialize_iteration(
        find_boilerplate_lines(sketches, occurrences, min_sites, precision)
    )
    inlined_hashes, infrequent_df = _split_by_frequency(boilerplate_df, listed_lines)
    positions = _find_line_positions(inlined_hashes)
    temp_col = unique_column_name(docs, "cut")
    if infrequent_df is not None:
        matches_df = _join_line_occurrences(infrequent_df, occurrences)
        removals_df = materialize_iteration(
            matches_df.groupBy("row_key").agg(collect_set("position").alias("places"))
        )
        docs = join_as_struct(
            docs, broadcast_if_small(removals_df, 4 * size("places")), temp_col
        )
        positions = sort_array(
            concat(positions, coalesce(col(temp_col).places, array()))
        )
    removed_lines = col("removed_lines")

    def drop_removed_lines(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = when(
        size(removed_lines) > 0, let(split("text", "\n"), drop_removed_lines)
    )
    annotated_df = docs.withColumn("removed_lines", positions).drop(temp_col)
    return annotated_df.withColumn("text", cleaned_text.otherwise(col("text")))


def _split_by_frequency(
    lines_df: DataFrame, limit: int
) -> tuple[list[bytes], DataFrame | None]:
    """Split materialized `lines_df` into the `limit` most frequent hashes and the rest, if any."""
    sort_key = struct("n_occurrences", "line_hash")
    top_rows = (
        lines_df.select("n_occurrences", "line_hash")
        .orderBy(sort_key.desc())
        .take(limit + 1)
    )
    top_hashes = [row.line_hash for row in top_rows[:limit]]
    if len(top_rows) <= limit:
        return top_hashes, None
    cutoff = struct(*map(lit, top_rows[-1])).cast(
        "struct<n_occurrences long, line_hash binary>"
    )
    return top_hashes, lines_df.filter(sort_key <= cutoff)


def _find_line_positions(hashes: list[bytes]) -> Column:
    """Return the positions of matching lines in `text`. Spark turns the IN list into a hash set."""
    in_list = ", ".join(f"'{line_hash.hex()}'" for line_hash in hashes) or "NULL"
    match_sql = f"(line, position) -> if(md5({_TRIMMED_LINE_SQL}) IN ({in_list}), position, NULL)"
    return expr(
        f"array_compact(transform(split(coalesce(text, ''), '\\n'), {match_sql}))"
    )


def _join_line_occurrences(lines_df: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Join materialized `lines_df` to its occurrences, spreading skewed keys across tasks."""
    lines_df = lines_df.select("line_hash", "n_occurrences")
    return skew_join_groups(
        occurrences, lines_df, ["line_hash"], "n_occurrences", ["row_key", "position"]
    )
