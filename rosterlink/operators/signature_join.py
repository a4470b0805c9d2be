"""Join names on their signatures, extending frequent signatures to make them more selective.

All names that contain a common first name or surname share the same intact segments, so the number
of candidate pairs for such a signature grows quadratically. Signatures are therefore counted on
both sides first. A frequent one is extended with each *deletion variant* of the name's `remainder`:
its other characters after the deletions that the two lengths allow (Bocek, Hunt and Stiller, 2007).

Every matching pair shares a variant, so no match is lost. Names that share a variant also have a
long enough common subsequence, so very few false positives remain. The cost of a frequent
signature then depends only on its number of names and true matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, expr, greatest, isnotnull

from rosterlink.operators.joins import TILE_ROWS, materialize_keys, lookup, tiled_join
from rosterlink.operators.name_filters import REMAINDER_COLUMNS
from rosterlink.session import materialize

# Generating and shuffling one extra row costs about as much as comparing this many candidate pairs.
PAIRS_PER_ROW = 100

# A signature is only tiled, not extended, if any of its names has more variants than this.
_MAX_VARIANTS = 20_000


def signature_join(
    probe_df: DataFrame,
    index_df: DataFrame,
    blocking_keys: Sequence[str],
    condition: Column | None = None,
    tile_rows: int = TILE_ROWS,
    pairs_per_row: float = PAIRS_PER_ROW,
) -> DataFrame:
    """Join `probing_signatures` to `indexed_signatures` within each block. Pairs may be duplicated.

    A signature is extended if that saves more than `pairs_per_row` candidate pairs per added row.
    """
    keys = [*blocking_keys, "signature"]
    is_large = greatest("left_rows", "right_rows") > tile_rows
    key_counts = _count_signature_frequencies(probe_df, index_df, keys, pairs_per_row)
    key_counts = materialize(key_counts.filter(is_large | col("frequent")))
    frequent_keys = materialize_keys(
        key_counts.filter("frequent").select(*keys, "frequent")
    )
    if frequent_keys is not None:
        probe_df, index_df = (
            _expand_frequent_signatures(lookup(df, frequent_keys, keys))
            for df in (probe_df, index_df)
        )
        key_counts = None
    probe_df, index_df = probe_df.drop(*REMAINDER_COLUMNS), index_df.drop(
        *REMAINDER_COLUMNS
    )
    return tiled_join(probe_df, index_df, keys, condition, tile_rows, key_counts)


def _count_signature_frequencies(
    probe_df: DataFrame, index_df: DataFrame, keys: list[str], pairs_per_row: float
) -> DataFrame:
    """Count `left_rows` and `right_rows` per signature and flag those to extend as `frequent`."""
    variant_estimate = (
        "pow(length(remainder), most_deleted) / factorial(least(most_deleted, 20))"
    )
    columns = [*keys, "remainder", f"greatest({variant_estimate}, 1) AS variants"]
    combined = probe_df.selectExpr(*columns, "true AS asks").union(
        index_df.selectExpr(*columns, "false")
    )
    left_count = count_if("asks")
    right_count = count_if(~col("asks"))
    is_extensible = every(isnotnull("remainder")) & (F.max("variants") <= _MAX_VARIANTS)
    reduces_cost = left_count.cast("double") * right_count > pairs_per_row * F.sum(
        "variants"
    )
    return combined.groupBy(keys).agg(
        left_count.alias("left_rows"),
        right_count.alias("right_rows"),
        (is_extensible & reduces_cost).alias("frequent"),
    )


def _expand_frequent_signatures(signatures: DataFrame) -> DataFrame:
    """Explode each row with a `frequent` signature into one row per deletion variant."""
    # Deleting just past the end is a no-op, so each step retains the variants of earlier steps.
    variants_sql = """
        filter(
            aggregate(array_repeat(0, most_deleted), array(remainder), (texts, step) ->
                array_distinct(flatten(transform(texts, text ->
                    transform(sequence(1, length(text) + 1), place ->
                        overlay(text, '', place, 1)))))),
            text -> length(text) <= greatest(length(remainder) - fewest_deleted, 0))"""
    exploded = signatures.withColumn(
        "variant", expr(f"explode_outer(if(frequent, {variants_sql}, NULL))")
    )
    extended_signature = expr("if(frequent, xxhash64(signature, variant), signature)")
    return exploded.withColumn("signature", extended_signature).drop(
        "frequent", "variant"
    )
