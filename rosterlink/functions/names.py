"""Token-set similarity of personal names, from 0 to 100.

A name is first normalized to a *key*: its distinct lowercase tokens, sorted and joined by spaces.
Two keys score 100 if one contains all tokens of the other. Otherwise the shared tokens are
prepended to each side's remaining tokens, and the score is the highest of three longest common
subsequence (LCS) ratios: the shared tokens against each side, and one side against the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    rint,
    rlike,
    sort_array,
    split,
    substring_index,
    when,
)

from rosterlink.functions.subsequence import common_subsequence_length
from rosterlink.functions.text import DOTTED_I

# Two names match if their rounded score is strictly above this threshold.
NAME_THRESHOLD = 85


def name_key(name: Column) -> Column:
    """Normalize a name to its key, which is empty if the name is null or has no letter or digit.

    Non-ASCII Latin-1 characters are dropped rather than folded to ASCII, so an accented name has
    the same key as most of its incorrectly decoded (mojibake) variants.
    """
    cleaned = replace(regexp_replace(name, r"[\x80-\xff]", ""), lit(DOTTED_I), lit("i"))
    tokens = split(lower(regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " ")), " ")
    general_key = concat_ws(" ", sort_array(array_distinct(array_remove(tokens, ""))))
    # Fast path: most names are one or two ASCII words, which need no cleaning or array operations.
    is_simple = rlike(name, lit(r"^[A-Za-z]++(?: [A-Za-z]++)?\z"))
    first, last = (substring_index(lower(name), " ", count) for count in (1, -1))
    simple_key = concat_ws(
        " ", least(first, last), when(first != last, greatest(first, last))
    )
    return when(is_simple, simple_key).otherwise(general_key)


def with_raw_score(
    pairs: DataFrame, left_key: str, right_key: str, output: str = "raw_score"
) -> DataFrame:
    """Add the unrounded similarity score of two name key columns. An empty key scores 0."""
    token_diff_cols = {
        "_left": _unshared_words(left_key, right_key),
        "_right": _unshared_words(right_key, left_key),
    }
    left_length = f"length({left_key})"
    right_length = f"length({right_key})"
    min_length = f"least({left_length}, {right_length})"
    score_sql = f"""
        CASE
            WHEN {min_length} = 0 THEN 0D
            WHEN _left = '' OR _right = '' THEN 100D
            ELSE greatest(
                if(_prefix = 0, 0D, 200D * (_prefix - 1) / (_prefix - 1 + {min_length})),
                200D * (_prefix + _common) / ({left_length} + {right_length}))
        END"""
    length_cols = {
        "_prefix": expr(f"{left_length} - length(_left)"),
        "_common": common_subsequence_length("_left", "_right"),
    }
    # Wrap the score in a generator (`explode`) so downstream filters do not evaluate it again.
    return (
        pairs.withColumns(token_diff_cols)
        .withColumns(length_cols)
        .select(pairs["*"], explode(array(expr(score_sql))).alias(output))
    )


def _unshared_words(key: str, other_key: str) -> Column:
    """Return the tokens missing from `other_key`, or "" if the keys are equal or one is empty."""
    token_diff = concat_ws(" ", array_except(split(key, " "), split(other_key, " ")))
    return when(expr(f"{other_key} IN ({key}, '') OR {key} = ''"), "").otherwise(
        token_diff
    )


def round_score(raw_score: Column | str = "raw_score") -> Column:
    """Round the raw score half to even to get the reported score."""
    return rint(raw_score).cast("int")


def passes(threshold: int, raw_score: Column | str = "raw_score") -> Column:
    """Return whether the rounded score is strictly above the threshold."""
    return round_score(raw_score) > threshold


def score_names(
    pairs: DataFrame, left: str, right: str, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Add `raw_score`, `score` and `passes` for two columns of unnormalized names."""
    key_cols = {"_left_key": name_key(col(left)), "_right_key": name_key(col(right))}
    return (
        with_raw_score(pairs.withColumns(key_cols), *key_cols)
        .drop(*key_cols)
        .withColumns({"score": round_score(), "passes": passes(threshold)})
    )
