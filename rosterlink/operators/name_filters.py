"""Lossless filters for the name join: they prune most pairs, with no false negatives.

Both use the same bound. Let m be the length of the longest common subsequence (LCS) of two keys of
lengths a and b. To reach a fraction t of the maximum score they need 2m >= t(a + b), or else
a shared word and 2m >= t(m + min(a, b)).

* A *sketch* bounds m using two 64-bit masks, and is cheap enough to use in a join condition.
* *Signatures* are join keys. Every matching pair shares at least one, so most pairs in a skewed
  block are never compared. They follow Pass-Join (Li, Deng, Wang and Feng, 2011).

The bounds use integer arithmetic, with `level` = 200t, so rounding errors cannot drop a match.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_get,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from rosterlink.operators.joins import partition_into_tiles, union_all
from rosterlink.operators.segment_index import search_tile

# Below this threshold, the filters are not selective enough to be useful.
MIN_FILTER_THRESHOLD = 80

# Longer keys would need too many segments. They are rare and all share a single signature.
_MAX_SEGMENTED_LENGTH = 40

# Keys with more words than this are indexed by individual word, even with fine signatures.
_MAX_WORDS = 6

# Segment signatures also carry the characters outside their segments, and bounds on how many of
# those a candidate may be missing. These columns are null for other signatures.
REMAINDER_COLUMNS = ("remainder", "fewest_deleted", "most_deleted")


def with_sketch(names: DataFrame, key: str) -> DataFrame:
    """Add `<key>_length`, `<key>_letters` and `<key>_words` for a column of name keys.

    Characters map to 32 classes. The low 32 bits of `letters` mark the classes that occur, and the
    high 32 bits those that occur more than once. `words` has one hashed bit for each word.
    """
    letter_mask = f"""
        aggregate(transform(split({key}, ''), letter -> shiftleft(1L, ascii(letter) & 31)), 0L,
                  (mask, bit) -> mask | bit | shiftleft(mask & bit, 32))"""
    word_mask = f"aggregate(split({key}, ' '), 0L, (mask, word) -> mask | shiftleft(1L, hash(word)))"
    return names.selectExpr(
        "*",
        f"bigint(length({key})) AS {key}_length",
        f"{letter_mask} AS {key}_letters",
        f"{word_mask} AS {key}_words",
    )


def get_sketch_columns(key: str) -> list[str]:
    """Return the names of the columns that `with_sketch` adds."""
    return [f"{key}_{suffix}" for suffix in ("length", "letters", "words")]


def may_exceed_threshold(left: str, right: str, threshold: int) -> Column:
    """Return a predicate that is false only if the sketches rule out a score above the threshold."""
    max_lcs = f"""
        least({left}_length - bit_count({left}_letters & ~{right}_letters),
              {right}_length - bit_count({right}_letters & ~{left}_letters))"""
    level = _threshold_to_level(threshold)
    return expr(
        f"""400 * {max_lcs} >= {level} * ({left}_length + {right}_length)
            OR (({left}_words & {right}_words) != 0
                AND {400 - level} * {max_lcs} >= {level} * least({left}_length, {right}_length))"""
    )


def indexed_signatures(
    names: DataFrame, key: str, threshold: int, fine: bool = False
) -> DataFrame:
    """Return one row for each `signature` under which a name is indexed.

    A match either shares a word, or is within a bounded number of insertions and deletions of the
    full key. If the key is split into one more segment than that number, one segment stays intact.

    `fine` generates five times as many signatures, which collide a fifth as often. They require
    two intact segments, or all shared words plus part of the remaining text. As a result,
    dissimilar names with a common particle such as "de la" share only signatures that have
    `REMAINDER_COLUMNS`, which a join can use to tell them apart.
    """
    return _build_signatures(
        names, key, _threshold_to_level(threshold), fine, probing=False
    )


def probing_signatures(
    names: DataFrame, key: str, threshold: int, fine: bool = False
) -> DataFrame:
    """Return one row for each `signature` that a name must look up to find its candidates."""
    return _build_signatures(
        names, key, _threshold_to_level(threshold), fine, probing=True
    )


def word_signatures(
    names: DataFrame, key: str, threshold: int, probing: bool
) -> DataFrame:
    """Return the few fine signatures without segments. `find_segment_candidates` covers the rest."""
    signatures = _build_signatures(
        names, key, _threshold_to_level(threshold), True, probing, segmented=False
    )
    nulls = (lit(None).cast(dtype) for dtype in ("string", "int", "int"))
    return signatures.withColumns(dict(zip(REMAINDER_COLUMNS, nulls)))


def find_segment_candidates(
    probes: DataFrame,
    candidates: DataFrame,
    block: Sequence[str],
    threshold: int,
    tile_rows: int,
) -> DataFrame:
    """Return (`name_key`, `found_key`) pairs covering all matches that share no `word_signatures`.

    Candidates are tiled by length, and each probe is replicated to every length a match can have.
    Signatures are generated within each tile, and the output has very few false positives.
    """
    level = _threshold_to_level(threshold)
    max_words = _MAX_WORDS
    probes = probes.selectExpr(
        "*", f"explode({_candidate_lengths_sql('name_key', level)}) AS _size"
    )
    candidates = candidates.withColumn("_size", F.length("found_key"))
    probes, candidates = (
        df.filter(col("_size") <= _MAX_SEGMENTED_LENGTH) for df in (probes, candidates)
    )
    probes, candidates, tile_keys = partition_into_tiles(
        probes, candidates, [*block, "_size"], tile_rows
    )
    # Both sides may derive from the same table, so re-alias to avoid ambiguous column references.
    probes, candidates = (df.toDF(*df.columns) for df in (probes, candidates))

    def search_group(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search_tile(probe_table, candidate_table, level, max_words)

    schema = probes.unionByName(candidates, allowMissingColumns=True).schema
    pairs = (
        probes.groupBy(tile_keys)
        .cogroup(candidates.groupBy(tile_keys))
        .applyInArrow(search_group, schema)
    )
    return pairs.drop(*tile_keys[len(block) :])


def _build_signatures(
    names: DataFrame,
    key: str,
    level: int,
    fine: bool,
    probing: bool,
    segmented: bool = True,
) -> DataFrame:
    build_segments = _build_probe_segments if probing else _build_index_segments
    max_length = (
        f"length({key}) * {400 - level}L DIV {level}" if probing else f"length({key})"
    )
    full_key_df = names.selectExpr("*", "'' AS word", f"{key} AS rest")
    words = split(key, " ")
    parts = (
        [build_segments(full_key_df, key, level, intact=2 if fine else 1)]
        if segmented
        else []
    )
    parts.append(
        _with_signature(
            full_key_df.filter(f"{max_length} > {_MAX_SEGMENTED_LENGTH}"), "word"
        )
    )
    if fine:
        # Shared words alone determine the score if they make up most of either key. Otherwise, the
        # remaining text is within the full key's edit limit. `word` holds each subset of words.
        is_oversized = (F.length(key) > _MAX_SEGMENTED_LENGTH) | (
            size(words) > _MAX_WORDS
        )
        word_subsets = when(is_oversized, words).otherwise(_word_combinations(words))
        subsets_df = names.withColumn("word", explode(word_subsets))
        is_word_only = is_oversized | expr(
            f"{400 - level}L * length(word) >= {level}L * length({key})"
        )
        remaining_text = array_join(array_except(words, split("word", " ")), " ")
        parts += [
            _with_signature(subsets_df.filter(is_word_only), "word", lit(probing)),
            _with_signature(subsets_df, "word", lit(not probing)),
        ]
        if segmented:
            remaining_df = subsets_df.filter(~is_word_only).withColumn(
                "rest", remaining_text
            )
            parts.append(build_segments(remaining_df, key, level, intact=1))
    else:
        parts.append(_with_signature(names.withColumn("word", explode(words)), "word"))
    output_columns = [*names.columns, "signature", *REMAINDER_COLUMNS]
    return union_all(
        [
            part.select([c for c in output_columns if c in part.columns])
            for part in parts
        ]
    )


def _word_combinations(words: Column) -> Column:
    """Return every non-empty subset of a key's words, each joined with spaces."""

    def select_words(mask: Column) -> Column:
        return array_join(
            F.filter(words, lambda _, index: bit_get(mask, index) == 1), " "
        )

    full_mask = call_function("shiftleft", lit(1), size(words)) - 1
    return transform(sequence(lit(1), full_mask), select_words)


def _build_index_segments(
    rests: DataFrame, key: str, level: int, intact: int
) -> DataFrame:
    """Split `rest` into `edits + intact` segments and emit each combination of `intact` of them."""
    edit_limits = f"""
        array_distinct(transform({_candidate_lengths_sql(key, level)}, other ->
            length({key}) + other - 2 * {_min_common_length_sql(f"length({key})", "other", level)}))"""
    df = rests.filter(F.length(key) <= _MAX_SEGMENTED_LENGTH).selectExpr(
        "*", f"length({key}) AS size", f"explode({edit_limits}) AS edits", "0 AS passed"
    )
    df = _with_signature(df, "word", "size", "edits").withColumn("masked", col("rest"))
    for intact_index in range(intact):
        df = df.withColumn("passed", expr("explode(sequence(passed, edits))"))
        df = _with_segment(df, key, f"passed + {intact_index}", "0", intact)
    min_lcs = f"({level} * edits + {399 - 2 * level}) DIV {400 - 2 * level}"
    return _with_remainder(df, "0", f"least(edits, size - {min_lcs})")


def _build_probe_segments(
    rests: DataFrame, key: str, level: int, intact: int
) -> DataFrame:
    """Emit a signature for each position in `rest` where a candidate's intact segments can occur.

    The n-th intact segment (zero-based) can be chosen so that its index is n plus the number of
    edits before it. Each combination of insertions and deletions thus gives one segment and shift.
    """
    df = (
        rests.filter(
            f"length({key}) * {level}L <= {_MAX_SEGMENTED_LENGTH * (400 - level)}"
        )
        .selectExpr("*", f"explode({_candidate_lengths_sql(key, level)}) AS size")
        .filter(col("size") <= _MAX_SEGMENTED_LENGTH)
        .selectExpr(
            "*", f"{_min_common_length_sql(f'length({key})', 'size', level)} AS common"
        )
        .selectExpr(
            "*",
            f"length({key}) + size - 2 * common AS edits",
            "0 deleted",
            "0 inserted",
        )
    )
    df = _with_signature(df, "word", "size", "edits").withColumn("masked", col("rest"))
    for intact_index in range(intact):
        for column, max_edits in (
            ("deleted", "size - common"),
            ("inserted", f"length({key}) - common"),
        ):
            df = df.withColumn(
                column, expr(f"explode(sequence({column}, {max_edits}))")
            )
        segment_index = f"inserted + deleted + {intact_index}"
        df = _with_segment(df, key, segment_index, "inserted - deleted", intact)
    return _with_remainder(df, f"length({key}) - common", f"length({key}) - common")


def _with_segment(
    df: DataFrame, key: str, segment_index: str, shift: str, intact: int
) -> DataFrame:
    """Hash one segment into the signature, using the bounds of an indexed key of length `size`."""
    span = f"(size - length({key}) + length(rest))"
    start = f"int({span} * ({segment_index}) DIV (edits + {intact}))"
    end = f"int({span} * ({segment_index} + 1) DIV (edits + {intact}))"
    text = f"substring(rest, {start} + {shift} + 1, {end} - {start})"
    masked = f"overlay(masked, repeat('_', {end} - {start}), {start} + {shift} + 1)"
    df = df.withColumn("masked", expr(masked))
    return _with_signature(df, "signature", expr(segment_index), expr(text))


def _with_remainder(df: DataFrame, min_deleted: str, max_deleted: str) -> DataFrame:
    """Add `REMAINDER_COLUMNS`. Segments are `masked` with underscores, which no key contains."""
    expressions = ("replace(masked, '_')", f"int({min_deleted})", f"int({max_deleted})")
    return df.withColumns(dict(zip(REMAINDER_COLUMNS, map(expr, expressions))))


def _with_signature(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.withColumn("signature", xxhash64(*columns))


def _threshold_to_level(threshold: int) -> int:
    """Return twice the lowest raw score that can round to more than the threshold."""
    return 2 * threshold + 1


def _min_common_length_sql(length: str, other_length: str, level: int) -> str:
    return f"int(({level} * ({length} + {other_length}) + 399) DIV 400)"


def _candidate_lengths_sql(key: str, level: int) -> str:
    complement = 400 - level
    min_length = f"int((length({key}) * {level} + {complement - 1}) DIV {complement})"
    return f"sequence({min_length}, int(length({key}) * {complement} DIV {level}))"
