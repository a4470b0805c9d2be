"""Detect and collapse periodic runs (consecutive exact repetitions of words) in text.

A run is a maximal span of words at least twice as long as its smallest period. All runs are found
exactly, using string synchronising sets (Kempa and Kociumaka, 2019) at scales t = 4, 8, 16, ...:

1. A position is selected if, among the t + 1 consecutive t-word windows starting there, the first
   or the last has the minimum hash. This depends only on its context, the next 2t words.
2. Two selected positions with equal contexts, 3t - 1 to 6t - 2 words apart, give a candidate period.
3. Windows with a period of at most t / 3 are excluded, so highly periodic regions have no selected
   positions. These regions are detected separately: periods below the first scale by comparing the
   text with shifted copies, the others at lower scales. Two adjacent regions also give candidate
   periods for runs that have one half in each.
4. Each candidate is extended in both directions, and is a run if it spans at least two periods.

Hashes are only used to select positions. Word comparison is exact and case-sensitive, and a text of
n words takes about O(n log n) time and memory. Texts are never truncated. Text that is null or has
no words has no runs and collapses to an empty string. Rows are processed independently, including
duplicates and null ids. Empty input returns an empty result. Existing columns with the output names
are overwritten.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, struct, transform

from rosterlink.llm.corpus import with_struct_fields
from rosterlink.llm.text_arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    mix64,
    apply_text_udf,
    split_words,
)

MIN_WORDS = 12

# The smallest scale is 2 ** _FIRST_LEVEL. Periods below its first candidate are checked directly.
_FIRST_LEVEL = 2
_FIRST_PROPOSED_PERIOD = 3 * 2**_FIRST_LEVEL - 1

_RANK_SENTINEL = np.iinfo(np.uint32).max
_OUTPUT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed string"
)


def with_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add columns for the `runs` of at least `min_words` words and the `collapsed` text.

    Each run has a 0-based start, a length and a period, all in words. Runs are sorted by start,
    then period. Collapsing drops the words after the first period of each run and joins the
    remaining words with single spaces.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: _detect_and_collapse_runs(texts, min_words), _OUTPUT_SCHEMA
        ),
    )


def longest_run(runs: Column) -> Column:
    """Return the longest of the `runs`, breaking ties by earliest start, then smallest period."""
    ranked = transform(
        runs, lambda run: struct((-run.length).alias("rank"), run.alias("run"))
    )
    return array_min(ranked).run


def synchronising_positions(
    names: np.ndarray, scale: int, periodic: np.ndarray
) -> np.ndarray:
    """Select positions from the window ids (`names`) at one scale, excluding `periodic` windows."""
    hashes = (mix64(names.astype(np.uint64)) >> 33).astype(np.uint32)
    hashes[periodic] = _RANK_SENTINEL
    sliding_min = hashes
    for level in range(scale.bit_length() - 1):
        sliding_min = np.minimum(
            sliding_min[: -(1 << level)], sliding_min[1 << level :]
        )
    endpoint_min = np.minimum(hashes[:-scale], hashes[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _RANK_SENTINEL)
    )


def _detect_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.Array:
    words = split_words(texts)
    bounds = words.offsets.to_numpy()
    # Surround each text with unique sentinel symbols so that runs cannot cross text boundaries.
    text_idx = owners(bounds)
    text_starts = bounds + np.arange(len(bounds)) + 1
    positions = np.arange(len(text_idx)) + text_idx + 1
    symbols = _assign_ids(
        text_starts[-1], positions, text_idx << 32 | _dictionary_encode(words.values)
    )

    runs = _find_all_runs(_build_window_ids(symbols))
    runs = runs[:, runs[1] - runs[0] >= min_words]
    starts, ends, periods = runs[:, np.lexsort(runs[[2, 0]])]
    offsets = np.searchsorted(starts, text_starts)
    fields = [starts - text_starts[owners(offsets)], ends - starts, periods]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    keep_mask = ~_coverage_mask(starts + periods, ends, len(symbols))[positions]
    kept_words = pa.ListArray.from_arrays(
        lengths_to_bounds(keep_mask)[bounds], words.values.filter(keep_mask)
    )
    outputs = [
        pa.ListArray.from_arrays(offsets, run_structs),
        pc.binary_join(kept_words, " "),
    ]
    return pa.StructArray.from_arrays(outputs, ["runs", "collapsed"])


def _find_all_runs(levels: list[np.ndarray]) -> np.ndarray:
    """Return all runs as a 3 x n array of starts, ends and periods."""
    short_period_runs = [
        _find_runs_with_period(levels[0], period)
        for period in range(1, _FIRST_PROPOSED_PERIOD)
    ]
    runs = _deduplicate_runs(*short_period_runs)
    for level in range(_FIRST_LEVEL, len(levels) - 2):
        scale = 1 << level
        starts, ends, _ = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= scale)]
        periodic = concat_ranges(starts, ends - starts - scale + 1)
        sync_positions = synchronising_positions(levels[level], scale, periodic)
        candidates = _find_candidate_periods(sync_positions, levels[level + 1], scale)
        runs = _deduplicate_runs(runs, _extend_candidates(levels, *candidates))
    return _deduplicate_runs(runs, _extend_candidates(levels, *_across_regions(runs)))


def _find_runs_with_period(symbols: np.ndarray, period: int) -> np.ndarray:
    matches = np.flatnonzero(symbols[:-period] == symbols[period:])
    span_bounds = run_bounds(matches - np.arange(len(matches)))
    starts = matches[span_bounds[:-1]]
    lengths = np.diff(span_bounds)
    runs = np.stack([starts, starts + lengths + period, np.full(len(starts), period)])
    return runs[:, lengths >= period]


def _find_candidate_periods(
    sync_positions: np.ndarray, context_ids: np.ndarray, scale: int
) -> tuple[np.ndarray, ...]:
    """Return candidate positions and periods. Contexts are aperiodic, so each has few matches."""
    keys = np.sort(context_ids[sync_positions].astype(np.int64) << 32 | sync_positions)
    first_match = np.searchsorted(keys, keys + 3 * scale - 1)
    match_counts = np.searchsorted(keys, keys + 6 * scale - 1) - first_match
    left_keys = np.repeat(keys, match_counts)
    return (
        left_keys % (1 << 32),
        keys[concat_ranges(first_match, match_counts)] - left_keys,
    )


def _across_regions(runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return candidates for runs whose halves lie in adjacent regions with the same short period."""
    regions = runs[:, runs[1] - runs[0] >= 9 * runs[2] - 1]
    starts, ends, periods = regions[:, np.lexsort(regions[[0, 2]])]
    left = np.flatnonzero((periods[1:] == periods[:-1]) & (starts[1:] <= ends[:-1]))
    max_periods = np.minimum(
        ends[left] - starts[left], ends[left + 1] - starts[left + 1]
    )
    candidate_periods = concat_ranges(np.ones_like(max_periods), max_periods)
    left = np.repeat(left, max_periods)
    return (
        np.maximum(starts[left], starts[left + 1] - candidate_periods),
        candidate_periods,
    )


def _extend_candidates(
    levels: list[np.ndarray], positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend candidates in both directions by binary lifting and return those that are runs."""
    starts, ends = positions.copy(), positions.copy()
    for level, window_ids in reversed(list(enumerate(levels))):
        ends += (window_ids[ends] == window_ids[ends + periods]) << level
        new_starts = np.maximum(starts - (1 << level), 0)
        starts = np.where(
            window_ids[new_starts] == window_ids[new_starts + periods],
            new_starts,
            starts,
        )
    return np.stack([starts, ends + periods, periods])[:, ends - starts >= periods]


def _deduplicate_runs(*run_arrays: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span, since multiples of a period extend to the same span."""
    runs = np.hstack(run_arrays)
    span_keys = runs[0] << 32 | runs[1]
    order = np.lexsort([runs[2], span_keys])
    return runs[:, order[run_bounds(span_keys[order])[:-1]]]


def _build_window_ids(symbols: np.ndarray) -> list[np.ndarray]:
    """Assign collision-free ids to windows of 1, 2, 4, ... words, doubling until all are unique."""
    levels = [symbols]
    while (is_repeated := (np.bincount(levels[-1]) > 1)[levels[-1]]).any():
        window_ids = levels[-1]
        half_width = 1 << len(levels) - 1
        positions = np.flatnonzero(is_repeated[:-half_width] & is_repeated[half_width:])
        pair_keys = (
            window_ids[positions].astype(np.int64) << 32
            | window_ids[positions + half_width]
        )
        levels.append(_assign_ids(len(window_ids), positions, pair_keys))
    return levels


def _assign_ids(size: int, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return ids that are shared by `positions` with equal `keys` and unique everywhere else."""
    ids = np.arange(size, dtype=np.int32)
    ids[positions] = size + _dictionary_encode(pa.array(keys))
    return ids


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )
