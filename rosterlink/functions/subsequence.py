"""Longest common subsequence (LCS) length, the only string metric we need that Spark lacks.

It can be emulated with `levenshtein` or `aggregate`, but at about ten times the cost of the
bit-parallel recurrence used here (Crochemore, Iliopoulos, Pinzon and Reid, 2001), which advances
a whole Arrow batch of pairs by one character with a few array operations.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each pattern character takes one bit of a machine word.
MAX_PATTERN_LENGTH = _WORD_BITS = 32


@arrow_udf(IntegerType())
def common_subsequence_length(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return each pair's LCS length in code points. Inputs must have no nulls or NUL characters."""
    input_lengths = np.stack(
        [pc.utf8_length(left).to_numpy(), pc.utf8_length(right).to_numpy()]
    )
    min_lengths = input_lengths.min(axis=0)
    max_lengths = input_lengths.max(axis=0)
    lcs_lengths = np.zeros(len(left), dtype=np.int32)

    short_rows = np.flatnonzero((min_lengths > 0) & (max_lengths <= _WORD_BITS))
    if short_rows.size:
        lcs_lengths[short_rows] = _lcs_lengths_vectorized(
            left.take(short_rows), right.take(short_rows)
        )
    for row in np.flatnonzero((min_lengths > 0) & (max_lengths > _WORD_BITS)):
        lcs_lengths[row] = _lcs_length_bigint(left[row].as_py(), right[row].as_py())
    return pa.array(lcs_lengths)


class PatternBatch:
    """Precomputed match bitmasks for patterns of up to `MAX_PATTERN_LENGTH` characters."""

    def __init__(self, patterns: list[str]):
        code_points, pattern_idx, positions = flatten_code_points(patterns)
        # The last row is a sentinel for characters that do not occur in any pattern.
        self._alphabet = np.append(np.unique(code_points), sys.maxunicode + 1)
        self._positions = np.zeros(
            (len(self._alphabet), len(patterns)), dtype=np.uint32
        )
        bits = np.uint32(1) << positions.astype(np.uint32)
        np.add.at(self._positions, (self._letters(code_points), pattern_idx), bits)

    def common_lengths(
        self, texts: list[str], rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return the LCS length for each pair of text index (`rows`) and pattern index (`columns`).

        `rows` must be sorted ascending. Texts can be any length; putting the longest last is fastest.
        """
        code_points, text_idx, positions = flatten_code_points(texts)
        lengths = np.bincount(text_idx, minlength=len(texts))
        num_patterns = self._positions.shape[1]
        offsets = np.full(
            (lengths.max(), len(texts)), (len(self._alphabet) - 1) * num_patterns
        )
        offsets[positions, text_idx] = self._letters(code_points) * num_patterns
        pairs_per_text = np.bincount(rows, minlength=len(texts))
        first_active = np.searchsorted(
            np.maximum.accumulate(lengths), range(len(offsets)), "right"
        )
        unmatched = np.full(len(rows), 2**_WORD_BITS - 1, dtype=np.uint32)
        for step_offsets, text_idx, pair_idx in zip(
            offsets, first_active, np.searchsorted(rows, first_active)
        ):
            mask_idx = step_offsets[text_idx:].repeat(pairs_per_text[text_idx:])
            mask_idx += columns[pair_idx:]
            lcs_step(unmatched[pair_idx:], self._positions.take(mask_idx))
        return np.bitwise_count(~unmatched)

    def _letters(self, code_points: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._alphabet, code_points)
        return np.where(
            self._alphabet[indices] == code_points, indices, len(self._alphabet) - 1
        )


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten texts into parallel arrays of code point, text index and position within the text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32le"), "<i4")
    text_idx = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return (
        code_points,
        text_idx,
        np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx),
    )


def _lcs_lengths_vectorized(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute all LCS lengths at once, using one bit of a machine word per character of `left`."""
    patterns = _to_padded_code_points(left)
    texts = _to_padded_code_points(right)
    unmatched = np.full(len(left), 2**_WORD_BITS - 1, dtype="<u4")
    for code_points in texts.T[texts.any(axis=0)]:
        match_mask = np.packbits(
            patterns == code_points[:, None], bitorder="little"
        ).view("<u4")
        unmatched = lcs_step(unmatched, match_mask * (code_points != 0))
    return np.bitwise_count(~unmatched)


def _lcs_length_bigint(pattern: str, text: str) -> int:
    """Compute the LCS length for one pair of any size, using a Python integer as the bit vector."""
    match_masks = {}
    for position, char in enumerate(pattern):
        match_masks[char] = match_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for char in text:
        unmatched = lcs_step(unmatched, match_masks.get(char, 0)) & full_mask
    return len(pattern) - unmatched.bit_count()


def lcs_step(unmatched, match_mask):
    """Apply one step of the recurrence. Arrays are modified in place to avoid most allocations."""
    match_mask &= unmatched
    carry_sum = unmatched + match_mask
    unmatched ^= match_mask
    unmatched |= carry_sum
    return unmatched


def _to_padded_code_points(texts: pa.Array) -> np.ndarray:
    """Return a zero-padded matrix with one row of code points per text."""
    padded = texts.to_numpy(zero_copy_only=False).astype(f"U{_WORD_BITS}")
    return padded.view(np.uint32).reshape(-1, _WORD_BITS)
