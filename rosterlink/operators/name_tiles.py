"""Branch-and-bound screening of name pairs within a tile, for thresholds too low for an index.

Per-character counts give an upper bound on the number of characters two names have in common, and
one matrix product computes that bound for a whole tile. Each probe is then compared with its
candidates in descending order of bound. The best scores so far raise the cutoff for the rest, so
most pairs are pruned without comparison, and only those worth scoring are returned.
"""

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from rosterlink.functions.subsequence import (
    MAX_PATTERN_LENGTH,
    PatternBatch,
    flatten_code_points,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHARACTER_CLASSES = 32

# Only this many leading characters of a candidate are counted by class. The rest are assumed to match.
_MAX_COUNTED_LENGTH = 64

# Names are screened in batches of about this many pairs, so that each batch fits in the CPU cache.
_PAIRS_PER_BATCH = 500_000

# Candidates are compared in bands that extend this far below a probe's highest bound. Using more
# than one band only helps for batches with many pairs.
_BAND_DEPTHS = (6, 12, np.inf)
_MIN_BANDED_PAIRS = 50_000

# Bounds are truncated to integer scores. This tolerance first compensates for float32 error.
_ROUNDING_TOLERANCE = 0.001

# Sentinel bound for a pair that has already been processed.
_CLOSED = -1


def screen_tile(
    probes: pa.Table, candidates: pa.Table, threshold: int, limit: int | None
) -> pa.Table:
    """Return the (`name_key`, `found_key`) pairs that may match and rank in a probe's top `limit`."""
    probes = probes.take(pc.sort_indices(pc.utf8_length(probes["name_key"])))
    candidates = candidates.sort_by("id")
    texts = probes["name_key"].to_pylist()
    pair_indices = [np.zeros((2, 0), dtype=np.intp)]
    if texts and len(candidates):
        candidate_names = CandidateNames(candidates["found_key"].to_pylist())
        batch_size = 1 + _PAIRS_PER_BATCH // len(candidates)
        for start in range(0, len(texts), batch_size):
            rows, columns = candidate_names.screen(
                texts[start : start + batch_size], threshold + 0.5, limit
            )
            pair_indices.append([rows + start, columns])
    rows, columns = np.hstack(pair_indices)
    pairs = {name: probes[name].take(rows) for name in probes.column_names}
    return pa.table(
        pairs
        | {name: candidates[name].take(columns) for name in candidates.column_names}
    )


class CandidateNames:
    """The name keys on the candidate side of a tile. Ties are broken in favor of the earlier key."""

    def __init__(self, keys: list[str]):
        self._lengths = np.array([len(key) for key in keys])
        self._unwieldy = np.flatnonzero(self._lengths > MAX_PATTERN_LENGTH)
        self.patterns = PatternBatch(
            [key if len(key) <= MAX_PATTERN_LENGTH else "" for key in keys]
        )
        # Unary encoding: the minimum of two counts is the number of levels, from 0, that both exceed.
        counts = _count_character_classes([key[:_MAX_COUNTED_LENGTH] for key in keys])
        self._classes, self._levels = np.nonzero(
            counts.max(axis=0)[:, None] > range(counts.max())
        )
        self._summaries = self._summarize(counts).T
        self._holders = defaultdict(list)
        for column, key in enumerate(keys):
            for word in key.split():
                self._holders[word].append(column)

    def screen(
        self, texts: list[str], min_score: float, limit: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return indices of the pairs that may reach `min_score` and rank in a text's top `limit`.

        Names with no shared word are scored here, by the similarity ratio of their full keys. The
        few other pairs, and keys too long for a machine word, are filtered only by upper bound.
        """
        lengths = np.array([len(text) for text in texts])
        bounds = self._upper_bounds(texts, lengths)
        unscored, unscored_bounds = self._set_aside(texts, lengths, bounds)

        min_scores = np.full(len(texts), min_score)
        max_bounds = bounds.max(axis=1)
        pairs = np.zeros(0, dtype=np.intp)
        ratios = np.zeros(0)
        for depth in (
            _BAND_DEPTHS if limit and bounds.size > _MIN_BANDED_PAIRS else [np.inf]
        ):
            cutoffs = np.maximum(min_scores, max_bounds - depth).clip(0).astype(np.int8)
            band = np.flatnonzero(bounds >= cutoffs[:, None])
            bounds.put(band, _CLOSED)
            rows, columns = np.divmod(band, len(self._lengths))
            lcs_lengths = self.patterns.common_lengths(texts, rows, columns)
            scores = (
                200.0
                * lcs_lengths
                / np.maximum(lengths[rows] + self._lengths[columns], 1)
            )
            qualifies = scores >= min_scores[rows]
            pairs = np.append(pairs, band[qualifies])
            ratios = np.append(ratios, scores[qualifies])
            if limit:
                pairs, ratios = _keep_top_pairs(
                    pairs, ratios, min_scores, len(self._lengths), limit
                )
        may_qualify = unscored_bounds >= min_scores[unscored // len(self._lengths)]
        return np.unravel_index(np.append(pairs, unscored[may_qualify]), bounds.shape)

    def _summarize(self, counts: np.ndarray) -> np.ndarray:
        return (counts[:, self._classes] > self._levels).astype(np.float32)

    def _upper_bounds(self, texts: list[str], lengths: np.ndarray) -> np.ndarray:
        overlap = self._summarize(_count_character_classes(texts)) @ self._summaries
        bounds = np.empty(overlap.shape, dtype=np.int8)
        starts = np.flatnonzero(np.diff(lengths, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            scale = (200 + 2 * _ROUNDING_TOLERANCE) / np.maximum(
                lengths[start] + self._lengths, 1
            )
            np.multiply(
                overlap[start:end],
                np.float32(scale),
                bounds[start:end],
                casting="unsafe",
            )
        return bounds

    def _set_aside(
        self, texts: list[str], lengths: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark pairs not scored here as `_CLOSED` in `bounds`, and return them with new bounds."""
        rows, postings, word_lengths = zip(
            *((row, self._unwieldy, 0) for row in range(len(texts))),
            *(
                (row, self._holders[word], len(word) + 1)
                for row, text in enumerate(texts)
                for word in self._holders.keys() & text.split()
            ),
        )
        counts = [len(columns) for columns in postings]
        flat_indices = np.repeat(rows, counts) * len(self._lengths) + np.concatenate(
            postings
        )
        pairs, inverse = np.unique(flat_indices, return_inverse=True)
        shared_len = np.maximum(
            np.bincount(inverse, np.repeat(word_lengths, counts)) - 1, 1
        )
        probe_len = lengths[pairs // len(self._lengths)]
        candidate_len = self._lengths[pairs % len(self._lengths)]
        uncounted = np.clip(candidate_len - _MAX_COUNTED_LENGTH, 0, probe_len)
        char_bounds = (
            bounds.take(pairs) + 1 + 200 * uncounted / (probe_len + candidate_len)
        )
        bounds.put(pairs, _CLOSED)
        return pairs, np.maximum(
            char_bounds,
            200 * shared_len / (shared_len + np.minimum(probe_len, candidate_len)),
        )


def _count_character_classes(keys: list[str]) -> np.ndarray:
    code_points, key_indices, _ = flatten_code_points(keys)
    bins = key_indices * _CHARACTER_CLASSES + code_points % _CHARACTER_CLASSES
    return np.bincount(bins, minlength=len(keys) * _CHARACTER_CLASSES).reshape(
        len(keys), -1
    )


def _keep_top_pairs(
    pairs: np.ndarray,
    ratios: np.ndarray,
    min_scores: np.ndarray,
    num_candidates: int,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top `limit` pairs.

    If a text has that many, its entry in `min_scores` is raised in place to the last one's score.
    """
    order = np.lexsort([pairs, -ratios, pairs // num_candidates])
    rows = pairs[order] // num_candidates
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    min_scores[rows[ranks == limit - 1]] = ratios[order[ranks == limit - 1]]
    return pairs[order[ranks < limit]], ratios[order[ranks < limit]]
