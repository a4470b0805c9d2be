"""An in-memory segment index for matching the names of one tile within a single task.

A name has hundreds of segment signatures (see `name_filters`), too many to shuffle as rows. Only
the names are shuffled, to the tiles for each length a match can have, and signatures are generated
there, one segment combination at a time. Characters are compared by class, and signatures by a few
bits of their hash. Both approximations can add false positives, but never drop a match.
"""

import sys
from collections.abc import Iterator
from functools import cache
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from rosterlink.functions.subsequence import lcs_step

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLASS_BITS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Names are compared in batches of about this many pairs, regardless of signature frequency.
_PAIRS_PER_BATCH = 100_000

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def search_tile(
    probes: pa.Table, candidates: pa.Table, level: int, max_words: int
) -> pa.Table:
    """Return the pairs that may have a long enough common subsequence, with shared words first.

    Every `found_key` must have the same length, below 64. Keys with more than `max_words` words are
    not reordered.
    """
    pair_indices = [np.zeros(0, dtype=np.int64)]
    if len(probes) and len(candidates):
        for rows, columns in _find_candidate_pairs(
            probes["name_key"], candidates["found_key"], level, max_words
        ):
            pair_indices.append(rows * len(candidates) + columns)
    rows, columns = np.divmod(
        np.unique(np.concatenate(pair_indices)), max(len(candidates), 1)
    )
    pairs = {name: probes[name].take(rows) for name in probes.column_names}
    return pa.table(
        pairs
        | {name: candidates[name].take(columns) for name in candidates.column_names}
    )


def _find_candidate_pairs(
    probes: pa.ChunkedArray, candidates: pa.ChunkedArray, level: int, max_words: int
) -> PairBatches:
    keys = candidates.to_pylist()
    lengths = pc.utf8_length(probes).to_numpy()
    candidate_length = len(keys[0])
    candidate_texts = _Texts(keys, candidate_length)
    get_segment_index = cache(
        lambda *spans: _SignatureIndex(candidate_texts.signatures(spans))
    )
    reordered, candidate_indices, prefix_hashes = _generate_word_reorderings(
        keys, candidate_length, max_words
    )
    word_index = _SignatureIndex(prefix_hashes)
    for length in np.unique(lengths).tolist():
        probe_indices = np.flatnonzero(lengths == length)
        keys = probes.take(probe_indices).to_pylist()
        min_lcs = -(-level * (length + candidate_length) // 400)
        probe_texts = _Texts(keys, length)
        for spans, probe_spans in _iter_intact_segments(
            length, candidate_length, min_lcs
        ):
            pair_batches = get_segment_index(*spans).meetings(
                probe_texts.signatures(probe_spans)
            )
            for rows, columns in probe_texts.close_to(
                candidate_texts, pair_batches, min_lcs
            ):
                yield probe_indices[rows], columns
        probe_texts, key_indices, prefix_hashes = _generate_word_reorderings(
            keys, length, max_words
        )
        for rows, columns in probe_texts.close_to(
            reordered, word_index.meetings(prefix_hashes), min_lcs
        ):
            yield probe_indices[key_indices[rows]], candidate_indices[columns]


def _iter_intact_segments(
    length: int, candidate_length: int, min_lcs: int
) -> Iterator[tuple[list, list]]:
    """Yield the candidate and probe spans of each pair of segments that can remain intact."""
    num_segments = length + candidate_length - 2 * min_lcs + 2
    cumulative_edits = (
        combinations_with_replacement(range(n - min_lcs + 1), 2)
        for n in (candidate_length, length)
    )
    for deletion_counts, insertion_counts in product(*cumulative_edits):
        spans, probe_spans = [], []
        for intact_index, (deleted, inserted) in enumerate(
            zip(deletion_counts, insertion_counts)
        ):
            start, end = (
                candidate_length
                * (deleted + inserted + intact_index + step)
                // num_segments
                for step in (0, 1)
            )
            spans.append((start, end))
            probe_spans.append((start + inserted - deleted, end + inserted - deleted))
        if all(start >= 0 and end <= length for start, end in probe_spans):
            yield spans, probe_spans


def _generate_word_reorderings(keys: list[str], length: int, max_words: int) -> tuple:
    """Reorder each key with every non-empty proper subset of its words moved to the front.

    Returns the reordered texts, their source key indices, and the hashes of the moved words.
    """
    texts, key_indices, prefix_hashes = [], [], []
    for key_index, key in enumerate(keys):
        words = key.split(" ")
        for count in range(1, len(words) if len(words) <= max_words else 0):
            for prefix in combinations(words, count):
                texts.append(
                    " ".join([*prefix, *(word for word in words if word not in prefix)])
                )
                key_indices.append(key_index)
                prefix_hashes.append(hash(prefix))
    hashes = np.array(prefix_hashes, dtype=np.int64).view(np.uint64) * _HASH_MULTIPLIER
    return _Texts(texts, length), np.array(key_indices, dtype=np.int64), hashes


class _Texts:
    """Equal-length texts, stored as a matrix of character classes with one row per position."""

    def __init__(self, texts: list[str], length: int):
        characters = np.frombuffer("".join(texts).encode("utf-32le"), np.uint8)[::4]
        self.classes = (characters % 2**_CLASS_BITS).reshape(-1, length).T.copy()
        self.letters = np.zeros(len(texts), dtype=np.uint64)
        # Bit plane i marks the positions whose character class has bit i set.
        self.planes = np.zeros((_CLASS_BITS, len(texts)), dtype=np.uint64)
        for position, classes in enumerate(self.classes):
            bit = np.uint64(1) << classes
            self.letters |= bit | (self.letters & bit) << 32
            self.planes |= _bits(classes) << position

    def signatures(self, spans: list[tuple[int, int]]) -> np.ndarray:
        hashes = np.zeros(len(self.letters), dtype=np.uint64)
        for start, end in spans:
            for classes in self.classes[start:end]:
                hashes = (hashes + classes) * _HASH_MULTIPLIER
        return hashes

    def close_to(
        self, candidates: "_Texts", pair_batches: PairBatches, min_lcs: int
    ) -> PairBatches:
        """Yield pairs whose longest common subsequence reaches `min_lcs`, prefiltering by sketch."""
        probe_length = len(self.classes)
        candidate_length = len(candidates.classes)
        for rows, columns in pair_batches:
            probe_masks = self.letters[rows]
            candidate_masks = candidates.letters[columns]
            may_match = (
                np.bitwise_count(probe_masks & ~candidate_masks)
                <= probe_length - min_lcs
            )
            may_match &= (
                np.bitwise_count(candidate_masks & ~probe_masks)
                <= candidate_length - min_lcs
            )
            rows = rows[may_match]
            columns = columns[may_match]
            planes = candidates.planes.take(columns, axis=1)
            unmatched = ~np.zeros(len(rows), np.uint64)
            for classes in self.classes.take(rows, axis=1):
                match_mask = np.bitwise_and.reduce(planes ^ (_bits(classes) - 1))
                unmatched = lcs_step(unmatched, match_mask)
            is_similar = (
                np.bitwise_count(~unmatched << 64 - candidate_length) >= min_lcs
            )
            yield rows[is_similar], columns[is_similar]


class _SignatureIndex:
    """An inverted index from signatures to row indices, bucketed by the signatures' high bits."""

    def __init__(self, signatures: np.ndarray):
        self._bits = len(signatures).bit_length() + 1
        buckets = self._buckets(signatures)
        self._holders = np.argsort(buckets).astype(np.int32)
        self._counts = np.bincount(buckets, minlength=2**self._bits).astype(np.int32)
        self._ends = np.cumsum(self._counts, dtype=np.int32)

    def meetings(self, signatures: np.ndarray) -> PairBatches:
        buckets = self._buckets(signatures)
        probe_indices = np.flatnonzero(self._counts[buckets])
        batch_ids = np.cumsum(self._counts[buckets[probe_indices]]) // _PAIRS_PER_BATCH
        for rows in np.split(
            probe_indices, np.flatnonzero(np.diff(batch_ids, prepend=-1))
        )[1:]:
            counts = self._counts[buckets[rows]]
            offsets = np.repeat(self._ends[buckets[rows]] - np.cumsum(counts), counts)
            yield np.repeat(rows, counts), self._holders[
                offsets + np.arange(len(offsets))
            ]

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        return (signatures >> 64 - self._bits).view(np.int64)


def _bits(classes: np.ndarray) -> np.ndarray:
    return (classes >> np.arange(_CLASS_BITS, dtype=np.uint8)[:, None] & 1).astype(
        np.uint64
    )
