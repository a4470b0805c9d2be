"""Shingle sets and parity sketches, computed on the executors for the Jaccard similarity join.

A parity sketch hashes a set's shingles into buckets and XORs the shingles in each bucket. Shared
shingles cancel out, so the number of buckets in which two sketches differ is a lower bound on the
size of the sets' symmetric difference. Two variants are used: one with 64-bit blocks, which are
wide enough to use as join keys, and one with single bits, which is fast to compare.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rosterlink.llm.text_arrays import (
    TextBuffer,
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    mix64,
    window_hashes,
)

_LOWEST_BAND = 3
_FEWEST_BLOCKS = 64

# Using more blocks than allowed differences lets a set skip its empty and most frequent blocks.
_BLOCKS_PER_DIFFERENCE = 1.75


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity for a match in `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold is 50 to 100 percent."
            )

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def largest_partner(self, size):
        """Return the size of the largest set that can match a set of this size."""
        return 100 * size // self.percent


class ShingleSets:
    """Sorted, deduplicated 64-bit shingle hashes for a batch of texts, stored in one flat array."""

    def __init__(self, batch: pa.Array, similarity: SimilarityConfig):
        texts = TextBuffer(pc.ascii_lower(batch))
        padding = similarity.width - 1
        word_counts = np.diff(texts.word_bounds)
        # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
        starts = lengths_to_bounds(word_counts + padding)
        padded = np.zeros(starts[-1], dtype=np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = texts.word_hashes()
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        hashes = window_hashes(padded, similarity.width)[
            concat_ranges(starts[:-1], shingle_counts)
        ]
        bounds = lengths_to_bounds(shingle_counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, dtype=bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        unique_idx = np.flatnonzero(is_first)
        self.similarity = similarity
        self.hashes = hashes[unique_idx[:-1]]
        self.bounds = np.searchsorted(unique_idx, bounds)
        self.sizes = np.diff(self.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self[row].data) for row in range(len(self.sizes))
        ]

    def difference(self, row: int, other: int) -> int:
        """Return the size of the symmetric difference of two sets."""
        merged = np.sort(np.concatenate([self[row], self[other]]))
        return len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])

    def bit_sketches(self) -> np.ndarray:
        """Return a row of parity bits per set, with at least four bits per shingle on average."""
        num_bits = 1 << max(int(4 * self.sizes.mean()).bit_length(), 6)
        bit_idx = owners(self.bounds) * num_bits + (
            self.hashes.view(np.int64) & (num_bits - 1)
        )
        parities = (
            np.bincount(bit_idx, minlength=len(self.sizes) * num_bits).astype(np.uint8)
            & 1
        )
        return np.packbits(parities).view(np.uint64).reshape(len(self.sizes), -1)

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the size bands of each set and its largest possible match, at most one band apart.

        Band b covers sizes up to 2 ** b. A pair is matched in the band of its larger set.
        """
        sizes = np.stack([self.sizes, self.similarity.largest_partner(self.sizes)])
        return tuple(
            np.frexp(np.maximum(sizes, 1 << _LOWEST_BAND) - 1)[1].astype(np.int64)
        )

    def tolerance(self, band: np.ndarray) -> np.ndarray:
        """Return the maximum number of blocks in which each set can differ from a match in `band`."""
        max_match_size = np.minimum(
            self.similarity.largest_partner(self.sizes), 1 << band
        )
        return self.similarity.max_difference(self.sizes, max_match_size)

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and hash of each non-empty block in both bands.

        Bit 0 of a hash is bit 0 of its band. A set with no more non-empty blocks than its tolerance
        may agree with a match only on empty blocks. The same then holds for the matching set, so
        all such sets share one extra signature.
        """
        own_band, upper_band = self.bands()
        rows, signatures = [], []
        for band, sizes in (
            (own_band, self.sizes),
            (upper_band, self.sizes * (upper_band > own_band)),
        ):
            block_rows, parities = self._filled_blocks(band, sizes)
            block_counts = np.bincount(block_rows, minlength=len(sizes))
            sparse_rows = np.flatnonzero(
                (sizes > 0) & (block_counts <= self.tolerance(band))
            )
            rows.append(np.concatenate([block_rows, sparse_rows]))
            salt = band.view(np.uint64)[rows[-1]]
            salted_hashes = mix64(
                np.concatenate([parities, np.zeros(len(sparse_rows), np.uint64)]) + salt
            )
            signatures.append(salted_hashes << 1 | salt & 1)
        return np.concatenate(rows), np.concatenate(signatures)

    def _filled_blocks(
        self, band: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_differences = self.similarity.max_difference(1 << band, 1 << band)
        num_blocks = np.maximum(
            _BLOCKS_PER_DIFFERENCE * max_differences, _FEWEST_BLOCKS
        ).astype(np.uint64)
        hashes = self.hashes[np.repeat(sizes > 0, self.sizes)]
        row_idx = owners(lengths_to_bounds(sizes))
        # Blocks are hash ranges, so the sorted hashes of each block are already contiguous.
        block_idx = ((hashes >> 32) * np.repeat(num_blocks, sizes) >> 32).view(np.int64)
        bounds = run_bounds(row_idx << 32 | block_idx)
        prefix_xor = np.bitwise_xor.accumulate(
            np.concatenate([np.zeros(1, np.uint64), hashes])
        )[bounds]
        return row_idx[bounds[:-1]], prefix_xor[1:] ^ prefix_xor[:-1]
