"""Vectorized word and line operations on batches of texts, using NumPy arrays of UTF-8 bytes.

A word is a run of characters other than the space and U+0009 to U+000D. Lines end at U+000A.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Byte classes. A non-ASCII character is counted once, by its leading byte: as `other` for the
# punctuation, arrow and emoji blocks, and as `letter` otherwise.
BYTE_KINDS = {
    "other": b"",
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "letter": string.ascii_lowercase.encode() + bytes(set(range(0xC3, 0xF0)) - {0xE2}),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".?",
    "exclamation": b"!",
}

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_SPAN_BYTES = 32


def _byte_lookup_table(*kinds: str) -> np.ndarray:
    """Build a boolean lookup table marking the byte values that belong to any of `kinds`."""
    return np.isin(np.arange(256), list(b"".join(BYTE_KINDS[kind] for kind in kinds)))


_KIND_OF_BYTE = sum(
    index * _byte_lookup_table(kind) for index, kind in enumerate(BYTE_KINDS)
)
_ALPHANUMERIC = _byte_lookup_table("letter", "capital", "digit")


def visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter or a digit."""
    mask = _ALPHANUMERIC.take(data)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(3):
        mask[continuations] = mask[continuations - 1]
    return mask


class TextBuffer:
    """A contiguous byte buffer of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(
        self, texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = visible
    ):
        raw = texts.cast(pa.binary()).fill_null(b"")
        _, offsets, data = pc.binary_join_element_wise(raw, b"", b"\n").buffers()
        self.count = len(texts)
        self.bounds = np.frombuffer(offsets, np.int32, self.count + 1).astype(np.intp)
        size = self.bounds[-1]
        padded = np.concatenate(
            [np.frombuffer(data, np.uint8, size), np.zeros(8, np.uint8)]
        )
        self.bytes = padded[:size]
        self._eight_bytes = np.ndarray(size, "<u8", padded, strides=(1,))
        edges = np.flatnonzero(np.diff(in_word(self.bytes), prepend=False))
        self.word_starts = edges[::2]
        self.word_ends = edges[1::2]
        self.word_bounds = np.searchsorted(self.word_starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        lengths = ends - starts
        hashes = mix64(self.first_bytes(starts, lengths)) + lengths.astype(np.uint64)
        pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            chunk = self.first_bytes(
                starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        long_idx = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
        view = self.bytes.data
        spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), "u8"
        )
        return hashes

    def prefix_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length` bytes (at most 8) at each start offset."""
        return mix64(self._eight_bytes[starts] & _LOW_BYTE_MASKS[length])

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hashes(self.word_starts, self.word_ends)

    def kind_counts(self, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Count the bytes of each kind per segment. `bounds` must cover the whole buffer."""
        bins = owners(bounds) * len(BYTE_KINDS) + _KIND_OF_BYTE.take(self.bytes)
        counts = np.bincount(bins, minlength=(len(bounds) - 1) * len(BYTE_KINDS))
        return dict(zip(BYTE_KINDS, counts.reshape(-1, len(BYTE_KINDS)).T))

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a `width`-word n-gram repeated within its text."""
        text_ids = owners(self.word_bounds)
        ngrams = window_hashes(self.word_hashes(), width)
        starts = np.flatnonzero(text_ids[: len(ngrams)] == text_ids[width - 1 :])
        repeated = starts[
            duplicate_positions(ngrams[starts] + text_ids[starts].astype(np.uint64))
        ]
        covered = np.zeros(len(text_ids), dtype=bool)
        covered[repeated[:, None] + np.arange(width)] = True
        return covered

    def first_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to eight leading bytes of each span, packed into a uint64."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


class LineIndex:
    """An ordered index of the lines in a `TextBuffer` that contain at least one word."""

    def __init__(self, texts: TextBuffer):
        bounds = np.concatenate([[0], np.flatnonzero(texts.bytes == ord("\n")) + 1])
        word_bounds = np.searchsorted(texts.word_starts, bounds)
        non_blank = np.flatnonzero(np.diff(word_bounds))
        self.starts = bounds[non_blank]
        self.ends = bounds[non_blank + 1] - 1
        self.word_bounds = np.append(word_bounds[non_blank], word_bounds[-1])
        self.text_bounds = np.searchsorted(self.starts, texts.bounds)
        self.first_visible = texts.word_starts[self.word_bounds[:-1]]
        self.last_visible = texts.word_ends[self.word_bounds[1:] - 1] - 1
        keys = mix64(texts.hashes(self.starts, self.ends))
        keys += owners(self.text_bounds).astype(np.uint64)
        self.seen_before = np.ones(len(keys), dtype=bool)
        self.seen_before[np.unique(keys, return_index=True)[1]] = False


class HashLookup:
    """Sorted distinct hashes with a bitmap prefilter that quickly rejects most non-members."""

    _SLOT_MASK = (1 << 18) - 1

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        self._occupied = np.zeros(self._SLOT_MASK + 1, dtype=bool)
        self._occupied[self.hashes & self._SLOT_MASK] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `values` and in `self.hashes`."""
        value_idx = np.flatnonzero(
            self._occupied.take(values.view(np.int64) & self._SLOT_MASK)
        )
        hash_idx = np.searchsorted(self.hashes, values[value_idx])
        is_match = self.hashes.take(hash_idx, mode="clip") == values[value_idx]
        return value_idx[is_match], hash_idx[is_match]


def split_words(
    texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = visible
) -> pa.ListArray:
    """Split each text into word strings, for cases where word hashes are not sufficient."""
    text_buffer = TextBuffer(texts, in_word)
    offsets = lengths_to_bounds(text_buffer.word_ends - text_buffer.word_starts).astype(
        np.int32
    )
    buffers = map(
        pa.py_buffer, (offsets, text_buffer.bytes[in_word(text_buffer.bytes)])
    )
    words = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
    return pa.ListArray.from_arrays(text_buffer.word_bounds, words)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[rows]) for rows in slice_by_bytes(texts)]
            )

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()("text")


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of about `size` bytes, without splitting any individual text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    bounds = run_bounds(lengths_to_bounds(lengths)[:-1] // size).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(count, dtype=np.uint64)
    for shift in range(width):
        windows *= _ODD_MULTIPLIER
        windows += hashes[shift : shift + count]
    return mix64(windows)


def duplicate_positions(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values. An index may be returned more than once."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    return order[np.concatenate([ties, ties + 1])]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.intp)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
