"""Encode texts as token ids with a `tokenizers` file, caching the ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterlink.llm.text_arrays import TextBuffer, lengths_to_bounds, concat_ranges

# Per-worker word cache limits: slots in each of its two hash tables, and ids stored before a reset.
WORD_SLOTS = 1 << 20
REMEMBERED_IDS = 1 << 23

_WORDS_PER_CALL = 256

# Tokenizer steps known to process each word independently, as declared in the tokenizer file.
_LOWERCASE = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def supports_word_caching(config: dict) -> bool:
    """Check whether the tokenizer config guarantees that a word's ids are context-independent."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        step = config.get(section)
        return step.get(list_key, [step]) if step else []

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        _LOWERCASE in normalizers
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizers[:1] == [_WORD_SPLITTER]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not config["model"].get("dropout")
        and all(re.fullmatch(r"[<\[]\S*[>\]]", token) for token in added_tokens)
    )


class Encoder:
    """Batch encoder producing the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer is configured to drop whitespace, ignore case and split off punctuation, a
    text's ids are the concatenated ids of its words, so only uncached words need to be tokenized.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()
        self._by_words = supports_word_caching(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        if self._by_words:
            return self._encode_by_words(texts)
        encoded = [self._encode(text).ids for text in texts.to_pylist()]
        ids = pa.array(encoded, pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_by_words(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memory.is_full():
            self._memory = _WordCache()
        texts = TextBuffer(batch)
        starts, ends = _normalize_words(texts)
        prefixes = texts.first_bytes(starts, ends - starts)
        keys = np.column_stack([texts.hashes(starts, ends), prefixes])
        refs = self._memory.find(keys)
        misses = np.flatnonzero(refs == 0)
        spans = zip(starts[misses].tolist(), ends[misses].tolist())
        raw, vocab = texts.bytes.tobytes(), {}
        vocab_idx = [
            vocab.setdefault(raw[start:end].decode(), len(vocab))
            for start, end in spans
        ]
        new_refs = [self._learn(words) for words in _chunk_words(list(vocab))]
        if new_refs:
            refs[misses] = np.concatenate(new_refs)[vocab_idx]
            self._memory.note(keys[misses], refs[misses])
        ids, lengths = self._memory.ids_at(refs)
        return ids, lengths_to_bounds(lengths)[np.searchsorted(starts, texts.bounds)]

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode words in one call and cache their ids, mapping tokens to words by start offset."""
        encoding = self._encode(" ".join(words))
        word_starts = lengths_to_bounds([len(word) + 1 for word in words])
        bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return self._memory.store(encoding.ids, bounds)

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)


class _WordCache:
    """Token id cache, keyed by a word's 64-bit hash and its first eight bytes.

    Each value is a reference that packs the offset of the word's ids (high 32 bits) and their count
    (low 32 bits); 0 means a cache miss. The first table retains the earliest words seen, which tend
    to be the most frequent. The second handles slot collisions and retains the most recent word.
    """

    def __init__(self):
        self._first, self._second = np.zeros((2, WORD_SLOTS, 3), dtype=np.uint64)
        self._ids = array("I", [0])

    def is_full(self) -> bool:
        return len(self._ids) > REMEMBERED_IDS

    def find(self, keys: np.ndarray) -> np.ndarray:
        def probe(table: np.ndarray, shift: int, query: np.ndarray) -> np.ndarray:
            entries = table.take(self._slots(query, shift), axis=0)
            return entries[:, 2] * (
                (entries[:, 0] == query[:, 0]) & (entries[:, 1] == query[:, 1])
            )

        refs = probe(self._first, 0, keys)
        misses = np.flatnonzero(refs == 0)
        refs[misses] = probe(self._second, 32, keys[misses])
        return refs

    def note(self, keys: np.ndarray, refs: np.ndarray) -> None:
        entries = np.column_stack([keys, refs])
        slots = self._slots(keys, 0)
        is_free = self._first[slots, 2] == 0
        self._first[slots[is_free]] = entries[is_free]
        self._second[self._slots(keys, 32)[~is_free]] = entries[~is_free]

    def store(self, ids: list[int], bounds: np.ndarray) -> np.ndarray:
        refs = len(self._ids) + bounds[:-1] << 32 | np.diff(bounds)
        self._ids.extend(ids)
        return refs.view(np.uint64)

    def ids_at(self, refs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = refs.view(np.int64) >> 32
        lengths = refs.view(np.int64) & 0xFFFFFFFF
        return (
            np.frombuffer(self._ids, np.uint32).take(concat_ranges(offsets, lengths)),
            lengths,
        )

    @staticmethod
    def _slots(keys: np.ndarray, shift: int) -> np.ndarray:
        return keys[:, 0].view(np.int64) >> shift & WORD_SLOTS - 1


def _normalize_words(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each word's first letter in place, and split off a final "," or "." after a-z."""
    data = texts.bytes
    starts = texts.word_starts
    ends = texts.word_ends

    def in_range(positions: np.ndarray, low: str, high: str) -> np.ndarray:
        return data[positions] - np.uint8(ord(low)) <= ord(high) - ord(low)

    data[starts[in_range(starts, "A", "Z")]] += ord("a") - ord("A")
    punctuated = np.flatnonzero(
        (data[ends - 1] == ord(",")) | (data[ends - 1] == ord("."))
    )
    punctuated = punctuated[in_range(ends[punctuated] - 2, "a", "z")]
    split_points = ends[punctuated] - 1
    return np.insert(starts, punctuated + 1, split_points), np.insert(
        ends, punctuated, split_points
    )


def _chunk_words(words: list[str]) -> list[list[str]]:
    return [
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    ]


class BroadcastTokenizer:
    """A tokenizer file read on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached on the broadcast value for reuse across tasks."""
        state = self._broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
