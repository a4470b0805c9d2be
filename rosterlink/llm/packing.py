"""Cost-balanced packing of tokenized documents into training sequences.

With cross-document attention masked, the cost of a piece of n tokens has a linear and a quadratic
term in n. Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough free
capacity. This balances training time across sequences as well as token counts. Pieces are
hash-partitioned into pools of a few thousand sequences, which are packed independently.

Each pool allocates the minimum number of sequences for its tokens, so its total padding is less
than one sequence. A document is split if it exceeds the capacity or no sequence has room for it.

Null or empty text produces one piece containing only the end token. Every token belongs to exactly
one piece, regardless of text length. Duplicate rows and rows with null ids are all packed. Ties are
broken by id and content, so results do not depend on row order. Empty input returns an empty
result. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from rosterlink.llm.text_arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    slice_by_bytes,
)
from rosterlink.llm.tokenizing import BroadcastTokenizer

SEQUENCE_CAPACITY = 4096

# Approximate bytes of input text per pool.
POOL_BYTES = 8 << 20

_ROW_BYTES = 64
_UNPLACED_SCHEMA = (
    "pool long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
_PLACED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for a piece, in units of the linear cost of one token.

    A transformer layer of width d takes about 24 * d ** 2 operations per token, plus 4 * d per
    pair of tokens in a piece.
    """

    model_width: int = 2048

    def __call__(self, length):
        return length + length * length / (6 * self.model_width)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    cost_fn: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, appending `end_id` to each, and return one row per piece.

    A piece covers `length` of its document's `doc_tokens` tokens from `start`, and is placed at
    `offset` in `sequence_id`. `ids` holds the token ids as little-endian uint32 values.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    narrow = np.min_scalar_type(max(tokenizer.largest_id, end_id))
    total_bytes = docs.agg(
        expr(f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)")
    ).first()[0]
    pools = 1 + (total_bytes or 0) // pool_bytes
    return (
        docs.selectExpr(
            "bigint(doc_id) doc_id", "make_valid_utf8(coalesce(text, '')) text"
        )
        .mapInArrow(
            partial(_tokenize_and_split, tokenizer, end_id, capacity, narrow, pools),
            _UNPLACED_SCHEMA,
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, cost_fn, narrow, pools),
            _PLACED_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Concatenate pieces into rows of sequence_id, n_tokens, cost, piece `lengths` and padded `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts"),
    )
    concat_sql = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padded_bytes_sql = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    ids_sql = f"rpad({concat_sql}, {padded_bytes_sql}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids"
    return sequences_df.selectExpr(
        "sequence_id", "n_tokens", "cost", "parts.length AS lengths", ids_sql
    )


def assign_pieces(
    lengths: Sequence[int], capacity: int, cost_fn: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (piece, offset in piece, length, sequence, offset in sequence) for descending `lengths`.

    Sequences too full for the current piece are deferred, ordered by free capacity, until a piece
    fits. A piece that fits nowhere is split to fill the largest gap, and the remainder is requeued.
    """
    piece_heap = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    cost_heap = [(0.0, sequence, 0) for sequence in range(-(-sum(lengths) // capacity))]
    deferred_heap: list[tuple[int, float, int]] = []
    while piece_heap:
        neg_length, piece, piece_offset = heapq.heappop(piece_heap)
        length = -neg_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, used_tokens))
        while cost_heap and cost_heap[0][2] + length > capacity:
            total_cost, sequence, used_tokens = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (used_tokens, total_cost, sequence))
        if cost_heap:
            total_cost, sequence, used_tokens = heapq.heappop(cost_heap)
        else:
            used_tokens, total_cost, sequence = heapq.heappop(deferred_heap)
            free_tokens = capacity - used_tokens
            heapq.heappush(
                piece_heap, (free_tokens - length, piece, piece_offset + free_tokens)
            )
            length = free_tokens
        yield piece, piece_offset, length, sequence, used_tokens
        if used_tokens + length < capacity:
            heapq.heappush(
                cost_heap,
                (total_cost + cost_fn(length), sequence, used_tokens + length),
            )


def _tokenize_and_split(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    narrow: np.dtype,
    pools: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize, split at `capacity` and assign pools, spreading duplicate pieces across pools."""
    encoder = tokenizer.encoder()
    seen_counts = Counter()

    def assign_pool(doc_id: int | None, start: int, ids: bytes) -> int:
        piece_hash = xxhash.xxh3_64_intdigest(f"{doc_id} {start} ".encode() + ids)
        seen_counts[piece_hash] += 1
        return (piece_hash + seen_counts[piece_hash]) % pools

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            ids, bounds = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids.astype(narrow), bounds[1:], end_id)
            doc_tokens = np.diff(bounds).astype(np.int64) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_idx, start = (
                owners(lengths_to_bounds(piece_counts)),
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity,
            )
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            doc_id, token_bytes = batch["doc_id"][row_slice].take(
                doc_idx
            ), _to_binary_array(ids, length)
            pool_ids = map(
                assign_pool, doc_id.to_pylist(), start.tolist(), token_bytes.to_pylist()
            )
            yield pa.record_batch(
                [
                    list(pool_ids),
                    doc_id,
                    start,
                    length,
                    doc_tokens[doc_idx],
                    token_bytes,
                ],
                names=["pool", "doc_id", "start", "length", "doc_tokens", "ids"],
            )


def _pack_pool(
    pool: pa.Table, capacity: int, cost_fn: AttentionCost, narrow: np.dtype, pools: int
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pool = pool.sort_by([("length", "descending"), *tie_breakers])
    assignments = np.array(
        list(assign_pieces(pool["length"].to_pylist(), capacity, cost_fn))
    )
    piece, piece_offset, length, sequence, offset = assignments[
        np.argsort(assignments[:, 3], kind="stable")
    ].T
    token_arrays = [np.frombuffer(ids, narrow) for ids in pool["ids"].to_pylist()]
    ids = [
        token_arrays[row][start:end]
        for row, start, end in zip(piece, piece_offset, piece_offset + length)
    ]
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + piece_offset,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "sequence_id": sequence * pools + pool["pool"][0].as_py(),
            "offset": offset,
            "cost": cost_fn(length),
            "ids": _to_binary_array(np.concatenate(ids, dtype="<u4"), length),
        }
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_bounds(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
