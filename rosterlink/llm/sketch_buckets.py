"""Candidate generation for the pigeonhole join: any two matching shingle sets share a bucket.

Matching sketches differ in only a few blocks, so each set must share a minimum number of signatures
(`needs`) with any match. Signatures are counted in shards, and those unique to one set are dropped,
which leaves most sets below their minimum. The remaining sets also skip their `needs - 1` most
frequent signatures (prefix filtering), so that shared passages do not put unrelated texts in one
bucket. The rarest signature that a matching pair shares is retained by both sets. Its bucket key,
the `pivot`, is the lowest tag among the sets that contain it, so the hundreds of signatures in a
cluster of duplicates collapse into a few buckets.

Signatures are shuffled in batched messages. The shard count grows with the corpus, but a task's
buffer size is fixed. Above `fan_out` shards, the shuffle therefore has two stages: each buffer is
partitioned by shard group, then relays repartition each group's messages by shard. The fan-out of
both stages is the square root of the shard count.

In this module, a set is identified by a 64-bit `tag`, and a signature by a code made of its shard
and 32 more bits. Collisions in either can only add candidates to a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from rosterlink.llm.corpus import (
    ensure_deterministic_order,
    row_key,
    with_struct_fields,
)
from rosterlink.llm.parity_sketches import ShingleSets, SimilarityConfig
from rosterlink.llm.text_arrays import (
    HashLookup,
    distinct,
    duplicate_positions,
    run_bounds,
    slice_by_bytes,
    apply_text_udf,
)
from rosterlink.operators.joins import lookup
from rosterlink.session import materialize_iteration

# Target shard size: each shard receives the signatures of about this many shingles.
SHARD_SHINGLES = 2_000_000

# A signature is hot if it occurs in more sets than this within one task's buffer. To avoid skew,
# its postings are spread across all shards and counted later by partial aggregation.
HOT_SIGNATURE_THRESHOLD = 64

# Maximum number of shards a buffer is partitioned into directly, to keep per-message overhead low.
FAN_OUT = 32_768

_SHARD_SHIFT = 32
_SHARD_LOCAL_MASK = (1 << _SHARD_SHIFT) - 1

# A message carries (signature, tag) postings to one shard. Its kind is one of: regular postings,
# a notification that some of the shard's signatures are hot, hot postings to forward, or postings
# to relay. A signature's shard is `home`, plus its offset if the message has `offsets`.
_ORDINARY, _NEWS, _CROWDED, _RELAYED = range(4)
_MESSAGE_SCHEMA = """
    shard int, kind int, home int, offsets array<short>,
    signatures array<int>, tags array<long>, runs array<int>"""

# A match records either how many blocks a set shares under a pivot, or that the set contains a hot
# signature (`crowded`). Matches are also batched, and shuffled by tag for aggregation.
_MATCH_COLUMNS = ("crowded", "tag", "parity", "commonness", "pivot", "blocks")
_MATCH_SCHEMA = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)

Postings = tuple[np.ndarray, np.ndarray]


def summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's row_key, digest, tag, n_shingles and minimum overlap per band parity."""
    schema = "digest binary, tag long, n_shingles long, needs_even long, needs_odd long"
    keyed = docs.select(row_key().alias("row_key"), "text")
    return with_struct_fields(
        keyed, apply_text_udf(partial(_summarize_texts, similarity), schema)
    ).drop("text")


def bucket_members(
    docs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    shard_shingles: int = SHARD_SHINGLES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Assign `sets`, the distinct shingle sets of `docs`, to buckets: a row per set and `pivot`."""
    shards = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // shard_shingles
    span = _shards_per_group(shards, fan_out)

    def relay(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _relay_messages(parcels, shard_shingles)

    def count_shard(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _count_shard(parcels, 2 * shard_shingles):
            yield _partition_matches(matches, shards)

    # Messages depend on which texts share a buffer, so task retries need a deterministic row order.
    texts = ensure_deterministic_order(docs.select("text"), xxhash64("text"))
    messages = texts.mapInArrow(
        partial(_emit_postings, similarity, shards, span, shard_shingles),
        _MESSAGE_SCHEMA,
    )
    if span > 1:
        messages = messages.groupBy("shard").applyInArrow(relay, _MESSAGE_SCHEMA)
    aggregated = materialize_iteration(
        messages.groupBy("shard")
        .applyInArrow(
            count_shard, f"shard long, findings array<struct<{_MATCH_SCHEMA}>>"
        )
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_matches, f"{_MATCH_SCHEMA}, holders array<long>")
    )
    shared_blocks = aggregated.filter("crowded IS NULL").drop("holders")
    hot_postings = aggregated.filter("crowded IS NOT NULL").select(
        "crowded", "tag", "holders"
    )
    if not hot_postings.isEmpty():
        shared_blocks = shared_blocks.union(_count_hot_signatures(hot_postings, shards))

    frequency_window = Window.partitionBy("tag", "parity").orderBy(
        desc("commonness"), "pivot"
    )
    ranked = shared_blocks.repartition("tag").withColumn(
        "so_far", F.sum("blocks").over(frequency_window)
    )
    candidates = ranked.join(sets, "tag").filter(
        "so_far >= if(parity = 0, needs_even, needs_odd)"
    )
    return candidates.select("pivot", *sets.columns).distinct()


def _count_hot_signatures(lists: DataFrame, shards: int) -> DataFrame:
    """Compute matches from per-shard hot posting lists, where `tag` is the minimum of `holders`."""
    signature_stats = lists.groupBy("crowded").agg(
        expr("floor(log2(sum(size(holders)))) AS commonness"),
        F.min("tag").alias("pivot"),
    )
    enriched = lookup(lists, signature_stats, "crowded").withColumn(
        "shard", pmod("tag", lit(shards))
    )
    return enriched.groupBy("shard").applyInArrow(_count_by_tag, _MATCH_SCHEMA)


def _count_by_tag(lists: pa.Table) -> pa.Table:
    tag_lists = lists["holders"].combine_chunks()
    exploded = lists.drop_columns("holders").take(tag_lists.value_parent_indices())
    columns = [
        tag_lists.flatten(),
        exploded["crowded"].to_numpy() & 1,
        exploded["commonness"],
        exploded["pivot"],
    ]
    return _sum_blocks(_single_block_matches(columns))


def _digests_to_tags(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8")[::2]


def _summarize_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    sets = ShingleSets(texts, similarity)
    digests, (rows, signatures), (own_band, _) = (
        sets.digests(),
        sets.signatures(),
        sets.bands(),
    )
    packed_keys = distinct(
        rows << _SHARD_SHIFT | signatures.view(np.int64) & _SHARD_LOCAL_MASK
    )
    counts = np.bincount(
        packed_keys >> _SHARD_SHIFT << 1 | packed_keys & 1, minlength=2 * len(texts)
    )
    fields = {
        "digest": digests,
        "tag": _digests_to_tags(digests),
        "n_shingles": sets.sizes,
    }
    for parity, name in enumerate(("needs_even", "needs_odd")):
        fields[name] = counts[parity::2] - sets.tolerance(
            own_band + (own_band + parity) % 2
        )
    return pa.record_batch(fields).to_struct_array()


def _shards_per_group(shards: int, fan_out: int) -> int:
    """Return the shard group size, which is 1 unless the shard count exceeds `fan_out`."""
    return 1 if shards <= fan_out else isqrt(shards - 1) + 1


def _emit_postings(
    similarity: SimilarityConfig,
    shards: int,
    span: int,
    buffer_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route a task's signatures to their shards, deduplicating sets within each buffer."""
    buffer, n_buffered, seen = [], 0, set()

    def flush() -> Iterator[pa.RecordBatch]:
        codes, tags = _joined(buffer)
        hot_codes = _find_hot_codes(codes)
        regular, hot = _set_aside(codes, tags, hot_codes)
        # A content-derived salt selects the relay in each group and the shard for hot postings.
        salt = int(tags.sum())
        yield _encode_messages(
            _RELAYED if span > 1 else _ORDINARY, *regular, span, salt % span
        )
        if len(hot_codes):
            yield _encode_messages(_NEWS, hot_codes, np.zeros_like(hot_codes))
            hot_messages = _encode_messages(_CROWDED, *hot)
            shard = pa.array(np.full(len(hot_messages), salt % shards, np.int32))
            yield hot_messages.set_column(0, "shard", shard)

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            sets = ShingleSets(batch["text"][row_slice], similarity)
            digests, (rows, signatures) = sets.digests(), sets.signatures()
            is_new = np.zeros(len(digests), dtype=bool)
            for row, digest in enumerate(digests):
                is_new[row] = digest not in seen
                seen.add(digest)
            shard = (signatures >> _SHARD_SHIFT) * shards >> _SHARD_SHIFT
            codes = (shard << _SHARD_SHIFT | signatures & _SHARD_LOCAL_MASK).view(
                np.int64
            )
            keep_mask = is_new[rows]
            buffer.append(
                (codes[keep_mask], _digests_to_tags(digests)[rows[keep_mask]])
            )
            n_buffered += np.count_nonzero(keep_mask)
            if n_buffered > buffer_size:
                yield from flush()
                buffer, n_buffered, seen = [], 0, set()
    if n_buffered:
        yield from flush()


def _encode_messages(
    kind: int, codes: np.ndarray, tags: np.ndarray, span: int = 1, relay_offset: int = 0
) -> pa.RecordBatch:
    """Build one message per group of `span` shards, addressed to the shard at `relay_offset`.

    Tags are run-length encoded when that is more compact.
    """
    groups = (codes >> _SHARD_SHIFT) // span
    order = np.sort(groups << _SHARD_SHIFT | np.arange(len(codes))) & _SHARD_LOCAL_MASK
    codes = codes[order]
    tags = tags[order]
    groups = groups[order]
    bounds = run_bounds(groups)
    base_shards = (groups[bounds[:-1]] * span).astype(np.int32)

    def to_lists(
        offsets: np.ndarray, values: np.ndarray, include: bool = True
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            offsets * include, values if include else values[:0]
        )

    runs = distinct(np.concatenate([bounds, run_bounds(tags)]))
    use_rle = 3 * len(runs) < 2 * len(tags)
    first_runs = np.searchsorted(runs, bounds)
    return pa.record_batch(
        {
            "shard": base_shards + relay_offset,
            "kind": np.full_like(base_shards, kind),
            "home": base_shards,
            "offsets": to_lists(
                bounds, ((codes >> _SHARD_SHIFT) % span).astype(np.int16), span > 1
            ),
            "signatures": to_lists(bounds, codes.astype(np.int32)),
            "tags": (
                to_lists(first_runs, tags[runs[:-1]])
                if use_rle
                else to_lists(bounds, tags)
            ),
            "runs": to_lists(first_runs, np.diff(runs).astype(np.int32), use_rle),
        }
    )


def _decode_messages(parcels: pa.RecordBatch, kind: int) -> Postings:
    parcels = parcels.filter(parcels["kind"].to_numpy() == kind)

    def flatten_optional(name: str, aligned_with: str, default: int) -> np.ndarray:
        counts = parcels[aligned_with].value_lengths().to_numpy()
        is_present = np.repeat(parcels[name].value_lengths().to_numpy() > 0, counts)
        filled = np.full(len(is_present), default, np.int64)
        filled[is_present] = parcels[name].flatten().to_numpy()
        return filled

    signatures, tags = (
        parcels[name].flatten().to_numpy() for name in ("signatures", "tags")
    )
    base_shards = np.repeat(
        parcels["home"].to_numpy(), parcels["signatures"].value_lengths().to_numpy()
    )
    shards = base_shards + flatten_optional("offsets", "signatures", 0)
    codes = shards << _SHARD_SHIFT | signatures.view(np.uint32)
    return codes, np.repeat(tags, flatten_optional("runs", "tags", 1))


def _relay_messages(
    parcels: Iterable[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Repartition a group's relayed postings by shard, passing other messages through unchanged."""
    buffer, n_buffered = [], 0
    for batch in parcels:
        yield batch.filter(batch["kind"].to_numpy() != _RELAYED)
        buffer.append(_decode_messages(batch, _RELAYED))
        n_buffered += len(buffer[-1][0])
        if n_buffered > buffer_size:
            yield _encode_messages(_ORDINARY, *_joined(buffer))
            n_buffered = 0
    if n_buffered:
        yield _encode_messages(_ORDINARY, *_joined(buffer))


def _count_shard(
    parcels: Iterable[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.Table]:
    """Yield matches for a shard's shared signatures, flushing hot postings as the buffer fills.

    A signature is also treated as hot if it takes up a thousandth of the buffer. This check is
    repeated at the end, so the result does not depend on message arrival order.
    """
    buffer, n_buffered, hot_codes = [], 0, np.zeros(0, dtype=np.int64)

    def drain_and_split() -> tuple[Postings, Postings]:
        nonlocal hot_codes
        codes, tags = _joined(buffer)
        detected = _find_hot_codes(
            codes, max(HOT_SIGNATURE_THRESHOLD, buffer_size // 1000)
        )
        hot_codes = distinct(np.concatenate([hot_codes, detected]))
        return _set_aside(codes, tags, hot_codes)

    for batch in parcels:
        yield _hot_postings_table(*_decode_messages(batch, _CROWDED))
        hot_codes = distinct(
            np.concatenate([hot_codes, _decode_messages(batch, _NEWS)[0]])
        )
        buffer.append(_decode_messages(batch, _ORDINARY))
        n_buffered += len(buffer[-1][0])
        if n_buffered > buffer_size:
            regular, hot = drain_and_split()
            yield _hot_postings_table(*hot)
            buffer, n_buffered = [regular], 0
    regular, hot = drain_and_split()
    yield _hot_postings_table(*hot)
    yield _count_shared_blocks(*regular)


def _count_shared_blocks(codes: np.ndarray, tags: np.ndarray) -> pa.Table:
    """Return each tag's shared `blocks`, with their pivot and log2 frequency (`commonness`)."""
    duplicates = distinct(duplicate_positions(codes))
    order = duplicates[np.lexsort((tags[duplicates], codes[duplicates]))]
    posting_bounds = distinct(
        np.concatenate([run_bounds(codes[order]), run_bounds(tags[order])])
    )
    order = order[posting_bounds[:-1]]
    codes, tags = codes[order], tags[order]
    bounds = run_bounds(codes)
    set_counts = np.diff(bounds)
    log_frequency = np.log2(set_counts).astype(np.int64).repeat(set_counts)
    matches = _single_block_matches(
        [tags, codes & 1, log_frequency, tags[bounds[:-1]].repeat(set_counts)]
    )
    return matches.filter(np.repeat(set_counts > 1, set_counts))


def _single_block_matches(columns: list) -> pa.Table:
    n_rows = len(columns[0])
    return pa.table(
        [pa.nulls(n_rows, pa.int64()), *columns, np.ones(n_rows, np.int64)],
        _MATCH_COLUMNS,
    )


def _hot_postings_table(codes: np.ndarray, tags: np.ndarray) -> pa.Table:
    null_columns = [pa.nulls(len(codes), pa.int64())] * (len(_MATCH_COLUMNS) - 2)
    return pa.table([codes, tags, *null_columns], names=_MATCH_COLUMNS)


def _partition_matches(matches: pa.Table, shards: int) -> pa.RecordBatch:
    matches = _sum_blocks(matches)
    shard = matches["tag"].to_numpy() % shards
    order = np.argsort(shard, kind="stable")
    bounds = run_bounds(shard[order])
    columns = [column.combine_chunks().take(order) for column in matches.columns]
    messages = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(columns, _MATCH_COLUMNS)
    )
    return pa.record_batch({"shard": shard[order[bounds[:-1]]], "findings": messages})


def _aggregate_shard_matches(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the matches for a shard's tags, and collect a posting list for each hot signature."""
    totals = []
    for batch in parcels:
        matches = pa.Table.from_struct_array(batch["findings"].flatten())
        totals = [_sum_blocks(pa.concat_tables([*totals, matches]))]
    is_hot = pc.field("crowded").is_valid()
    posting_lists = totals[0].filter(is_hot).group_by("crowded", use_threads=False)
    posting_lists = posting_lists.aggregate([("tag", "min"), ("tag", "list")])
    posting_lists = posting_lists.rename_columns(
        {"tag_min": "tag", "tag_list": "holders"}
    )
    combined = pa.concat_tables(
        [totals[0].filter(~is_hot), posting_lists], promote_options="default"
    )
    yield from combined.to_batches()


def _sum_blocks(matches: pa.Table) -> pa.Table:
    groups = matches.group_by(list(_MATCH_COLUMNS[:-1]), use_threads=False)
    return groups.aggregate([("blocks", "sum")]).rename_columns(
        {"blocks_sum": "blocks"}
    )


def _joined(buffer: list[Postings]) -> Postings:
    """Concatenate the buffered postings into one (codes, tags) pair and clear the buffer."""
    codes, tags = map(np.concatenate, zip(*buffer))
    buffer.clear()
    return codes, tags


def _find_hot_codes(
    codes: np.ndarray, threshold: int = HOT_SIGNATURE_THRESHOLD
) -> np.ndarray:
    sorted_codes = np.sort(codes)
    return distinct(
        sorted_codes[threshold:][sorted_codes[threshold:] == sorted_codes[:-threshold]]
    )


def _set_aside(
    codes: np.ndarray, tags: np.ndarray, hot_codes: np.ndarray
) -> tuple[Postings, Postings]:
    hot_idx, _ = HashLookup(hot_codes).find(codes)
    return (np.delete(codes, hot_idx), np.delete(tags, hot_idx)), (
        codes[hot_idx],
        tags[hot_idx],
    )
