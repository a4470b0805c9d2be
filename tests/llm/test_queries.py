"""Tests for the built-in corpus queries against pure Python, on sample data plus edge cases."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from rosterlink.llm import queries, sharding
from rosterlink.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, split_words
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_quality_rules import reference_quality_metrics
from tests.support import to_multiset, get_sample_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "source"]


@pytest.fixture(scope="module")
def rows():
    sample = pq.read_table(
        f"{get_sample_dir('sf0.01')}/documents.parquet", columns=DOCUMENT_COLUMNS
    )
    edge_cases = [
        (-n, text, source)
        for n, (_, text, source) in enumerate(make_edge_case_rows(), 1)
    ]
    return [*zip(*sample.to_pydict().values()), *edge_cases]


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table(list(zip(*rows)), DOCUMENT_COLUMNS), data_dir / "documents.parquet"
    )
    return str(data_dir)


def test_rule_verdicts(spark, rows, folder):
    verdicts = queries.rule_verdicts(spark, folder).collect()
    expected_metrics = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows
    ]
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected_metrics
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_texts_without_boilerplate(spark, rows, folder):
    cleaned = queries.texts_without_boilerplate(spark, folder).collect()
    assert to_multiset(
        (*row[:2], tuple(row[2]), row[3]) for row in cleaned
    ) == to_multiset((*row, len(row[2])) for row in reference_line_dedup(rows, 5))


def test_source_mix(spark, rows, folder):
    sizes = {doc_id: len(split_words(text)) for doc_id, text, _ in rows}
    totals = Counter()
    for doc_id, _, source in rows:
        totals[source] += sizes[doc_id]
    weights = dict(
        zip(sorted(totals, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    targets = {}
    while weights:
        per_weight = (totals.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * totals[s] for s in weights if weights[s] * per_weight > 3 * totals[s]
        }
        targets |= capped or {
            source: weight * per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    mix = {row.doc_id: row for row in queries.source_mix(spark, folder).collect()}
    sampled_sizes = Counter()
    for doc_id, _, source in rows:
        row = mix.pop(doc_id)
        assert row[1:4] == (
            sizes[doc_id],
            totals[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 3 * row.size
        sampled_sizes[source] += row.taken
    assert not mix
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            sizes[row[0]] for row in rows if row[2] == source
        )


def test_packed_pieces(spark, rows, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text, _ in rows
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_offsets[piece.sequence_id] <= 4096 - piece.length
        )
        sequence_offsets[piece.sequence_id] += piece.length


def test_sharded_documents(spark, rows, folder):
    size = sharding.TABLE_SIZE
    owners = {}
    probe_states = {}
    for name in (f"shard-{number:05d}" for number in range(queries.NUM_SHARDS)):
        digest = hashlib.sha256(name.encode()).hexdigest()
        probe_states[name] = (
            int(digest[:16], 16) % size,
            int(digest[16:32], 16) % (size - 1) + 1,
        )
    for _, name in zip(range(size), cycle(list(probe_states))):
        slot, stride = probe_states[name]
        while slot in owners:
            slot = (slot + stride) % size
        owners[slot], probe_states[name] = name, (slot, stride)

    hashes = {
        row[0]: np.uint64(xxhash.xxh64_intdigest(str(row[0]), 42)).view("i8")
        for row in rows
    }
    assert to_multiset(
        queries.sharded_documents(spark, folder).select("doc_id", "slot", "shard")
    ) == to_multiset(
        (doc_id, id_hash % size, owners[id_hash % size])
        for doc_id, id_hash in hashes.items()
    )
