"""Tests that tokenization and sequence packing preserve token IDs exactly."""

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterlink.llm import packing, tokenizing
from rosterlink.llm.queries import TOKENIZER
from rosterlink.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import to_multiset


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "WORD_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 3_000)
    rng = random.Random(9)
    path = resolve_tokenizer_path(name)
    fragments = [
        *"aZé'sİΣ1.,😀 \t\n\xa0\x85\x1c\0́ 한",
        "<|endoftext|>",
        " the ",
        "  ",
        "'re",
    ]
    tokenizer = Tokenizer.from_file(path)
    encoder = tokenizing.Encoder(Path(path).read_text("utf-8"))
    for batch_size in (1, 100, 100, 100, 100):
        texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_word_caching_is_used_only_when_tokenizer_config_supports_it():
    config = json.loads(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    )
    assert tokenizing.supports_word_caching(config)
    multiword_normalizer = {
        "type": "Replace",
        "pattern": {"String": "new york"},
        "content": "nyc",
    }
    config["normalizer"]["normalizers"].append(multiword_normalizer)
    config_json = json.dumps(config)
    text = "From New York."
    ids, _ = tokenizing.Encoder(config_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(10)
    cost_fn = packing.AttentionCost(model_width=8)
    lengths = sorted(
        (min(int(rng.paretovariate(1) * 20), 256) for _ in range(400)), reverse=True
    )
    num_sequences = -(-sum(lengths) // 256)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    assigned = Counter()
    for piece, start, length, sequence, offset in packing.assign_pieces(
        lengths, 256, cost_fn
    ):
        candidates = [
            n for n in range(num_sequences) if used[n] + lengths[piece] - start <= 256
        ]
        if candidates:
            assert sequence == min(candidates, key=costs.__getitem__)
        else:
            assert offset == min(used) and offset + length == 256
        assert (start, offset) == (assigned[piece], used[sequence])
        assigned[piece] += length
        used[sequence] += length
        costs[sequence] += cost_fn(length)
    assert [assigned[piece] for piece in range(400)] == lengths and max(used) <= 256


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(11)
    path = resolve_tokenizer_path(TOKENIZER)
    rows = [
        (n, generate_text(rng, rng.randint(1, 300)), "a") for n in range(150)
    ] + make_edge_case_rows()
    rows += [(500, "A hot row.", "a")] * 100
    docs = documents(spark, rows, "length", "ids")
    packed_df = packing.pack_documents(
        docs, path, end_id=2, capacity=500, pool_bytes=150_000
    ).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 7, 500).collect()
    }
    packed_df.unpersist()

    actual = []
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        indexed_ids = enumerate(ids.tolist(), piece.start)
        actual += [(piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_ids]
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (n, tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
        for n, t, _ in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 500 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding
    assert (
        len(sequences) < len(actual) / 500 + 3
    ), "less than a sequence of padding in each pool"


def test_empty_input(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER), 2
        ).collect()
        == []
    )
