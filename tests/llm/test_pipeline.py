"""End-to-end tests for the corpus pipeline."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from tokenizers import Tokenizer

import corpus_pipeline
from rosterlink.llm.queries import TOKENIZER
from rosterlink.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean = [(n, generate_text(rng, 100), "xyz"[n % 3]) for n in range(10, 40)]
    duplicates = [(1, clean[0][1], "x"), (50, clean[1][1] + " And more.", "y")]
    low_quality = [(60, "Too short.", "x"), (61, "again " * 99, "x")]
    rows = clean + duplicates + low_quality + make_edge_case_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    output_dir = Path(urlparse(pieces_df.inputFiles()[0]).path).parents[1]
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(df.columns) for df in stage_dfs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    input_ids = Counter(row[0] for row in rows)
    assert input_ids - filtered == Counter([60, 61, 9001, 9002, 9003, 9004, 9006, None])
    assert filtered - exact_deduped == Counter([1, 9007, -9008, None])
    assert exact_deduped - near_deduped == Counter([50])
    assert set(mixed) <= set(near_deduped) and mixed[10] == 3

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    token_counts = Counter()
    for row in stage_dfs[-1].collect():
        token_counts[row.doc_id] += (
            len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == token_counts


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
