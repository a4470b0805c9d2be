"""Exact BM25 ranking with integer arithmetic, as a maximum inner product search over ball trees.

A score is the dot product of a query's term weights and a document's saturated term frequencies.
Queries are processed in blocks of bounded size. For each block, one pass materializes per-document
counts of the block's terms, from which Spark aggregates the corpus statistics. Each task then
indexes its vectors in `ball_tree`s and runs a best-first search, reusing the score thresholds
across trees. Only each task's top-k hits are shuffled.

A term is a run of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. Terms are
compared as strings and deduplicated within a query. Documents that are null or have no terms are
excluded from the statistics and never match, and such queries return no hits. Texts are never
truncated. Ties are broken by ascending id, nulls last. Duplicate documents are counted and ranked
separately. Query rows with the same id, including null, are merged into one query. Empty input
returns an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from rosterlink.llm.ball_tree import BallTree, SparseRows
from rosterlink.llm.expressions import ascii_lower
from rosterlink.llm.text_arrays import (
    lengths_to_bounds,
    owners,
    run_bounds,
    apply_text_udf,
    split_words,
)
from rosterlink.operators.joins import union_all
from rosterlink.operators.ranking import top_per_key
from rosterlink.session import materialize_iteration, create_empty_df

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# Memory overhead per query term, excluding its text.
_TERM_OVERHEAD_BYTES = 24

_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_HIT_SORT_KEYS = [
    ("query", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 (k1 in tenths, b in percent), so scores are independent of summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        """Return a term's inverse document frequency (IDF), scaled by 1,000."""
        return floor(1000 * ln(lit(2.0 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_length: Column, num_docs: int, total_terms: int) -> Column:
        """Return the length normalization: the term frequency at half saturation, scaled by 1,000."""
        scaled_length = doc_length.cast("decimal(38)") * self.b_percent * num_docs
        relative_length = call_function("div", scaled_length, lit(total_terms))
        return self.k1_tenths * (100 - self.b_percent + relative_length)

    @staticmethod
    def saturated(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths of the maximum term contribution."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)


@dataclass(frozen=True)
class SearchLimits:
    """Size limits for splitting up the search. They do not affect the results.

    A query block is sent to every task and is limited to `block_bytes`, unless it contains a single
    query. A tree holds at most `tree_rows` documents, and a leaf at most `leaf_rows`.
    """

    block_bytes: int = 4 << 20
    tree_rows: int = 2048
    leaf_rows: int = 16


def search(
    docs: DataFrame,
    queries: DataFrame,
    top_k: int = 10,
    bm25: Bm25 = Bm25(),
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the `top_k` documents with a positive score for each of the `queries` (item_id, text).

    The output columns are item_id, rank (1-based), doc_id and score.
    """
    if top_k < 1:
        raise ValueError(f"At least one document must be asked for: {top_k}")
    id_type = queries.select("item_id").schema[0].dataType.simpleString()
    hit_dfs = [
        create_empty_df(
            docs.sparkSession, f"item_id {id_type}, doc_id long, score long"
        )
    ]
    for block in split_query_blocks(queries, sizes.block_bytes):
        hit_dfs.append(_search_block(docs, block, top_k, bm25, sizes))
    sort_order = [desc("score"), asc_nulls_last("doc_id")]
    ranked_df = top_per_key(union_all(hit_dfs), ["item_id"], sort_order, top_k, "rank")
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def split_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of `item_id` and distinct `terms`, bisecting hash ranges to fit `block_bytes`."""
    terms = array_distinct(
        regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0)
    )
    terms_df = materialize_iteration(
        queries.select("item_id", explode(terms).alias("term")).distinct()
    )
    id_hash = xxhash64("item_id")
    pending_ranges = [(-(2**63), 2**63 - 1)]
    while pending_ranges:
        block_df = terms_df.filter(id_hash.between(*pending_ranges.pop()))
        size_expr = F.sum(octet_length("term") + _TERM_OVERHEAD_BYTES)
        size_bytes, low, high = block_df.agg(
            size_expr, F.min(id_hash), F.max(id_hash)
        ).first()
        if size_bytes and size_bytes > block_bytes and low < high:
            pending_ranges += [(low, (low + high) // 2), ((low + high) // 2 + 1, high)]
        elif size_bytes:
            yield block_df.groupBy("item_id").agg(
                collect_list("term").alias("terms")
            ).toArrow()


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each doc_id with its `length` in terms, in-vocabulary `terms` and their `counts`."""

    def count_terms(batch: pa.Array) -> pa.Array:
        terms = split_words(pc.ascii_lower(batch), _IS_TERM_BYTE.take)
        term_ids = pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = np.sort(
            (owners(terms.offsets.to_numpy()) << 32 | term_ids)[term_ids >= 0]
        )
        key_bounds = run_bounds(doc_term_keys)
        row, term_id = np.divmod(doc_term_keys[key_bounds[:-1]], 1 << 32)
        offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, np.int32(v))
            for v in (term_id, np.diff(key_bounds))
        )
        fields = [terms.value_lengths(), *list_arrays]
        return pa.StructArray.from_arrays(fields, ["length", "terms", "counts"])

    counts_col = apply_text_udf(
        count_terms, "length int, terms array<int>, counts array<int>"
    )
    counts_df = docs.select(col("doc_id").cast("long"), counts_col.alias("counted"))
    return counts_df.select("doc_id", "counted.*")


def _search_block(
    docs: DataFrame, block: pa.Table, top_k: int, bm25: Bm25, sizes: SearchLimits
) -> DataFrame:
    """Return each partition's top-k hits (item_id, doc_id, score) for one block of queries."""
    terms = block["terms"].combine_chunks()
    encoded_terms = terms.flatten().cast(pa.string()).dictionary_encode()
    counts_df = materialize_iteration(term_counts(docs, encoded_terms.dictionary))
    num_docs, total_terms = counts_df.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    doc_freq_df = (
        counts_df.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf_table = doc_freq_df.select(
        "term", bm25.weight(col("count"), num_docs)
    ).toArrow()
    idf = np.zeros(len(encoded_terms.dictionary), dtype=np.int64)
    idf[idf_table[0].to_numpy()] = idf_table[1].to_numpy()
    term_ids = encoded_terms.indices.to_numpy()
    query_vectors = SparseRows(
        lengths_to_bounds(terms.value_lengths().to_numpy()), term_ids, idf[term_ids]
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((len(query_vectors), top_k), dtype=np.int64)
        hits = _HIT_SCHEMA.empty_table()
        for batch in batches:
            for start in range(0, len(batch), sizes.tree_rows):
                chunk = batch.slice(start, sizes.tree_rows)
                tree = BallTree(_to_sparse_rows(chunk), sizes.leaf_rows)
                query_idx, row_idx, scores = np.concatenate(
                    list(tree.search(query_vectors, top_scores))
                ).T
                new_hits = pa.table(
                    [query_idx, chunk["doc_id"].take(row_idx), scores],
                    schema=_HIT_SCHEMA,
                )
                hits = _top_k_hits(pa.concat_tables([hits, new_hits]), top_k)
        yield from hits.to_batches()

    damping = bm25.damping(col("length"), num_docs, total_terms or 1)
    vectors_df = counts_df.filter("size(terms) > 0").withColumn("damping", damping)
    hits_df = vectors_df.mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )
    id_lookup = pa.table({"query": np.arange(len(block)), "item_id": block["item_id"]})
    return hits_df.join(
        broadcast(docs.sparkSession.createDataFrame(id_lookup)), "query"
    ).drop("query")


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    lengths = batch["terms"].value_lengths().to_numpy()
    term_freqs = batch["counts"].flatten().to_numpy().astype(np.int64)
    values = Bm25.saturated(term_freqs, np.repeat(batch["damping"].to_numpy(), lengths))
    return SparseRows(
        lengths_to_bounds(lengths), batch["terms"].flatten().to_numpy(), values
    )


def _top_k_hits(hits: pa.Table, top_k: int) -> pa.Table:
    hits = hits.sort_by(_HIT_SORT_KEYS)
    query_idx = hits["query"].to_numpy()
    return hits.filter(
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < top_k
    )
