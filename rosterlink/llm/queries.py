"""Queries that run each operator with its production settings on the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rosterlink.llm import (
    exact_dedup,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sanitising,
    sharding,
    toxicity,
)
from rosterlink.llm.corpus import read_benchmark, read_documents, read_labels
from rosterlink.llm.fitting import is_held_out, training_labels
from rosterlink.llm.jaccard_join import JaccardJoin
from rosterlink.llm.simhash import SimHashJoin
from rosterlink.llm.tokenizing import resolve_tokenizer_path
from rosterlink.session import new_work_folder

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 256
TOKENIZER, END_ID = "word_bpe_49k.json", 2
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and result under the standard policy."""
    docs = read_documents(spark, data_dir)
    metrics_df = quality_rules.write_quality_metrics(
        docs, new_work_folder(spark, "rule-ledger")
    )
    return quality_rules.apply_policy(metrics_df).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        (~quality_rules.BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        *"kept failure_bits policy".split(),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.build_index(read_documents(spark, data_dir)).verdicts()


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned_df = line_dedup.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned_df.selectExpr(
        "doc_id", "text", "removed_lines", "size(removed_lines) n_removed"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.summarize_mix_plan(
        mixing.plan_mix(read_documents(spark, data_dir), weight_fn)
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and a shard."""
    return sharding.assign_shards(
        read_documents(spark, data_dir), sharding.ShardTable(NUM_SHARDS)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, using a max Hamming distance of 2."""
    clusters_df = SimHashJoin(read_documents(spark, data_dir)).components()
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring documents for each benchmark item."""
    return lexical_search.search(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    chunks_df = packing.pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER), END_ID
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training labels and score every document."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.fit(
        docs, training_labels(read_labels(spark, data_dir), "quality")
    )
    return _select_predictions(quality_classifier.with_quality(docs, model), GOOD_FROM)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model on labelling functions and training labels, and score every document."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit(docs, training_labels(read_labels(spark, data_dir), "toxic"))
    return _select_predictions(toxicity.with_toxicity(docs, model), TOXIC_FROM)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a hash of its identifier spans, and all redacted spans.

    `disclosure` is the highest disclosure score among the document's terms, or null if below 0.5.
    """
    config = sanitising.ProtectionConfig()
    identifier_kinds = [identifier.kind for identifier in config.identifiers]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    return sanitising.sanitise(docs, config, measure="disclosure").select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        sha2(format_spans(identifier_kinds), 256).alias("base_sha256"),
        format_spans(config.kinds()).alias("spans"),
        "disclosure",
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
