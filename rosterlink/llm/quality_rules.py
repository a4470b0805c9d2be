"""Rule-based quality filtering: compute metrics once, then apply policies to a failure bitmask.

The metrics table holds each document's measurements and a bitmask of the rules it fails. Policies
and ablations are evaluated on that bitmask, so they can run on a stored table without rescanning
the text. Thresholds follow Rae et al., "Scaling Language Models" (2021), where the paper gives one.

Null or empty text has zero words and fails `too_few_words`. Text is never truncated. Each input row
produces one output row, including duplicate rows and rows with a null id. A measurement equal to a
threshold passes. Existing columns with the same names as the output columns are overwritten. Empty
input returns an empty metrics table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rosterlink.llm.corpus import with_struct_fields
from rosterlink.llm.text_arrays import (
    LineIndex,
    TextBuffer,
    apply_text_udf,
    segment_sums,
)
from rosterlink.session import store

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "letters",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_sentence_ends": "characters among . ? !",
    "n_bullet_lines": "lines that start with a bullet, dash or star",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# SQL failure condition for each rule. Order determines the bit index, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "many_digits": "100 * n_digits > 25 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "no_sentences": "200 * n_sentence_ends < n_words",
    "too_many_words": "n_words > 100000",
}

_BULLETS = ("-", "*", "\N{BULLET}")
_ELLIPSES = ("...", "\N{HORIZONTAL ELLIPSIS}")


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"Unknown rules: {sorted(unknown)}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Accepts documents that fail no `fatal` rules and at most `tolerated` of the `warnings` rules."""

    version: str
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true where `failure_bits` passes this policy."""
        within_tolerance = (
            bit_count(failure_bits.bitwiseAND(self.warnings)) <= self.tolerated
        )
        return (failure_bits.bitwiseAND(self.fatal) == 0) & within_tolerance


BASE_POLICY = QualityPolicy(
    "base-1", fatal=rule_mask("too_few_words", "repeated_phrases")
)
_JUNK_MASK = BASE_POLICY.fatal | rule_mask("many_symbols", "few_letters")
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=_JUNK_MASK,
    warnings=rule_mask(*RULES) & ~_JUNK_MASK,
    tolerated=1,
)
STRICT_POLICY = QualityPolicy("strict-1", fatal=rule_mask(*RULES))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `MEASUREMENTS` columns and `failure_bits` in a single pass, without a shuffle."""
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    rule_bits = (
        expr(f"if({condition}, {rule_mask(rule)}L, 0L)")
        for rule, condition in RULES.items()
    )
    metrics_df = with_struct_fields(docs, apply_text_udf(_compute_measurements, schema))
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), rule_bits)
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write `doc_id`, the measurements and `failure_bits` to a new table and return it."""
    return store(with_quality_metrics(docs.select("doc_id", "text")).drop("text"), path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a `kept` flag and a `policy` column with the version of the policy applied."""
    is_kept = policy.keeps(col("failure_bits"))
    return metrics_df.withColumns({"kept": is_kept, "policy": lit(policy.version)})


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, preserving the input columns."""
    metrics_df = with_quality_metrics(
        docs.select("text", struct("*").alias("document"))
    )
    return metrics_df.filter(policy.keeps(col("failure_bits"))).select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = (STANDARD_POLICY,)
) -> DataFrame:
    """Compute the effect of disabling each rule under each policy. Empty input returns no rows.

    `n_failing` counts the documents that fail the rule. `n_rescued` counts the rejected documents
    that would pass without it, and `rescued_words` is their total word count. `always_with` and
    `ever_with` are the bitwise AND and OR of `failure_bits` over the failing documents.
    """
    mask_counts_df = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    rules_sql = ", ".join(
        f"named_struct('rule', '{rule}', 'bit', {rule_mask(rule)}L)" for rule in RULES
    )
    ablated_bits = failure_bits.bitwiseAND(bitwise_not(rule_bit))
    outcomes = [
        struct(
            lit(policy.version).alias("policy"),
            (policy.keeps(ablated_bits) & ~policy.keeps(failure_bits)).alias("rescued"),
        )
        for policy in policies
    ]
    per_rule_df = mask_counts_df.selectExpr("*", f"inline(array({rules_sql}))")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_rescued = col("rescued")
    return (
        per_rule_df.select("*", inline(array(*outcomes)))
        .groupBy("policy", "rule", "bit")
        .agg(
            F.sum(fails_rule.cast("long") * col("n_docs")).alias("n_failing"),
            F.sum(is_rescued.cast("long") * col("n_docs")).alias("n_rescued"),
            F.sum(is_rescued.cast("long") * col("n_words")).alias("rescued_words"),
            bit_and(when(fails_rule, failure_bits)).alias("always_with"),
            bit_or(when(fails_rule, failure_bits)).alias("ever_with"),
        )
    )


def _compute_measurements(batch: pa.Array) -> pa.StructArray:
    texts = TextBuffer(batch)
    lines = LineIndex(texts)
    char_counts = texts.kind_counts(texts.bounds)

    def matches_at(positions: np.ndarray, marker: str) -> np.ndarray:
        expected = np.frombuffer(marker.encode(), np.uint8)
        actual = texts.bytes.take(
            positions[:, None] + np.arange(len(expected)), mode="wrap"
        )
        return (actual == expected).all(axis=1)

    line_ends = lines.last_visible + 1
    bullet_flags = sum(matches_at(lines.first_visible, marker) for marker in _BULLETS)
    ellipsis_flags = sum(
        matches_at(line_ends - len(marker.encode()), marker) for marker in _ELLIPSES
    )
    metrics = {
        "n_words": np.diff(texts.word_bounds),
        "word_chars": np.diff(texts.bounds)
        - char_counts["space"]
        - char_counts["continuation"],
        "n_symbols": char_counts["symbol"],
        "n_dup_lines": segment_sums(lines.seen_before, lines.text_bounds),
        "n_repeat_words": segment_sums(texts.in_repeated_window(3), texts.word_bounds),
        "n_lines": np.diff(lines.text_bounds),
        "n_letters": char_counts["letter"] + char_counts["capital"],
        "n_capitals": char_counts["capital"],
        "n_digits": char_counts["digit"],
        "n_sentence_ends": char_counts["stop"] + char_counts["exclamation"],
        "n_bullet_lines": segment_sums(bullet_flags, lines.text_bounds),
        "n_ellipsis_lines": segment_sums(ellipsis_flags, lines.text_bounds),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )
