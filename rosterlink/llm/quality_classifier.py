"""Document quality classifier using a linear-chain conditional random field (CRF) over lines.

Each line has a binary label, good or bad. Its unary log-odds come from its own features and those
of the adjacent lines, and a learned `coupling` weight rewards adjacent lines with the same label.
The forward-backward algorithm computes each line's marginal probability of being good. The document
score is the length-weighted mean of these marginals.

Lines inherit the label of their document. Some training documents are concatenated in pairs so that
the model also sees label transitions within a sequence.

Text that is null or has no words has no lines and scores 0. Text is never truncated for scoring.
Each row is scored from its text alone, including duplicate rows and rows with a null id. Null and
tied labels are ignored, and with no labels every line scores 0.5. Empty input returns an empty
result. Existing `score` and `line_quality` columns are overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from rosterlink.llm.corpus import with_struct_fields
from rosterlink.llm.fitting import (
    MAX_DOCUMENTS,
    sample_labelled_docs,
    minimize,
    sigmoid,
)
from rosterlink.llm.text_arrays import (
    LineIndex,
    TextBuffer,
    distinct,
    owners,
    run_bounds,
    apply_text_udf,
    segment_sums,
)

# Maximum number of training lines, in total across all sampled documents.
MAX_LINES = 100_000

_CHAR_CLASSES = ("letter", "capital", "digit", "symbol", "stop", "exclamation", "other")
FEATURES = (
    "log_words",
    "log_word_length",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "repeated_share",
    "seen_before",
    "starts_in_lower_case",
    "ends_a_sentence",
)

_L2_PENALTY = 1.0
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class LineModel:
    """Fitted CRF parameters: feature scaling, line and neighbor weights, and pairwise coupling."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each line's probability of being good. `bounds` holds the document offsets."""
        unary = (
            _add_neighbor_features((features - self.centre) / self.spread, bounds)
            @ self.weights
        )
        forward, backward = forward_backward(unary, self.coupling, bounds)
        return sigmoid(forward + backward - unary)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> LineModel:
    """Fit the CRF to `labels` (doc_id, label; 1 is good) by maximum likelihood on a bounded sample.

    Lines are sampled round-robin across documents, up to `max_lines`. Short documents are included
    in full. Long ones contribute equally, each with a contiguous range of lines that starts at a
    hash-based offset and wraps around.
    """
    sample_df = sample_labelled_docs(docs, labels, max_documents).select(
        xxhash64("text", "label").alias("document"),
        "label",
        apply_text_udf(_extract_feature_lists, "array<array<float>>").alias("lines"),
    )
    lines = sample_df.selectExpr(
        "document",
        "label",
        "size(lines) AS n_lines",
        "posexplode(lines) AS (position, features)",
    )
    lines = lines.withColumn(
        "turn", expr("pmod(position - document % n_lines, n_lines)")
    )
    lines = lines.orderBy("turn", "document").limit(max_lines).toArrow()
    lines = lines.sort_by([("document", "ascending"), ("position", "ascending")])
    features = (
        lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    chain_bounds = _build_training_chains(
        lines["document"].to_numpy(), lines["position"].to_numpy()
    )
    return fit_chains(features.astype(float), lines["label"].to_numpy(), chain_bounds)


def with_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add `score` (0 to 1) and `line_quality`, the marginal probability of each line with a word."""

    def score_batch(batch: pa.Array) -> pa.StructArray:
        features, lengths, bounds = _extract_line_features(batch)
        marginals = model.marginals(features, bounds)
        doc_indices = owners(bounds)
        weighted_sums = np.bincount(doc_indices, marginals * lengths, len(batch))
        scores = weighted_sums / np.maximum(segment_sums(lengths, bounds), 1)
        line_scores = pa.ListArray.from_arrays(bounds, marginals.astype(np.float32))
        return pa.StructArray.from_arrays(
            [scores.clip(0, 1), line_scores], ["score", "line_quality"]
        )

    return with_struct_fields(
        docs, apply_text_udf(score_batch, "score double, line_quality array<float>")
    )


def fit_chains(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> LineModel:
    """Fit the CRF on per-line `features` and binary `labels`, split into chains by `bounds`."""
    mean = np.zeros(features.shape[1])
    std = np.ones(features.shape[1])
    if len(features):
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
    inputs = _add_neighbor_features((features - mean) / std, bounds)
    chain_ends = bounds[1:] - 1
    edge_starts = np.delete(np.arange(len(labels)), chain_ends)
    n_agreements = np.count_nonzero(labels[edge_starts] == labels[edge_starts + 1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary, coupling = inputs @ params[:-1], params[-1]
        forward, backward = forward_backward(unary, coupling, bounds)
        left = forward[edge_starts]
        right = backward[edge_starts + 1]
        log_partition = (
            np.logaddexp(left, coupling).sum()
            + np.logaddexp(forward[chain_ends], 0).sum()
        )
        agreement_probs = sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        residuals = sigmoid(forward + backward - unary) - labels
        nll = log_partition - unary @ labels - coupling * n_agreements
        gradient = np.append(residuals @ inputs, agreement_probs.sum() - n_agreements)
        return nll + _L2_PENALTY / 2 * params @ params, gradient + _L2_PENALTY * params

    params = minimize(loss_and_gradient, np.zeros(inputs.shape[1] + 1), _MAX_ITERATIONS)
    return LineModel(mean, std, params[:-1], float(params[-1]))


def forward_backward(
    unary: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log-odds of each line, both including its `unary` term.

    The recursion is vectorised across chains. They are sorted by descending length so that the
    active chains at each step form a prefix.
    """
    order = np.argsort(-np.diff(bounds))
    chain_starts = bounds[order]
    chain_ends = bounds[order + 1] - 1
    steps = np.arange(1, np.diff(bounds).max(initial=0))
    active_counts = np.searchsorted(chain_starts - chain_ends, -steps, side="right")
    beliefs = np.concatenate([unary, unary])
    indices = np.stack([chain_starts, chain_ends + len(unary)], axis=1)
    direction = np.array([1, -1])
    for n_active in active_counts:
        previous = beliefs[indices[:n_active]]
        indices = indices[:n_active] + direction
        beliefs[indices] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return beliefs[: len(unary)], beliefs[len(unary) :]


def _build_training_chains(doc_hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return chain offsets, merging two of every three documents and splitting at sampling gaps."""
    bounds = run_bounds(doc_hashes)
    gaps = 1 + np.flatnonzero(
        (doc_hashes[1:] == doc_hashes[:-1]) & (np.diff(positions) > 1)
    )
    merged_bounds = np.delete(bounds, np.s_[1::3])
    return distinct(np.concatenate([merged_bounds, gaps, bounds[-1:]]))


def _add_neighbor_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append a bias term, then the previous and next lines' vectors, zero-padded at chain bounds."""
    with_bias = np.column_stack([features, np.ones(len(features))])
    mask = np.ones((len(with_bias) + 1, 1))
    mask[bounds] = 0
    return np.hstack(
        [
            with_bias,
            np.roll(with_bias, 1, 0) * mask[:-1],
            np.roll(with_bias, -1, 0) * mask[1:],
        ]
    )


def _extract_line_features(
    batch: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line `FEATURES` matrix, visible line lengths, and each text's line offsets."""
    texts = TextBuffer(batch)
    lines = LineIndex(texts)
    segment_bounds = np.concatenate([[0], lines.starts, texts.bounds[-1:]])
    char_counts = {
        char_class: counts[1:]
        for char_class, counts in texts.kind_counts(segment_bounds).items()
    }
    n_words = np.diff(lines.word_bounds)
    lengths = np.maximum(sum(char_counts[c] for c in _CHAR_CLASSES), 1)
    first_byte = texts.bytes[lines.first_visible]
    last_byte = texts.bytes[lines.last_visible]
    features = [
        np.log(n_words),
        np.log(lengths / n_words),
        *(np.sqrt(char_counts[char_class] / lengths) for char_class in _CHAR_CLASSES),
        segment_sums(texts.in_repeated_window(3), lines.word_bounds) / n_words,
        lines.seen_before,
        (first_byte >= ord("a")) & (first_byte <= ord("z")),
        np.isin(last_byte, list(b'.?!"')),
    ]
    return np.column_stack(features), lengths, lines.text_bounds


def _extract_feature_lists(batch: pa.Array) -> pa.Array:
    features, _, bounds = _extract_line_features(batch)
    offsets = np.arange(len(features) + 1) * len(FEATURES)
    line_features = pa.ListArray.from_arrays(
        offsets, features.astype(np.float32).ravel()
    )
    return pa.ListArray.from_arrays(bounds, line_features)
