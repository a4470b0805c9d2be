"""Shared classifier training utilities: train/test split, bounded sampling and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

# Default limit on the number of training documents.
MAX_DOCUMENTS = 10_000

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% test split. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` (read from `label_col`) for the training split."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def majority_vote_labels(labels: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id` by majority vote, dropping nulls and ties."""
    votes = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels = (
        votes.groupBy("doc_id").agg(avg("label").alias("label")).filter("label != 0.5")
    )
    return mean_labels.withColumn("label", F.round("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled ids by hash and return their distinct (text, label) pairs."""
    sampled_labels = (
        majority_vote_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return sample.select("text", "label").distinct()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize `objective`, which returns (loss, gradient), using L-BFGS with backtracking line search."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not new_loss < loss - 1e-7 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
