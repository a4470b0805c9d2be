"""A toxicity classifier trained by weak supervision (after Ratner et al., 2016).

1. Voters (labeling functions) are lexicons and regex patterns. If labels are available, additional
   lexicons are mined from them.
2. The voters are applied to all documents, and a generative label model is fitted to the vote
   pattern counts. It estimates each voter's accuracy and the correlations between voters.
3. A sparse logistic regression is trained on the label model's posteriors, and it alone produces
   the score. Its features are the votes, with weights initialized from each voter's estimated
   accuracy, and the presence and prominence of words and stems, with positive or negative weights.
   Every training text is used with and without its votes, so the model also learns terms that are
   in no voter's lexicon.

A null or empty text gets the same score as a text with no informative terms. Texts are never
truncated. Every row is scored from its text alone, including duplicates and rows without an id.
Null and tied labels are ignored. Empty input gives an empty result. An existing `score` column is
overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from rosterlink.llm.fitting import (
    MAX_DOCUMENTS,
    sample_labelled_docs,
    minimize,
    majority_vote_labels,
    sigmoid,
)
from rosterlink.llm.label_model import LabelModel, fit_label_model
from rosterlink.llm.text_arrays import (
    HashLookup,
    run_bounds,
    slice_by_bytes,
    apply_text_udf,
)
from rosterlink.llm.voters import (
    FORM_SHIFT,
    FORMS,
    VoterEnsemble,
    HashedTerms,
    Voter,
    english_voters,
    prominence,
    votes,
)
from rosterlink.operators.joins import join_nullable_id
from rosterlink.session import materialize_iteration

# Vote pattern counts are collected to the driver, so the number of patterns must be bounded.
MAX_VOTERS = 20

# Minimum absolute z-score of a term's association with toxicity for the classifier to use it.
MIN_SIGNIFICANCE = 3.0

# (min_precision, min_gain) for mined terms, with the gain measured in texts covered. Terms that
# fire on any occurrence have stricter thresholds than terms that fire only when prominent.
_OUTRIGHT = (0.95, 3.0)
_WHEN_PROMINENT = (0.8, 1.5)

# Prominence is penalized more than presence, so text length dilutes only the terms that also occur
# in non-toxic texts.
_L1_PENALTY_BY_FEATURE = (0.5, 1.0)
_RIDGE, _STEPS = 0.01, 80

# L2 penalty that shrinks each vote weight toward the prior derived from its voter's accuracy.
_VOTE_L2_PENALTY = 1.0

_FEATURES = ("presence", "prominence")
_SUM_COLUMNS = (
    "texts",
    "squared_presence",
    *_FEATURES,
    *(f"toxic_{feature}" for feature in _FEATURES),
)


@dataclass(frozen=True)
class ToxicityModel:
    """The linear classifier, with the voters and label model used to train it."""

    terms: HashLookup
    weights: np.ndarray
    vote_weights: np.ndarray
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel


def fit(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] | None = None,
    max_documents: int = MAX_DOCUMENTS,
    min_significance: float = MIN_SIGNIFICANCE,
) -> ToxicityModel:
    """Train a model from `voters` (English by default) and optional `labels` (doc_id, label).

    The label model is fitted on all documents. Lexicon mining and the classifier each use a sample
    of at most `max_documents`. Up to half of the classifier's sample is drawn from the likely toxic
    texts, however rare they are.
    """
    voters = list(english_voters() if voters is None else voters)
    if labels is not None:
        labelled_df = sample_labelled_docs(docs, labels, max_documents).withColumn(
            "votes", lit(0)
        )
        voters += _mine_voters(
            _TrainingSample(labelled_df, max_documents, _is_mining_candidate)
        )
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"There must be 1 to {MAX_VOTERS} voters; labels add {len(FORMS) + 1}."
        )

    content_hash = xxhash64("text").alias("content")
    votes_df = materialize_iteration(
        docs.select("doc_id", content_hash, votes(voters).alias("votes"))
    )
    if labels is None:
        votes_df = votes_df.withColumn("label", lit(None).cast("double"))
    else:
        votes_df = materialize_iteration(
            join_nullable_id(votes_df, majority_vote_labels(labels), "doc_id")
        )
    patterns, known_labels, counts = _collect_as_numpy(
        votes_df.groupBy("votes", "label").count()
    )
    label_model = fit_label_model(
        patterns, counts, known_labels, np.array([v.says_toxic for v in voters])
    )

    sampled, log_odds_offset = _sample_by_posterior(
        votes_df, label_model, patterns, counts, max_documents
    )
    posteriors_df = broadcast(docs.sparkSession.createDataFrame(sampled))
    train_df = (
        docs.select(content_hash, "text")
        .join(posteriors_df, "content")
        .drop("content")
        .distinct()
    )
    sample = _TrainingSample(
        train_df, max_documents, lambda rate: _term_z_score(rate) >= min_significance
    )
    coefficients = _fit_regression(
        sample, _prior_vote_weights(label_model, voters), log_odds_offset
    )
    return ToxicityModel(sample.terms, *coefficients, voters, label_model)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the text is toxic."""
    ensemble = VoterEnsemble(model.voters)

    def score_batch(batch: pa.Array) -> pa.Array:
        terms = HashedTerms(batch)
        row_idx, term_idx, *features = _extract_term_features(terms, model.terms)
        term_logits = np.bincount(
            row_idx, (model.weights[:, term_idx] * features).sum(axis=0), len(batch)
        )
        vote_logits = (
            _bits(ensemble.vote(batch, terms), len(model.voters)) @ model.vote_weights
        )
        return pa.array(sigmoid(model.bias + term_logits + vote_logits))

    return docs.withColumn("score", apply_text_udf(score_batch, "double"))


def _sample_by_posterior(
    votes_df: DataFrame,
    model: LabelModel,
    patterns: np.ndarray,
    counts: np.ndarray,
    max_rows: int,
) -> tuple[pa.Table, float]:
    """Draw a sample of texts, stratified by whether they are likely toxic.

    Returns the sample (`content`, `votes` and the posterior as `label`) and the amount by which
    its log-odds of toxicity exceed those of the corpus.
    """
    is_likely_toxic = model.posterior(patterns) >= 0.5
    toxic_patterns = pa.table({"votes": np.unique(patterns[is_likely_toxic])})
    toxic_patterns = broadcast(votes_df.sparkSession.createDataFrame(toxic_patterns))
    texts_df = votes_df.select("content", "votes").distinct()

    def sample_stratum(how: str, size: int) -> pa.Table:
        return (
            texts_df.join(toxic_patterns, "votes", how)
            .orderBy("content")
            .limit(size)
            .toArrow()
        )

    toxic = sample_stratum("left_semi", max_rows // 2)
    non_toxic = sample_stratum("left_anti", max_rows - len(toxic))
    sampled = pa.concat_tables([toxic, non_toxic])
    sampled = sampled.append_column(
        "label", pa.array(model.posterior(sampled["votes"].to_numpy()))
    )
    corpus_odds = (counts[is_likely_toxic].sum() + 1) / (
        counts[~is_likely_toxic].sum() + 1
    )
    return sampled, float(np.log((len(toxic) + 1) / (len(non_toxic) + 1) / corpus_odds))


def _prior_vote_weights(model: LabelModel, voters: Sequence[Voter]) -> np.ndarray:
    """Return each voter's log-odds shift from the all-abstain posterior to its own accuracy."""
    polarity = np.array([1 if voter.says_toxic else -1 for voter in voters])
    probs = np.append(model.accuracies, model.posterior(np.array([0]))).clip(
        1e-6, 1 - 1e-6
    )
    log_odds = np.log(probs / (1 - probs))
    return polarity * np.maximum(log_odds[:-1] - polarity * log_odds[-1], 0)


def _bits(patterns: np.ndarray, num_bits: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(num_bits) & 1).astype(float)


def _collect_as_numpy(small_df: DataFrame) -> list[np.ndarray]:
    table = small_df.toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [column.to_numpy() for column in table.columns]


class _TrainingSample:
    """Texts with `votes`, a `label` in [0, 1], and sparse `features` indexed by `row` and `term`.

    Statistics for all terms are aggregated in Spark, and only the terms that pass a filter are
    collected. `wanted` takes the sample's mean label and returns that filter condition.
    """

    def __init__(
        self, texts_df: DataFrame, max_documents: int, wanted: Callable[[float], Column]
    ):
        texts_df = materialize_iteration(texts_df)
        mean_label = texts_df.agg(F.round(avg("label"), 6)).first()[0] or 0.0
        vocabulary_df = (
            _aggregate_term_stats(texts_df).filter(wanted(mean_label)).select("term")
        )
        self.terms = vocabulary = HashLookup(vocabulary_df.toArrow()["term"].to_numpy())

        def featurize(batch: pa.Array) -> pa.Array:
            row_idx, *fields = _extract_term_features(HashedTerms(batch), vocabulary)
            entries = pa.StructArray.from_arrays(
                fields, ["term", "presence", "prominence"]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(row_idx, range(len(batch) + 1)), entries
            )

        entries = apply_text_udf(
            featurize, "array<struct<term int, presence float, prominence float>>"
        )
        rows = texts_df.withColumns(
            {"draw": xxhash64("text"), "entries": entries}
        ).drop("text")
        rows = rows.orderBy("draw", "label").limit(max_documents).toArrow()
        entries = rows["entries"].combine_chunks()
        self.labels = rows["label"].to_numpy()
        self.votes = rows["votes"].to_numpy()
        self.row = entries.value_parent_indices().to_numpy()
        self.term, *self.features = (
            field.to_numpy() for field in entries.flatten().flatten()
        )

    def by_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.term, values, len(self.terms.hashes))


def _is_mining_candidate(_: float) -> Column:
    """Return a condition that holds for every term that `_greedy_set_cover` could select."""
    conditions = [
        f"toxic_{feature} >= {min_gain} AND toxic_{feature} > {min_precision} * {feature}"
        for feature, (min_precision, min_gain) in zip(
            _FEATURES, (_OUTRIGHT, _WHEN_PROMINENT)
        )
    ]
    return expr(" OR ".join(conditions))


def _term_z_score(toxic_rate: float) -> Column:
    """Return the absolute z-score of a term's presence in toxic texts, given the `toxic_rate`.

    The result is null for terms that occur in only one text.
    """
    deviation = F.abs(col("toxic_presence") - toxic_rate * col("presence"))
    std_error = sqrt(toxic_rate * (1 - toxic_rate) * col("squared_presence"))
    return when(col("texts") > 1, try_divide(deviation, std_error))


def _aggregate_term_stats(texts_df: DataFrame) -> DataFrame:
    schema = ", ".join(["term long", *(f"{name} double" for name in _SUM_COLUMNS)])
    partial_df = texts_df.mapInArrow(_partial_term_stats, schema)
    return partial_df.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in _SUM_COLUMNS)
    )


def _partial_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 2 << 20):
            terms = HashedTerms(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            encoded = pa.array(terms.hashes).dictionary_encode()
            row_idx, term_idx, counts = _count_row_term_pairs(
                terms.row, encoded.indices.to_numpy()
            )
            features = np.array(
                [prominence(counts, 0), prominence(counts, terms.words[row_idx])]
            )
            values = [
                np.ones(len(row_idx)),
                features[0] ** 2,
                *features,
                *(features * labels[row_idx]),
            ]
            sums = {
                name: np.bincount(term_idx, weights)
                for name, weights in zip(_SUM_COLUMNS, values)
            }
            if len(term_idx):
                yield pa.record_batch({"term": encoded.dictionary, **sums})


def _extract_term_features(
    terms: HashedTerms, vocabulary: HashLookup
) -> tuple[np.ndarray, ...]:
    """Return row index, term index, presence and prominence for each text's `vocabulary` terms."""
    positions, vocab_idx = vocabulary.find(terms.hashes)
    row_idx, term_idx, counts = _count_row_term_pairs(terms.row[positions], vocab_idx)
    features = np.float32(
        [prominence(counts, 0), prominence(counts, terms.words[row_idx])]
    )
    return row_idx, term_idx.astype(np.int32), *features


def _count_row_term_pairs(
    row_idx: np.ndarray, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs = np.sort(row_idx << 32 | term_idx)
    bounds = run_bounds(pairs)
    return *np.divmod(pairs[bounds[:-1]], 1 << 32), np.diff(bounds)


def _mine_voters(sample: _TrainingSample) -> list[Voter]:
    """Mine one high-precision voter that fires on any match, and a weaker voter per term form."""
    presence_values, prominence_values = sample.features
    voters = [
        Voter("mined_outright", _greedy_set_cover(sample, presence_values, *_OUTRIGHT))
    ]
    for form_id, form_name in enumerate(FORMS):
        evidence = (
            prominence_values
            * (sample.terms.hashes >> FORM_SHIFT == form_id)[sample.term]
        )
        terms = _greedy_set_cover(sample, evidence, *_WHEN_PROMINENT)
        voters.append(Voter(f"mined_{form_name}", terms, min_prominence=0.5))
    return voters


def _greedy_set_cover(
    sample: _TrainingSample, evidence: np.ndarray, min_precision: float, min_gain: float
) -> tuple[int, ...]:
    """Greedily select high-precision terms to cover each toxic text with a total `evidence` of 1.

    Stops when no term adds at least `min_gain`. Set cover favors a term shared by many texts over
    the rare words of a single cluster of duplicates.
    """
    toxic_evidence = sample.by_term(evidence * sample.labels[sample.row])
    is_precise = (toxic_evidence > min_precision * sample.by_term(evidence))[
        sample.term
    ]
    row_idx = sample.row[is_precise]
    term_idx = sample.term[is_precise]
    evidence = evidence[is_precise]
    uncovered, selected = sample.labels.copy(), []
    while True:
        coverage = np.minimum(evidence, uncovered[row_idx])
        gains = np.bincount(term_idx, coverage, 1)
        gains[selected] = 0
        if gains.max() < min_gain:
            return tuple(sample.terms.hashes[selected].tolist())
        selected.append(gains.argmax())
        uncovered[row_idx[term_idx == selected[-1]]] -= coverage[
            term_idx == selected[-1]
        ]


def _fit_regression(
    sample: _TrainingSample, prior_weights: np.ndarray, log_odds_offset: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the logistic regression and return the term weights, vote weights and bias.

    A term's weights are constrained to the sign of its association with the label. Their
    magnitudes are parameterized as squares, which makes the L1 penalty smooth.
    """
    labels = sample.labels
    vote_bits = _bits(sample.votes, len(prior_weights))
    centered_labels = labels - labels.sum() / max(len(labels), 1)
    signs = np.tile(
        np.sign(sample.by_term(sample.features[0] * centered_labels[sample.row])), 2
    )
    l1_penalties = np.repeat(_L1_PENALTY_BY_FEATURE, len(sample.terms.hashes))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, vote_deltas, (bias,) = np.split(params, [len(l1_penalties), -1])
        magnitudes = sqrt_weights * sqrt_weights
        weights = np.split(signs * magnitudes, 2)
        entry_logits = sum(
            w.take(sample.term) * values for w, values in zip(weights, sample.features)
        )
        term_logits = (
            bias + log_odds_offset + np.bincount(sample.row, entry_logits, len(labels))
        )
        logits = np.stack(
            [term_logits, term_logits + vote_bits @ (prior_weights + vote_deltas)]
        )
        residuals = sigmoid(logits) - labels
        entry_residuals = residuals.sum(axis=0).take(sample.row)
        term_grads = np.concatenate(
            [sample.by_term(entry_residuals * values) for values in sample.features]
        )
        loss = (
            np.logaddexp(logits, 0) - logits * labels
        ).sum() + l1_penalties @ magnitudes
        loss += (
            _RIDGE / 2 * (magnitudes @ magnitudes + bias * bias)
            + _VOTE_L2_PENALTY / 2 * vote_deltas @ vote_deltas
        )
        gradient = [
            2
            * sqrt_weights
            * (signs * term_grads + l1_penalties + _RIDGE * magnitudes),
            residuals[1] @ vote_bits + _VOTE_L2_PENALTY * vote_deltas,
            [residuals.sum() + _RIDGE * bias],
        ]
        return loss, np.concatenate(gradient)

    initial_params = np.concatenate(
        [np.full(len(l1_penalties), 0.1), np.zeros(len(prior_weights)), [-2]]
    )
    sqrt_weights, vote_deltas, (bias,) = np.split(
        minimize(loss_and_gradient, initial_params, _STEPS), [len(l1_penalties), -1]
    )
    return (
        np.stack(np.split(signs * sqrt_weights * sqrt_weights, 2)),
        prior_weights + vote_deltas,
        float(bias),
    )
