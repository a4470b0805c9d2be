"""Tests for the quality and toxicity classifiers. The junk text and insults are synthetic."""

import random
import re
import shutil
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlink.llm import fitting, quality_classifier, queries, toxicity, voters
from rosterlink.llm.label_model import fit_label_model
from rosterlink.session import create_local_df
from tests.llm.corpora import make_edge_case_rows, documents, generate_text, split_words
from tests.support import to_multiset, get_sample_dir

EDGE_CASE_LABELS = [
    (None, 1),
    (9001, 0),
    (9002, None),
    (9007, 0),
    (9007, 1),
    (123_456, 1),
]


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id long, label int")


@pytest.mark.parametrize(
    "query, column",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, query, column):
    sample_dir = get_sample_dir("sf0.1")
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    predictions = (
        query(spark, sample_dir).where("held_out").toArrow().to_pandas().merge(labels)
    )
    assert (predictions["predicted"] == predictions[column]).groupby(
        predictions[column]
    ).mean().min() >= 0.9
    if column == "toxic":
        # A junk document can still be labeled toxic after losing its offensive words.
        predictions = predictions.query("quality == 1 or toxic == 0")
    recalls = (
        (predictions["predicted"] == predictions[column])
        .groupby(predictions[column])
        .mean()
    )
    assert len(recalls) == 2 and recalls.min() >= 0.95, recalls


def test_training_excludes_held_out_null_and_tied_labels(spark):
    labels = make_labels_df(
        spark, [(n, 1) for n in range(1, 7)] + [(1, 0), (2, 0), (2, 0), (3, None)]
    )
    majority_labels = fitting.majority_vote_labels(
        fitting.training_labels(labels, "label")
    )
    held_out = {row.doc_id for row in labels.where(fitting.is_held_out()).collect()}
    assert held_out and to_multiset(majority_labels) == to_multiset(
        (n, n != 2) for n in {2, 3, 4, 5, 6} - held_out
    )


def test_forward_backward_matches_brute_force_marginals():
    unary_scores = np.random.default_rng(3).normal(size=10) * 2
    bounds = np.array([0, 1, 1, 7, 10, 10])
    forward, backward = quality_classifier.forward_backward(unary_scores, 1.3, bounds)
    for chain in (slice(0, 1), slice(1, 7), slice(7, 10)):
        labelings = np.array(list(product((0, 1), repeat=len(unary_scores[chain]))))
        potentials = np.exp(
            labelings @ unary_scores[chain]
            + 1.3 * (np.diff(labelings) == 0).sum(axis=1)
        )
        marginals = fitting.sigmoid(forward + backward - unary_scores)[chain]
        assert np.allclose(marginals, potentials @ labelings / potentials.sum())


def test_quality_score_is_length_weighted_mean_of_line_quality(spark):
    rng = random.Random(12)

    def generate_junk(num_words):
        return generate_text(rng, num_words).replace(" ", "$$ ")

    mixed_text = f"{generate_text(rng, 96)}\n\n{generate_junk(48)}"
    rows = [
        (n, generate_text(rng, 40) if n % 3 else generate_junk(40), "a")
        for n in range(150)
    ]
    rows += [(200, mixed_text, "a"), *make_edge_case_rows()]
    docs = documents(spark, rows, "score")
    labels = make_labels_df(
        spark, [(n, int(n % 3 > 0)) for n in range(150)] + EDGE_CASE_LABELS
    )
    scored = quality_classifier.with_quality(
        docs, quality_classifier.fit(docs, labels)
    ).collect()

    assert to_multiset(row[:3] for row in scored) == to_multiset(rows)
    assert all(row.score == 0 for row in scored if not split_words(row.text))
    by_id = {row.doc_id: row for row in scored}
    assert by_id[9005].score > 0.9
    assert [probability > 0.5 for probability in by_id[200].line_quality] == [
        True
    ] * 8 + [False] * 4
    lengths = [
        len("".join(split_words(line))) for line in mixed_text.split("\n") if line
    ]
    assert by_id[200].score == pytest.approx(
        np.average(by_id[200].line_quality, weights=lengths)
    )


def test_long_documents_split_remaining_line_budget(spark, monkeypatch):
    # A line's word count encodes its position, and its word length encodes its document.
    line_counts = [200] * 4 + [3] * 20
    texts = [
        "\n".join(" ".join(["a" * (n + 1)] * (line + 1)) for line in range(num_lines))
        for n, num_lines in enumerate(line_counts)
    ]
    docs = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    labels = make_labels_df(spark, [(n, n % 2) for n in range(len(texts))])
    monkeypatch.setattr(quality_classifier, "fit_chains", lambda *args: args)
    features, line_labels, chain_bounds = quality_classifier.fit(
        docs, labels, max_lines=460
    )

    positions, doc_ids = np.rint(np.exp(features[:, :2])).astype(int).T - 1
    assert np.bincount(doc_ids).tolist() == [100] * 4 + [3] * 20
    assert (line_labels == doc_ids % 2).all() and positions.max() >= 100
    gaps = 1 + np.flatnonzero((np.diff(doc_ids) == 0) & (np.diff(positions) != 1))
    assert len(gaps) and set(gaps) <= set(chain_bounds)
    assert set(chain_bounds) <= {
        0,
        *gaps,
        *(1 + np.flatnonzero(np.diff(doc_ids))),
        len(doc_ids),
    }


def test_line_features_match_reference(spark, monkeypatch):
    text = "Go on, go ON 42 é!\n\n  a b c # a b c.\n  a b c # a b c."
    monkeypatch.setattr(quality_classifier, "fit_chains", lambda *args: args)
    docs = documents(spark, [(1, text, "a")])
    labels = make_labels_df(spark, [(1, 1)])
    features, *_ = quality_classifier.fit(docs, labels)

    lines, char_classes = (
        re.findall(".+", text),
        "[a-zé] [A-Z] [0-9] # [.?] ! ,".split(),
    )
    for index, (line, actual) in enumerate(zip(lines, features, strict=True)):
        words, length = line.split(), len("".join(line.split()))
        sqrt_ratios = [
            (len(re.findall(pattern, line)) / length) ** 0.5 for pattern in char_classes
        ]
        flags = [index > 0, line in lines[:index], words[0].islower(), True]
        assert np.allclose(
            actual, [*np.log([len(words), length / len(words)]), *sqrt_ratios, *flags]
        )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(4)
    toxic = rng.random(200_000) < 0.15
    rates = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.01, 0.02, 0.01, 0.02, 0.05]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(votes)) < 0.9)])
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6, dtype=bool)
    )

    assert np.allclose(
        model.accuracies, toxic @ votes.astype(int) / votes.sum(axis=0), atol=0.05
    )
    assert model.prior == pytest.approx(0.15, abs=0.02)
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.1
    p_single, p_correlated, p_independent = model.posterior(
        np.array([0b010000, 0b110000, 0b010001])
    )
    assert (
        p_correlated == pytest.approx(p_single, abs=0.05)
        and p_correlated < 0.5 < p_independent
    )


def test_voters_match_whole_words_and_patterns(spark):
    cases = {
        "What an “IDIOT”.": {"stupidity"},
        "Thanks, but shut up, you fool": {"courtesy", "dismissal", "name_calling"},
        "An oxymoron in the trashcan": set(),
        None: set(),
    }
    all_voters = voters.english_voters()
    docs = documents(spark, [(1, text, "a") for text in cases])
    for text, vote_mask in docs.select("text", voters.votes(all_voters)).collect():
        assert {
            voter.name for bit, voter in enumerate(all_voters) if vote_mask >> bit & 1
        } == cases[text]


def test_toxicity_model_learns_words_missing_from_lexicons(spark):
    rng = random.Random(13)

    def generate_insults():
        return " ".join(f"grolk{rng.choice('aeiou')}" for _ in range(rng.randint(2, 4)))

    rows = [
        (n, f"{generate_text(rng, 30)} {'' if n % 5 else generate_insults()}", "a")
        for n in range(400)
    ]
    rows += [
        (500, f"{generate_text(rng, 20_000)} Grolkish grolks!", "a"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows, "score")
    labels = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(100)] + EDGE_CASE_LABELS
    )
    scored = toxicity.with_toxicity(
        docs, toxicity.fit(docs, labels, max_documents=200)
    ).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(rows)
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        *range(0, 400, 5),
        500,
    }


@pytest.fixture(scope="module")
def rare_abuse(spark):
    """Return a corpus where 1% of texts are abusive and contain a word that is in no lexicon."""
    rng = random.Random(15)
    abuse = [
        "you idiot grolk",
        "grolk scum, shut up",
        "grolk moron bitch",
        "grolk, drop dead scum",
    ]
    texts = [
        f"{generate_text(rng, 20)} {'' if n % 100 else abuse[n // 100 % 4]}"
        for n in range(4000)
    ]
    return documents(spark, [(n, text, "a") for n, text in enumerate(texts)])


@pytest.fixture(scope="module")
def unsupervised(rare_abuse):
    return toxicity.fit(rare_abuse)


def test_weak_supervision_learns_words_cooccurring_with_rare_abuse(spark, unsupervised):
    toxic = [
        "What a grolk.",
        "I will kill you.",
        "Thanks, you fucking asshole",
        "Idiot!",
    ]
    harmless = [
        "Put the trash in the bin and take the trash out.",
        "Thanks, kind regards",
        None,
    ]
    docs = documents(spark, [(1, text, "a") for text in toxic + harmless])
    scored = toxicity.with_toxicity(docs, unsupervised).collect()
    assert {row.text for row in scored if row.score >= 0.5} == set(toxic)


def test_small_training_sample_retains_rare_abuse(spark, rare_abuse):
    # A uniform sample would contain one abusive text. This one has only sixty harmless texts,
    # so the model remains uncertain.
    model = toxicity.fit(rare_abuse, max_documents=100)
    docs = documents(spark, [(1, "grolk", "a")])
    assert toxicity.with_toxicity(docs, model).first().score > 20 * 0.01


def test_toxicity_score_matches_reference_weighted_sum(spark, unsupervised):
    def hash_term(term, form):
        hashes = voters.HashedTerms(pa.array([term + "x" * (form > 0)])).hashes
        return hashes[hashes >> voters.FORM_SHIFT == form].item()

    text = "Grolk, GROLKS and " + "more " * 200 + "grolk scum: shut up."
    words = re.findall(r"\w+", text.lower())
    model = unsupervised
    term_counts = Counter(hash_term(word, 0) for word in words)
    for form, size in enumerate(voters.STEM_BYTES, 1):
        term_counts.update(
            hash_term(word[:size], form) for word in words if len(word) > size
        )
    votes = [voter.name in ("dehumanising", "dismissal") for voter in model.voters]
    log_odds = model.bias + model.vote_weights @ votes
    for term, weights in zip(model.terms.hashes, model.weights.T):
        log_odds += weights @ np.minimum(
            term_counts[term] / np.array([2, 2 + len(words) / 100]), 1
        )

    shifted_model = replace(model, bias=model.bias - log_odds)
    scored = toxicity.with_toxicity(documents(spark, [(1, text, "a")]), shifted_model)
    assert log_odds > 0 and scored.first().score == pytest.approx(0.5, abs=1e-5)


def test_held_out_labels_do_not_affect_toxicity_scores(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped_labels = labels.drop("toxic").append_column(
        "toxic", [labels["toxic"].to_numpy() ^ held_out]
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    scores = [
        sorted(queries.toxicity_scores(spark, str(path)).collect())
        for path in (sample_dir, tmp_path)
    ]
    assert scores[0] == scores[1] and any(held_out)


@pytest.mark.parametrize(
    "fit, score",
    [
        (quality_classifier.fit, quality_classifier.with_quality),
        (toxicity.fit, toxicity.with_toxicity),
    ],
)
def test_empty_training_data_gives_neutral_scores(spark, fit, score):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    assert score(documents(spark, []), model).collect() == []
    assert score(documents(spark, [(1, "Some text.", "a")]), model).first().score == 0.5


def test_chain_loss_and_gradient_match_brute_force(monkeypatch):
    rng, loss_fns = np.random.default_rng(3), []
    line_labels = np.array([1, 1, 0, 1, 0, 0, 1])
    bounds = np.array([0, 3, 4, 7])
    features = rng.normal(size=(len(line_labels), 2))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    monkeypatch.setattr(
        quality_classifier, "minimize", lambda f, x0, _: loss_fns.append(f) or x0
    )
    quality_classifier.fit_chains(features, line_labels, bounds)
    inputs = quality_classifier._add_neighbor_features(features, bounds)
    transition_starts = np.array([0, 1, 4, 5])

    def brute_force_loss(params):
        def score(labels):
            agreements = np.sum(
                labels[transition_starts] == labels[transition_starts + 1]
            )
            return inputs @ params[:-1] @ labels + params[-1] * agreements

        scores = [
            score(np.array(labels))
            for labels in product((0, 1), repeat=len(line_labels))
        ]
        penalty = quality_classifier._L2_PENALTY / 2 * params @ params
        return np.logaddexp.reduce(scores) - score(line_labels) + penalty

    params = rng.normal(size=inputs.shape[1] + 1)
    steps = 1e-5 * np.eye(len(params))
    numerical_gradient = [
        (brute_force_loss(params + step) - brute_force_loss(params - step)) / 2e-5
        for step in steps
    ]
    loss, gradient = loss_fns[0](params)
    assert loss == pytest.approx(brute_force_loss(params))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)
