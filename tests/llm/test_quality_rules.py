"""Tests for quality metrics and filtering rules. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from rosterlink.llm import quality_rules as rules
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_document_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "A",
        "é",
        "#",
        "😀",
        "long" * 5,
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70)), "a") for n in range(500)
    ] + make_edge_case_rows()
    metrics_df = rules.with_quality_metrics(
        documents(spark, rows, "n_words", "failure_bits")
    )
    assert to_multiset(
        metrics_df.select("doc_id", *list(rules.MEASUREMENTS)[:5])
    ) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows
    )


def test_policies_and_ablations_need_only_stored_metrics(spark, tmp_path):
    rng = random.Random(3)
    cases = [
        (generate_text(rng, 50), []),
        (generate_text(rng, 49), ["too_few_words"]),
        (generate_text(rng, 60).replace(" ", "# "), ["many_symbols"]),
        (generate_text(rng, 60).upper(), ["shouting"]),
        (
            generate_text(rng, 72).upper().replace(".", "…", 3),
            ["shouting", "cut_off_lines"],
        ),
        ("• " + generate_text(rng, 60).replace("\n", "\n - "), ["bullet_list"]),
        ("Words come again.\n" * 20, ["repeated_phrases", "repeated_lines"]),
    ]
    docs = documents(spark, [(n, text, "a") for n, (text, _) in enumerate(cases)])
    metrics_df = rules.write_quality_metrics(docs, f"{tmp_path}/ledger")
    assert to_multiset(
        rules.apply_policy(metrics_df).select("doc_id", "failure_bits", "kept")
    ) == to_multiset(
        (n, rules.rule_mask(*failed_rules), n in (0, 3, 5))
        for n, (_, failed_rules) in enumerate(cases)
    )
    ablations = rules.compute_rule_ablations(
        metrics_df, [rules.STANDARD_POLICY, rules.STRICT_POLICY]
    ).collect()
    ablations = {row[:2]: row[3:] for row in ablations}
    masks = rules.rule_mask("shouting"), rules.rule_mask("shouting", "cut_off_lines")
    assert ablations["standard-1", "shouting"] == (2, 1, 72, *masks)
    assert ablations["strict-1", "shouting"] == (2, 1, 60, *masks)
    assert ablations["strict-1", "many_digits"] == (0, 0, 0, None, None)


def test_drops_rejected_rows_and_leaves_others_unchanged(spark):
    rows = make_edge_case_rows()
    assert to_multiset(
        collect_document_rows(rules.drop_rejected(documents(spark, rows)))
    ) == to_multiset(row for row in rows if len(split_words(row[1])) >= 50)


def test_empty_input(spark):
    assert (
        rules.compute_rule_ablations(
            rules.with_quality_metrics(documents(spark, []))
        ).collect()
        == []
    )


def test_unknown_rule_raises():
    with pytest.raises(ValueError, match="too_dull"):
        rules.rule_mask("too_dull")
