"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rosterlink.llm import queries
from rosterlink.llm.identifiers import mentions
from rosterlink.llm.sanitising import Sanitiser, replace_spans, sanitise
from rosterlink.session import create_local_df
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_edge_case_rows,
    documents,
    plan_uses_python,
)
from tests.support import to_multiset, get_sample_dir

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind in PII_PATTERNS
        for match in re.finditer(PII_PATTERNS[kind], text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def reference_disclosures(texts):
    """Yield each text, its disclosing term spans and its max disclosure (None if below 0.5)."""

    def extract_entities(text):
        return {text[start:end] for _, start, end in reference_pii_spans(text)}

    def extract_terms(text):
        return {term.lower() for term in re.findall(r"[^\W_]+", text)}

    docs = [(text, extract_entities(text), extract_terms(text)) for text in texts]

    def compute_disclosure(entity, term):
        shared_texts = [
            text
            for text, entities, terms in docs
            if entity in entities and term in terms
        ]
        prior = sum(entity in entities for _, entities, _ in docs) / len(docs)
        posterior = len(shared_texts) / sum(term in terms for *_, terms in docs)
        is_scorable = len(set(shared_texts)) > 1 and prior < 1
        return math.log(posterior / prior) / -math.log(prior) if is_scorable else 0

    for text, entities, _ in docs:
        scores = {
            match.span(): max(
                (compute_disclosure(entity, match[0].lower()) for entity in entities),
                default=0,
            )
            for match in re.finditer(r"[^\W_]+", text)
            if not any(
                start <= match.start() and match.end() <= end
                for _, start, end in reference_pii_spans(text)
            )
        }
        kinds = {
            span: "revealing" if score >= 0.95 else "suggestive"
            for span, score in scores.items()
        }
        spans = tuple(
            (*span, kind) for span, kind in kinds.items() if scores[span] >= 0.8
        )
        yield text, spans, max(
            (score for score in scores.values() if score >= 0.5), default=None
        )


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(14)
    fragments = [*"..@+- _(a😀é\n1", "25", "256", "0007", "1.2.", "x@y.z", "+1 555"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(900)]
    texts += [
        None,
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "é a@b.c " * 3_000,
        "a@b.c_d@e.f",
    ]
    docs = documents(spark, [(1, text, "a") for text in texts])
    actual = docs.select("text", mentions(col("text"))).collect()
    assert {span.kind for _, spans in actual for span in spans} == set(PII_PATTERNS)
    for text, spans in actual:
        assert [span[:3] for span in spans] == reference_pii_spans(text)


def test_terms_are_removed_or_generalised_by_disclosure_score(spark):
    common_words = "ask the for mail or write to see call a"
    wordings = [("ask", "for", "mail"), ("write", "to", "see"), ("call", "or", "a")]
    disclosing = [f"{a} Zorbel {b} oboist {c} zq@example.org" for a, b, c in wordings]
    pii_free = [f"{common_words} zq example org"] * 200 + ["an oboist"]
    identifier_only = ["Only Quilla at 10.0.0.1 😀 +1 4111.2.3.4 5"] * 5 + [
        "+1 (2) 10.20.30.40 55!"
    ]
    rows = [
        (n, text, "a") for n, text in enumerate(disclosing + identifier_only + pii_free)
    ] + make_edge_case_rows()
    sanitiser = Sanitiser(documents(spark, rows, "spans"))

    disclosures = dict(sanitiser.disclosures().select("term", "disclosure").collect())
    partial_disclosure = math.log((3 / 4) / (3 / len(rows))) / -math.log(3 / len(rows))
    assert disclosures == {"zorbel": 1, "oboist": pytest.approx(partial_disclosure)}

    taxonomy = create_local_df(
        spark, [("oboist", "musician")], "term string, broader string"
    )
    spans_df = sanitiser.with_spans(taxonomy)
    assert spans_df.columns == [
        "doc_id",
        "text",
        "source",
        *COLLIDING_COLUMN_NAMES,
        "spans",
    ]
    redacted = [f"{a}  {b} musician {c} [EMAIL]" for a, b, c in wordings]
    redacted += ["Only Quilla at [IP] 😀 [PHONE]"] * 5 + ["[PHONE][IP]!"]
    assert to_multiset(
        spans_df.select("doc_id", replace_spans(col("text"), col("spans")))
    ) == to_multiset(
        [*enumerate(redacted), *(row[:2] for row in rows[len(redacted) :])]
    )


def test_term_is_counted_and_redacted_at_any_distance_from_entity(spark):
    # The address and names are synthetic.
    filler = "and so on " * 40
    disclosing = [
        f"Zorbel one quilla@example.org {filler}ZORBEL",
        f"two Zorbel {filler}quilla@example.org {filler}Quilla",
        f"quilla@example.org {filler}three zorbel four",
    ]
    texts = [
        *disclosing,
        disclosing[0],
        *[f"{filler}one two three four example org"] * 50,
    ]
    docs = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    sanitiser = Sanitiser(docs)

    redacted_df = sanitiser.with_spans().select(
        "doc_id", replace_spans(col("text"), col("spans"))
    )
    masked = (text.replace("quilla@example.org", "[EMAIL]") for text in texts)
    assert to_multiset(redacted_df) == to_multiset(
        enumerate(re.sub("(?i)zorbel|quilla", "", text) for text in masked)
    )
    full_disclosure_df = (
        sanitiser.disclosures().filter("disclosure = 1").select("term", "shared_docs")
    )
    assert dict(full_disclosure_df.collect()) == {"zorbel": 4, "quilla": 4}


def test_disclosure_requires_cooccurrence_in_distinct_texts(spark):
    # The addresses and names are synthetic.
    signed = [
        f"Note {n}. Regards, Jane Zorbel, Accounts, zq@example.org" for n in range(4)
    ]
    duplicates = ["Ask Quilla at qu@example.org"] * 4
    pii_free = ["Note. Regards, Jane, Accounts"] * 50
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(signed + duplicates + pii_free)]
    )

    redacted = [f"Note {n}. Regards, Jane , Accounts, [EMAIL]" for n in range(4)]
    redacted += ["Ask Quilla at [EMAIL]"] * 4
    assert to_multiset(sanitise(docs).select("doc_id", "text")) == to_multiset(
        enumerate(redacted + pii_free)
    )


def test_term_spans_and_disclosures_match_brute_force(spark):
    rng = random.Random(3)

    def make_person_attributes(n):
        attributes = [
            f"p{n}@example.org",
            f"10.0.0.{n}",
            f"Name{n}",
            f"trade{n // 2}",
            f"town{n // 5}",
        ]
        return attributes if n % 3 == 0 else rng.sample(attributes, 4)

    def make_text(num_people):
        words = [
            word
            for n in rng.sample(range(30), num_people)
            for word in make_person_attributes(n)
        ]
        return " ; ".join(words + [f"w{rng.randrange(60)}" for _ in range(4)])

    texts = [
        make_text(num_people)
        for num_people in [0] * 211 + [1] * 60 + [2] * 20 + [6] * 3
    ]
    texts += texts[-30:] + [""]
    docs = documents(spark, [(n, text, "a") for n, text in enumerate(texts)], "highest")
    spans_df = (
        Sanitiser(docs).with_spans(measure="highest").select("text", "spans", "highest")
    )
    actual = [
        (
            text,
            tuple(span[:3] for span in spans if span.kind not in PII_PATTERNS),
            max_disclosure,
        )
        for text, spans, max_disclosure in spans_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_disclosures(texts))
    assert {span[2] for _, spans, _ in actual for span in spans} == {
        "suggestive",
        "revealing",
    }
    assert any(max_disclosure and not spans for _, spans, max_disclosure in actual)


def test_long_address_lists_avoid_entity_term_cross_join(spark):
    address_list = "\n".join(f"Name{n} <p{n}@example.org>" for n in range(2_000))
    texts = [
        f"Members\n{address_list}",
        f"{address_list}\nRegards",
        *["Members Regards"] * 50,
    ]
    sanitiser = Sanitiser(
        documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    )
    assert sanitiser.meetings().count() == 2
    kind_counts = Counter(
        span.kind for row in sanitiser.with_spans().collect() for span in row.spans
    )
    assert kind_counts == {"email": 4_000, "revealing": 4_000}


def test_entity_in_every_document_is_redacted_and_has_no_disclosing_terms(spark):
    docs = documents(
        spark, [(n, f"Page {n} Zorbel zq@example.org", "a") for n in range(5)]
    )
    sanitiser = Sanitiser(docs)
    disclosures = dict(sanitiser.disclosures().select("term", "disclosure").collect())
    assert disclosures == {"page": 0, "zorbel": 0}
    assert sanitiser.meetings(0.5).isEmpty()
    redacted_df = sanitiser.with_spans().select(
        replace_spans(col("text"), col("spans"))
    )
    assert to_multiset(redacted_df) == to_multiset(
        [(f"Page {n} Zorbel [EMAIL]",) for n in range(5)]
    )


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_query_hashes_identifier_spans_without_python_udfs(spark):
    sample_dir = get_sample_dir("sf0.001")
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result = queries.personal_data(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert not plan_uses_python(result) and len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
