"""Information-theoretic PII sanitisation (after Sanchez and Batet, 2016), without Python UDFs.

Masking an identifier is not enough if it can be inferred from the surrounding terms. The
`disclosure` of a term t for a protected entity c in the same document is their pointwise mutual
information (PMI), log p(c | t) / p(c), normalised by the entity's information content, -log p(c).
A disclosure of 1 means the term only occurs with that entity. In every document containing the
entity, terms are generalised at one threshold and removed at a higher one. Documents with no
entities are unchanged.

Probabilities are document frequencies over the whole corpus. A pair must co-occur in several
distinct texts, because a single text and its duplicates are not evidence of a general association.
A passage shared by otherwise different texts does count as evidence.

To avoid joining every entity with every term, those that occur in exactly the same texts, and so
have the same counts, are grouped into equivalence classes and only the classes are joined. For
example, all addresses in a list that is posted twice form one class. Pairs are also pruned when the
term is too frequent for the upper bound on its disclosure to reach the threshold.

Null or empty text has no spans and is unchanged. Text is never truncated. Thresholds are inclusive.
An entity present in every document is masked, but has zero information content, so all its
disclosure scores are 0. Every input row is returned and counted as a document, including duplicate
rows and rows with a null id. Empty input returns an empty result. An existing `spans` column is
overwritten.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    zip_with,
)

from rosterlink.llm.corpus import (
    join_as_struct,
    broadcast_if_small,
    row_key,
    unique_column_name,
)
from rosterlink.llm.expressions import let, matches, prefix_scan
from rosterlink.llm.identifiers import STANDARD_IDENTIFIERS, IdentifierType, mentions
from rosterlink.operators.joins import lookup, salted_lookup, spread_lookup, tiled_join
from rosterlink.session import materialize_iteration, get_task_count

# Span kinds for terms flagged by their disclosure score.
GENERALISED, REMOVED = "suggestive", "revealing"

_TERM_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
_SPAN_BYTES = 80
_CLASS_PAIR_COLUMNS = ("entity_class", "term_class")


@dataclass(frozen=True)
class ProtectionConfig:
    """Identifier types to protect and the disclosure thresholds to apply.

    A term is scored only if it co-occurs with an entity in at least `min_texts` distinct texts.
    Scores of at least `report_from` are reported even when they trigger no redaction, to show how
    close a text is to the thresholds.
    """

    identifiers: Sequence[IdentifierType] = STANDARD_IDENTIFIERS
    generalise_from: float = 0.8
    remove_from: float = 0.95
    min_texts: int = 2
    report_from: float = 0.5

    def kinds(self) -> list[str]:
        """Return all span kinds."""
        return [
            *(identifier.kind for identifier in self.identifiers),
            GENERALISED,
            REMOVED,
        ]


class Sanitiser:
    """Computes entity-term disclosure scores over `docs` and finds the spans to redact."""

    def __init__(self, docs: DataFrame, config: ProtectionConfig = ProtectionConfig()):
        self._docs, self._protection = docs, config
        self._rows = materialize_iteration(_rows_with_mentions(docs, config))
        texts_df = self._rows.groupBy("digest", "mentions").agg(
            F.sum("n_rows").alias("copies"), F.min("row_key").alias("row_key")
        )
        self._texts = materialize_iteration(texts_df)
        self._n_docs = docs.count()
        has_min_support = col("n_texts") >= config.min_texts

        entity = explode(array_distinct("mentions.entity")).alias("entity")
        postings_df = self._texts.select("digest", "copies", entity)
        entities_df = postings_df.groupBy("entity").agg(
            *_text_set_aggregates(), F.sum("copies").alias("entity_docs")
        )
        self._entities = _EquivalenceClasses(
            postings_df, entities_df.filter(has_min_support), "entity"
        )

        candidates_df = self._texts.join(self._entities.holders, "digest", "left_semi")
        self._places = materialize_iteration(
            _explode_terms(docs, materialize_iteration(candidates_df.drop("copies")))
        )
        is_exposed = bool_or(size("places") > 0).alias("exposed")
        terms_df = self._places.groupBy("term").agg(*_text_set_aggregates(), is_exposed)
        terms_df = terms_df.filter(has_min_support & col("exposed")).join(
            _term_document_frequencies(docs), "term"
        )
        self._terms = _EquivalenceClasses(self._places.drop("places"), terms_df, "term")

    def meetings(self, min_disclosure: float = -math.inf) -> DataFrame:
        """Return each text's (`entity_class`, `term_class`) pairs that could reach `min_disclosure`."""
        upper_bound = self._disclosure(least("entity_docs", "term_docs"))
        return tiled_join(
            self._entities.holders,
            self._terms.holders,
            ["digest"],
            upper_bound >= min_disclosure,
        )

    def disclosures(self, min_disclosure: float = -math.inf) -> DataFrame:
        """Return counts and `disclosure` for each (`entity`, `term`) pair with enough shared texts.

        Occurrences inside identifiers are counted too. A term is excluded if, in texts with a
        recurring entity, it only occurs inside identifiers, since masking those already removes it.
        Unlike `with_spans`, this expands the equivalence classes, so the output grows with the
        number of entities times the number of terms per text.
        """
        pairs_df = self._judged(self.meetings(min_disclosure), min_disclosure)
        for name, classes in (("entity", self._entities), ("term", self._terms)):
            members_df = classes.members.select(name, f"{name}_class")
            pairs_df = tiled_join(pairs_df, members_df, [f"{name}_class"])
        count_cols = ("entity_docs", "term_docs", "shared_docs", "shared_texts")
        return pairs_df.select("entity", "term", *count_cols, "disclosure")

    def with_spans(
        self, taxonomy: DataFrame | None = None, measure: str | None = None
    ) -> DataFrame:
        """Return the documents with `spans`, a sorted array of (start, end, kind, replacement).

        `taxonomy` (term, broader) maps lower-case terms to their generalisations. Other terms fall
        back to [NUMBER], [NAME] or [TERM], based on word shape. If set, `measure` names an extra
        column with each document's highest disclosure, which is null if no term reaches
        `report_from`.
        """
        config = self._protection
        disclosing_df = self._telling_terms()
        if taxonomy is None:
            disclosing_df = disclosing_df.withColumn(
                "broader", lit(None).cast("string")
            )
        else:
            hypernyms_df = taxonomy.groupBy("term").agg(
                F.min("broader").alias("broader")
            )
            disclosing_df = spread_lookup(
                materialize_iteration(disclosing_df),
                hypernyms_df,
                "term",
                ["digest"],
                "left",
            )
        should_remove = col("disclosure") >= config.remove_from
        kind = when(should_remove, REMOVED).otherwise(GENERALISED)
        replacement = when(should_remove, "").otherwise(coalesce("broader", "shape"))
        span = struct(
            "start", "end", kind.alias("kind"), replacement.alias("replacement")
        )
        flagged_span = when(col("disclosure") >= config.generalise_from, span)
        term_spans_df = (
            disclosing_df.select("digest", "broader", "disclosure", inline("places"))
            .groupBy("digest")
            .agg(
                collect_list(flagged_span).alias("terms"),
                F.max("disclosure").alias("highest"),
            )
        )
        key_counts_df = self._texts.selectExpr("digest", "copies AS records")
        rows_df = salted_lookup(self._rows, term_spans_df, key_counts_df, ["row_key"])
        sorted_spans = _ordered_spans(col("mentions"), coalesce("terms", array()))
        spans_df = materialize_iteration(
            rows_df.select("row_key", sorted_spans.alias("spans"), "highest")
        )

        temp_col = unique_column_name(self._docs, "found")
        joined_df = join_as_struct(
            self._docs,
            broadcast_if_small(spans_df, _SPAN_BYTES * size("spans")),
            temp_col,
        )
        output_cols = {"spans": coalesce(col(temp_col).spans, array())}
        if measure:
            output_cols[measure] = col(temp_col).highest
        return joined_df.withColumns(output_cols).drop(temp_col)

    def _telling_terms(self) -> DataFrame:
        """Return each text's disclosing terms, with their `places` and highest `disclosure`."""
        min_disclosure = min(
            self._protection.report_from, self._protection.generalise_from
        )
        candidates_df = self.meetings(min_disclosure)
        pairs_df = self._judged(candidates_df, min_disclosure)
        key_counts_df = pairs_df.selectExpr(
            *_CLASS_PAIR_COLUMNS, "shared_texts AS records"
        )
        text_pairs_df = candidates_df.select("digest", *_CLASS_PAIR_COLUMNS)
        pairs_df = pairs_df.select(*_CLASS_PAIR_COLUMNS, "disclosure")
        max_disclosure_df = (
            salted_lookup(text_pairs_df, pairs_df, key_counts_df, ["digest"], "inner")
            .groupBy("digest", "term_class")
            .agg(F.max("disclosure").alias("disclosure"))
        )
        terms_df = self._terms.members.join(pairs_df, "term_class", "left_semi")
        key_counts_df = self._terms.members.selectExpr("term", "n_texts AS records")
        positions_df = salted_lookup(
            self._places, terms_df, key_counts_df, ["digest"], "inner"
        )
        return positions_df.join(max_disclosure_df, ["digest", "term_class"])

    def _judged(self, candidates_df: DataFrame, min_disclosure: float) -> DataFrame:
        """Score candidate class pairs and keep those that meet `min_texts` and `min_disclosure`."""
        pairs_df = candidates_df.groupBy(
            *_CLASS_PAIR_COLUMNS, "entity_docs", "term_docs"
        ).agg(F.sum("copies").alias("shared_docs"), count("*").alias("shared_texts"))
        pairs_df = pairs_df.withColumn(
            "disclosure", self._disclosure(col("shared_docs"))
        )
        has_min_support = col("shared_texts") >= self._protection.min_texts
        return materialize_iteration(
            pairs_df.filter(has_min_support & (col("disclosure") >= min_disclosure))
        )

    def _disclosure(self, shared_docs: Column) -> Column:
        conditional_info = log(col("term_docs") / shared_docs)
        entity_info = log(self._n_docs / col("entity_docs"))
        return coalesce(1 - try_divide(conditional_info, entity_info), lit(0.0))


class _EquivalenceClasses:
    """Groups entities or terms (selected by `name`) with the same text set and document count.

    `members` maps each item in `stats_df` to its `<name>_class`. `postings_df` has one row per
    (text, item), and `holders` restricts it to one representative member of each class.
    """

    def __init__(self, postings_df: DataFrame, stats_df: DataFrame, name: str):
        class_col = f"{name}_class"
        doc_count_col = f"{name}_docs"
        class_id = unhex(md5(concat_ws(" ", "text_set", doc_count_col))).alias(
            class_col
        )
        self.members = materialize_iteration(
            stats_df.select(name, class_id, doc_count_col, "n_texts")
        )
        representatives_df = self.members.groupBy(class_col, doc_count_col).agg(
            F.min(name).alias(name)
        )
        key_counts_df = self.members.selectExpr(name, "n_texts AS records")
        class_postings_df = salted_lookup(
            postings_df, representatives_df, key_counts_df, ["digest"], "inner"
        )
        self.holders = materialize_iteration(class_postings_df.drop(name))


def sanitise(
    docs: DataFrame,
    config: ProtectionConfig = ProtectionConfig(),
    taxonomy: DataFrame | None = None,
    measure: str | None = None,
) -> DataFrame:
    """Redact `text` and add the replaced `spans`, with offsets into the original text."""
    annotated_df = Sanitiser(docs, config).with_spans(taxonomy, measure)
    return annotated_df.withColumn("text", replace_spans(col("text"), col("spans")))


def replace_spans(text: Column, spans: Column) -> Column:
    """Substitute each span in `text` with its replacement. `spans` must be sorted and may overlap."""

    def apply_replacements(chars: Column, running_max_end: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_end, i - 1), lit(0))
            return concat(
                _slice_characters(chars, prev_end, span.start), span.replacement
            )

        suffix = _slice_characters(chars, array_max(running_max_end), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    redacted = let(
        prefix_scan(spans.end, greatest),
        lambda running_max_end: let(
            split(text, ""), lambda chars: apply_replacements(chars, running_max_end)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _slice_characters(chars: Column, start: Column, end: Column) -> Column:
    """Return `chars[start:end]` as a string. Unlike `substring`, this does not scan the prefix."""
    return array_join(F.slice(chars, start + 1, greatest(end - start, lit(0))), "")


def _rows_with_mentions(docs: DataFrame, config: ProtectionConfig) -> DataFrame:
    """Return each `row_key` that has `mentions`, with its row count and text `digest`."""
    wrapped_mentions = array(mentions(col("text"), config.identifiers))
    # Use explode to drop empty results: filtering on a computed column would search each text twice.
    non_empty_mentions = explode(
        F.filter(wrapped_mentions, lambda arr: size(arr) > 0)
    ).alias("mentions")
    digest = unhex(sha2("text", 256)).alias("digest")
    rows_df = docs.select("doc_id", "text", non_empty_mentions)
    rows_df = rows_df.select(row_key().alias("row_key"), digest, "mentions")
    return rows_df.groupBy(rows_df.columns).agg(count("*").alias("n_rows"))


def _text_set_aggregates() -> list[Column]:
    """Return aggregates for `n_texts` and `text_set`, an order-independent hash of a group's texts."""
    digest_parts = (
        f"conv(hex(substr(digest, {start}, 8)), 16, 10)" for start in (1, 9)
    )
    sums = (F.sum(expr(part).cast("decimal(28)")) for part in digest_parts)
    return [count("*").alias("n_texts"), concat_ws(" ", *sums).alias("text_set")]


def _term_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the documents that contain each `term`, over the whole corpus."""
    tokens = regexp_extract_all("text", lit(_TERM_PATTERN), 0)
    distinct_terms = array_distinct(transform(tokens, lambda token: lower(token)))
    terms_df = docs.select(explode(distinct_terms).alias("term"))
    return terms_df.groupBy("term").agg(count("*").alias("term_docs"))


def _explode_terms(docs: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one row per candidate text and `term`, with its positions outside mentions in `places`."""
    candidates_df = broadcast_if_small(candidates_df, _SPAN_BYTES * size("mentions"))
    texts_df = docs.select(row_key().alias("row_key"), "text").join(
        candidates_df, "row_key"
    )
    texts_df = texts_df.dropDuplicates(["row_key"]).repartition(
        get_task_count(docs.sparkSession), "digest"
    )
    occurrences = _term_occurrences(col("text"), col("mentions"))
    shape = expr(r"""CASE WHEN value RLIKE r'\p{N}' THEN '[NUMBER]'
                 WHEN value RLIKE r'^\p{Lu}' THEN '[NAME]' ELSE '[TERM]' END""")
    uncovered_span = when(~col("covered"), struct("start", "end", shape.alias("shape")))
    return (
        texts_df.select("digest", inline(occurrences))
        .groupBy("digest", lower("value").alias("term"))
        .agg(collect_list(uncovered_span).alias("places"))
    )


def _term_occurrences(text: Column, mention_spans: Column) -> Column:
    """Return each term's `start`, `end` and `value`, and whether it is `covered` by a mention."""

    def to_interval(span: Column, value: Column) -> Column:
        return struct(
            span.start.alias("start"), value.alias("value"), span.end.alias("end")
        )

    def flag_covered(sorted_intervals: Column) -> Column:
        mention_ends = transform(
            sorted_intervals, lambda x: when(x.value.isNull(), x.end).otherwise(0)
        )
        running_max_end = prefix_scan(mention_ends, greatest)
        return zip_with(
            sorted_intervals,
            running_max_end,
            lambda x, end: x.withField("covered", x.end <= end),
        )

    # Mentions have a null value, so they sort before terms with the same start offset.
    intervals = concat(
        transform(
            mention_spans,
            lambda mention: to_interval(mention, lit(None).cast("string")),
        ),
        transform(
            matches(text, _TERM_PATTERN), lambda term: to_interval(term, term.value)
        ),
    )
    return F.filter(
        let(sort_array(intervals), flag_covered), lambda x: x.value.isNotNull()
    )


def _ordered_spans(mention_spans: Column, term_spans: Column) -> Column:
    """Merge and deduplicate mention and term spans, sorted by start with mentions first on ties."""

    def to_masked_span(mention: Column) -> Column:
        placeholder = concat(lit("["), upper(mention.kind), lit("]")).alias(
            "replacement"
        )
        return struct(
            *(mention[name].alias(name) for name in ("start", "end", "kind")),
            placeholder,
        )

    def with_sort_key(span: Column) -> Column:
        return struct(
            span.start, span.kind.isin(GENERALISED, REMOVED), span.alias("span")
        )

    spans = concat(transform(mention_spans, to_masked_span), term_spans)
    return let(
        sort_array(transform(spans, with_sort_key)).span,
        lambda sorted_spans: F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        ),
    )
