"""Charset detection from file bytes, including legacy code pages.

Unicode encodings are detected from their byte structure. For other files, words with non-ASCII
bytes are decoded with every candidate charset, and the one whose output best fits a language that
uses it is selected. Each distinct word is scored once, however many files contain it.

All evidence consists of mergeable counts, flags and word sets. A large file can therefore be
scanned in full by parallel tasks, and the result does not depend on the chunk boundaries.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    encode,
    explode,
    expr,
    get,
    inline,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from rosterlink.functions.languages import LANGUAGES, letters_log_prob, shape_log_prob
from rosterlink.session import materialize_iteration, get_task_count
from rosterlink.sources.folder import split_into_byte_ranges
from rosterlink.sources.piece_tasks import CHUNK_SCHEMA, BINARY_ENCODING, fetch_chunks

LEGACY_CHARSETS = list(
    dict.fromkeys(name for language in LANGUAGES for name in language.charsets)
)

# DOS and classic Mac code pages are rarely used today, so they get a lower prior.
_RARE_CHARSETS = ("cp850", "cp852", "cp866", "macintosh")
_RARE_CHARSET_LOG_PROB = -4.0

# Allow for any word being random bytes, which caps the penalty from a single corrupt word.
_JUNK_WORD_LOG_PROB = -4.0

# Longer BOMs come first because the UTF-32LE BOM starts with the UTF-16LE BOM.
_BYTE_ORDER_MARKS = {
    "utf-32le": b"\xff\xfe\x00\x00",
    "utf-32be": b"\x00\x00\xfe\xff",
    "utf-8-bom": b"\xef\xbb\xbf",
    "utf-16le": b"\xff\xfe",
    "utf-16be": b"\xfe\xff",
}

# Byte layout of an ASCII character in each wide encoding: "a" is the character, "0" a zero byte.
_WIDE_BYTE_PATTERNS = {
    "utf-32le": "a000",
    "utf-32be": "000a",
    "utf-16le": "a0",
    "utf-16be": "0a",
}

# Magic numbers of ZIP (including workbooks), PDF, legacy Office and gzip files.
_BINARY_SIGNATURES = r"^(PK\x03\x04|%PDF-|\xd0\xcf\x11\xe0|\x1f\x8b)"
_HEAD_BYTES = 8

# A file's word scores are aggregated in salt buckets (`lane`), one per this many bytes of the file.
_LANE_BYTES = 1 << 20

# A run of letters or double-byte character bytes that contains at least one non-ASCII byte.
_NON_ASCII_WORD_PATTERN = r"(?<![@-~\x80-\xff])[@-~]*+[\x80-\xff][@-~\x80-\xff]*+"


def guess_charsets(files: DataFrame) -> DataFrame:
    """Return each file's `charset`, detection `method` and, for statistical guesses, `language`.

    `confidence` is 1 unless the charset was detected statistically. In that case it is the
    probability that the decoded text is correct, relative to the other candidates' decodings.
    """
    return _guess_from_chunks(
        files.selectExpr("file_path", "0L AS start", "file_bytes AS content")
    )


def guess_listed_charsets(listing: DataFrame, chunk_bytes: int) -> DataFrame:
    """Like `guess_charsets`, but for a folder listing. Unreadable files are omitted."""
    byte_ranges = split_into_byte_ranges(
        listing.select("file_path", "byte_count", "uri"), chunk_bytes
    )
    return _guess_from_chunks(
        byte_ranges.mapInArrow(fetch_chunks, from_arrow_schema(CHUNK_SCHEMA))
    )


def _guess_from_chunks(chunks: DataFrame) -> DataFrame:
    """Detect each file's charset from the `content` of its chunks, which must not split words."""
    evidence = materialize_iteration(_extract_evidence(chunks))
    file_stats = evidence.groupBy("file_path").agg(
        F.max("head").alias("head"),
        *(
            F.sum(count).alias(count)
            for count in ("size", "control_bytes", *_WIDE_BYTE_PATTERNS)
        ),
        *(bool_and(flag).alias(flag) for flag in ("is_ascii", "is_utf8")),
    )
    num_salt_buckets = expr(f"1 + size DIV {_LANE_BYTES} AS lanes")
    structural_results = materialize_iteration(
        file_stats.select(
            "file_path", num_salt_buckets, _detect_by_structure().alias("found")
        )
    )
    unresolved = evidence.join(
        structural_results.where("found IS NULL").hint("merge"), "file_path"
    )
    # A valid UTF-8 word was garbled upstream, so it says nothing about this file's charset.
    is_informative = ~is_valid_utf8(encode("word", "ISO-8859-1").cast("string"))
    occurrences = unresolved.withColumn("word", explode("words")).where(is_informative)
    occurrences = occurrences.selectExpr(
        "file_path", "word", "pmod(hash(word), lanes) AS lane"
    )
    statistical_results = _detect_by_statistics(
        materialize_iteration(occurrences.distinct())
    )
    return structural_results.join(
        statistical_results.hint("merge"), "file_path", "left"
    ).selectExpr(
        "file_path",
        "coalesce(found.charset, guess) AS charset",
        "coalesce(found.method, 'statistics') AS method",
        "language",
        "coalesce(confidence, 1D) AS confidence",
    )


def _extract_evidence(chunks: DataFrame) -> DataFrame:
    raw = col("raw")
    is_utf8 = is_valid_utf8(col("content").cast("string"))

    def count_matching_bytes(layout: str) -> Column:
        unit_regex = layout.replace("0", r"\x00").replace("a", r"[\t-~]")
        ascii_units = regexp_replace(
            raw, f"(?s)({unit_regex})|.{{1,{len(layout)}}}", "$1"
        )
        return when(raw.contains("\0"), length(ascii_units)).otherwise(0)

    words = array_distinct(regexp_extract_all(raw, lit(_NON_ASCII_WORD_PATTERN), 0))
    # Latin-1 maps each byte to the code point of the same value, so regexes can match raw bytes.
    return chunks.withColumn("raw", F.decode("content", "ISO-8859-1")).select(
        "file_path",
        when(col("start") == 0, raw.substr(1, _HEAD_BYTES)).alias("head"),
        length("content").alias("size"),
        regexp_count(raw, lit(r"[\x00-\x08\x0e-\x1f]")).alias("control_bytes"),
        *(
            count_matching_bytes(layout).alias(name)
            for name, layout in _WIDE_BYTE_PATTERNS.items()
        ),
        (octet_length(raw) == length("content")).alias("is_ascii"),
        is_utf8.alias("is_utf8"),
        when(~is_utf8, words).alias("words"),
    )


def _detect_by_structure() -> Column:
    """Return the `charset` and `method` if a file's merged evidence is conclusive, else null."""
    head, size = col("head"), col("size")
    rules = [
        ("empty", "size", size == 0),
        *(
            (name, "mark", head.startswith(bom.decode("latin-1")))
            for name, bom in _BYTE_ORDER_MARKS.items()
        ),
        *((name, "zero_bytes", col(name) > size / 2) for name in _WIDE_BYTE_PATTERNS),
        (BINARY_ENCODING, "signature", head.rlike(_BINARY_SIGNATURES)),
        (BINARY_ENCODING, "control_bytes", col("control_bytes") > size / 20),
        ("ascii", "validity", col("is_ascii")),
        ("utf-8", "validity", col("is_utf8")),
    ]
    return coalesce(
        *(
            when(
                condition,
                struct(lit(name).alias("charset"), lit(method).alias("method")),
            )
            for name, method, condition in rules
        )
    )


def _detect_by_statistics(occurrences: DataFrame) -> DataFrame:
    """Pick the best of each file's few dozen (charset, language) pairs by total word score."""
    prior = when(col("guess").isin(*_RARE_CHARSETS), _RARE_CHARSET_LOG_PROB).otherwise(
        0
    )
    # The words are small but expensive to score. Repartition so Spark does not use a single task.
    words = (
        occurrences.select("word")
        .distinct()
        .repartition(get_task_count(occurrences.sparkSession))
    )
    # Words and their decodings grow with the input and far exceed Spark's size estimates, so
    # neither side may be broadcast. Keep one row per word until after the join with its files.
    scored = occurrences.join(_score_word_decodings(words).hint("merge"), "word")
    candidates = (
        scored.repartition("file_path", "lane")
        .select("file_path", inline("readings"))
        .groupBy("file_path", "guess", "language_no")
        .agg(
            F.round(F.sum("fit") + prior, 6).alias("fit"),
            bit_xor("outcome").alias("outcome"),
        )
        .withColumn("charset_no", array_position(lit(LEGACY_CHARSETS), col("guess")))
    )
    sort_key = struct(
        -col("fit"), "language_no", "charset_no", "guess", "fit", "outcome"
    )
    sum_exp_sql = (
        "aggregate({}, 0D, (total, each) -> total + exp(each.fit - ranked[0].fit))"
    )
    same_text_sql = "filter(ranked, each -> each.outcome = ranked[0].outcome)"
    language_names = lit([language.name for language in LANGUAGES])
    return (
        candidates.groupBy("file_path")
        .agg(sort_array(collect_list(sort_key)).alias("ranked"))
        .select(
            "file_path",
            expr("ranked[0].guess AS guess"),
            get(language_names, expr("ranked[0].language_no")).alias("language"),
            expr(
                f"{sum_exp_sql.format(same_text_sql)} / {sum_exp_sql.format('ranked')} AS confidence"
            ),
        )
    )


def _score_word_decodings(words: DataFrame) -> DataFrame:
    """Return each word's `readings`: a log probability and text hash per charset and language."""

    @arrow_udf(StringType())
    def decode(words: pa.Array, charsets: pa.Array) -> pa.Array:
        pairs = zip(words.to_pylist(), charsets.to_pylist())
        return pa.array(
            [word.decode(charset, "replace") for word, charset in pairs], pa.string()
        )

    text = col("text")
    language_log_probs = array(
        *(
            when(
                col("guess").isin(*language.charsets), letters_log_prob(text, language)
            )
            for language in LANGUAGES
        )
    )
    junk_log_prob = _JUNK_WORD_LOG_PROB - regexp_count(
        "word", lit(r"\P{ASCII}")
    ) * math.log(128)
    return (
        words.withColumn("guess", explode(lit(LEGACY_CHARSETS)))
        .withColumn("text", decode(encode("word", "ISO-8859-1"), "guess"))
        .withColumns({"shape": shape_log_prob(text), "as_junk": junk_log_prob})
        .select("*", posexplode(language_log_probs).alias("language_no", "letters"))
        .where("letters IS NOT NULL")
        .withColumn("fit", expr("greatest(shape + letters, as_junk)"))
        .withColumn("outcome", xxhash64(text))
        .groupBy("word")
        .agg(
            collect_list(struct("guess", "language_no", "fit", "outcome")).alias(
                "readings"
            )
        )
    )
