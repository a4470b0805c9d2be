"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from shared storage, so losing an executor only
recomputes part of one stage. All stages but the last return document rows with the input schema.
Every stage processes the full text, regardless of length. Handling of nulls, empty texts, ties and
duplicate rows is documented per stage. All stages accept empty input, and extra columns do not
affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rosterlink.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from rosterlink.llm.corpus import read_documents
from rosterlink.llm.queries import END_ID, SOURCE_WEIGHTS, TOKENIZER
from rosterlink.llm.tokenizing import resolve_tokenizer_path
from rosterlink.session import new_work_folder, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including null and empty texts.

    Rows are evaluated independently, so duplicates get the same result and there are no ties.
    """
    return quality_rules.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are equal.

    If rows also tie on id, as duplicate rows do, only one is kept.
    """
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster. Texts with no words are kept.

    Duplicate rows collapse to one, and any other tie on id is broken by a hash of the text.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its weight.

    Null and empty texts count as zero words. Duplicate rows are sampled as a unit, and ties are
    broken with a fixed seed.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into sequence chunks.

    A null or empty text yields only an end token. Texts longer than a sequence are split, and
    every token id belongs to exactly one chunk.
    """
    chunks = packing.pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir` and return the packed chunks."""
    df = read_documents(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        df = store(stage(spark, df, sf_dir), f"{work_dir}/{name}")
    return df
