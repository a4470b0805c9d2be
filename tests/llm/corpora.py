"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their own intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "bucket content copy cut digest document fields found label line order own_key position "
    "row_key site size start term votes weight odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text with one twelve-word sentence per line. The last line may be shorter."""
    lengths = [min(12, num_words - offset) for offset in range(0, num_words, 12)]
    return "\n".join(
        " ".join(generate_words(rng, n)).capitalize() + "." for n in lengths
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, duplicates and a very long text."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 60)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\v\f\n", "b"),
        (9004, "Één\N{NO-BREAK SPACE}woord 😀 \0 İ\x1c\x85 <|endoftext|>x", None),
        (9005, generate_text(rng, 30_000), "a"),
        (9006, "x" * 20_000, "b"),
        (9007, duplicate_text, "b"),
        (9007, duplicate_text, "b"),
        (9007, generate_text(rng, 55), "c"),
        (-9008, duplicate_text.upper().replace("É", "é"), "c"),
        (None, null_id_text, "a"),
        (None, null_id_text, "a"),
        (None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *output_columns: str
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions.

    Adds a filler column for each name in `COLLIDING_COLUMN_NAMES` and `output_columns`.
    """
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in (*COLLIDING_COLUMN_NAMES, *output_columns)
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_document_rows(df: DataFrame) -> list[tuple]:
    """Collect (doc_id, text, source) rows, asserting that the `documents` columns are intact."""
    assert df.columns == ["doc_id", "text", "source", *COLLIDING_COLUMN_NAMES]
    rows = df.collect()
    assert all(set(row[3:]) == {"extra"} for row in rows)
    return [row[:3] for row in rows]


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents and benchmark tables in `data_dir`."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).fetchall()


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InArrow|InPandas|ExistingRDD", plan))
