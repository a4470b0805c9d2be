"""Text decoding for files stored as bytes in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    decode,
    expr,
    is_valid_utf8,
    length,
    lit,
    substr,
    substring,
    translate,
    when,
)

from rosterlink.sources.piece_tasks import BYTE_ORDER_MARKS, decode_texts

# The only bytes that decode differently in Windows-1252 and Latin-1.
_C1_CONTROL_BYTES = bytes(range(0x80, 0xA0))


def with_text(files: DataFrame, fallback_encoding: str = "windows-1252") -> DataFrame:
    """Replace `file_bytes` with the `encoding` and decoded `text`. Invalid bytes become U+FFFD.

    Valid UTF-8 and Windows-1252 are decoded natively in Spark. Only other files use a Python UDF.
    """
    content = col("file_bytes")
    encoding = when(length(content) == 0, "empty")
    bom_length = lit(0)
    for name, bom in BYTE_ORDER_MARKS.items():
        has_bom = substring(content, 1, len(bom)) == lit(bom)
        encoding = encoding.when(has_bom, name)
        bom_length += len(bom) * has_bom.cast("int")
    encoding = encoding.when(is_valid_utf8(content.cast("string")), "utf-8").otherwise(
        fallback_encoding
    )
    content_without_bom = substr(content, bom_length + 1)
    files = files.withColumns({"encoding": encoding, "file_bytes": content_without_bom})

    is_utf8 = expr("encoding IN ('utf-8', 'utf-8-bom', 'empty')")
    is_utf8 &= is_valid_utf8(content.cast("string"))
    is_cp1252 = col("encoding") == "windows-1252"
    translate_args = (
        _C1_CONTROL_BYTES.decode(name, "replace")
        for name in ("latin-1", "windows-1252")
    )
    udf_text = arrow_udf(decode_texts, "string")(
        when(~is_utf8 & ~is_cp1252, content), "encoding"
    )
    text = (
        when(is_utf8, content.cast("string"))
        .when(is_cp1252, translate(decode(content, "ISO-8859-1"), *translate_args))
        .otherwise(udf_text)
    )
    return files.withColumn("text", text).drop("file_bytes")
