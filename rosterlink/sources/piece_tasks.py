"""Executor-side functions for reading, decoding and parsing file splits.

A split is a row whose bytes are either in `content` or at `uri` from `start` up to `end`. For a
whole file, `encoding` is optional and is detected if missing. `fallback` is the encoding to use for
a file that has no byte-order mark (BOM) and is not valid UTF-8.
"""

import codecs
import csv
import io
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARKS = {
    "utf-8-bom": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}

# Sentinel value for files that have no text encoding.
BINARY_ENCODING = "binary"

# Each row is either a record with its `position` in the split, or the split's summary (`outline`).
PARSED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "position": pa.int64(),
        "cells": pa.list_(pa.string()),
        "outline": pa.struct(
            {
                "encoding": pa.string(),
                "first_record": pa.list_(pa.string()),
                "records": pa.int64(),
                "widest": pa.int32(),
                "ends_in_quotes": pa.bool_(),
                "unreadable": pa.bool_(),
            }
        ),
    }
)

BOUNDARY_SCAN_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line_start": pa.int64(),
        "encoding": pa.string(),
        "opens_quotes": pa.bool_(),
        "stays_in_quotes": pa.bool_(),
        "start_after_quotes": pa.int64(),
        "unreadable": pa.bool_(),
    }
)

HEADER_SCHEMA = pa.schema({"file_path": pa.string(), "header": pa.list_(pa.string())})

CHUNK_SCHEMA = pa.schema(
    {"file_path": pa.string(), "start": pa.int64(), "content": pa.binary()}
)

_CODE_UNIT_DTYPES = {
    "utf-16le": "<u2",
    "utf-16be": ">u2",
    "utf-32le": "<u4",
    "utf-32be": ">u4",
}
_RECORDS_PER_BATCH = 2_000
_SEARCH_BYTES = 65_536

_file_system_cache = {}


class UnreadableFileError(Exception):
    """A file is missing or access is denied. Transient errors are left to Spark's task retries."""


def sniff_encoding(content: bytes, fallback: str) -> str:
    """Detect a whole file's encoding: from its BOM, else UTF-8 if valid, else `fallback`."""
    if not content:
        return "empty"
    return _detect_bom_encoding(content) or _detect_encoding_without_bom(
        content, fallback
    )


def decode_texts(contents: pa.Array, encodings: pa.Array) -> pa.Array:
    """Decode bytes whose BOM has already been stripped. Nulls are preserved."""
    pairs = zip(contents.to_pylist(), encodings.to_pylist())
    texts = (
        None if raw is None else raw.decode(_get_codec(name), "replace")
        for raw, name in pairs
    )
    return pa.array(texts, pa.string())


def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first record of each whole file without parsing the rest."""
    for batch in batches:
        files = [
            file | {"header": next(_read_records(file), None)}
            for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(files, HEADER_SCHEMA)


def split_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `records` of whole files in groups, skipping malformed files.

    Each group includes its record offset (`earlier`) and its file's path and header (`tag`).
    """
    for batch in batches:
        for file in batch.to_pylist():
            rows = list(_parse_csv_lines(_read_split_text(file)[1]))
            header = next(filter(None, rows), None)
            if header and not rows[-1] and max(map(len, rows)) == len(header):
                file_metadata = pa.array(
                    [(file["file_path"], header)], pa.struct(HEADER_SCHEMA)
                )
                yield from _bundle_records(filter(None, rows), file_metadata)


def parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's records followed by its summary row, using `PARSED_SCHEMA`."""
    return _to_record_batches(_parse_batches(batches))


def outline_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like `parse_pieces`, but yield only the summary rows."""
    return _to_record_batches(row for row in _parse_batches(batches) if row[-1])


def fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch byte ranges, aligned to word boundaries, from files of unknown encoding.

    Unreadable ranges are skipped.
    """
    for batch in batches:
        for span in batch.to_pylist():
            with suppress(UnreadableFileError), _open(span["uri"]) as file:
                size = min(span["byte_count"], file.size())
                end = min(span["end"], size)
                start = span["start"] and _find_word_boundary(file, span["start"], end)
                if span["start"] == 0 or start < end:
                    content = file.read_at(
                        _find_word_boundary(file, end, size) - start, start
                    )
                    yield pa.record_batch(
                        [[span["file_path"]], [start], [content]], CHUNK_SCHEMA
                    )


def scout_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align byte ranges of large files to line starts and compute their quote state transitions."""
    for batch in batches:
        results = filter(None, map(_scan_byte_range, batch.to_pylist()))
        yield pa.RecordBatch.from_pylist(list(results), BOUNDARY_SCAN_SCHEMA)


def _read_records(split: dict) -> Iterator[list[str]]:
    return filter(None, _parse_csv_lines(_read_split_text(split)[1]))


def _bundle_records(
    records: Iterator[list[str]], file_metadata: pa.Array
) -> Iterator[pa.RecordBatch]:
    offset = 0
    while group := list(islice(records, _RECORDS_PER_BATCH)):
        cells = pa.array([group], pa.list_(pa.list_(pa.string())))
        yield pa.record_batch(
            {"tag": file_metadata, "earlier": [offset], "records": cells}
        )
        offset += len(group)


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=PARSED_SCHEMA)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for split in batch.to_pylist():
            yield from _parse_split(split)


def _parse_split(split: dict) -> Iterator[tuple]:
    split_key = (split["file_path"], split["start"])
    cells = []
    summary = {"records": 0, "widest": 0, "unreadable": False}
    try:
        summary["encoding"], lines = _read_split_text(split)
        for cells in _parse_csv_lines(lines):
            if cells:
                yield *split_key, summary["records"], cells, None
                summary.setdefault("first_record", cells)
                summary["records"] += 1
                summary["widest"] = max(summary["widest"], len(cells))
    except UnreadableFileError:
        summary["unreadable"] = True
    yield *split_key, None, None, summary | {"ends_in_quotes": bool(cells)}


def _scan_byte_range(span: dict) -> dict | None:
    result = {
        "file_path": span["file_path"],
        "line_start": span["start"],
        "unreadable": False,
    }
    try:
        with _open(span["uri"]) as file:
            head = file.read_at(4, 0)
            known_encoding = span["encoding"] or _detect_bom_encoding(head)
            code_unit = np.dtype(_CODE_UNIT_DTYPES.get(known_encoding, "u1"))
            start = len(head) - len(_strip_bom(head, known_encoding or ""))
            if span["start"]:
                start = _find_next_line_start(
                    file, code_unit, span["start"], span["end"]
                )
            if start is None:
                return None
            end = (
                _find_next_line_start(file, code_unit, span["end"], file.size())
                or file.size()
            )
            content = file.read_at(end - start, start)
    except UnreadableFileError:
        return result | {"unreadable": True}
    encoding = known_encoding or _detect_encoding_without_bom(content, span["fallback"])
    return (
        result
        | {"line_start": start, "encoding": encoding}
        | _scan_quote_state(content, start, code_unit)
    )


def _scan_quote_state(content: bytes, start: int, code_unit: np.dtype) -> dict:
    """Parse complete lines under both initial states: outside quotes and inside quotes."""
    text = _decode_code_units(content, code_unit)
    quoted_buffer = io.StringIO('"' + text, newline="")
    records_if_quoted = _parse_csv_lines(quoted_buffer)
    next(records_if_quoted)
    next_record_offset = start + (quoted_buffer.tell() - 1) * code_unit.itemsize
    last_if_quoted = _last_record(records_if_quoted)
    return {
        "opens_quotes": _last_record(_parse_csv_lines(io.StringIO(text, newline="")))
        != [],
        "stays_in_quotes": last_if_quoted != [],
        "start_after_quotes": None if last_if_quoted is None else next_record_offset,
    }


def _parse_csv_lines(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse CSV records. An empty line gives `[]`; the last item is `[]` unless a quote is open."""
    csv.field_size_limit(2**31 - 1)
    return csv.reader(chain(lines, [""]))


def _last_record(records: Iterator[list[str]]) -> list[str] | None:
    return next(iter(deque(records, maxlen=1)), None)


def _find_next_line_start(
    file: pa.NativeFile, code_unit: np.dtype, start: int, end: int
) -> int | None:
    start, end = (
        position + -position % code_unit.itemsize for position in (start, end)
    )
    for offset in range(start, end, _SEARCH_BYTES):
        block = file.read_at(min(_SEARCH_BYTES, end - offset), offset)
        newline_index = (
            _decode_code_units(block, code_unit).replace("\r", "\n").find("\n")
        )
        if newline_index >= 0:
            return offset + (newline_index + 1) * code_unit.itemsize
    return None


def _find_word_boundary(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the first offset from `start` that splits no word or character, or `end` if none.

    In every encoding, a byte below "@" at an offset divisible by four is such a boundary.
    """
    for offset in range(start + -start % 4, end, _SEARCH_BYTES):
        block = np.frombuffer(
            file.read_at(min(_SEARCH_BYTES, end - offset), offset), np.uint8
        )
        if len(boundary_indices := np.flatnonzero(block[::4] < ord("@"))):
            return offset + 4 * int(boundary_indices[0])
    return end


def _decode_code_units(content: bytes, code_unit: np.dtype) -> str:
    """Map each code unit to one ASCII character, keeping quotes, commas, newlines and positions."""
    units = np.frombuffer(content, code_unit, count=len(content) // code_unit.itemsize)
    return np.minimum(units, 127).astype(np.uint8).tobytes().decode("ascii")


def _open(uri: str) -> pa.NativeFile:
    folder, name = uri.rsplit("/", 1)
    if folder not in _file_system_cache:
        _file_system_cache[folder] = FileSystem.from_uri(folder)
    file_system, path = _file_system_cache[folder]
    path = f"{path}/".encode() + unquote_to_bytes(name)
    try:
        if isinstance(file_system, LocalFileSystem):
            return pa.OSFile(path)
        return file_system.open_input_file(path.decode())
    except (FileNotFoundError, PermissionError) as error:
        raise UnreadableFileError(uri) from error


def _read_split_text(split: dict) -> tuple[str, Iterable[str]]:
    """Return a split's encoding and its decoded lines."""
    content = split.get("content")
    encoding = split.get("encoding")
    if encoding == BINARY_ENCODING:
        return encoding, []
    if content is None:
        if split["end"] is None:
            raise UnreadableFileError(split["uri"])
        if split["start"]:
            return encoding, _stream_lines(split)
        with _open(split["uri"]) as file:
            content = file.read_at(split["end"], 0)
    encoding = encoding or sniff_encoding(content, split["fallback"])
    stream_without_bom = io.BytesIO(_strip_bom(content, encoding))
    return encoding, (
        [] if encoding == "empty" else _decode_stream(stream_without_bom, encoding)
    )


def _stream_lines(split: dict) -> Iterator[str]:
    with _open(split["uri"]) as file:
        stream = file.get_stream(split["start"], split["end"] - split["start"])
        yield from _decode_stream(stream, split["encoding"])


def _strip_bom(content: bytes, encoding: str) -> bytes:
    if not encoding.startswith("utf"):
        return content
    return content.removeprefix("\N{BYTE ORDER MARK}".encode(_get_codec(encoding)))


def _decode_stream(stream: io.IOBase, encoding: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(stream, _get_codec(encoding), "replace", newline="")


def _get_codec(encoding: str) -> str:
    return encoding.removesuffix("-bom")


def _detect_bom_encoding(content: bytes) -> str | None:
    return next(
        (name for name, bom in BYTE_ORDER_MARKS.items() if content.startswith(bom)),
        None,
    )


def _detect_encoding_without_bom(content: bytes, fallback: str) -> str:
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        return fallback
    return "utf-8"
