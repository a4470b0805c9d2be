"""Executor-side functions for listing the shards of a folder."""

import os
import sys
import time
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "byte_count": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "uri": pa.string(),
        "seen_at": pa.timestamp("us", "UTC"),
    }
)


def list_shares(
    folder_uri: str, shares: int, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's files one page at a time. `share` is a shard index in `range(shares)`."""
    for batch in batches:
        for shard in batch["share"].to_pylist():
            rows = (
                _build_listing_row(folder_uri, *file)
                for file in _list_files(folder_uri, shard, shares)
            )
            while page := list(islice(rows, page_size)):
                yield pa.record_batch(list(zip(*page)), schema=LISTING_SCHEMA)


def _build_listing_row(
    folder_uri: str, name: bytes, size: int, modified_ns: int
) -> tuple:
    uri = f"{folder_uri}/{quote(name)}"
    path = name.decode(errors="backslashreplace")
    return path, size, modified_ns // 1000, uri, time.time_ns() // 1000


def _list_files(
    folder_uri: str, shard: int, shares: int
) -> Iterator[tuple[bytes, int, int]]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    if isinstance(file_system, LocalFileSystem):
        yield from _list_mounted_files(folder, shard, shares)
    elif shard == 0:
        # PyArrow can only list other stores in full, but the result includes sizes and mtimes.
        for entry in file_system.get_file_info(
            FileSelector(folder, allow_not_found=True)
        ):
            if entry.is_file:
                yield entry.base_name.encode(), entry.size, entry.mtime_ns or 0


def _list_mounted_files(
    folder: str, shard: int, shares: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield a shard's files. Scanning names is cheap, so only the costly stat calls are sharded."""
    with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
        for entry in entries:
            if zlib.crc32(entry.name) * shares >> 32 == shard:
                # A file may be deleted during the scan, and a symlink may be broken or circular.
                with suppress(OSError):
                    if entry.is_file():
                        yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns
