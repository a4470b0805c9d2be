"""Executor-side functions that write small exports and finalize those committed by Spark."""

import re
import shutil
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that Spark escapes as %XX in partition folder names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def has_no_other_parts(folder_uri: str, exports: pa.Array, parts: pa.Array) -> pa.Array:
    """Check that each export has no part but the given one, so writing it is a full overwrite."""
    file_system, folder = FileSystem.from_uri(folder_uri)

    def contains_only_part(export: str, part: str) -> bool:
        selector = FileSelector(
            _get_export_folder(folder, export), allow_not_found=True
        )
        files = file_system.get_file_info(selector)
        return all(
            file.base_name == part or file.extension == "draft" for file in files
        )

    return pa.array(
        list(map(contains_only_part, exports.to_pylist(), parts.to_pylist())),
        pa.bool_(),
    )


def write_parts(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same `export` and `part` to one file.

    Each `line` must be newline-terminated. Files are written atomically and keep the same name on
    a task retry. Without an `export` column, they are written directly to the root folder.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    for target, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        target_folder = (
            _get_export_folder(folder, target["export"])
            if "export" in target
            else folder
        )
        file_system.create_dir(target_folder)
        temp_path = f"{target_folder}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for _, chunk in chunks:
                file.write(chunk)
        file_system.move(temp_path, f"{target_folder}/{target['part']}")
    return iter(())


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer]]:
    """Yield a buffer slice per batch and target file. Arrow already stores lines contiguously."""
    for batch in batches:
        targets, lines = batch.drop_columns("line"), batch["line"].cast(
            pa.large_binary()
        )
        run_ends = (
            pc.run_end_encode(column).run_ends.to_pylist() for column in targets.columns
        )
        _, offsets_buffer, data_buffer = lines.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[lines.offset :]
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            yield targets.slice(start, 1).to_pylist()[0], data_buffer[
                offsets[start] : offsets[end]
            ]


def name_parts_csv(
    folder_uri: str, exports: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename each `export`'s part files from the text writer's `.txt` extension to `.csv`."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for batch in exports:
        for export in batch["export"].to_pylist():
            for part in _list_text_parts(file_system, folder, export):
                file_system.move(part, f"{part.removesuffix('.txt')}.csv")
        yield batch


def join_parts(
    parts_uri: str, folder_uri: str, exports: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each `export`'s `header` and part files into one file, written atomically."""
    source_fs, parts_folder = FileSystem.from_uri(parts_uri)
    target_fs, folder = FileSystem.from_uri(folder_uri)
    for batch in exports:
        for export in batch.to_pylist():
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            with target_fs.open_output_stream(temp_path, compression=None) as file:
                file.write(f"{export['header']}\n".encode())
                for part in _list_text_parts(source_fs, parts_folder, export["export"]):
                    with source_fs.open_input_stream(part) as part_stream:
                        shutil.copyfileobj(part_stream, file)
            target_fs.move(temp_path, f"{folder}/{export['file_name']}")
        yield batch


def _get_export_folder(folder: str, export: str) -> str:
    escaped = _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", export)
    return f"{folder}/export={escaped}"


def _list_text_parts(file_system: FileSystem, folder: str, export: str) -> list[str]:
    selector = FileSelector(_get_export_folder(folder, export), allow_not_found=True)
    return sorted(
        f.path for f in file_system.get_file_info(selector) if f.extension == "txt"
    )
