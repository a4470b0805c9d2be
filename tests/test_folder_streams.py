"""Folder streaming tests for growing, invalid and corrected files. All files are synthetic."""

import os
import time

import pytest

from rosterlink.functions.file_names import FileNameRule
from rosterlink.sinks.ledger import Ledger
from rosterlink.sources.folder import LISTING_SHARDS
from rosterlink.streaming import folders
from rosterlink.streaming.folders import (
    await_stable_files,
    stream_stable_files,
    start_load_stream,
)
from rosterlink.streaming.runner import StreamRun
from tests.odd_tables import HEADER
from tests.support import to_multiset

STABILITY_SECONDS = 0.3


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def poll(spark, inbox, tmp_path):
    """Return a function that restarts the stream for one poll and lists stable (name, size) pairs."""

    def poll_once(settle_seconds=STABILITY_SECONDS):
        runner = StreamRun(f"{tmp_path}/progress")
        emitted = []
        files = stream_stable_files(
            spark, str(inbox), FileNameRule.LOADER, runner, settle_seconds
        )
        query = runner.each_batch(
            files, lambda batch, _: emitted.extend(batch.collect()), "update"
        )
        query.awaitTermination()
        poll_once.state_rows = query.lastProgress.stateOperators[0].numRowsTotal
        time.sleep(STABILITY_SECONDS)
        return sorted(file[:2] for file in emitted)

    return poll_once


def append(path, content):
    with path.open("ab") as file:
        file.write(content)


def test_file_is_stable_only_while_size_and_mtime_are_unchanged(poll, inbox):
    growing, rewritten, finished = (inbox / f"enrollment_{name}.csv" for name in "abc")

    def write_file(path, content, modified_at):
        path.write_bytes(content)
        os.utime(path, (modified_at, modified_at))

    for path in (growing, rewritten, finished):
        write_file(path, b"x", 1_000)
    assert poll() == []
    write_file(growing, b"xy", 1_000)
    write_file(rewritten, b"y", 2_000)
    assert poll() == [(finished.name, 1)]
    assert poll() == [(growing.name, 2), (rewritten.name, 1), (finished.name, 1)]
    assert poll(settle_seconds=3_600) == []


def test_hidden_files_are_listed_on_executors(poll, inbox, monkeypatch):
    (inbox / "_enrollment_folder.csv").mkdir()
    (inbox / os.fsdecode(b"r\xe9sum\xe9.txt")).touch()
    sizes = {f"_enrollment{n}.csv": 1 for n in range(30)}
    sizes |= {".é %20 enrollment.CSV": 2, "enrollment_empty.csv": 0}
    for name, size in sizes.items():
        (inbox / name).write_text("x" * size)
    driver_scans, scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda path: driver_scans.append(path) or scandir(path)
    )
    assert poll(settle_seconds=0) == sorted(sizes.items())
    assert str(inbox) not in map(os.fsdecode, driver_scans)


def test_deleted_files_are_evicted_from_state(poll, inbox, monkeypatch):
    monkeypatch.setattr(folders, "_MEMORY_SECONDS", 1)
    for n in range(10):
        (inbox / f"enrollment{n}.csv").touch()
    assert len(poll(settle_seconds=0)) == 10 and poll.state_rows == 2 * 10
    for n in range(1, 10):
        (inbox / f"enrollment{n}.csv").unlink()
    time.sleep(2)
    assert len(poll(settle_seconds=0)) == 1 and poll.state_rows == 2


def test_chunked_upload_is_fully_loaded_exactly_once_across_restarts(
    loader, inbox, tmp_path
):
    content = f"{HEADER}\nAnn,Lee,3/7/2015,,é\nNull,Tag,,10".encode()
    mid_char_offset = content.index("é".encode()) + 1
    chunks = [content[:30], content[30:mid_char_offset], content[mid_char_offset:]]
    growing = inbox / "enrollment_growing.csv"
    (inbox / "enrollment_finished.csv").write_text(HEADER)

    class ChunkedUploadRunner(StreamRun):
        def each_batch(self, *args):
            if chunks:
                append(growing, chunks.pop(0))
            return super().each_batch(*args)

    def load_and_get_history():
        runner = ChunkedUploadRunner(f"{tmp_path}/progress")
        start_load_stream(
            loader, str(inbox), runner, STABILITY_SECONDS
        ).awaitTermination()
        columns = ("file_path", "status", "byte_count", "attempts", "inserted_rows")
        return sorted(loader.read_history().select(*columns).collect())

    finished = ("enrollment_finished.csv", "processed", len(HEADER), 1, 0)
    assert load_and_get_history() == [finished]
    assert load_and_get_history() == [
        finished,
        (growing.name, "processed", len(content), 1, 2),
    ]
    assert to_multiset(
        loader.read_exported_records().selectExpr("cells[4]")
    ) == to_multiset([("é",), (None,)])


def test_failed_file_is_retried_only_when_modified(loader, inbox, tmp_path):
    def upload_atomically(name, text):
        (tmp_path / "upload").write_text(text)
        (tmp_path / "upload").rename(inbox / f"enrollment_{name}.csv")

    upload_atomically("repaired", HEADER[:10])
    upload_atomically("hopeless", "")
    upload_atomically("edited", HEADER)
    checkpoint_dir = f"{tmp_path}/progress"
    query = start_load_stream(
        loader,
        str(inbox),
        StreamRun(checkpoint_dir, "100 milliseconds"),
        STABILITY_SECONDS,
    )
    try:
        await_stable_files(query, STABILITY_SECONDS)
        upload_atomically("repaired", f"{HEADER}\nNull,Tag,,10")
        upload_atomically("edited", f"{HEADER}\nAnn,Lee,3/7/2015")
        await_stable_files(query, STABILITY_SECONDS)
        assert (
            query.lastProgress.stateOperators[0].numShufflePartitions == LISTING_SHARDS
        )
    finally:
        query.stop()
    start_load_stream(
        loader, str(inbox), StreamRun(checkpoint_dir), STABILITY_SECONDS
    ).awaitTermination()

    history = loader.read_history().select(
        "file_path", "attempts", "first_reason", "inserted_rows"
    )
    assert sorted(history.collect()) == [
        ("enrollment_edited.csv", 1, None, 0),
        ("enrollment_hopeless.csv", 1, "empty", None),
        ("enrollment_repaired.csv", 2, "missing_column", 1),
    ]
    failures = loader.dead_letters.tries.read().select("byte_count", "reason")
    assert sorted(failures.collect()) == [(0, "empty"), (10, "missing_column")]


def test_crash_before_ledger_write_does_not_duplicate_enrollments(
    loader, pgm, inbox, tmp_path, monkeypatch
):
    def simulate_outage(*_):
        raise ConnectionError("made-up outage")

    (inbox / "enrollment.csv").write_text(f"{HEADER}\nNull,Tag,,10")
    runner = StreamRun(f"{tmp_path}/progress")
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up outage"
    ):
        patched.setattr(Ledger, "record", simulate_outage)
        start_load_stream(
            loader, str(inbox), runner, settle_seconds=0
        ).awaitTermination()
    start_load_stream(loader, str(inbox), runner, settle_seconds=0).awaitTermination()
    assert loader.read_history().select("attempts", "inserted_rows").collect() == [
        (1, 1)
    ]
    assert pgm.read().filter("pid = 10").count() == 1
