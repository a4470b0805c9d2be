"""Tests for how a folder load joins its record tables. All student data is synthetic."""

from rosterlink.sinks import csv_exports
from tests.odd_tables import HEADER
from tests.support import get_physical_plan


def test_rejected_records_are_not_broadcast(loader, tmp_path, monkeypatch):
    inbox, plans = tmp_path / "inbox", {}
    inbox.mkdir()
    (inbox / "enrollment_2026-01-05_u1.csv").write_text(f"{HEADER}\nQuix,Zzyzx\n")

    def capture_plan(df, columns, sources, folder, name):
        plans[folder.rpartition("/")[2]] = get_physical_plan(df)

    monkeypatch.setattr(csv_exports, "write_exports_with_cells", capture_plan)
    assert loader.run(str(inbox)).first().rejected_rows == 1
    assert "Broadcast" not in plans["rejects"]


def test_raw_cells_pass_through_matching_as_single_string_column(
    loader, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    input_dtypes = {}
    original_match = loader.matcher.match
    inbox.mkdir()
    (inbox / "enrollment_2026-01-05_u1.csv").write_text(
        f'{HEADER}\n"Q""x",Zzyzx,,N/A\n'
    )
    monkeypatch.setattr(
        loader.matcher,
        "match",
        lambda df: input_dtypes.update(df.dtypes) or original_match(df),
    )
    loader.run(str(inbox))
    assert input_dtypes["cells"] == "string" and "first_name" not in input_dtypes
    for folder in ("matched", "rejects"):
        (part_file,) = tmp_path.glob(f"out/{folder}/*/*.csv")
        assert part_file.read_text().endswith(',"Q""x","Zzyzx","","N/A",\n')
