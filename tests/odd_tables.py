"""Edge-case rows for every input table. All people, addresses and corrupt files are synthetic."""

from __future__ import annotations

import codecs
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rosterlink.sources.schemas import SCHEMAS
from tests.support import get_sample_dir

HEADER = "Contact: First Name,Contact: Last Name,Contact: Birthdate,Student ID,Remarks"

# Each name fuzzy-matches only its neighbors, so together they form one long transitive chain.
SIMILAR_NAME_CHAIN = ["b" * step + "a" * (8 - step) for step in range(9)]

_NAME_WITH_LONG_NOTE = "Lee (" + " ".join(f"note{number}" for number in range(25)) + ")"


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the smallest sample dataset with edge-case rows appended and return its path."""
    edge_case_rows = {
        "stu": _make_student_rows(),
        "loc": [{"cd": 900, "nm": "\tOdd School\xa0"}, {"cd": 901, "nm": " "}],
        "pgm": _make_program_rows(),
        "enrollment_rows": _make_enrollment_rows(),
        "inbox_files": _make_file_rows(),
        "processed_files": [
            {"file_path": path} for path in ("\tenrollment_cr.csv ", " ", "gone")
        ],
        "folder_events": _make_event_rows(),
        "link_reviews": _make_review_rows(),
    }
    for name in SCHEMAS:
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_student_rows() -> list[dict]:
    student_numbers = count(9000)

    def make_student(student_id, fn, ln, **overrides):
        defaults = {
            "sc": 900,
            "sn": next(student_numbers),
            "bd": datetime(2015, 3, 7, 23, 30),
            "gr": 6,
        }
        return {
            "id": student_id,
            "fn": fn,
            "ln": ln,
            "del": 0,
            "sp": "",
            **defaults,
            **overrides,
        }

    return [
        *(
            make_student(n, "Ann", "Lee", pem=" Lee@Example.org")
            for n in (5, 4, 3, 2, 1)
        ),
        make_student(6, "Ana", "Lee", pem="lee@example.org", tl="(555) 010-0001"),
        make_student(7, None, "Lee", tl="555.010.0001"),
        make_student(8, "---", "", sc=901),
        make_student(-7, "Katherine", "Johnson", bd=None),
        make_student(2**63 - 1, "\U00020000\U00020001", "Ёлкина", sc=999),
        make_student(10, "Left", "Early", ld=date(2025, 1, 1), ed=date(2020, 1, 1)),
        make_student(10, "No", "Entry"),
        make_student(10, "Empty", "Tag", ed=date(2026, 2, 1), tg=""),
        make_student(10, "Null", "Tag", ed=date(2026, 2, 1)),
        make_student(11, "Padded", "Program", sp="K "),
        make_student(12, "Kept", "Out", sp="K"),
        make_student(13, "Unknown", "Grade", gr=None),
        *(
            make_student(120 - n, name, "", bd=datetime(2016, 1, 1))
            for n, name in enumerate(SIMILAR_NAME_CHAIN)
        ),
        *(
            make_student(200 + n, f"Child{n}", "Crowd", bd=None, tl="555-0100")
            for n in range(21)
        ),
    ]


def _make_program_rows() -> list[dict]:
    def make_record(pid, cd, start, end, sq, deleted=0):
        dates = [value and datetime.fromisoformat(value) for value in (start, end)]
        return {
            "pid": pid,
            "cd": cd,
            "esd": dates[0],
            "eed": dates[1],
            "sq": sq,
            "del": deleted,
        }

    return [
        make_record(1, 7, "2019-01-05", "2024-03-02", 4),
        make_record(1, 7, "2024-03-03 10:00", "2024-03-03 09:00", 4),
        make_record(1, 7, "2024-03-05", "2024-03-06", None),
        make_record(1, 7, "2024-03-20", None, 9),
        make_record(1, 7, "2024-03-20", None, 9),
        make_record(2, 7, "2027-01-01", "9999-12-31", -3),
        make_record(6, 194, None, None, 1, deleted=1),
        make_record(-7, None, "2024-01-01", None, None, deleted=None),
        make_record(404, 194, "2024-05-01", "2024-04-01", 1),
    ]


def _make_enrollment_rows() -> list[dict]:
    fields = (
        "first_name",
        "last_name",
        "birthdate",
        "school_id",
        "course_location",
        "start_date",
    )
    records = [
        ("ANN", "lee", "3/7/15", "6", "Odd School", "soon"),
        (
            "ann",
            _NAME_WITH_LONG_NOTE,
            "2015-03-07T8:05",
            None,
            None,
            "2/29/2024 23:59:59",
        ),
        ("Ana", "Lee", " 03/07/2015\t", None, " nan ", "2/29/2025"),
        ("Anne", "Leigh", "3/7/2015", "7.0000000000000000000001", "Odd School", " "),
        ("N/A", "Lee", "3/7/2015", "+.7e1", "Odd School", "NULL"),
        ("Katharine", "Johnsen", "2015-3-7", "1E-999999999", "\xa0Odd School", None),
        (
            "o'brien-MARY  ann",
            "d\xb5 \xb5x",
            "0000-01-01",
            "-7",
            "odd school",
            "1/1/0001",
        ),
        (
            "\U00020000\U00020001",
            "ЁЛКИНАа",
            "3/7/2015 24:00",
            "9223372036854775807",
            None,
            None,
        ),
        ("\U00020000", "ЁЛКИНА", "3/7/2015", "9223372036854775808", "  ", None),
        ("'", " ", "3/7/2015", "0.80E+1", "  ", "12/31/68 1:02"),
        ("Null", "Tag", "3/7/2015", None, None, "1/1/69"),
        *((name, "?", "5/5/2005", None, None, None) for name in SIMILAR_NAME_CHAIN),
        *(
            (f"Child{n}", "Crowd", None, str(200 + n), "Odd Schl", None)
            for n in range(3)
        ),
        ("Child7", "Crowds", None, None, "Odd Schl", None),
    ]
    file_names = ("odd [1] %41 a=b 2026-13-01.csv", "2026-02-01 odd 2025-09-30.csv")
    return [
        {
            "source_file": file_name,
            "row_no": row_no * 3,
            "received_at": (
                datetime(2026, 1, 1) if file_index else datetime(2025, 12, 31, 23, 59)
            ),
            **dict(zip(fields, values)),
            "grade": ("0K", "0k", "11", "-1JK")[row_no % 4],
            "contact_id": (
                None if row_no > 8 else ("", "odd", "Odd")[(row_no + file_index) % 3]
            ),
            "course_option": "Chess",
            "remarks": ' "quoted", \r\nbroken\rand\nback\\slashed\\',
        }
        for file_index, file_name in enumerate(file_names)
        for row_no, values in enumerate(records, -1)
    ]


def _make_file_rows() -> list[dict]:
    csv_text = f'{HEADER}\nAnn,Lee,3/7/2015,,"two\r\nlines, ""quoted"""after\n\n José,5"2,N/A\n""\n \n'
    contents = {
        "enrollment_plain.csv": csv_text.encode(),
        "enrollment_marked.csv": codecs.BOM_UTF8 + csv_text.encode(),
        "enrollment_[a-z]{1,2} %41 #?*:é.csv": csv_text.encode("windows-1252"),
        "enrollment_le.csv": codecs.BOM_UTF16_LE
        + csv_text.encode("utf-16le")
        + b"\x00\xd8A\x00\x41",
        "enrollment_be.csv": codecs.BOM_UTF16_BE + csv_text.encode("utf-16be"),
        "enrollment_cr.csv": f"\r\r{HEADER}\rAna,Lee,,6".encode(),
        "_enrollment.csv": f"{HEADER}\nKatherine,Johnson,,-7,a\0b".encode(),
        ".enrollment.CSV": f"{HEADER}".encode(),
        "enrollment_loose.csv": (
            "Upgrade,grade_2,CONTACT:: FirstName / contact last name,,Contact\xa0Birthdate,"
            "old school id,Grade (new),x,x\n1,2,Ann Lee,4,3/7/2015,6,7,8,9"
        ).encode(),
        "enrollment_empty.csv": b"",
        "enrollment_blank.csv": codecs.BOM_UTF8 + b"\r\n\n",
        "enrollment_wide.csv": f"{HEADER}\na,b,c,d,e,\n".encode(),
        "enrollment_cut.csv": f'{HEADER}\na,b,c,d,"e\n'.encode(),
        "enrollment_semicolons.csv": b'Contact: Last Name;Born\n"a;b',
        "enrollment_binary.csv": bytes(range(256)),
        "old/enrollment_moved.csv": csv_text.encode(),
    }
    return [
        {
            "file_path": path,
            "modified_at": datetime(2025 + n % 2, 6, 1),
            "file_bytes": content,
        }
        for n, (path, content) in enumerate(contents.items())
    ]


def _make_event_rows() -> list[dict]:
    events = [
        (901, 0, "created", "Enrollment.CSV", None, False),
        (901, 0, "created", "Enrollment.CSV", None, False),
        (902, 5, "moved", "draft", "Enrollment.CSV", False),
        (903, 7, "modified", "Enrollment.CSV", None, False),
        (904, 8, "modified", "Enrollment.CSV", None, False),
        (904, 8, "modified", "Enrollment.CSV", None, False),
        (905, 9, "moved", "enrollment_1.csv", None, False),
        (906, 9, "created", "enrollment_2.csv", None, True),
        (907, 9, "created", "enrollment/3.csv", None, False),
    ]
    columns = (
        "event_id",
        "event_at",
        "event_type",
        "src_path",
        "dest_path",
        "is_directory",
    )
    return [
        dict(zip(columns, (event_id, datetime(2026, 4, 5, 2, 30, second), *rest)))
        for event_id, second, *rest in events
    ]


def _make_review_rows() -> list[dict]:
    pair = {
        "source_file": "2026-02-01 odd 2025-09-30.csv",
        "row_no": 0,
        "student_id": 1,
    }
    return [
        {
            **pair,
            "review_id": 9001,
            "is_match": True,
            "reviewed_at": datetime(2026, 1, 2),
        },
        {
            **pair,
            "review_id": 9002,
            "is_match": False,
            "form_name": _NAME_WITH_LONG_NOTE,
            "record_name": "Le, An",
        },
        {
            **pair,
            "review_id": 9003,
            "reviewed_at": datetime(2026, 1, 3),
            "form_name": "-",
        },
        {**pair, "review_id": 9004, "is_match": True, "student_id": 12},
        {**pair, "review_id": 9005, "is_match": True, "row_no": 1},
    ]
