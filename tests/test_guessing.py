"""Tests for charset detection and date format inference. All names and files are synthetic."""

import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlink.plans.date_conventions import parse_dates_by_file_convention
from rosterlink.queries import enrollments, files
from rosterlink.sources.charsets import (
    LEGACY_CHARSETS,
    guess_charsets,
    guess_listed_charsets,
)
from rosterlink.sources.csv_files import CsvFiles, ReadOptions
from rosterlink.sources.folder import list_folder
from rosterlink.sources.piece_tasks import parse_pieces
from rosterlink.sources.schemas import ROW_KEY
from tests.odd_tables import HEADER
from tests.support import (
    to_multiset,
    enrollment_rows,
    parse_inbox_files,
    get_physical_plan,
    get_sample_dir,
)

ENCODING_SAMPLES = {
    "José,Muñoz\nMaría,Peña\nRaúl,Gómez\nInés,Ibáñez": "windows-1252 cp850 macintosh",
    "Jürgen,Müller\nBjörn,Weiß\nJörg,Schäfer": "windows-1252 cp850 macintosh",
    "Hélène,Lefèvre\nFrançois,Noël\nJérôme,Benoît": "windows-1252 cp850 macintosh",
    "Łukasz,Wiśniewski\nMałgorzata,Dąbrowska\nPaweł,Woźniak": "windows-1250 iso-8859-2 cp852",
    "Jiří,Dvořák\nTomáš,Černý\nRůžena,Němcová": "windows-1250 iso-8859-2 cp852",
    "Ayşe,Yılmaz\nÇağla,Doğan\nGökhan,Işık": "windows-1254",
    "Jānis,Bērziņš\nRūta,Kalniņa\nLīga,Ozoliņa": "windows-1257",
    "Анна,Иванова\nСергей,Петров\nОльга,Смирнова": "windows-1251 koi8-r cp866 iso-8859-5",
    "Ελένη,Παπαδοπούλου\nΝίκος,Γεωργίου\nΜαρία,Οικονόμου": "windows-1253",
    "שרה,כהן\nאברהם,לוי\nמרים,מזרחי\nיונתן,ביטון": "windows-1255",
    "محمد,الحسن\nفاطمة,العلي\nيوسف,النجار": "windows-1256",
    "민준,김\n서연,이\n지훈,박\n하은,최": "euc-kr",
    "さくら,田中\nひろし,鈴木\nユウキ,佐藤": "shift_jis euc-jp",
    "秀英,张\n建国,陈\n晓明,杨\n雅婷,赵": "gbk",
    "淑芬,陳\n家豪,張\n怡君,黃\n志偉,劉": "big5",
    "Zoë,李\nАнна,Lee": "utf-8 utf-8-sig utf-16 utf-32 utf-16le utf-16be utf-32le utf-32be",
}

SITE_CHARSETS = [f"windows-{number}" for number in range(1250, 1257)] + (
    "iso-8859-2 iso-8859-5 iso-8859-7 koi8-r cp850 cp866 macintosh shift_jis euc-jp gbk big5 "
    "euc-kr utf-16le utf-16be"
).split()


def test_samples_round_trip_with_detected_charset(spark):
    cases = [
        (f"{HEADER}\n{text}", charset)
        for text, charsets in ENCODING_SAMPLES.items()
        for charset in charsets.split()
    ]
    contents = [
        (str(n), text.encode(charset)) for n, (text, charset) in enumerate(cases)
    ]
    guesses = guess_charsets(
        spark.createDataFrame(contents, ["file_path", "file_bytes"])
    ).collect()
    assert len(guesses) == len(cases)
    mismatches = []
    for guess in guesses:
        text, charset = cases[int(guess.file_path)]
        decoded = text.encode(charset).decode(
            guess.charset.removesuffix("-bom"), "replace"
        )
        if decoded.removeprefix("\N{BYTE ORDER MARK}") != text:
            mismatches.append((charset, guess))
    assert mismatches == []


@pytest.mark.parametrize("piece_bytes", [10, 10_000])
def test_charset_detection_and_parsing_are_independent_of_split_size(
    spark, tmp_path, piece_bytes
):
    samples = {
        f"{n}.{charset}": (text, f"{HEADER}\n{text}".encode(charset))
        for n, (text, charsets) in enumerate(ENCODING_SAMPLES.items())
        for charset in charsets.split()
    }
    contents = {path: content for path, (_, content) in samples.items()}
    contents |= {"empty": b"", "workbook": b"PK\3\4" + f"\n{HEADER}".encode()}
    for path, content in contents.items():
        (tmp_path / path).write_bytes(content)
    listing = list_folder(spark, str(tmp_path))
    expected_df = guess_charsets(
        spark.createDataFrame(contents.items(), ["file_path", "file_bytes"])
    )
    assert to_multiset(guess_listed_charsets(listing, piece_bytes)) == to_multiset(
        expected_df
    )

    csv_files = CsvFiles(
        listing, ReadOptions(piece_bytes=piece_bytes, guess_charsets=True)
    )
    assert to_multiset(
        csv_files.records().select("file_path", "row_no", "first_name", "last_name")
    ) == to_multiset(
        (path, row_no, *line.split(","))
        for path, (text, _) in samples.items()
        for row_no, line in enumerate(text.split("\n"), 1)
    )
    failed_df = csv_files.verdicts.filter("NOT usable").select(
        "file_path", "reason", "charset"
    )
    assert to_multiset(failed_df) == to_multiset(
        [("empty", "empty", None), ("workbook", "not_text", None)]
    )


def test_wrong_charset_preserves_records_and_ascii_cells():
    def parse_ascii_cells(content, charset):
        piece = {"file_path": "a", "start": 0, "content": content, "encoding": charset}
        parsed = pa.Table.from_batches(
            parse_pieces([pa.RecordBatch.from_pylist([piece])])
        )
        records = parsed["cells"].drop_null().to_pylist()
        return [
            [cell if cell.isascii() else None for cell in record] for record in records
        ]

    content = b"".join(
        b'x%c,"%c""\n",12\r\n' % (byte, byte) for byte in range(0x80, 0x100)
    )
    for charset in LEGACY_CHARSETS:
        assert (
            parse_ascii_cells(content, charset) == [[None, None, "12"]] * 128
        ), charset


def test_detected_charsets_match_known_encodings_of_generated_files(spark):
    data_dir = get_sample_dir("sf0.1")
    guesses = dict(
        row[:2] for row in files.guess_any_charset(spark, data_dir).collect()
    )

    def get_expected_charset(file):
        if file.text.startswith("PK\3\4"):
            return "binary"
        return (
            "ascii"
            if file.encoding == "utf-8" and file.text.isascii()
            else file.encoding
        )

    assert guesses == {
        file.path: get_expected_charset(file) for file in parse_inbox_files(data_dir)
    }


def test_decoded_legacy_files_match_utf8_vocabulary(spark):
    """Check detection on held-out files, whose languages all appear in UTF-8 files too.

    No rule was tuned on them. A guess is correct if no site charset yields more known words by ratio.
    """

    def extract_non_ascii_words(content, charset):
        words = re.findall(
            r"[\w\ufffd]+", content.decode(charset.removesuffix("-bom"), "replace")
        )
        return [word for word in words if not word.isascii()]

    data_dir = get_sample_dir("sf0.1")
    legacy_files = pq.read_table(f"{data_dir}/legacy_files.parquet").to_pydict()
    contents = dict(zip(legacy_files["file_path"], legacy_files["file_bytes"]))
    utf8_contents = [
        raw for raw in contents.values() if raw.decode(errors="ignore").encode() == raw
    ]
    vocabulary = {
        word for raw in utf8_contents for word in extract_non_ascii_words(raw, "utf-8")
    }

    def known_word_ratio(content, charset):
        words = (
            ["?"] if charset == "binary" else extract_non_ascii_words(content, charset)
        )
        return sum(word in vocabulary for word in words) / max(len(words), 1)

    is_correct = [
        known_word_ratio(raw, charset)
        >= max(known_word_ratio(raw, other) for other in SITE_CHARSETS)
        for path, charset, *_ in files.guess_legacy_charsets(spark, data_dir).collect()
        if (raw := contents[path]) not in utf8_contents
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.9 * len(is_correct)


def test_iso_and_null_dates_do_not_affect_parsing_of_ambiguous_dates(spark):
    numeric_dates = [("25/12/2014",)] * 10 + [("3/7/2015",)] * 5
    rows = enrollment_rows(
        spark, "birthdate", numeric_dates + [("2015-03-07",), (None,)] * 500
    )
    ambiguous_df = (
        parse_dates_by_file_convention(rows)
        .filter("row_no = 11")
        .select("date_order", "birthdate")
    )
    assert ambiguous_df.collect() == [("year_first", date(2015, 7, 3))]


def test_start_date_order_uses_only_birthdates_from_rows_with_numeric_start_dates(
    spark,
):
    def make_file_rows(name, start_date):
        cells = [
            ("25/12/2014", start_date),
            ("13/1/2016", start_date),
            (None, "1/9/2025"),
        ]
        return enrollment_rows(spark, "birthdate start_date", cells, name)

    parsed_df = parse_dates_by_file_convention(
        make_file_rows("british", "1/8/2025").union(make_file_rows("iso", "2025-08-01"))
    )
    start_by_file = dict(
        parsed_df.filter("row_no = 3").select("source_file", "start_ts").collect()
    )
    assert start_by_file == {
        "british": datetime(2025, 9, 1),
        "iso": datetime(2025, 1, 9),
    }


def test_regional_birthdates_match_roster_for_rows_with_school_id(spark):
    data_dir = get_sample_dir("sf0.01")
    birthdates = (
        pq.read_table(f"{data_dir}/stu.parquet", columns=["id", "bd"])
        .drop_null()
        .to_pylist()
    )
    birthdates = {str(student["id"]): student["bd"].date() for student in birthdates}
    rows = pq.read_table(f"{data_dir}/regional_rows.parquet").to_pylist()
    expected = {
        (row["source_file"], row["row_no"]): birthdates.get(row["school_id"])
        for row in rows
    }
    parsed_df = enrollments.guess_regional_dates(spark, data_dir).filter(
        "birthdate_format != 'missing'"
    )
    is_correct = [
        row.birthdate == expected[row[:2]]
        for row in parsed_df.collect()
        if expected[row[:2]]
    ]
    assert sum(is_correct) >= 0.85 * len(is_correct)


def test_date_order_is_inferred_per_file_from_unambiguous_dates(spark):
    def make_file_rows(name, *birthdates):
        return enrollment_rows(
            spark, "birthdate", [(cell,) for cell in birthdates], name
        )

    rows = make_file_rows(
        "british", "3/7/2015", "25/12/2014", "13.1.16", "12/31/2015"
    ).union(make_file_rows("clueless", "3/7/2015"))
    parsed_df = parse_dates_by_file_convention(rows).orderBy(*ROW_KEY)
    assert parsed_df.select(
        "date_order", "birthdate", "birthdate_format"
    ).collect() == [
        ("day_first", date(2015, 7, 3), "day_first"),
        ("day_first", date(2014, 12, 25), "day_first"),
        ("day_first", date(2016, 1, 13), "day_first"),
        ("day_first", date(2015, 12, 31), "month_first"),
        ("month_first", date(2015, 3, 7), "month_first"),
    ]


def test_parses_free_form_dates(spark):
    day = datetime(2015, 3, 7)
    date_strings = [
        "March 7th, 2015",
        "Sat, 7 Mar 2015",
        "07-MAR-15",
        "7th of March 2015",
        "7mar2015",
    ]
    date_strings += [
        "2015/3/7",
        "20150307",
        "2015 Mar 7",
        "42070",
        "42070.0",
        "3-7-15 12:00 AM",
    ]
    expected = dict.fromkeys(date_strings, day) | {
        "Sept. 1 2026 3:05 pm": datetime(2026, 9, 1, 15, 5),
        "2015-03-07T08:05:09.5Z": day.replace(hour=8, minute=5, second=9),
        "1/1/45": datetime(1945, 1, 1),
    }
    expected |= dict.fromkeys(
        ["next week", "30 Feb 2015", "7 Marzipan 2015", "3/7", "N/A", None]
    )
    expected |= dict.fromkeys(["00/00/0000", "1/1/0000", "2015", "3/7/2015 25:00"])
    parsed_df = parse_dates_by_file_convention(
        enrollment_rows(spark, "start_date", [(c,) for c in expected])
    )
    start_timestamps = [row.start_ts for row in parsed_df.orderBy("row_no").collect()]
    assert dict(zip(expected, start_timestamps)) == expected


def test_inferred_dates_match_default_parser_for_month_first_files(spark):
    data_dir = get_sample_dir("sf0.001")
    default_df = enrollments.prepare_enrollments(spark, data_dir)
    inferred_df = enrollments.guess_date_formats(spark, data_dir)
    for field in ("birthdate", "start_ts"):
        expected_df = default_df.select(*ROW_KEY, field).dropna()
        assert expected_df.subtract(inferred_df.select(*ROW_KEY, field)).isEmpty()


def test_charset_detection_does_not_broadcast_words_or_decodings(spark):
    contents = [
        ("a", "Анна,Иванова".encode("koi8-r")),
        ("b", "José,Muñoz".encode("windows-1252")),
    ]
    guesses = guess_charsets(
        spark.createDataFrame(contents, ["file_path", "file_bytes"])
    )
    assert "Broadcast" not in get_physical_plan(guesses)
    assert to_multiset(guesses.select("file_path", "method")) == to_multiset(
        (n, "statistics") for n in "ab"
    )
