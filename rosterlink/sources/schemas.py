"""Declared schemas of the input tables. Timestamps have no time zone."""

SCHEMAS = {
    # One row per student and enrollment period at a school.
    "stu": """
        id BIGINT, sc BIGINT, sn BIGINT, fn STRING, ln STRING, bd TIMESTAMP_NTZ, gr BIGINT, del INT,
        sp STRING, tg STRING, ed DATE, ld DATE, cu BIGINT, lf STRING, hl STRING, cl STRING,
        mn STRING, gn STRING, fna STRING, lna STRING, ad STRING, cy STRING, st STRING, zc STRING,
        tl STRING, pg STRING, pem STRING, sem STRING, u11 STRING, gg STRING, ggn STRING,
        cid STRING""",
    # Schools, staff, supplemental student data and code descriptions.
    "loc": "cd BIGINT, nm STRING",
    "tch": "sc BIGINT, tn BIGINT, te STRING",
    "sup": "sc BIGINT, sn BIGINT, ard STRING",
    "cod": "tc STRING, fc STRING, cd STRING, de STRING",
    # Student program records.
    "pgm": """
        pid BIGINT, cd INT, esd TIMESTAMP_NTZ, psd TIMESTAMP_NTZ, eed TIMESTAMP_NTZ, yp INT, hr INT,
        sq INT, del INT, dts TIMESTAMP_NTZ""",
    # The provider's drop folder as a table, the ledger of loaded files and file system events.
    "inbox_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_bytes BINARY",
    "processed_files": "file_path STRING",
    "folder_events": """
        event_id BIGINT, event_at TIMESTAMP_NTZ, event_type STRING, src_path STRING,
        dest_path STRING, is_directory BOOLEAN""",
    # Staged records from enrollment files, with field values still as raw strings.
    "enrollment_rows": """
        source_file STRING, row_no BIGINT, received_at TIMESTAMP_NTZ, first_name STRING,
        last_name STRING, birthdate STRING, school_id STRING, grade STRING, course_location STRING,
        start_date STRING, contact_id STRING, course_option STRING, enrollment_status STRING,
        remarks STRING""",
    # Clerical review decisions on uncertain matches between an enrollment row and a student.
    "link_reviews": """
        review_id BIGINT, source_file STRING, row_no BIGINT, student_id BIGINT, form_name STRING,
        record_name STRING, reviewer STRING, reviewed_at TIMESTAMP_NTZ, is_match BOOLEAN""",
}
SCHEMAS |= {
    "legacy_files": SCHEMAS["inbox_files"],
    "regional_rows": SCHEMAS["enrollment_rows"],
}

# Unique key of an enrollment row, and the sort order that determines which row is first.
ROW_KEY = ("source_file", "row_no")

# The fields used for record linkage, and the provider's remaining fields in the staged records.
LINKAGE_FIELDS = (
    "first_name",
    "last_name",
    "birthdate",
    "school_id",
    "grade",
    "course_location",
    "start_date",
)
ENROLLMENT_FIELDS = (
    *LINKAGE_FIELDS,
    "contact_id",
    "course_option",
    "enrollment_status",
    "remarks",
)
