SELECT source_file, row_no, csv_fullname, match_type, score, notes, id
FROM {{match_enrollments}}
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no) <= 5
