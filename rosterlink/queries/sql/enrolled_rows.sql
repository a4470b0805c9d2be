-- Each enrollment row with its link, its outcome and the program record that it adds, if any.
SELECT
    source_file, row_no, prepared.csv_fullname, prepared.birthdate, prepared.start_ts, match_type,
    score, id, outcome, sq, esd
FROM {{prepare_enrollments}} prepared
JOIN {{match_enrollments}} USING (source_file, row_no)
JOIN (SELECT source_file, row_no, outcome FROM {{writeback_dry_run}}) USING (source_file, row_no)
LEFT JOIN {{new_program_records}} ON outcome = 'insert' AND pid = id
