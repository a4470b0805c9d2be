WITH first_pass AS {{midyear_matches}}
SELECT source_file, row_no, match_type, score, notes, id, 1 AS attempt
FROM first_pass
WHERE id IS NOT NULL
UNION ALL
SELECT source_file, row_no, match_type, score, notes, id, CASE WHEN id IS NOT NULL THEN 2 END
FROM {{match_enrollments}}
SEMI JOIN (FROM first_pass WHERE id IS NULL) USING (source_file, row_no)
