SELECT
    source_file, row_no, earlier.match_type AS earlier_match_type, earlier.id AS earlier_id,
    today.match_type, today.id
FROM {{midyear_matches}} earlier JOIN {{match_enrollments}} today USING (source_file, row_no)
WHERE earlier.id IS NOT NULL AND earlier.id IS DISTINCT FROM today.id
