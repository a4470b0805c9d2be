SELECT
    received_at::DATE AS received_day, p.course_location,
    count(*) AS total_rows,
    count(id) AS matched_rows,
    count(*) FILTER (match_type = 'School ID' AND score <= 85) AS name_mismatches,
    matched_rows / total_rows AS match_rate
FROM {{match_enrollments}}
JOIN enrollment_rows USING (source_file, row_no)
JOIN {{prepare_enrollments}} p USING (source_file, row_no)
GROUP BY received_day, p.course_location
