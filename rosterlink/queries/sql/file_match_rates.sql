SELECT
    source_file,
    count(*) AS total_rows,
    count(*) FILTER (match_type = 'Fuzzy Name + Birthdate') AS by_birthdate,
    count(*) FILTER (match_type = 'School ID') AS by_id,
    count(*) FILTER (match_type = 'Fuzzy Name + Location') AS by_location,
    by_birthdate + by_id + by_location AS matched_rows,
    count(*) FILTER (match_type = 'School ID' AND score <= 85) AS name_mismatches,
    count(DISTINCT id) AS students,
    matched_rows / total_rows AS match_rate
FROM {{match_enrollments}}
GROUP BY source_file
