-- The same-birthdate pairs by whether each field agrees; null where a side does not know it.
WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}}
SELECT
    CASE WHEN csv_fullname IS NOT NULL AND fullname IS NOT NULL THEN score > 85 END AS name,
    prepared.school_id = id AS school_id,
    course_location = nm AS location,
    csv_gr = gr AS grade,
    count(*) AS pairs
FROM candidates JOIN prepared USING (source_file, row_no) JOIN roster USING (id)
WHERE tier = 1
GROUP BY ALL
