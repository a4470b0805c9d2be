-- Every row's link to the whole roster. `attempt` is 1 if the roster before 2026 gave the same.
SELECT source_file, row_no, now.match_type, now.score, now.notes, now.id, CASE
    WHEN now.id IS NULL THEN NULL
    WHEN now.id = earlier.id AND now.match_type = earlier.match_type
        AND now.score = earlier.score AND now.notes = earlier.notes THEN 1
    ELSE 2
END AS attempt
FROM {{match_enrollments}} now JOIN {{midyear_matches}} earlier USING (source_file, row_no)
