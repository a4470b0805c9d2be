WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}}
SELECT
    source_file, row_no,
    row_number() OVER (PARTITION BY source_file, row_no ORDER BY raw_score DESC, id)::INT
        AS candidate_no,
    id, score, bool_or(tier = 1) AS same_birthdate, bool_or(tier = 3) AS same_location
FROM candidates SEMI JOIN (FROM {{cascade}} WHERE id IS NULL) USING (source_file, row_no)
WHERE score >= 60
GROUP BY source_file, row_no, id, raw_score, score
QUALIFY candidate_no <= 3
