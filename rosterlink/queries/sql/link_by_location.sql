WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}}
SELECT
    source_file, row_no, id, raw_score, score,
    coalesce(birthdate <> bd, false) AS birthdate_conflict
FROM candidates JOIN prepared USING (source_file, row_no) JOIN roster USING (id)
WHERE tier = 3 AND place = 1 AND score > 85
