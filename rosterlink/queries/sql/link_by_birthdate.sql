WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}}
SELECT
    source_file, row_no, id, raw_score, score,
    count(*) OVER (PARTITION BY source_file, row_no) AS candidates
FROM candidates
WHERE tier = 1
QUALIFY place = 1 AND score > 85
