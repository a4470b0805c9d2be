-- For each location, all the scores of which the quantiles are estimated.
WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}}
SELECT course_location, list(raw_score ORDER BY raw_score) AS scores
FROM candidates JOIN prepared USING (source_file, row_no)
WHERE tier = 1 AND place = 1 AND course_location IS NOT NULL
GROUP BY course_location
