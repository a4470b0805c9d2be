WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}}
SELECT
    source_file, row_no,
    min(id) FILTER (tier = 1) AS birthdate_id,
    min(id) FILTER (tier = 2) AS number_id,
    min(id) FILTER (tier = 3) AS location_id,
    arg_min(id, tier) AS chosen_id,
    count(DISTINCT id)::INT AS students
FROM candidates
WHERE place = 1 AND (tier = 2 OR score > 85)
GROUP BY source_file, row_no
HAVING students > 1
