WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}},
deciding AS (
    FROM candidates
    WHERE tier = 2 OR score > 85
    QUALIFY tier = min(tier) OVER (PARTITION BY source_file, row_no)
)
SELECT
    source_file, row_no,
    CASE tier WHEN 1 THEN 'Fuzzy Name + Birthdate' ELSE 'Fuzzy Name + Location' END AS match_type,
    min(id) FILTER (place = 1) AS id,
    min(id) FILTER (place = 2) AS runner_up_id,
    count(*) AS "passing",
    max(raw_score) - max(raw_score) FILTER (place = 2) AS margin
FROM deciding
GROUP BY source_file, row_no, tier
HAVING count(*) > 1
