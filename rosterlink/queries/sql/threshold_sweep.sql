WITH
prepared AS {{prepare_enrollments}},
roster AS {{build_roster}},
candidates AS {{candidate_pairs}},
thresholds AS (SELECT unnest([70, 75, 80, 85, 90, 95]) AS threshold),
winners AS (
    SELECT threshold, source_file, row_no, min(tier) AS tier, arg_min(id, tier) AS id
    FROM candidates, thresholds
    WHERE place = 1 AND (tier = 2 OR score > threshold)
    GROUP BY threshold, source_file, row_no
),
usual AS (SELECT source_file, row_no, id AS usual_id FROM winners WHERE threshold = 85),
outcomes AS (
    FROM (FROM prepared, thresholds)
    LEFT JOIN winners USING (threshold, source_file, row_no)
    LEFT JOIN usual USING (source_file, row_no)
)
SELECT
    threshold,
    count(row_no) FILTER (tier = 1) AS by_birthdate,
    count(row_no) FILTER (tier = 2) AS by_id,
    count(row_no) FILTER (tier = 3) AS by_location,
    count(row_no) FILTER (tier IS NULL) AS unmatched,
    count(row_no) FILTER (id IS DISTINCT FROM usual_id) AS changed_rows
FROM thresholds LEFT JOIN outcomes USING (threshold)
GROUP BY threshold
