-- Every row of the caller's `prepared` with every student of the caller's `roster` whom a tier
-- (1 birthdate, 2 number, 3 location) offers, scored, and numbered in `place` from the best.
WITH name_pairs AS (
    SELECT 1 AS tier, source_file, row_no, id, csv_fullname AS left_name, fullname AS right_name
    FROM prepared JOIN roster ON birthdate = bd
    UNION ALL
    SELECT 2, source_file, row_no, id, csv_fullname, fullname
    FROM prepared JOIN roster ON school_id = id
    UNION ALL
    SELECT 3, source_file, row_no, id, csv_fullname, fullname
    FROM prepared JOIN roster ON course_location = nm
)
SELECT
    source_file, row_no, tier, id, raw_score, score,
    row_number() OVER (PARTITION BY source_file, row_no, tier ORDER BY raw_score DESC, id) AS place
FROM {{name_scores}}
