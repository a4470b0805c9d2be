WITH name_pairs AS (
    SELECT csv_fullname AS left_name, fullname AS right_name, id
    FROM (SELECT DISTINCT csv_fullname FROM {{match_enrollments}} WHERE id IS NULL),
        {{build_roster}}
)
SELECT left_name AS csv_fullname, id, score FROM {{name_scores}} WHERE score > 85
