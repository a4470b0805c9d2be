WITH
schools AS (
    SELECT course_location, nm
    FROM {{mine_location_aliases}} JOIN {{school_names}} USING (sc)
    WHERE accepted
),
name_pairs AS (
    SELECT source_file, row_no, nm, id, csv_fullname AS left_name, fullname AS right_name
    FROM {{prepare_enrollments}}
    SEMI JOIN (FROM {{match_enrollments}} WHERE id IS NULL) USING (source_file, row_no)
    JOIN schools USING (course_location)
    JOIN {{build_roster}} USING (nm)
)
SELECT source_file, row_no, nm, id, score
FROM {{name_scores}}
WHERE score > 85
QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY raw_score DESC, id) = 1
