WITH name_pairs AS (
    SELECT source_file, row_no, id, csv_fullname AS left_name, fullname AS right_name
    FROM {{prepare_enrollments}} JOIN {{build_roster}} ON school_id = id
)
SELECT
    source_file, row_no, id, score, score <= 85 AS name_mismatch,
    CASE WHEN score > 85 THEN '' ELSE concat(
        'Name mismatch (score: ', score, '). CSV: ', chr(39), left_name, chr(39),
        ', DB: ', chr(39), right_name, chr(39), '.') END AS notes
FROM {{name_scores}}
