-- The match result for the caller's `prepared`, `roster` and their `candidates`.
WITH winners AS (
    SELECT *
    FROM candidates
    WHERE place = 1 AND (tier = 2 OR score > 85)
    QUALIFY tier = min(tier) OVER (PARTITION BY source_file, row_no)
)
SELECT
    source_file, row_no, csv_fullname, csv_gr,
    CASE tier
        WHEN 1 THEN 'Fuzzy Name + Birthdate'
        WHEN 2 THEN 'School ID'
        WHEN 3 THEN 'Fuzzy Name + Location'
        ELSE 'No Match'
    END AS match_type,
    score,
    CASE
        WHEN tier <> 2 THEN concat('Name match score: ', score, '.')
        WHEN score <= 85 THEN concat(
            'Name mismatch (score: ', score, '). CSV: ', chr(39), csv_fullname, chr(39),
            ', DB: ', chr(39), fullname, chr(39), '.')
        ELSE ''
    END AS notes,
    id, sc, nm, bd, fullname AS db_fullname, gr AS db_gr
FROM prepared LEFT JOIN winners USING (source_file, row_no) LEFT JOIN roster USING (id)
