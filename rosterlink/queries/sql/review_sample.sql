SELECT
    source_file, row_no, match_type, id, score,
    count(*) OVER types / least(100, count(*) OVER types) AS weight
FROM {{match_enrollments}}
WINDOW types AS (PARTITION BY match_type)
QUALIFY row_number() OVER (types ORDER BY sha256(source_file || ':' || row_no)) <= 100
