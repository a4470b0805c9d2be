WITH screened AS (
    SELECT source_file, row_no, id, CASE
        WHEN id IS NULL THEN 'no_match'
        WHEN id IN (SELECT pid FROM pgm WHERE cd = 194 AND eed IS NULL) THEN 'already_open'
        WHEN bad_start THEN 'bad_start_date'
    END AS obstacle
    FROM {{match_enrollments}} JOIN {{prepare_enrollments}} USING (source_file, row_no)
)
SELECT source_file, row_no, id, CASE
    WHEN obstacle IS NOT NULL THEN obstacle
    WHEN row_number() OVER (PARTITION BY id, obstacle ORDER BY source_file, row_no) = 1
        THEN 'insert'
    ELSE 'repeat'
END AS outcome
FROM screened
