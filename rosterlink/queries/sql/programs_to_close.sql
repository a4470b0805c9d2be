SELECT id, count(*) AS enrollments, max(as_of) AS ended_by
FROM {{merge_snapshot_deltas}} JOIN {{match_enrollments}} USING (source_file, row_no)
WHERE id IN (SELECT pid FROM pgm WHERE cd = 194 AND eed IS NULL)
GROUP BY id
HAVING bool_and(regexp_full_match(
    lower(coalesce(enrollment_status, '')), '[\t-\r\x85\pZ]*(withdrawn|completed)[\t-\r\x85\pZ]*'))
