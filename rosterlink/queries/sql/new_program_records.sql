-- The records that the write-back appends, without the time of writing.
SELECT
    id AS pid, 194 AS cd, start_ts AS esd, start_ts AS psd, NULL::TIMESTAMP AS eed,
    0 AS yp, 0 AS hr, 1 + coalesce((SELECT max(sq) FROM pgm WHERE pgm.pid = id), 0) AS sq, 0 AS del
FROM {{writeback_dry_run}} JOIN {{prepare_enrollments}} USING (source_file, row_no)
WHERE outcome = 'insert'
