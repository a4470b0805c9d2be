WITH cells AS (
    SELECT source_file, unnest([
        {'field': 'first_name', 'cell': first_name, 'valid': regexp_matches(
            regexp_replace(first_name, '[\x80-\xff]', '', 'g'), '[\pL\pN]')},
        {'field': 'last_name', 'cell': last_name, 'valid': regexp_matches(
            regexp_replace(last_name, '[\x80-\xff]', '', 'g'), '[\pL\pN]')},
        {'field': 'birthdate', 'cell': e.birthdate, 'valid': p.birthdate IS NOT NULL},
        {'field': 'school_id', 'cell': e.school_id, 'valid': p.school_id IS NOT NULL},
        {'field': 'grade', 'cell': grade, 'valid': csv_gr IS NOT NULL},
        {'field': 'course_location', 'cell': e.course_location,
            'valid': p.course_location IS NOT NULL},
        {'field': 'start_date', 'cell': start_date, 'valid': start_ts IS NOT NULL}
    ], recursive := true)
    FROM enrollment_rows e JOIN {{prepare_enrollments}} p USING (source_file, row_no)
),
judged AS (SELECT *, coalesce(cell, '') IN {{missing_markers}} AS missing FROM cells)
SELECT
    source_file, field,
    count(*) FILTER (missing) AS missing_cells,
    count(*) FILTER (NOT missing AND NOT valid) AS invalid_cells,
    count(*) FILTER (NOT missing AND valid) AS valid_cells
FROM judged
GROUP BY source_file, field
