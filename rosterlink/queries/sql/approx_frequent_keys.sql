WITH
prepared AS {{prepare_enrollments}},
cells (field, key_value) AS (
    SELECT 'school_id', school_id::VARCHAR FROM prepared
    UNION ALL SELECT 'birthdate', birthdate::VARCHAR FROM prepared
    UNION ALL SELECT 'course_location', course_location FROM prepared
)
SELECT field, key_value, count(*) AS rows_estimate, (SELECT count(*) FROM prepared) AS total_rows
FROM cells
WHERE key_value IS NOT NULL
GROUP BY field, key_value
HAVING count(*) >= 0.0035 * (SELECT count(*) FROM prepared)
