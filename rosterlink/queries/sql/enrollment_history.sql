WITH
flagged AS (
    SELECT *,
        step = 1
        OR course_location IS DISTINCT FROM lag(course_location) OVER steps
        OR enrollment_status IS DISTINCT FROM lag(enrollment_status) OVER steps AS opens
    FROM {{dated_changes}}
    WINDOW steps AS (PARTITION BY contact_id, course_option ORDER BY step)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY contact_id, course_option ORDER BY step) AS version
    FROM flagged
)
SELECT
    contact_id, course_option, version::INT AS version_no, course_location, enrollment_status,
    min(as_of) AS valid_from,
    lead(min(as_of)) OVER (PARTITION BY contact_id, course_option ORDER BY version) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY contact_id, course_option, version, course_location, enrollment_status
