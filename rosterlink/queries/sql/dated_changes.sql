-- The rows that name an enrollment, numbered in `step` from its oldest to its newest.
WITH dated AS (
    SELECT *, coalesce(
        try_cast(regexp_extract_all(source_file, '\d{4}-\d\d-\d\d')[-1] AS DATE),
        received_at::DATE) AS as_of
    FROM enrollment_rows
    WHERE contact_id IS NOT NULL AND course_option IS NOT NULL
)
SELECT *, row_number() OVER (
    PARTITION BY contact_id, course_option ORDER BY as_of, received_at, source_file, row_no) AS step
FROM dated
