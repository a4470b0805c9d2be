SELECT
    contact_id, course_option, as_of, source_file, row_no, course_location, start_date,
    enrollment_status
FROM {{dated_changes}}
QUALIFY step = max(step) OVER (PARTITION BY contact_id, course_option)
