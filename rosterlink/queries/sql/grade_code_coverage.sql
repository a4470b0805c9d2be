SELECT
    grade,
    CASE WHEN grade NOT IN ('0', '10', '-1', '-1JK') THEN csv_gr END AS basic_gr,
    csv_gr AS extended_gr,
    count(*) AS records,
    count(DISTINCT source_file) AS files
FROM enrollment_rows JOIN {{prepare_enrollments}} USING (source_file, row_no)
WHERE grade NOT IN {{missing_markers}}
GROUP BY grade, csv_gr
