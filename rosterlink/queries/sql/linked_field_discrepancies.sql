WITH compared AS (
    SELECT
        source_file, row_no,
        unnest(['birthdate', 'school_id', 'grade']) AS field,
        id,
        unnest([birthdate::VARCHAR, school_id::VARCHAR, p.csv_gr::VARCHAR]) AS provider_value,
        unnest([bd::VARCHAR, id::VARCHAR, db_gr::VARCHAR]) AS district_value
    FROM {{match_enrollments}} JOIN {{prepare_enrollments}} p USING (source_file, row_no)
)
FROM compared
WHERE district_value IS NOT NULL AND provider_value IS DISTINCT FROM district_value
