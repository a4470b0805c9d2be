-- The exact figures that the sketches estimate.
WITH labelled AS (
    SELECT
        id,
        unnest(['file', 'month', 'all']) AS scope,
        unnest([source_file, strftime(received_at, '%Y-%m'), 'all']) AS label
    FROM {{match_enrollments}} JOIN enrollment_rows USING (source_file, row_no)
)
SELECT scope, label, count(id) AS linked_rows, count(DISTINCT id) AS students
FROM labelled
GROUP BY scope, label
