-- The files that the folder's notices say to process.
WITH notices AS (
    SELECT DISTINCT
        event_id, event_at, event_type,
        CASE event_type WHEN 'created' THEN src_path WHEN 'moved' THEN dest_path END AS file_path,
        translate(file_path, 'ENROLMTCSV', 'enrolmtcsv') AS name
    FROM folder_events
    WHERE NOT is_directory
)
SELECT
    file_path, count(*) AS trigger_count, count(*) FILTER (event_type = 'moved') AS moved_count,
    min(event_at) AS first_trigger_at, max(event_at) AS last_trigger_at
FROM notices
WHERE NOT contains(name, '/') AND starts_with(name, 'enrollment') AND ends_with(name, '.csv')
GROUP BY file_path
