SELECT
    file_path, last_trigger_at + INTERVAL 2 SECOND AS read_at,
    count(DISTINCT event_id) AS edits, max(event_at) AS last_edit_at
FROM {{file_triggers}} JOIN folder_events ON src_path = file_path
WHERE event_type = 'modified' AND NOT is_directory AND event_at > read_at
GROUP BY file_path, read_at
