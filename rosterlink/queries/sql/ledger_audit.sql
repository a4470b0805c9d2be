WITH
files AS MATERIALIZED (FROM inbox_files JOIN {{select_enrollment_files}} USING (file_path))
SELECT
    coalesce(file_path, path) AS file_path,
    CASE WHEN path IS NULL THEN 'pending' WHEN file_path IS NULL THEN 'gone' ELSE 'done' END state,
    coalesce(entries, 0) AS entries,
    modified_at,
    octet_length(file_bytes) AS byte_count
FROM files FULL JOIN {{ledger_entries}} ON path = file_path
WHERE path IS NOT NULL OR for_loader
