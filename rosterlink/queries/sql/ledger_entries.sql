SELECT
    regexp_replace(file_path, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS path,
    count(*) AS entries
FROM processed_files
WHERE path <> ''
GROUP BY path
