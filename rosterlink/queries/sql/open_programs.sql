SELECT
    pid, cd, count(*) AS open_records, min(esd) AS first_start,
    count(*) FILTER (del = 1) = count(*) AS only_deleted
FROM pgm
WHERE eed IS NULL AND cd IS NOT NULL
GROUP BY pid, cd
