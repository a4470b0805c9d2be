WITH findings (pid, problem) AS (
    SELECT pid, 'unknown_student' FROM pgm WHERE pid NOT IN (SELECT id FROM stu)
    UNION ALL
    SELECT pid, 'missing_sq' FROM pgm WHERE sq IS NULL
    UNION ALL
    SELECT pid, 'repeated_sq' FROM pgm QUALIFY count(sq) OVER (PARTITION BY pid, sq) > 1
    UNION ALL
    SELECT pid, 'several_open' FROM pgm WHERE eed IS NULL
    QUALIFY count(cd) OVER (PARTITION BY pid, cd) > 1
    UNION ALL
    SELECT pid, 'deleted_open' FROM pgm WHERE eed IS NULL AND del = 1
    UNION ALL
    SELECT pid, 'ends_before_start' FROM pgm WHERE eed < esd
)
SELECT pid, problem, count(*) AS records FROM findings GROUP BY pid, problem
